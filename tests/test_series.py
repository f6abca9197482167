"""Month series: spine, gap filling, baseline and the month comparison."""

from decimal import Decimal

import pytest

from ledger_rows import T, category, d, expense, users
from spendlens.operators import timeseries


@pytest.fixture()
def ledger(spark):
    # Made-up purchases: user 1 in March-May, a deleted row, a repeated row,
    # an unknown category, and purchases on month boundaries.
    rows = [
        (1, 2, 1, T(2022, 3, 17, 12, 0), 100, False),
        (2, 5, 1, T(2022, 3, 20, 9, 0), 50, False),
        (3, 2, 1, T(2022, 4, 8, 11, 0), 200, False),
        (3, 2, 1, T(2022, 4, 8, 11, 0), 200, False),
        (4, 0, 1, T(2022, 5, 2, 15, 0), 80, False),
        (5, 1, 1, T(2022, 5, 3, 9, 0), 999, True),
        (6, 7, 1, T(2022, 5, 31, 23, 59, 59, 500000), 10, False),
        (7, 1, 1, T(2022, 6, 1, 0, 0), 5, False),
        (8, 3, 2, T(2022, 4, 1, 0, 0), 40, False),
    ]
    return users(spark), expense(spark, rows), category(spark)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_comparison_counts_live_distinct_rows_and_compares_with_first_month(ledger):
    u, e, c = ledger
    out = collect(timeseries.monthly_comparison(u, e, c, "2022-03-01 00:00:00", "2022-05-15 00:00:00"),
                  "u_id", "month", "year", "sum", "difference")
    assert out == [
        (1, "03", "2022", d(150), 0.0), (1, "04", "2022", d(200), 33.33), (1, "05", "2022", d(90), -40.0),
        (2, "03", "2022", d(0), 0.0), (2, "04", "2022", d(40), 0.0), (2, "05", "2022", d(0), 0.0),
        (3, "03", "2022", d(0), 0.0), (3, "04", "2022", d(0), 0.0), (3, "05", "2022", d(0), 0.0),
    ]


def test_first_month_may_be_partial_and_truncation_is_toward_zero(ledger):
    u, e, c = ledger
    out = collect(timeseries.monthly_comparison(u, e, c, "2022-03-18 00:00:00", "2022-06-30 00:00:00",
                                                u_id=1), "month", "sum", "difference")
    # March counts only from the 18th: 50. April 200 -> +300%. May 90 -> +80%. June 5 -> -90%.
    assert out == [("03", d(50), 0.0), ("04", d(200), 300.0), ("05", d(90), 80.0), ("06", d(5), -90.0)]
    trunc = collect(timeseries.monthly_comparison(u, e, c, "2022-03-01 00:00:00", "2022-04-30 00:00:00",
                                                  u_id=1), "month", "difference")
    assert trunc == [("03", 0.0), ("04", 33.33)]


def test_category_filter_takes_direct_children_only(ledger):
    u, e, c = ledger
    out = collect(timeseries.monthly_comparison(u, e, c, "2022-03-01 00:00:00", "2022-05-31 00:00:00",
                                                category_id=1, u_id=1), "month", "sum")
    # Category 1 matches 1, 2 and 3; 7 is a grandchild; the deleted row is out.
    assert out == [("03", d(100)), ("04", d(200)), ("05", d(0))]
    negative = collect(timeseries.monthly_comparison(u, e, c, "2022-03-01 00:00:00", "2022-05-31 00:00:00",
                                                     category_id=-3, u_id=1), "month", "sum")
    assert negative == [("03", d(150)), ("04", d(200)), ("05", d(90))]


def test_reversed_or_missing_bounds_give_no_rows(ledger):
    u, e, c = ledger
    assert timeseries.monthly_comparison(u, e, c, "2022-05-01 00:00:00", "2022-03-01 00:00:00").count() == 0
    assert timeseries.monthly_comparison(u, e, c, None, "2022-03-01 00:00:00").count() == 0
    assert timeseries.month_spine(u, "2022-05-01 00:00:00", "2022-03-31 00:00:00").count() == 0
    assert timeseries.month_spine(u, "2022-01-15 00:00:00", "2022-03-10 00:00:00").count() == 9


def test_compat_counts_fanout_and_loses_the_last_fraction_of_a_second(ledger):
    u, e, c = ledger
    out = collect(timeseries.monthly_comparison(u, e, c, "2022-03-01 00:00:00", "2022-05-31 00:00:00",
                                                u_id=1, compat=True), "month", "sum")
    # Category 2 has one child (7): its rows count twice. Category 0 is unknown: once.
    # The row at 23:59:59.5 on 31 May is outside the closed month.
    assert out == [("03", d(250)), ("04", d(400)), ("05", d(80))]
    by_cat = collect(timeseries.monthly_comparison(u, e, c, "2022-03-01 00:00:00", "2022-05-31 00:00:00",
                                                   u_id=1, category_id=2, compat=True), "month", "sum")
    assert by_cat == [("03", d(200)), ("04", d(400)), ("05", d(0))]


def test_gap_fill_totals_add_up_to_range_total(ledger):
    u, e, c = ledger
    filled = timeseries.monthly_gap_fill(u, e, c, "2022-03-01 00:00:00", "2022-06-30 00:00:00")
    per_user = {}
    for r in filled.collect():
        per_user[r.u_id] = per_user.get(r.u_id, Decimal(0)) + r.total
    assert per_user == {1: d(445), 2: d(40), 3: d(0)}
    assert filled.count() == 12


def test_baseline_covers_start_to_end_of_its_month(ledger):
    u, e, c = ledger
    out = collect(timeseries.baseline_spend(u, e, c, "2022-03-18 00:00:00"), "u_id", "base")
    assert out == [(1, d(50)), (2, d(0)), (3, d(0))]


def test_category_comparison_equals_comparison_per_root(ledger):
    u, e, c = ledger
    lo, hi = "2022-03-01 00:00:00", "2022-06-30 00:00:00"
    every = collect(timeseries.category_monthly_comparison(u, e, c, lo, hi),
                    "u_id", "root_id", "month_start", "sum", "difference")
    expected = []
    for root in (1, 4, 6):
        for r in timeseries.monthly_comparison(u, e, c, lo, hi, category_id=root).collect():
            expected.append((r.u_id, root, r.month_start, r["sum"], r.difference))
    assert every == sorted(expected)


def test_root_folding(ledger):
    u, e, c = ledger
    out = collect(timeseries.root_category_monthly_spend(e, c), "u_id", "group_id", "total", "n")
    # 2 folds into its parent 1; grandchild 7 folds into its direct parent 2,
    # not into root 1; unknown category 0 is dropped.
    assert (1, 1, d(100), 1) in out and (1, 2, d(10), 1) in out
    assert all(g != 0 for _, g, _, _ in out)
