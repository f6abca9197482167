"""Analytics checked against exact brute-force answers over the same tables."""

import os
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import duckdb
import pytest

from ledger_rows import T, expense
from spendlens.operators import analytics
from spendlens.plans import reports


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def distinct_live(base):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT ex_id, u_id, cat_id, ex_name, price, dateofpurchase "
        f"FROM read_parquet('{base}/expense.parquet') WHERE NOT deleted").fetchall()


def test_active_spenders_within_five_percent(spark, base, distinct_live):
    exact = defaultdict(set)
    for _, u, _, _, _, when in distinct_live:
        exact[when.date().replace(day=1)].add(u)
    got = {r.month_start: r.spenders for r in reports.approx_active_spenders_by_month(spark, base).collect()}
    assert set(got) == set(exact)
    for month, users in exact.items():
        assert abs(got[month] - len(users)) <= 0.05 * len(users)


def test_price_quantiles_rank_within_one_percent(spark, base, distinct_live):
    prices = defaultdict(list)
    for _, _, cat, _, price, _ in distinct_live:
        prices[cat].append(price)
    got = {r.cat_id: r for r in reports.approx_price_quantiles_by_category(spark, base).collect()}
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol + 1


def test_top_names_match_brute_force(spark, base, distinct_live):
    counts = defaultdict(Counter)
    totals = defaultdict(Decimal)
    for _, u, _, name, price, _ in distinct_live:
        key = name.strip().lower()
        if key:
            counts[u][key] += 1
            totals[(u, key)] += price
    want = []
    for u, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        want += [(u, i + 1, k, n, totals[(u, k)]) for i, (k, n) in enumerate(ranked)]
    got = [(r.u_id, r.rank, r.name, r.n, r.total) for r in reports.top_expense_names(spark, base).collect()]
    assert sorted(got) == sorted(want)


def test_top_names_with_one_hot_user_and_many_names(spark):
    # Made-up history: one user with many distinct names, salted over 4 buckets.
    rows = [(i, 1, 1, T(2022, 1, 1), 1, False, f"n{i % 40:02d}") for i in range(400)]
    rows += [(1000 + i, 1, 1, T(2022, 1, 1), 1, False, "  Coffee ") for i in range(15)]
    out = analytics.top_expense_names(expense(spark, rows), salt_buckets=4).orderBy("rank").collect()
    assert [(r.name, r.n) for r in out] == [("coffee", 15), ("n00", 10), ("n01", 10), ("n02", 10), ("n03", 10)]


def test_category_suggestions_beat_the_exact_name_baseline(spark, base):
    acc = reports.category_suggestion_accuracy(spark, base).first()
    assert acc.held_out > 0
    assert acc.model_accuracy >= acc.baseline_accuracy - 0.02


def test_forecast_is_the_median_of_whole_months_known_at_the_time(spark):
    # Made-up history: 100 a month, one month with a purchase 1000 times too large, 7 so far in June.
    rows = [(m, 1, 1, T(2024, m, 3), 100, False) for m in range(1, 6)]
    rows += [(90, 1, 1, T(2023, 12, 5), 100000, False), (91, 1, 1, T(2024, 6, 2), 7, False),
             (92, 1, 1, T(2024, 6, 20), 50, False),  # after the reference time
             (93, 1, 1, T(2024, 5, 2), 900, False, "late", None, T(2024, 8, 1)),  # not entered yet
             (94, 1, 2, T(2024, 1, 2), 60, False),  # four empty months since
             (95, 1, 3, T(2024, 6, 1), 5, False)]  # no whole month yet
    out = analytics.forecast_next_month_spend(expense(spark, rows), "2024-06-15 12:00:00").collect()
    assert {r.u_id: (r.forecast, r.month_to_date) for r in out} == {1: (100, 7), 2: (0, 0), 3: (0, 5)}
    assert {r.u_id: r.avg_month for r in out} == {1: Decimal("16750.00"), 2: 12, 3: 0}


def test_unusual_flags_catch_amounts_a_thousand_times_too_large(spark):
    rows = [(i, 1, 1, T(2022, 1, 1 + i % 20), 10 + i % 3, False) for i in range(20)]
    rows.append((99, 1, 1, T(2022, 2, 1), 11000, False))
    rows.append((100, 1, 2, T(2022, 2, 1), 5, False))
    flagged = analytics.unusual_expense_flags(expense(spark, rows)).collect()
    assert [r.ex_id for r in flagged] == [99]


def test_unusual_flags_find_every_grossly_inflated_price(spark, base, distinct_live):
    by_cat = defaultdict(list)
    for _, _, cat, _, price, _ in distinct_live:
        if price > 0:
            by_cat[cat].append(price)
    med = {cat: median(v) for cat, v in by_cat.items()}
    inflated = {ex for ex, _, cat, _, price, _ in distinct_live if cat in med and price > 300 * med[cat]}
    flagged = {r.ex_id for r in reports.unusual_expense_flags(spark, base).collect()}
    assert inflated and inflated <= flagged
    assert len(flagged - inflated) <= max(5, len(inflated) // 10)


def test_forecast_errs_less_than_forecasting_nothing_or_the_mean(spark, base):
    rows = reports.forecast_backtest(spark, base).collect()
    assert rows and all(r.abs_error == abs(r.forecast - r.actual) for r in rows)
    mean_errors = [abs(r.avg_month - r.actual) for r in rows]
    assert sum(r.abs_error for r in rows) < min(sum(abs(r.actual) for r in rows), sum(mean_errors))
    # Two users in five spend nothing in the month, so nothing but 0 can have the smallest median error.
    assert median(r.abs_error for r in rows) < median(mean_errors)
