"""Boundaries of named periods and of the current month."""

from ledger_rows import T, category, d, expense, users
from spendlens.operators import aggregates, expenses


def test_named_periods_are_half_open(spark):
    # Made-up purchases around 15 June 2024, 12:00.
    e = expense(spark, [
        (1, 1, 1, T(2024, 6, 15, 0, 0), 1, False),
        (2, 1, 1, T(2024, 6, 16, 0, 0), 2, False),
        (3, 1, 1, T(2024, 6, 9, 0, 0), 3, False),
        (4, 1, 1, T(2024, 6, 8, 23, 59, 59), 4, False),
        (5, 1, 1, T(2024, 5, 17, 0, 0), 5, False),
        (6, 1, 1, T(2024, 5, 1, 0, 0), 6, False),
        (7, 1, 1, T(2024, 4, 30, 23, 59, 59, 500000), 7, False),
        (8, 1, 1, T(2024, 6, 30, 23, 0), 8, False),
        (9, 1, 1, T(2024, 6, 15, 1, 0), 9, True),
    ])
    got = sorted((r.period, r.ex_id) for r in expenses.expenses_in_named_period(e, "2024-06-15 12:00:00").collect())
    assert got == sorted([
        ("today", 1), ("last_7_days", 1), ("last_7_days", 3), ("last_30_days", 1), ("last_30_days", 3),
        ("last_30_days", 4), ("last_30_days", 5), ("this_month", 1), ("this_month", 2), ("this_month", 3),
        ("this_month", 4), ("this_month", 8), ("last_month", 5), ("last_month", 6)])
    totals = {(r.period, r.cat_name): r.total
              for r in aggregates.period_totals_by_category(e, category(spark), "2024-06-15 12:00:00").collect()}
    assert totals[("this_month", "Food")] == d(1 + 2 + 3 + 4 + 8)


def test_current_month_closed_end_counts_next_first_instant(spark):
    e = expense(spark, [(1, 1, 1, T(2024, 7, 1, 0, 0), 10, False), (2, 1, 1, T(2024, 6, 30, 23, 59, 59, 999999), 1, False),
                        (3, 1, 2, T(2024, 6, 1), 5, False), (3, 1, 2, T(2024, 6, 1), 5, False)])
    half_open = {r.u_id: r.month_spend for r in aggregates.current_month_spend(users(spark), e, "2024-06-15 12:00:00").collect()}
    closed = {r.u_id: r.month_spend for r in aggregates.current_month_spend(
        users(spark), e, "2024-06-15 12:00:00", closed_end=True).collect()}
    assert half_open == {1: d(1), 2: d(5), 3: d(0)}
    assert closed == {1: d(11), 2: d(5), 3: d(0)}


def test_date_range_text_counts_the_whole_end_day(spark):
    e = expense(spark, [(1, 1, 1, T(2024, 3, 31, 23, 59, 59, 999999), 1, True), (2, 1, 1, T(2024, 4, 1), 1, False),
                        (3, 1, 1, T(2024, 3, 1), 1, False), (4, 1, 1, T(2024, 2, 29, 23, 59), 1, False)])
    got = sorted(r.ex_id for r in expenses.filter_by_date_range(e, "01.03.2024", "31.03.2024").collect())
    assert got == [1, 3]
    assert expenses.filter_by_date_range(e, "02.03.2024", "01.03.2024").count() == 0
    assert expenses.filter_by_date_range(e).count() == 4
