"""Category hierarchy and effective-dated budgets."""

from ledger_rows import T, budget, category, d, expense, users
from spendlens.operators import budgets


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_current_budget_prefers_latest_start_then_highest_id(spark):
    b = budget(spark, [(1, 100, T(2022, 3, 1), 1, True), (2, 200, T(2030, 1, 1), 1, True),
                       (3, 300, T(2030, 1, 1), 1, True), (4, 999, T(2031, 1, 1), 1, False),
                       (5, 50, T(2022, 1, 1), 2, False)])
    assert rows(budgets.current_budget(b), "u_id", "b_id", "b_amount") == [(1, 3, d(300))]


def test_budget_per_month_carries_versions_forward(spark):
    b = budget(spark, [(1, 500, T(2022, 3, 1), 1, True), (2, 2000, T(2022, 4, 1), 1, True),
                       (3, 1500, T(2022, 7, 1), 1, True), (4, 9, T(2022, 5, 1), 1, False),
                       (5, 700, T(2022, 4, 15), 1, True)])
    out = rows(budgets.budget_per_month(b), "month", "budget")
    assert out == [("03", d(500)), ("04", d(700)), ("05", d(700)), ("06", d(700)), ("07", d(1500))]


def test_budget_against_spending(spark):
    b = budget(spark, [(1, 100, T(2022, 3, 1), 1, True)])
    e = expense(spark, [(1, 1, 1, T(2022, 3, 5), 150, False), (2, 1, 1, T(2022, 3, 6), 10, True)])
    out = rows(budgets.budget_vs_actual_by_month(b, e), "u_id", "budget", "spend", "left", "over")
    assert out == [(1, d(100), d(150), d(-50), True)]
    rem = rows(budgets.remaining_budget(users(spark), b, e, "2022-03-20 10:00:00"), "u_id", "remaining")
    assert rem == [(1, d(-50)), (2, None), (3, None)]
    over = rows(budgets.over_budget_users(users(spark), b, e, "2022-03-20 10:00:00"), "u_id", "overrun")
    assert over == [(1, d(50))]


def test_conflicting_active_versions(spark):
    b = budget(spark, [(1, 1, T(2022, 3, 1), 1, True), (2, 2, T(2022, 3, 1), 1, True),
                       (3, 3, T(2022, 3, 2), 1, False), (4, 4, T(2022, 4, 1), 1, True)])
    assert rows(budgets.conflicting_active_budgets(b), "u_id", "n", "winner_b_id") == [(1, 2, 2)]
