"""Hand-derived results on a small demo ledger: three users, seven categories in
two levels, three budgets and ten purchases of user 1 in September-November 2023.

The rows are demo data made up for the test, not real purchases.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_rows import T, d
from spendlens.operators import aggregates, budgets, expenses, timeseries, users
from spendlens.sources.tables import BUDGET, CATEGORY, COLORS, EXPENSE, USERS

CATEGORIES = [(1, "Garden", None), (2, "Seeds", 1), (3, "Tools", 1), (4, "Music", None), (5, "Strings", 4),
              (6, "Sheet music", 4), (7, "Travel", None)]

# (ex_id, name, cat_id, purchase time, price): 120.00 in September, 130.00 in October, 60.00 in November
PURCHASES = [
    (1, "Beech hedge", 1, T(2023, 9, 3, 8, 15), "80.00"),
    (2, "Leek seed", 2, T(2023, 9, 12, 17, 40), "4.50"),
    (3, "Violin strings", 5, T(2023, 9, 21, 12, 5), "35.50"),
    (4, "Spade", 3, T(2023, 10, 2, 9, 30), "45.00"),
    (5, "Train to the coast", 7, T(2023, 10, 14, 6, 55), "61.25"),
    (6, "Organ recital", 4, T(2023, 10, 28, 19, 0), "23.75"),
    (7, "Tulip bulbs", 1, T(2023, 11, 1, 0, 0), "12.00"),
    (8, "Etudes", 6, T(2023, 11, 6, 15, 20), "18.00"),
    (9, "Night bus", 7, T(2023, 11, 6, 23, 59), "3.00"),
    (10, "Rake", 3, T(2023, 11, 19, 10, 10), "27.00"),
]


@pytest.fixture(scope="module")
def demo(spark):
    u = spark.createDataFrame([
        (1, "Admin", T(2023, 8, 1), "ines@garden.example", "Ines", "Holm", "Ines Holm", 2),
        (2, "User", T(2023, 8, 2), "otto@garden.example", "Otto", "Falk", "Otto Falk", 1),
        (3, "User", T(2023, 8, 3), "mira@garden.example", "Mira", "Lund", "Mira Lund", 3)], USERS)
    c = spark.createDataFrame(CATEGORIES, CATEGORY)
    th = spark.createDataFrame([(1, "Moss", "moss.css"), (2, "Slate", "slate.css"), (3, "Clay", "clay.css")], COLORS)
    e = spark.createDataFrame([(i, n, cat, 1, t, t, t, None, Decimal(p), False)
                               for i, n, cat, t, p in PURCHASES], EXPENSE)
    b = spark.createDataFrame([(1, d(90), T(2023, 11, 1), 1, True, T(2023, 11, 1)),
                               (2, d(150), T(2023, 10, 1), 1, True, T(2023, 10, 1)),
                               (3, d(110), T(2023, 9, 1), 1, True, T(2023, 9, 1))], BUDGET)
    return {"users": u, "category": c, "colors": th, "expense": e, "budget": b}


def series(demo, start, end, **kw):
    df = timeseries.monthly_comparison(demo["users"], demo["expense"], demo["category"], start, end, u_id=1, **kw)
    return [(r["sum"], r.difference) for r in df.orderBy("month_start").collect()]


@pytest.mark.parametrize("start,end,kw,want", [
    ("2023-09-01 00:00:00", "2023-11-30 00:00:00", {}, [("120.00", 0.0), ("130.00", 8.33), ("60.00", -50.0)]),
    # A purchase in a parent category counts once more for each of its two children.
    ("2023-09-01 00:00:00", "2023-11-30 00:00:00", {"compat": True},
     [("280.00", 0.0), ("177.50", -36.60), ("84.00", -70.0)]),
    ("2023-09-01 00:00:00", "2023-11-30 00:00:00", {"category_id": 1},
     [("84.50", 0.0), ("45.00", -46.74), ("39.00", -53.84)]),
    ("2023-09-01 00:00:00", "2023-11-30 00:00:00", {"category_id": 3}, [("0.00", 0.0), ("45.00", 0.0), ("27.00", 0.0)]),
    ("2023-09-01 00:00:00", "2023-11-30 00:00:00", {"category_id": 2, "compat": True},
     [("84.50", 0.0), ("0.00", -100.0), ("12.00", -85.79)]),
    ("2023-09-10 00:00:00", "2023-11-05 00:00:00", {}, [("40.00", 0.0), ("130.00", 225.0), ("60.00", 50.0)]),
    ("2023-09-01 00:00:00", "2023-12-20 00:00:00", {},
     [("120.00", 0.0), ("130.00", 8.33), ("60.00", -50.0), ("0.00", -100.0)]),
])
def test_month_comparison(demo, start, end, kw, want):
    assert series(demo, start, end, **kw) == [(Decimal(s), diff) for s, diff in want]


def test_category_totals(demo):
    got = {r.cat_name: r.total for r in aggregates.sum_by_category(demo["expense"], demo["category"]).collect()}
    want = {"Garden": "92.00", "Seeds": "4.50", "Tools": "72.00", "Music": "23.75", "Strings": "35.50",
            "Sheet music": "18.00", "Travel": "64.25"}
    assert got == {k: Decimal(v) for k, v in want.items()}
    assert sum(got.values()) == Decimal("310.00")


def test_history_filters(demo):
    def ids(**kw):
        return sorted(r.ex_id for r in expenses.filter_expenses(demo["expense"], demo["category"], **kw).collect())
    assert ids() == list(range(1, 11))
    assert ids(category_id=1) == [1, 2, 4, 7, 10]
    assert ids(start_date="2023-11-01", end_date="2023-11-06") == [7, 8, 9]
    assert ids(start_date="2023-11-01", end_date="2023-11-06", compat_end=True) == [7]
    days = expenses.filter_by_date_range(demo["expense"], "28.10.2023", "01.11.2023")
    assert sorted(r.ex_id for r in days.collect()) == [6, 7]


def test_dashboard_and_remaining_budget(demo):
    dash = {r.u_id: r for r in users.dashboard_summary(demo["users"], demo["budget"], demo["expense"],
                                                      demo["colors"], "2023-11-25 12:00:00").collect()}
    assert (dash[1].budget, dash[1].month_spend, dash[1].col_name) == (d(90), d(60), "Slate")
    assert (dash[2].budget, dash[2].month_spend, dash[3].budget) == (d(0), d(0), d(0))
    rem = {r.u_id: r.remaining for r in budgets.remaining_budget(
        demo["users"], demo["budget"], demo["expense"], "2023-11-25 12:00:00").collect()}
    assert rem == {1: d(30), 2: None, 3: None}


def test_budget_per_month_carries_forward(demo, spark):
    got = [(r.month, r.budget) for r in budgets.budget_per_month(demo["budget"]).orderBy("month_start").collect()]
    assert got == [("09", d(110)), ("10", d(150)), ("11", d(90))]
    moved = demo["budget"].withColumn("b_starting_date", F.when(
        F.col("b_id") == 1, F.lit(T(2024, 1, 1)).cast("timestamp_ntz")).otherwise(F.col("b_starting_date")))
    got = [(r.month, r.budget) for r in budgets.budget_per_month(moved).orderBy("month_start").collect()]
    assert got == [("09", d(110)), ("10", d(150)), ("11", d(150)), ("12", d(150)), ("01", d(90))]
