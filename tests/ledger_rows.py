"""Small made-up ledger tables for the tests (not real users or purchases)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendlens.sources.tables import (BUDGET, BUDGET_REQUESTS, CATEGORY, COLORS, DELETE_REQUESTS,
                                      EXPENSE, EXPENSE_SUBMISSIONS, SIGNUPS, THEME_REQUESTS,
                                      USERLOGIN, USERS)

T = dt.datetime


def d(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def users(spark, rows=None):
    rows = rows or [
        (1, "Admin", T(2020, 1, 1), "a@x", "Ann", "Lee", "Ann Lee", 1),
        (2, "User", None, "b@x", "Bob", "Ray", "Bob Ray", None),
        (3, "User", T(2021, 5, 5, 10, 11, 12, 345678), "c@x", "Cy", "Do", "Cy Do", 9),
    ]
    return spark.createDataFrame(rows, USERS)


def category(spark, rows=None):
    # Two roots with children, a childless root, a grandchild, a cycle and a dangling parent.
    rows = rows or [
        (1, "Food", None), (2, "Drinks", 1), (3, "Pet food", 1),
        (4, "Housing", None), (5, "Rent", 4),
        (6, "Lonely", None),
        (7, "Espresso", 2),
        (8, "Loop A", 9), (9, "Loop B", 8),
        (10, "Orphan", 99),
    ]
    return spark.createDataFrame(rows, CATEGORY)


def colors(spark):
    return spark.createDataFrame([(1, "Pink", "pink.css"), (2, "Gray", "gray.css")], COLORS)


def expense(spark, rows):
    """Rows of (ex_id, cat_id, u_id, dateofpurchase, price, deleted[, name, description, added])."""
    out = []
    for r in rows:
        ex_id, cat_id, u_id, when, price, deleted = r[:6]
        name = r[6] if len(r) > 6 else f"item {ex_id}"
        desc = r[7] if len(r) > 7 else None
        added = r[8] if len(r) > 8 else when
        out.append((ex_id, name, cat_id, u_id, added, added, when, desc, d(price), deleted))
    return spark.createDataFrame(out, EXPENSE)


def budget(spark, rows):
    """Rows of (b_id, amount, start, u_id, active[, added])."""
    return spark.createDataFrame(
        [(b, d(a), s, u, act, r[5] if len(r) > 5 else s) for r in rows for b, a, s, u, act in [r[:5]]],
        BUDGET)


SCHEMAS = {"submissions": EXPENSE_SUBMISSIONS, "delete_requests": DELETE_REQUESTS,
           "budget_requests": BUDGET_REQUESTS, "theme_requests": THEME_REQUESTS,
           "signups": SIGNUPS, "userlogin": USERLOGIN}


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])
