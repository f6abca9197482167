"""Totals over the history selection: per category name, per period, per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import as_ts, month_start, next_month_start, ts_lit
from spendlens.functions.money import money_sum, or_zero
from spendlens.operators.expenses import (expenses_in_named_period, filter_expenses, live_only,
                                          purchased_between, unique_expenses)


def sum_by_category(expense: DataFrame, category: DataFrame, u_id=None, category_id=None,
                    start_date=None, end_date=None, include_deleted: bool = False,
                    already_unique: bool = False) -> DataFrame:
    """Total price per (user, category name) over the history selection.

    Unknown categories are dropped, equal names merge, and children are not
    rolled into their parents.
    """
    rows = filter_expenses(expense, category, u_id=u_id, category_id=category_id,
                           start_date=start_date, end_date=end_date,
                           include_deleted=include_deleted, already_unique=already_unique,
                           columns=("ex_id", "u_id", "price", "cat_name"))
    return (rows.where(F.col("cat_name").isNotNull())
            .groupBy("u_id", "cat_name").agg(money_sum(F.col("price")).alias("total")))


def period_totals_by_category(expense: DataFrame, category: DataFrame, as_of,
                              already_unique: bool = False) -> DataFrame:
    """Category-name totals for each named period of the history page."""
    rows = expenses_in_named_period(expense, as_of, columns=("ex_id", "u_id", "cat_id", "price"),
                                    already_unique=already_unique)
    names = category.select("cat_id", "cat_name")
    return (rows.join(names, "cat_id")
            .groupBy("u_id", "period", "cat_name").agg(money_sum(F.col("price")).alias("total")))


def month_spend_by_user(expense: DataFrame, as_of, closed_end: bool = False,
                        already_unique: bool = False) -> DataFrame:
    """``(u_id, month_spend)`` for users with live spending in as_of's month.

    The month is half-open; ``closed_end`` also counts purchases at the next
    month's first instant, as the legacy current-month rule did.
    """
    lo = as_ts(month_start(ts_lit(as_of)))
    hi = as_ts(next_month_start(ts_lit(as_of)))
    window = purchased_between(expense, lo, None, hi) if closed_end else purchased_between(expense, lo, hi)
    rows = live_only(window.select("ex_id", "u_id", "dateofpurchase", "price", "deleted"))
    return (unique_expenses(rows.select("ex_id", "u_id", "price"), already_unique)
            .groupBy("u_id").agg(money_sum(F.col("price")).alias("month_spend")))


def current_month_spend(users: DataFrame, expense: DataFrame, as_of, closed_end: bool = False,
                        already_unique: bool = False) -> DataFrame:
    """Each user's live spending in as_of's whole calendar month; 0 if none."""
    spend = month_spend_by_user(expense, as_of, closed_end, already_unique)
    return users.select("u_id").join(spend, "u_id", "left").select(
        "u_id", or_zero(F.col("month_spend")).alias("month_spend"))


def monthly_totals(expense: DataFrame, already_unique: bool = False) -> DataFrame:
    """Live spending per user and purchase month over the whole table."""
    rows = live_only(expense.select("ex_id", "u_id", "dateofpurchase", "price", "deleted"))
    return (unique_expenses(rows.drop("deleted"), already_unique)
            .groupBy("u_id", month_start(F.col("dateofpurchase")).alias("month_start"))
            .agg(money_sum(F.col("price")).alias("total")))
