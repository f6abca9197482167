"""Expense selection: de-duplication, soft deletes, category and date filters.

The expense table is an extract in which a row can be delivered more than
once; rows with equal ``ex_id`` are identical. Every report therefore counts
distinct ``ex_id`` values. Because copies are identical, row filters commute
with de-duplication, so filters run first (and reach the Parquet scan) and
only the surviving rows, pruned to the needed columns, are shuffled on
``ex_id``. A ledger already merged to one row per id (see
``changes.merge_expense_extract``) can skip that shuffle with
``already_unique=True``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import date_lit, parse_day, ts_lit

VIEW_COLUMNS = ["ex_id", "ex_name", "cat_id", "u_id", "addeddatetime",
                "lastmodificationdate", "dateofpurchase", "description", "price",
                "deleted", "cat_name", "cat_superior_cat_id"]


def unique_expenses(expense: DataFrame, already_unique: bool = False) -> DataFrame:
    """One row per expense; repeated rows are exact copies, which hash aggregation removes without a sort."""
    return expense if already_unique else expense.distinct()


def live_only(expense: DataFrame, include_deleted: bool = False) -> DataFrame:
    """Hide soft-deleted rows unless ``include_deleted``."""
    return expense if include_deleted else expense.where(~F.col("deleted"))


def live_expenses(expense: DataFrame, include_deleted: bool = False,
                  already_unique: bool = False) -> DataFrame:
    """Distinct expenses with their deleted flag, live ones only by default."""
    rows = live_only(expense.select("ex_id", "u_id", "deleted"), include_deleted)
    return unique_expenses(rows, already_unique)


def all_categories_requested(category_id) -> bool:
    """None or any negative id means "all categories"."""
    return category_id is None or category_id < 0


def matching_category_ids(category: DataFrame, category_id: int) -> DataFrame:
    """Ids an expense may carry to fall under ``category_id``: the id itself
    (known or not) and its direct children. Grandchildren do not match."""
    children = category.where(F.col("cat_superior_cat_id") == category_id).select("cat_id")
    own = category.sparkSession.range(1).select(F.lit(category_id).cast("int").alias("cat_id"))
    return children.unionByName(own).distinct()


def in_category(expense: DataFrame, category: DataFrame, category_id) -> DataFrame:
    """Expenses filed under ``category_id`` or directly under one of its children."""
    if all_categories_requested(category_id):
        return expense
    ids = matching_category_ids(category, category_id)
    return expense.join(ids, "cat_id", "left_semi")


def filter_by_category(expense: DataFrame, category: DataFrame, category_id: int,
                       already_unique: bool = False) -> DataFrame:
    """Distinct expenses of a category and its direct children, deleted included."""
    rows = in_category(expense.select("ex_id", "u_id", "cat_id"), category, category_id)
    return unique_expenses(rows, already_unique)


def _day_start(value) -> Column | None:
    """Midnight of a day given as a date, a datetime or ``yyyy-MM-dd`` text."""
    if value is None:
        return None
    if isinstance(value, (dt.date, dt.datetime)):
        return F.to_timestamp_ntz(date_lit(value))
    return ts_lit(str(value)[:10])


def purchased_between(expense: DataFrame, start: Column | None = None,
                      end_exclusive: Column | None = None,
                      end_inclusive: Column | None = None) -> DataFrame:
    """Rows purchased within optional bounds on ``dateofpurchase``.

    Apply before projecting: when the table is a ledger partitioned by
    ``purchase_month`` the same bounds are also stated on the partition
    column, which Spark cannot derive from the timestamp by itself, so whole
    month folders outside the range are never listed or read.
    """
    cond = F.lit(True)
    dop = F.col("dateofpurchase")
    partitioned = "purchase_month" in expense.columns
    month = F.col("purchase_month")
    if start is not None:
        cond = cond & (dop >= start)
        if partitioned:
            cond = cond & (month >= F.trunc(start, "month"))
    for end, strict in ((end_exclusive, True), (end_inclusive, False)):
        if end is not None:
            cond = cond & ((dop < end) if strict else (dop <= end))
            if partitioned:
                last = F.timestamp_add("MICROSECOND", F.lit(-1), end) if strict else end
                cond = cond & (month <= F.trunc(last, "month"))
    return expense.where(cond)


def filter_by_date_range(expense: DataFrame, start: str | None = None,
                         end: str | None = None, already_unique: bool = False) -> DataFrame:
    """Distinct expenses purchased between two ``dd.MM.yyyy`` days, the end
    day counted whole; deleted rows included."""
    lo = parse_day(start)
    hi = None if end is None else F.timestamp_add("DAY", F.lit(1), parse_day(end))
    rows = purchased_between(expense, lo, hi).select("ex_id", "u_id", "dateofpurchase")
    return unique_expenses(rows, already_unique)


def attach_category(expense: DataFrame, category: DataFrame) -> DataFrame:
    """Left lookup of category name and parent id; unknown ids give NULLs."""
    dim = category.select("cat_id", "cat_name", "cat_superior_cat_id")
    return expense.join(dim, "cat_id", "left")


def expense_view(expense: DataFrame, category: DataFrame,
                 already_unique: bool = False) -> DataFrame:
    """Every distinct expense with its category name and parent category id."""
    return attach_category(unique_expenses(expense, already_unique), category).select(*VIEW_COLUMNS)


def filter_expenses(expense: DataFrame, category: DataFrame, u_id: int | None = None,
                    category_id: int | None = None, start_date=None, end_date=None,
                    include_deleted: bool = False, compat_end: bool = False,
                    already_unique: bool = False, columns=VIEW_COLUMNS) -> DataFrame:
    """The history page's selection, for all users or one.

    ``columns`` are those to return. Repeats are removed after all others are
    dropped, so a total needs no names and descriptions in its shuffle; keep
    ``ex_id`` among them.

    ``start_date`` and ``end_date`` are days; the whole end day counts. With
    ``compat_end`` the end means midnight at the start of the end day
    (inclusive), as the legacy history page did.
    """
    rows = live_only(expense, include_deleted)
    if u_id is not None:
        rows = rows.where(F.col("u_id") == u_id)
    lo = _day_start(start_date)
    end_day = _day_start(end_date)
    if compat_end:
        rows = purchased_between(rows, lo, None, end_day)
    else:
        hi = None if end_day is None else F.timestamp_add("DAY", F.lit(1), end_day)
        rows = purchased_between(rows, lo, hi)
    rows = in_category(rows, category, category_id)
    rows = rows.select(*dict.fromkeys(["cat_id", *(c for c in columns if c in rows.columns)]))
    return attach_category(unique_expenses(rows, already_unique), category).select(*columns)


def year_to_date(as_of) -> tuple[str, str]:
    """The comparison page's default range: 1 January of as_of's year through as_of."""
    text = str(as_of)
    return f"{text[:4]}-01-01 00:00:00", text


# The history page's named date ranges, in the order it offers them.
NAMED_PERIODS = ["today", "last_7_days", "last_30_days", "this_month", "last_month"]


def named_period_bounds(as_of) -> list[tuple[str, Column, Column]]:
    """(name, start, end-exclusive) of the history page's named ranges."""
    d = F.to_date(ts_lit(as_of))
    first = F.trunc(d, "month")
    day = F.expr("INTERVAL 1 DAY")
    bounds = [
        (d, d + day),                                # today
        (F.date_sub(d, 6), d + day),                 # last_7_days
        (F.date_sub(d, 29), d + day),                # last_30_days
        (first, F.add_months(first, 1)),             # this_month
        (F.add_months(first, -1), first),            # last_month
    ]
    return [(name, lo, hi) for name, (lo, hi) in zip(NAMED_PERIODS, bounds)]


def expenses_in_named_period(expense: DataFrame, as_of, columns=("ex_id", "u_id", "price"),
                             already_unique: bool = False) -> DataFrame:
    """(period, expense) for every named period containing the live expense.

    The periods form a small array literal; each expense row is expanded with
    ``explode`` against the array, so no join is needed. A filter on the union
    of all periods is pushed to the scan first.
    """
    periods = F.array(*[
        F.struct(F.lit(name).alias("period"), lo.cast("timestamp_ntz").alias("lo"),
                 hi.cast("timestamp_ntz").alias("hi"))
        for name, lo, hi in named_period_bounds(as_of)])
    earliest = F.least(*[lo.cast("timestamp_ntz") for _, lo, _ in named_period_bounds(as_of)])
    latest = F.greatest(*[hi.cast("timestamp_ntz") for _, _, hi in named_period_bounds(as_of)])
    rows = live_only(purchased_between(expense, earliest, latest).select(
        "ex_id", "dateofpurchase", "deleted", *[c for c in columns if c not in ("ex_id",)]))
    rows = unique_expenses(rows, already_unique)
    containing = F.filter(periods, lambda r: (F.col("dateofpurchase") >= r["lo"])
                          & (F.col("dateofpurchase") < r["hi"]))
    return (rows.select(F.explode(containing).alias("p"), *columns)
            .select(F.col("p.period").alias("period"), *columns))
