"""Monthly series: month spine, monthly totals, gap filling, baseline change.

Plan shape shared by the series reports, chosen so that no step shuffles more
than one row per (user, month) after the first aggregation:

1. filter the fact table at the scan, de-duplicate on ``ex_id``;
2. sum prices by ``(u_id, month_start)`` (partial aggregation absorbs a user
   that owns a large share of rows);
3. fold each user's few monthly totals into one map (bounded by the number of
   months in the range, never by the number of expenses);
4. left-join that map to ``users`` on ``u_id`` and expand each user row over
   the month range with ``explode(sequence(...))`` -- a generator, not a join,
   so the users x months spine is never shuffled;
5. look each month up in the map, fill gaps with 0, and compare with the
   first month's value read from the same map (no window needed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import (as_ts, month_sequence, month_start, month_text,
                                       next_month_start, ts_lit, year_text)
from spendlens.functions.money import money_sum, or_zero, percent_change
from spendlens.operators.categories import category_fanout
from spendlens.operators.expenses import (all_categories_requested, in_category, live_only,
                                          purchased_between, unique_expenses)


def _month_bounds(start, end) -> tuple[Column, Column]:
    lo = month_start(ts_lit(start)) if start is not None else F.lit(None).cast("date")
    hi = month_start(ts_lit(end)) if end is not None else F.lit(None).cast("date")
    return lo, hi


def month_spine(users: DataFrame, start, end) -> DataFrame:
    """Every calendar month from start's month through end's month, per user."""
    lo, hi = _month_bounds(start, end)
    m = F.col("month_start")
    return (users.select("u_id", F.explode(month_sequence(lo, hi)).alias("month_start"))
            .select("u_id", "month_start", month_text(m).alias("month"),
                    year_text(m).alias("year"), F.month(m).alias("month_value"),
                    F.year(m).alias("year_value")))


def _selected_live(expense: DataFrame, category: DataFrame, start, end, category_id,
                   already_unique: bool) -> DataFrame:
    """Distinct live expenses purchased in [start, 1st of the month after end)."""
    rows = purchased_between(expense, ts_lit(start), as_ts(next_month_start(ts_lit(end))))
    rows = live_only(rows.select("ex_id", "u_id", "cat_id", "dateofpurchase", "price", "deleted"))
    rows = in_category(rows, category, category_id)
    return unique_expenses(rows.select("ex_id", "u_id", "dateofpurchase", "price"), already_unique)


def monthly_spend(expense: DataFrame, category: DataFrame, start, end, category_id=None,
                  already_unique: bool = False) -> DataFrame:
    """Live spending per user and purchase month; months without spending are absent."""
    if start is None or end is None:
        return _empty_monthly(expense)
    rows = _selected_live(expense, category, start, end, category_id, already_unique)
    return (rows.groupBy("u_id", month_start(F.col("dateofpurchase")).alias("month_start"))
            .agg(money_sum(F.col("price")).alias("total")))


def _empty_monthly(expense: DataFrame) -> DataFrame:
    return expense.where(F.lit(False)).select(
        "u_id", F.lit(None).cast("date").alias("month_start"), F.col("price").alias("total"))


def baseline_spend(users: DataFrame, expense: DataFrame, category: DataFrame, start,
                   category_id=None, already_unique: bool = False) -> DataFrame:
    """Each user's live spending from ``start`` to the end of start's month; 0 if none."""
    sums = (_selected_live(expense, category, start, start, category_id, already_unique)
            .groupBy("u_id").agg(money_sum(F.col("price")).alias("base")))
    return users.select("u_id").join(sums, "u_id", "left").select(
        "u_id", or_zero(F.col("base")).alias("base"))


def per_user_month_map(monthly: DataFrame, value: str = "total",
                       keys: tuple[str, ...] = ("u_id",)) -> DataFrame:
    """Fold monthly rows into one ``map<month_start, value>`` per key.

    Each map holds at most one entry per month of the requested range, so its
    size is bounded by the range, not by the data.
    """
    return monthly.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("month_start", value))).alias("by_month"))


def _expand_months(keyed: DataFrame, keys: list[str], start, end) -> DataFrame:
    lo, hi = _month_bounds(start, end)
    return keyed.select(*keys, "by_month",
                        F.explode(month_sequence(lo, hi)).alias("month_start"))


def monthly_gap_fill(users: DataFrame, expense: DataFrame, category: DataFrame, start, end,
                     category_id=None, already_unique: bool = False) -> DataFrame:
    """Monthly live spending for every user and month of the range, 0 for gaps."""
    monthly = monthly_spend(expense, category, start, end, category_id, already_unique)
    keyed = users.select("u_id").join(per_user_month_map(monthly), "u_id", "left")
    return (_expand_months(keyed, ["u_id"], start, end)
            .select("u_id", "month_start",
                    or_zero(F.try_element_at("by_month", F.col("month_start"))).alias("total")))


def _compat_selected(expense: DataFrame, category: DataFrame, start, end, category_id,
                     already_unique: bool) -> DataFrame:
    """Expense rows as the legacy comparison counted them.

    Each distinct expense appears once per row it gets in the category fan-out
    join, and each month ends at 23:59:59.000000 on its last day, inclusive.
    """
    rows = purchased_between(expense, ts_lit(start), as_ts(next_month_start(ts_lit(end))))
    rows = live_only(rows.select("ex_id", "u_id", "cat_id", "dateofpurchase", "price", "deleted"))
    dop = F.col("dateofpurchase")
    last_second = F.timestamp_add("SECOND", F.lit(-1), as_ts(next_month_start(dop)))
    rows = rows.where(dop <= last_second)
    rows = unique_expenses(rows.drop("deleted"), already_unique)
    fan = category_fanout(rows, category, already_unique=True,
                          extra=("dateofpurchase",))
    if not all_categories_requested(category_id):
        fan = fan.where((F.col("match_cat_id") == category_id)
                        | (F.col("match_parent_id") == category_id))
    return fan.select("u_id", "dateofpurchase", "price")


def monthly_comparison(users: DataFrame, expense: DataFrame, category: DataFrame, start, end,
                       category_id=None, u_id=None, compat: bool = False,
                       already_unique: bool = False) -> DataFrame:
    """Each user's monthly live spending and its percent change from the first month.

    ``difference`` is ``100 * (sum - base) / base`` truncated toward zero to
    two decimals, ``base`` being the first month's sum (0 gives 0). It is
    neither cumulative nor month over month. With ``compat`` the legacy
    counting is reproduced: fan-out through the category join and months
    closed at their last whole second.
    """
    if u_id is not None:
        users = users.where(F.col("u_id") == u_id)
        expense = expense.where(F.col("u_id") == u_id)
    if start is None or end is None:
        return _comparison_frame(users.where(F.lit(False)).select(
            "u_id", F.lit(None).cast("date").alias("month_start"),
            F.lit(None).cast("map<date,decimal(18,2)>").alias("by_month")), None)
    if compat:
        rows = _compat_selected(expense, category, start, end, category_id, already_unique)
    else:
        rows = _selected_live(expense, category, start, end, category_id, already_unique)
    monthly = (rows.groupBy("u_id", month_start(F.col("dateofpurchase")).alias("month_start"))
               .agg(money_sum(F.col("price")).alias("total")))
    keyed = users.select("u_id").join(per_user_month_map(monthly), "u_id", "left")
    expanded = _expand_months(keyed, ["u_id"], start, end)
    return _comparison_frame(expanded, _month_bounds(start, end)[0])


def _comparison_frame(expanded: DataFrame, first_month: Column | None) -> DataFrame:
    m = F.col("month_start")
    total = or_zero(F.try_element_at("by_month", m))
    base = or_zero(F.try_element_at("by_month", first_month)) if first_month is not None \
        else F.lit(None).cast("decimal(18,2)")
    return expanded.select(
        "u_id", "month_start", month_text(m).alias("month"), year_text(m).alias("year"),
        total.alias("sum"), percent_change(total, base).alias("difference"))


def root_of_category(category: DataFrame) -> DataFrame:
    """``(cat_id, root_id)``: a root maps to itself, a direct child of a root to
    that root. Deeper or cyclic categories map to no root."""
    cats = category.select("cat_id", "cat_superior_cat_id")
    roots = cats.where(F.col("cat_superior_cat_id").isNull()).select(F.col("cat_id").alias("root_id"))
    own = roots.select(F.col("root_id").alias("cat_id"), "root_id")
    children = cats.join(roots, cats.cat_superior_cat_id == roots.root_id).select("cat_id", "root_id")
    return own.unionByName(children)


def category_monthly_comparison(users: DataFrame, expense: DataFrame, category: DataFrame,
                                start, end, already_unique: bool = False) -> DataFrame:
    """The month comparison for every root category at once.

    Each expense matches at most one root (its own id when it is a root, else
    its direct parent when that is a root), so one aggregation by
    ``(u_id, root_id, month)`` replaces one comparison per root. Each user's
    totals fold into one nested map (root -> month -> total, bounded by the
    category tree and the range), users are joined once on ``u_id``, and the
    roots (a scalar subquery over the category table) and months are
    generated per user row, so the users x roots x months grid is never
    shuffled.
    """
    if start is None or end is None:
        return users.where(F.lit(False)).select(
            "u_id", F.lit(None).cast("int").alias("root_id"), F.lit(None).cast("date").alias("month_start"),
            F.lit(None).cast("decimal(18,2)").alias("sum"), F.lit(None).cast("double").alias("difference"))
    mapping = root_of_category(category)
    monthly = (_selected_with_cat(expense, start, end, already_unique)
               .join(mapping, "cat_id")
               .groupBy("u_id", "root_id", month_start(F.col("dateofpurchase")).alias("month_start"))
               .agg(money_sum(F.col("price")).alias("total")))
    root_ids = (category.where(F.col("cat_superior_cat_id").isNull())
                .agg(F.sort_array(F.collect_set(F.col("cat_id"))).alias("roots")).scalar())
    nested = (per_user_month_map(monthly, keys=("u_id", "root_id"))
              .groupBy("u_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("root_id", "by_month"))).alias("by_root")))
    keyed = (users.select("u_id").join(nested, "u_id", "left")
             .select("u_id", "by_root", F.explode(root_ids).alias("root_id"))
             .select("u_id", "root_id", F.try_element_at("by_root", F.col("root_id")).alias("by_month")))
    expanded = _expand_months(keyed, ["u_id", "root_id"], start, end)
    first_month = _month_bounds(start, end)[0]
    m = F.col("month_start")
    total = or_zero(F.try_element_at("by_month", m))
    base = or_zero(F.try_element_at("by_month", first_month))
    return expanded.select("u_id", "root_id", "month_start", total.alias("sum"),
                           percent_change(total, base).alias("difference"))


def _selected_with_cat(expense: DataFrame, start, end, already_unique: bool) -> DataFrame:
    rows = purchased_between(expense, ts_lit(start), as_ts(next_month_start(ts_lit(end))))
    rows = live_only(rows.select("ex_id", "u_id", "cat_id", "dateofpurchase", "price", "deleted"))
    return unique_expenses(rows.drop("deleted"), already_unique)


def root_category_monthly_spend(expense: DataFrame, category: DataFrame,
                                already_unique: bool = False) -> DataFrame:
    """Live spending per user, month and parent-level category.

    A child is folded into its direct parent; a category without a parent
    stands for itself; unknown categories are dropped.
    """
    groups = (category.select(
        "cat_id", F.coalesce("cat_superior_cat_id", "cat_id").alias("group_id")))
    rows = live_only(expense.select("ex_id", "u_id", "cat_id", "dateofpurchase", "price", "deleted"))
    rows = unique_expenses(rows.drop("deleted"), already_unique)
    return (rows.join(groups, "cat_id")
            .groupBy("u_id", "group_id", month_start(F.col("dateofpurchase")).alias("month_start"))
            .agg(money_sum(F.col("price")).alias("total"), F.count("*").alias("n")))
