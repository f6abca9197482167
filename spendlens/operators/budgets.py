"""Effective-dated monthly budgets.

A budget row is one version of a user's monthly limit; ``b_active`` means it
was not replaced within its month. The version in force is the active one
with the latest ``b_starting_date`` (ties to the highest ``b_id``). Winners
are picked with ``max`` over a struct ordered (start, id), which aggregates
partially on each partition, so a user with very many versions never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import month_sequence, month_start, month_text, year_text
from spendlens.functions.money import or_zero
from spendlens.operators.aggregates import month_spend_by_user, monthly_totals


def _ranked(budget: DataFrame) -> DataFrame:
    return budget.where(F.col("b_active")).select(
        "u_id", "b_starting_date",
        F.struct("b_starting_date", "b_id", "b_amount").alias("v"))


def current_budget(budget: DataFrame) -> DataFrame:
    """Each user's active version with the latest start; no date bound."""
    return (_ranked(budget).groupBy("u_id").agg(F.max("v").alias("v"))
            .select("u_id", "v.b_id", "v.b_amount", "v.b_starting_date"))


def budget_span(budget: DataFrame) -> DataFrame:
    """First and last month with an active budget version, per user."""
    return (budget.where(F.col("b_active")).groupBy("u_id")
            .agg(month_start(F.min("b_starting_date")).alias("first_month"),
                 month_start(F.max("b_starting_date")).alias("last_month")))


def budget_per_month(budget: DataFrame) -> DataFrame:
    """The budget in force in every month of each user's active-budget span.

    The latest version per (user, start month) is found by aggregation; the
    span is expanded with ``explode(sequence(...))``; each month then carries
    the latest earlier winner forward with ``last(..., ignorenulls)`` over a
    per-user window whose rows are months (bounded by the span, not by data).
    """
    per_month = (_ranked(budget)
                 .groupBy("u_id", month_start(F.col("b_starting_date")).alias("month_start"))
                 .agg(F.max("v").alias("v")))
    span = per_month.groupBy("u_id").agg(
        F.min("month_start").alias("lo"), F.max("month_start").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("month_start", F.col("v.b_amount"))))
        .alias("by_month"))
    months = span.select("u_id", "by_month",
                         F.explode(month_sequence(F.col("lo"), F.col("hi"))).alias("month_start"))
    w = Window.partitionBy("u_id").orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    m = F.col("month_start")
    return (months.select("u_id", "month_start",
                          F.last(F.try_element_at("by_month", m), ignorenulls=True).over(w)
                          .alias("budget"))
            .select("u_id", "month_start", month_text(m).alias("month"),
                    year_text(m).alias("year"), "budget"))


def budget_vs_actual_by_month(budget: DataFrame, expense: DataFrame,
                              already_unique: bool = False) -> DataFrame:
    """Budget in force next to live spending for every month of the budget span."""
    plan = budget_per_month(budget)
    spend = monthly_totals(expense, already_unique).withColumnRenamed("total", "spend")
    spend = spend.join(plan.select("u_id", "month_start"), ["u_id", "month_start"], "left_semi")
    out = plan.join(spend, ["u_id", "month_start"], "left").select(
        "u_id", "month_start", "budget", or_zero(F.col("spend")).alias("spend"))
    return out.select("u_id", "month_start", "budget", "spend",
                      (F.col("budget") - F.col("spend")).cast("decimal(18,2)").alias("left"),
                      (F.col("spend") > F.col("budget")).alias("over"))


def remaining_budget(users: DataFrame, budget: DataFrame, expense: DataFrame, as_of,
                     already_unique: bool = False) -> DataFrame:
    """Current budget minus this month's live spending; NULL without a budget."""
    cur = current_budget(budget).select("u_id", F.col("b_amount").alias("budget"))
    spend = month_spend_by_user(expense, as_of, already_unique=already_unique)
    out = (users.select("u_id").join(cur, "u_id", "left").join(spend, "u_id", "left")
           .select("u_id", "budget", or_zero(F.col("month_spend")).alias("month_spend")))
    return out.select("u_id", "budget", "month_spend",
                      (F.col("budget") - F.col("month_spend")).cast("decimal(18,2)").alias("remaining"))


def over_budget_users(users: DataFrame, budget: DataFrame, expense: DataFrame, as_of,
                      already_unique: bool = False) -> DataFrame:
    """Users whose live spending in as_of's month exceeds their current budget."""
    r = remaining_budget(users, budget, expense, as_of, already_unique)
    return (r.where(F.col("budget").isNotNull() & (F.col("month_spend") > F.col("budget")))
            .select("u_id", "budget", "month_spend",
                    (F.col("month_spend") - F.col("budget")).cast("decimal(18,2)").alias("overrun")))


def conflicting_active_budgets(budget: DataFrame) -> DataFrame:
    """User-months with more than one active version, and the version that wins."""
    return (_ranked(budget)
            .groupBy("u_id", month_start(F.col("b_starting_date")).alias("month_start"))
            .agg(F.count("*").alias("n"), F.max("v").alias("v"))
            .where(F.col("n") >= 2)
            .select("u_id", "month_start", "n", F.col("v.b_id").alias("winner_b_id")))


def dashboard_budget(budget: DataFrame) -> DataFrame:
    """Current budget amount per user, for joins that default to 0."""
    return current_budget(budget).select("u_id", F.col("b_amount").alias("budget"))

