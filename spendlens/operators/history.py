"""How spending histories develop: prices from year to year, months changed
after their end, and users who stay active after signing up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import as_ts, month_sequence, month_start, next_month_start
from spendlens.functions.money import money_sum, or_zero
from spendlens.functions.text import normalize_name
from spendlens.operators.expenses import live_only, unique_expenses


def yearly_price_change(expense: DataFrame, already_unique: bool = False) -> DataFrame:
    """Price index per user and year over the items bought both that year and the year before.

    The index is what the user paid for those items over what the same number
    of purchases would have cost at last year's mean prices, times 100. Items
    are names without outer white space and letter case.
    """
    rows = live_only(expense.where(F.col("price") > 0)
                     .select("ex_id", "u_id", "ex_name", "dateofpurchase", "price", "deleted")).drop("deleted")
    items = (unique_expenses(rows, already_unique)
             .select("u_id", normalize_name(F.col("ex_name")).alias("item"), F.year("dateofpurchase").alias("year"), "price")
             .where(F.col("item") != "")
             .groupBy("u_id", "item", "year").agg(F.count("*").alias("n"), F.sum("price").alias("total")))
    before = items.select("u_id", "item", (F.col("year") + 1).alias("year"),
                          (F.col("total").cast("double") / F.col("n")).alias("old_price"))
    return (items.join(before, ["u_id", "item", "year"]).groupBy("u_id", "year")
            .agg(F.count("*").alias("items"), money_sum(F.col("total")).alias("spend"),
                 F.sum(F.col("n") * F.col("old_price")).alias("spend_at_old_prices"))
            .withColumn("price_index", 100 * F.col("spend").cast("double") / F.col("spend_at_old_prices")))


def month_end_restatements(expense: DataFrame, already_unique: bool = False) -> DataFrame:
    """User-months that changed after their end: the total at the close, late entries, the total now.

    An expense is late when it was entered in a later month than that of its purchase.
    """
    rows = live_only(expense.select("ex_id", "u_id", "addeddatetime", "dateofpurchase", "price", "deleted")).drop("deleted")
    late = F.col("addeddatetime") >= as_ts(next_month_start(F.col("dateofpurchase")))
    return (unique_expenses(rows, already_unique)
            .groupBy("u_id", month_start(F.col("dateofpurchase")).alias("month_start"))
            .agg(or_zero(money_sum(F.when(~late, F.col("price")))).alias("total_at_close"),
                 F.count_if(late).alias("late_entries"),
                 money_sum(F.when(late, F.col("price"))).alias("late_total"),
                 money_sum(F.col("price")).alias("total_now"))
            .where(F.col("late_entries") > 0))


def signup_cohort_activity(users: DataFrame, expense: DataFrame) -> DataFrame:
    """Users of each registration month who entered an expense in each month since.

    Every cohort has a row for every month up to the newest entry, with 0
    where nobody was active. Deleted expenses count as activity.
    """
    members = (users.where(F.col("registrationdate").isNotNull())
               .select("u_id", month_start(F.col("registrationdate")).alias("cohort_month")))
    entries = expense.select("u_id", month_start(F.col("addeddatetime")).alias("month")).distinct()
    active = (entries.join(members, "u_id").where(F.col("month") >= F.col("cohort_month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("active")))
    newest = expense.agg(month_start(F.max("addeddatetime"))).scalar()
    months = (members.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
              .withColumn("newest", newest)
              .select("cohort_month", "cohort_size", F.explode(month_sequence(F.col("cohort_month"), F.col("newest"))).alias("month")))
    return months.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))
