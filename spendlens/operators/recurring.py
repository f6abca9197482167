"""What users pay for month after month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import month_start
from spendlens.functions.money import money_sum
from spendlens.functions.text import normalize_name
from spendlens.operators.expenses import live_only, unique_expenses


def recurring_expenses(expense: DataFrame, min_months: int = 3, already_unique: bool = False) -> DataFrame:
    """Runs of at least ``min_months`` consecutive months in which a user bought the same item.

    Items are names without outer white space and letter case. Purchases are
    summed per user, item and month before anything is ordered, so a run is
    looked for among the months of one item, however often it was bought.
    Within a run, the month's number less its place in the item's order of
    months stays the same; that difference names the run.
    """
    rows = live_only(expense.select("ex_id", "u_id", "ex_name", "dateofpurchase", "price", "deleted")).drop("deleted")
    months = (unique_expenses(rows, already_unique)
              .select("u_id", normalize_name(F.col("ex_name")).alias("name"),
                      month_start(F.col("dateofpurchase")).alias("month"), "price")
              .where(F.col("name") != "")
              .groupBy("u_id", "name", "month").agg(F.count("*").alias("payments"), F.sum("price").alias("total")))
    number = 12 * F.year("month") + F.month("month")
    order = Window.partitionBy("u_id", "name").orderBy("month")
    return (months.withColumn("run", number - F.row_number().over(order))
            .groupBy("u_id", "name", "run")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.count("*").cast("int").alias("months"), F.sum("payments").alias("payments"),
                 money_sum(F.col("total")).alias("total"))
            .where(F.col("months") >= min_months).drop("run"))
