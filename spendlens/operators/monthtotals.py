"""Stored month totals that follow the ledger's changes.

The totals of every user and month are summed once. After that each batch of
changes becomes signed amounts: an accepted new expense counts +1, a deleted one
-1, a restored one +1. Two tables grow by numbered batches under one folder:
``changes`` records what each batch did, expense by expense, and ``totals`` holds
the new totals of the user-months that it touched. A batch's changes are committed
in one piece before its totals, so a run after a stop first completes the totals
that are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.functions.dates import month_start
from spendlens.functions.money import MONEY, money_sum
from spendlens.operators.expenses import live_only, unique_expenses
from spendlens.sources.batches import committed, compact_changelog, read_batches, read_latest, write_batch

USER_MONTH, VALUES = ["u_id", "month_start"], ["expenses", "total"]
TOTALS = StructType().add("u_id", "long").add("month_start", "date").add("expenses", "long").add("total", MONEY)
#: ``request_seq`` and ``ex_id`` name a delete request's effect, ``submission_seq`` a new expense.
CHANGES = (StructType().add("ex_id", "long").add("request_seq", "long").add("deleted", "boolean")
           .add("submission_seq", "long").add("u_id", "long").add("month_start", "date").add("expenses", "long").add("total", MONEY))


def start_totals(expense: DataFrame, path: str, already_unique: bool = False) -> None:
    """Store the live spending of every user and purchase month, unless that was done before."""
    if 0 in committed(expense.sparkSession, f"{path}/totals"):
        return
    rows = live_only(expense.select("ex_id", "u_id", "dateofpurchase", "price", "deleted")).drop("deleted")
    totals = (unique_expenses(rows, already_unique)
              .groupBy("u_id", month_start(F.col("dateofpurchase")).alias("month_start"))
              .agg(F.count("*").alias("expenses"), money_sum(F.col("price")).alias("total")))
    write_batch(totals, f"{path}/totals", 0)


def flag_changes(expense: DataFrame, requests: DataFrame, done: DataFrame) -> DataFrame:
    """What delete and restore requests add to or take from the totals.

    A request counts if its ``seq`` is above that of the last one that ``done``
    holds for the expense; requests naming no expense change nothing. Only
    expenses within the requests' range of ids are read.
    """
    low, high = requests.agg(F.min("ex_id"), F.max("ex_id")).first()
    flag = F.coalesce("deleted", F.lit(True)).alias("flag")
    newest = requests.groupBy("ex_id").agg(F.max_by(F.struct("seq", flag), "seq").alias("new"))
    last = (done.where(F.col("request_seq").isNotNull()).groupBy("ex_id")
            .agg(F.max_by(F.struct("request_seq", "deleted"), "request_seq").alias("last")))
    rows = (expense.where(F.col("ex_id").between(F.lit(low), F.lit(high)))
            .select("ex_id", "u_id", "dateofpurchase", "price", "deleted").join(newest, "ex_id").distinct()
            .join(last, "ex_id", "left").where(F.col("last").isNull() | (F.col("new.seq") > F.col("last.request_seq"))))
    sign = F.coalesce("last.deleted", "deleted").cast("int") - F.col("new.flag").cast("int")
    return rows.select("ex_id", F.col("new.seq").alias("request_seq"), F.col("new.flag").alias("deleted"),
                       F.lit(None).cast("long").alias("submission_seq"), "u_id",
                       month_start(F.col("dateofpurchase")).alias("month_start"),
                       sign.cast("long").alias("expenses"), (sign * F.col("price")).cast(MONEY).alias("total"))


def added_expenses(accepted: DataFrame, done: DataFrame) -> DataFrame:
    """What accepted submissions add to the totals; those that ``done`` holds count no second time."""
    new = accepted.join(done.select(F.col("submission_seq").alias("seq")), "seq", "left_anti")
    return new.select(F.lit(None).cast("long").alias("ex_id"), F.lit(None).cast("long").alias("request_seq"),
                      F.lit(None).cast("boolean").alias("deleted"), F.col("seq").alias("submission_seq"), "u_id",
                      month_start(F.col("dateofpurchase")).alias("month_start"), F.lit(1).cast("long").alias("expenses"),
                      F.col("price").alias("total"))


def _complete_totals(spark: SparkSession, path: str) -> int:
    """Store the totals of every batch whose changes are committed; returns the last batch."""
    totals = f"{path}/totals"
    for batch in sorted(committed(spark, f"{path}/changes").keys() - committed(spark, totals).keys()):
        changed = (read_batches(spark, f"{path}/changes", CHANGES, before_batch=batch + 1, after_batch=batch - 1)
                   .groupBy(*USER_MONTH).agg(F.sum("expenses").alias("more"), F.sum("total").alias("amount"))
                   .where((F.col("more") != 0) | (F.col("amount") != 0)))
        held = read_latest(spark, totals, TOTALS, USER_MONTH, VALUES)
        write_batch(changed.join(held, USER_MONTH, "left").select(
            *USER_MONTH, (F.col("more") + F.coalesce("expenses", F.lit(0))).alias("expenses"),
            (F.col("amount") + F.coalesce("total", F.lit(0))).cast(MONEY).alias("total")), totals, batch)
        compact_changelog(spark, totals, TOTALS, USER_MONTH, VALUES)
    return max(committed(spark, totals))


def take_in(expense: DataFrame, requests: DataFrame, accepted: DataFrame, path: str) -> None:
    """Update the totals at ``path`` with a batch of delete requests and of accepted submissions.

    Batches may come in any order, and one that comes twice counts once.
    """
    spark = expense.sparkSession
    batch = _complete_totals(spark, path) + 1
    done = read_batches(spark, f"{path}/changes", CHANGES)
    write_batch(flag_changes(expense, requests, done).unionByName(added_expenses(accepted, done)), f"{path}/changes", batch)
    _complete_totals(spark, path)


def month_totals(spark: SparkSession, path: str) -> DataFrame:
    """The stored totals of user-months with at least one live expense."""
    return read_latest(spark, f"{path}/totals", TOTALS, USER_MONTH, VALUES).where(F.col("expenses") > 0)
