"""Streaming ledger jobs.

Each job reads its input as a stream, keeps running results in a Parquet
sink keyed by micro-batch, and returns the current result read back from the
sink. ``trigger(availableNow=True)`` processes what has arrived and stops;
the same query definition runs continuously with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.dates import as_ts, month_start, next_month_start, ts_lit
from spendlens.functions.money import MONEY, money_sum
from spendlens.operators import activity, changes, ingest
from spendlens.plans import defaults as D
from spendlens.session import job_dir
from spendlens.sources import monthtable
from spendlens.sources import tablestore as store
from spendlens.sources.batches import committed, compact_changelog, read_batches, read_latest, write_batch
from spendlens.sources.tables import (DELETE_REQUESTS, EXPENSE, EXPENSE_COLUMNS,
                                      EXPENSE_SUBMISSIONS, read_table, table_path)
from spendlens.streaming.io import read_stream, run_until_caught_up, shuffle_partitions


def _root(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or job_dir(spark, name)


# --- running spend -----------------------------------------------------------

def stream_current_month_spend(spark: SparkSession, base_dir: str, as_of=D.AS_OF,
                               out_dir: str | None = None, source: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running live spending per user for as_of's calendar month.

    Rows outside the month are filtered before de-duplication, so the
    de-duplication state only holds ids of that month.
    """
    root = _root(spark, out_dir, "stream_current_month_spend")
    rows = read_stream(spark, source or table_path(base_dir, "expense"), EXPENSE, max_files_per_trigger)
    lo, hi = as_ts(month_start(ts_lit(as_of))), as_ts(next_month_start(ts_lit(as_of)))
    totals = (rows.where(~F.col("deleted") & (F.col("dateofpurchase") >= lo) & (F.col("dateofpurchase") < hi))
              .select("ex_id", "u_id", "price").dropDuplicates(["ex_id"])
              .groupBy("u_id").agg(money_sum(F.col("price")).alias("month_spend")))
    sink = store.join(root, "totals")
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, sink, bid)), store.join(root, "checkpoint"))
    schema = T.StructType([T.StructField("u_id", T.LongType()), T.StructField("month_spend", MONEY)])
    compact_changelog(spark, sink, schema, ["u_id"], ["month_spend"])
    return read_latest(spark, sink, schema, ["u_id"], ["month_spend"])


def stream_monthly_spend(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running live spending per user and purchase month.

    Back-dated entries update their own (older) month: the aggregation runs
    in update mode without a watermark, so no row is ever dropped for
    lateness; each micro-batch appends the changed (user, month) totals to a
    changelog whose newest row per key is the current total. Re-delivered
    rows are dropped by ``ex_id`` with exact streaming de-duplication.
    """
    root = _root(spark, out_dir, "stream_monthly_spend")
    rows = read_stream(spark, source or table_path(base_dir, "expense"), EXPENSE, max_files_per_trigger)
    totals = (rows.where(~F.col("deleted")).select("ex_id", "u_id", "dateofpurchase", "price")
              .dropDuplicates(["ex_id"])
              .groupBy("u_id", month_start(F.col("dateofpurchase")).alias("month_start"))
              .agg(money_sum(F.col("price")).alias("total")))
    sink = store.join(root, "totals")
    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, sink, bid)), store.join(root, "checkpoint"))
    schema = T.StructType([T.StructField("u_id", T.LongType()), T.StructField("month_start", T.DateType()),
                           T.StructField("total", MONEY)])
    compact_changelog(spark, sink, schema, ["u_id", "month_start"], ["total"])
    return read_latest(spark, sink, schema, ["u_id", "month_start"], ["total"])


# --- deletes -------------------------------------------------------------------

def stream_delete_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply delete/restore requests to the ledger table as they arrive.

    The first run lays the expenses out by purchase month. Each micro-batch
    then upserts its flags by ``ex_id`` and commits the table's next version,
    which rewrites only the months it touches. An expense remembers the
    ``seq`` of the request that set its flag, so requests may arrive in any
    order; a micro-batch replayed after a stop finds its version committed.
    """
    path = store.join(_root(spark, out_dir, "stream_delete_requests"), "ledger")
    changes.start_flagged_ledger(read_table(spark, base_dir, "expense"), path)
    requests = read_stream(spark, source or table_path(base_dir, "delete_requests"),
                           DELETE_REQUESTS, max_files_per_trigger)
    run_until_caught_up(requests.writeStream.foreachBatch(
        lambda batch, batch_id: changes.upsert_delete_flags(batch, path, version=batch_id + 1)),
        store.join(os.path.dirname(path), "checkpoint"))
    return monthtable.read(spark, path, changes.FLAGGED_LEDGER).select(*EXPENSE_COLUMNS)


# --- ingest ----------------------------------------------------------------------

APPENDED = T.StructType([T.StructField("seq", T.LongType())] + list(EXPENSE.fields))
REJECTED = T.StructType(list(EXPENSE_SUBMISSIONS.fields) + [T.StructField("reason", T.StringType())])
PROGRESS = T.StructType([T.StructField("appended", T.LongType())])


def stream_ingest_submissions(spark: SparkSession, base_dir: str, as_of=D.AS_OF,
                              out_dir: str | None = None, source: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest add-expense submissions as they arrive, with the batch job's rules.

    Ids continue after the ledger's largest id as it was when the stream
    started, then after the accepted rows of earlier micro-batches; within a
    micro-batch they follow ``seq``. A replayed micro-batch recomputes the
    same ids (from earlier batches only), and each of its sink partitions
    that was already committed is left as it is.
    """
    root = _root(spark, out_dir, "stream_ingest_submissions")
    appended_path, rejected_path = store.join(root, "expense_appended"), store.join(root, "quarantine")
    progress_path = store.join(root, "progress")
    users = read_table(spark, base_dir, "users")
    # The ledger's largest id when the stream first started, kept for restarts.
    start_path = store.join(root, "start")
    if not store.exists(spark, start_path):
        store.write_version(read_table(spark, base_dir, "expense").agg(
            F.coalesce(F.max("ex_id"), F.lit(0)).cast("bigint").alias("start_max")), start_path)
    start_max = spark.read.parquet(start_path).first()["start_max"]
    subs = read_stream(spark, source or table_path(base_dir, "expense_submissions"),
                       EXPENSE_SUBMISSIONS, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        validated = ingest.validate_expense_submissions(batch, users).cache()
        # One small row per earlier micro-batch: how many rows it appended.
        earlier = read_batches(spark, progress_path, PROGRESS, before_batch=batch_id)
        done_before = earlier.agg(F.coalesce(F.sum("appended"), F.lit(0)).alias("n")).first()["n"]
        base = F.lit(start_max + done_before).cast("bigint")
        write_batch(changes.new_expense_rows(validated, base, as_of), appended_path, batch_id)
        rejects = batch.join(validated.where(~F.col("accepted")).select("seq", "reason"), "seq")
        write_batch(rejects.select(*[f.name for f in REJECTED.fields]), rejected_path, batch_id)
        written = read_batches(spark, appended_path, APPENDED).where(F.col("batch_id") == batch_id)
        write_batch(written.agg(F.count("*").alias("appended")), progress_path, batch_id)
        validated.unpersist()

    run_until_caught_up(subs.writeStream.foreachBatch(process), store.join(root, "checkpoint"))
    return read_batches(spark, appended_path, APPENDED).select(*EXPENSE_COLUMNS)


# --- entry sessions ----------------------------------------------------------------

MERGED_EVERY = 100


def _stored_sessions(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The parts of sessions that stand for all micro-batches (before one): the last merged batch and those after it."""
    last = max((b for b in committed(spark, path) if before is None or b < before), default=0)
    return read_batches(spark, path, activity.SESSIONS, before_batch=before, after_batch=last - last % MERGED_EVERY - 1).drop("batch_id")


def stream_entry_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30, out_dir: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Entry sessions from expenses that arrive in any order, late ones included.

    Each micro-batch stores the sessions that its own expenses form. They are
    parts of the final sessions and are merged when read, so a late expense can
    still join two sessions, and nothing waits for a watermark. Every hundredth
    micro-batch stores the merged sessions of all before it, from which readers start.

    A stream's partitions are neither split nor joined while it runs, so their
    number follows from the expenses that wait when it first starts.
    """
    root = _root(spark, out_dir, "stream_entry_sessions")
    sink = store.join(root, "sessions")
    source = source or table_path(base_dir, "expense")
    rows = read_stream(spark, source, EXPENSE, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        parts = activity.daily_sessions(batch, gap_minutes, already_unique=True)
        if batch_id and batch_id % MERGED_EVERY == 0:
            stored = _stored_sessions(spark, sink, batch_id)
            parts = activity.merge_sessions(parts.unionByName(stored), gap_minutes, stored.count())
        write_batch(parts, sink, batch_id)

    arrivals = rows.select("ex_id", "u_id", "addeddatetime", "dateofpurchase").dropDuplicates(["ex_id"])
    waiting = spark.read.schema(EXPENSE).parquet(source).count()
    with shuffle_partitions(spark, activity.partitions_for(spark, waiting)):
        run_until_caught_up(arrivals.writeStream.foreachBatch(process), store.join(root, "checkpoint"))
    stored = _stored_sessions(spark, sink)
    return activity.merge_sessions(stored, gap_minutes, stored.count())


# --- budget overrun alerts ------------------------------------------------------------

def budget_in_force_intervals(budget: DataFrame) -> DataFrame:
    """``(u_id, from_month, to_month, budget)``: the budget in force from a
    month up to (excluding) the next month in which a newer version starts;
    ``to_month`` is NULL for the last one."""
    active = budget.where(F.col("b_active")).select(
        "u_id", month_start(F.col("b_starting_date")).alias("from_month"),
        F.struct("b_starting_date", "b_id", "b_amount").alias("v"))
    per_month = active.groupBy("u_id", "from_month").agg(F.max("v").alias("v"))
    w = Window.partitionBy("u_id").orderBy("from_month")
    return per_month.select("u_id", "from_month", F.lead("from_month").over(w).alias("to_month"),
                            F.col("v.b_amount").alias("budget"))


ALERT = T.StructType([
    T.StructField("u_id", T.LongType()), T.StructField("month_start", T.DateType()),
    T.StructField("budget", MONEY), T.StructField("alert_ex_id", T.LongType()),
    T.StructField("spend_at_alert", MONEY)])
SPENT = T.StructType([T.StructField("u_id", T.LongType()), T.StructField("month_start", T.DateType()),
                      T.StructField("spent", MONEY), T.StructField("alerted", T.BooleanType())])
USER_MONTH = ["u_id", "month_start"]


def _arrivals(expense: DataFrame) -> DataFrame:
    """Live expenses, once each, with what the running totals need."""
    return (expense.where(~F.col("deleted")).select("ex_id", "u_id", "addeddatetime", "dateofpurchase", "price")
            .dropDuplicates(["ex_id"]).withColumn("month_start", month_start(F.col("dateofpurchase"))).drop("dateofpurchase"))


def first_overruns(arrivals: DataFrame, intervals: DataFrame, spent: DataFrame | None = None) -> DataFrame:
    """The arrival with which each user-month's running total first exceeds its budget.

    ``spent`` holds totals of earlier arrivals and whether they exceeded the
    budget; those that did are left out. Arrivals are cut into entry days, which
    keep their order. Sums per day tell in which days the total can have crossed
    the budget for the first time, and only the arrivals of those days are
    ordered, each day on its own. A user-month with millions of arrivals thus
    never comes together in one task, and a day too large for memory is sorted on disk.
    """
    rows = arrivals.withColumn("day", F.to_date("addeddatetime"))
    days = (rows.groupBy(*USER_MONTH, "day")
            .agg(F.sum("price").alias("total"), F.sum(F.greatest("price", F.lit(0).cast(MONEY))).alias("rise")))
    days = (days.join(intervals, (days.u_id == intervals.u_id) & (days.month_start >= intervals.from_month)
                      & (intervals.to_month.isNull() | (days.month_start < intervals.to_month)))
            .select(days.u_id, "month_start", "day", "total", "rise", "budget").withColumn("spent", F.lit(0).cast(MONEY)))
    if spent is not None:
        days = (days.drop("spent").join(spent, USER_MONTH, "left").where(~F.coalesce("alerted", F.lit(False)))
                .withColumn("spent", F.coalesce("spent", F.lit(0).cast(MONEY))))
    earlier = Window.partitionBy(*USER_MONTH).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("offset", F.col("spent") + F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    crossed = F.coalesce(F.max(F.col("offset") + F.col("total") > F.col("budget")).over(earlier), F.lit(False))
    wanted = (days.withColumn("crossed", crossed)
              .where((F.col("offset") + F.col("rise") > F.col("budget")) & ~F.col("crossed"))
              .select(*USER_MONTH, "day", "offset", "budget"))
    within = (Window.partitionBy(*USER_MONTH, "day").orderBy("addeddatetime", "ex_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(wanted, [*USER_MONTH, "day"])
            .withColumn("spend", F.col("offset") + F.sum("price").over(within))
            .where(F.col("spend") > F.col("budget"))
            .groupBy(*USER_MONTH)
            .agg(F.min_by(F.struct("ex_id", "spend", "budget"), F.struct("addeddatetime", "ex_id")).alias("f"))
            .select(*USER_MONTH, F.col("f.budget").cast(MONEY).alias("budget"), F.col("f.ex_id").alias("alert_ex_id"),
                    F.col("f.spend").cast(MONEY).alias("spend_at_alert")))


def stream_budget_overrun_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                 source: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once per user and month when live spending first exceeds the budget.

    Expenses stream in arrival order; repeats are dropped by ``ex_id``. Each
    micro-batch goes on from the stored total of every user-month and stores
    the new totals of those it touches. Alerts are written before the totals,
    so a run that stops in between writes no alert twice: the replay finds its
    alerts committed and only adds the totals.
    """
    root = _root(spark, out_dir, "stream_budget_overrun_alerts")
    sink, totals = store.join(root, "alerts"), store.join(root, "totals")
    intervals = budget_in_force_intervals(read_table(spark, base_dir, "budget"))
    rows = read_stream(spark, source or table_path(base_dir, "expense"), EXPENSE, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed(spark, totals):
            return
        batch = batch.persist()
        spent = read_latest(spark, totals, SPENT, USER_MONTH, ["spent", "alerted"])
        write_batch(first_overruns(batch, intervals, spent), sink, batch_id)
        new = read_batches(spark, sink, ALERT, before_batch=batch_id + 1, after_batch=batch_id - 1)
        added = batch.groupBy(*USER_MONTH).agg(F.sum("price").alias("added"))
        write_batch(added.join(spent, USER_MONTH, "left")
                    .join(new.select(*USER_MONTH, F.lit(True).alias("new")), USER_MONTH, "left")
                    .select(*USER_MONTH, (F.col("added") + F.coalesce("spent", F.lit(0))).cast(MONEY).alias("spent"),
                            F.coalesce("new", "alerted", F.lit(False)).alias("alerted")), totals, batch_id)
        compact_changelog(spark, totals, SPENT, USER_MONTH, ["spent", "alerted"])
        batch.unpersist()

    run_until_caught_up(_arrivals(rows).writeStream.foreachBatch(process), store.join(root, "checkpoint"))
    return read_batches(spark, sink, ALERT).drop("batch_id")


def budget_overrun_alerts(expense: DataFrame, budget: DataFrame) -> DataFrame:
    """Batch definition of the alerts, over all expenses at once."""
    return first_overruns(_arrivals(expense), budget_in_force_intervals(budget))
