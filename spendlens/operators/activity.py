"""How many users are active, and how they enter their expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.functions.dates import month_start
from spendlens.operators.expenses import live_only, unique_expenses
from spendlens.sources.batches import committed, read_batches, write_batch

SKETCHES = StructType().add("month", "date").add("users", "binary")
SESSIONS = (StructType().add("u_id", "long").add("session_start", "timestamp_ntz").add("session_end", "timestamp_ntz")
            .add("entries", "long").add("oldest_purchase", "timestamp_ntz"))


# --- active users of any period -------------------------------------------------

def add_to_month_sketches(expense: DataFrame, path: str, precision: int = 14) -> None:
    """Store a sketch of the active users of every month that occurs in ``expense``.

    A HyperLogLog sketch of 2^``precision`` registers (an error of about 0.8 % for
    14) stands for a month's users and can be merged with others. New expenses add
    sketches of their own beside the stored ones; older expenses aren't read again,
    and expenses that come twice change nothing.
    """
    rows = live_only(expense.select("u_id", "dateofpurchase", "deleted"))
    sketches = (rows.groupBy(month_start(F.col("dateofpurchase")).alias("month"))
                .agg(F.hll_sketch_agg("u_id", F.lit(precision)).alias("users")))
    write_batch(sketches, path, max(committed(expense.sparkSession, path), default=-1) + 1)


def active_users_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Number of different users active in every period of whole months, from the stored sketches alone.

    A period begins and ends with a month that has active users. For each first
    month the later months' sketches are merged one after the other, so a period
    costs one merge.
    """
    months = read_batches(spark, path, SKETCHES).groupBy("month").agg(F.hll_union_agg("users").alias("users")).checkpoint()
    known = months.agg(F.collect_set("month")).scalar()
    growing = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (months.withColumn("known", known)
            .select(F.explode(F.filter("known", lambda m: m <= F.col("month"))).alias("first_month"), "month", "users")
            .select("first_month", F.col("month").alias("last_month"),
                    F.hll_sketch_estimate(F.hll_union_agg("users").over(growing)).alias("active_users")))


# --- entry sessions -----------------------------------------------------------------

#: A task that orders so many entries takes some 270 MB of memory.
ROWS_PER_TASK = 1_000_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """The session's number of shuffle partitions, or more where a task would get over ``ROWS_PER_TASK`` rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def _join_sessions(parts: DataFrame, gap_minutes: int, within: list[str], rows: int) -> DataFrame:
    """Join what lies at most the gap apart, among parts that agree in the columns ``within``.

    Most sessions are a single part. Grouping by session would thus hold nearly all
    rows of a task in hash tables; windows only sort them. Adaptive execution makes
    partitions fewer but never more, so many ``rows`` are dealt to more partitions here.
    """
    partitions = partitions_for(parts.sparkSession, rows)
    if partitions > partitions_for(parts.sparkSession, 0):
        parts = parts.repartition(partitions, *within)
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    order = Window.partitionBy(*within).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("session_start") > reached + gap, F.lit(True)).cast("int")
    session = Window.partitionBy(*within, "session")
    return (parts.withColumn("new", new)
            .withColumn("session", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumns({"session_start": F.min("session_start").over(session), "session_end": F.max("session_end").over(session),
                          "entries": F.sum("entries").over(session), "oldest_purchase": F.min("oldest_purchase").over(session)})
            .where(F.col("new") == 1))


def merge_sessions(parts: DataFrame, gap_minutes: int = 30, rows: int = 0) -> DataFrame:
    """Whole sessions from parts of them, which may overlap and come from different batches.

    ``rows`` is about the number of parts, if known; many are spread over more tasks.
    """
    return _join_sessions(parts, gap_minutes, ["u_id"], rows).select(*SESSIONS.fieldNames())


def daily_sessions(expense: DataFrame, gap_minutes: int = 30, already_unique: bool = False, rows: int = 0) -> DataFrame:
    """Sessions within each user's days of entry, to be merged by :func:`merge_sessions`.

    Entries of one moment are summed first and days are ordered separately, so a
    user who holds much of the ledger is spread over many tasks. What remains to
    be ordered per user are sessions, of which a day has few.
    """
    entries = unique_expenses(expense.select("ex_id", "u_id", "addeddatetime", "dateofpurchase"), already_unique)
    moments = (entries.groupBy("u_id", F.col("addeddatetime").alias("session_start"))
               .agg(F.count("*").alias("entries"), F.min("dateofpurchase").alias("oldest_purchase"))
               .withColumn("session_end", F.col("session_start")).withColumn("day", F.to_date("session_start")))
    return _join_sessions(moments, gap_minutes, ["u_id", "day"], rows).select(*SESSIONS.fieldNames())


def entry_sessions(expense: DataFrame, gap_minutes: int = 30, already_unique: bool = False) -> DataFrame:
    """Stretches in which a user entered expenses at most ``gap_minutes`` apart, deleted ones included."""
    rows = expense.count()
    return merge_sessions(daily_sessions(expense, gap_minutes, already_unique, rows), gap_minutes, rows)
