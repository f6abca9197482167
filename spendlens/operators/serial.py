"""Serial ids for a batch of new rows without a single-task global sort.

``row_number()`` over an unpartitioned window would pull the whole batch into
one task. Instead the order column's quantiles, read once as plain values, cut
the batch into buckets of similar size. Rows are numbered within their bucket,
and each bucket starts after the rows of those before it. Bucket and number
depend on a row's values alone, so every evaluation gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, order_col: str, rank_col: str = "rank",
              num_buckets: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1, 2, ... in ascending ``order_col`` (numeric and unique)."""
    n = num_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = sorted(set(df.approxQuantile(order_col, [i / n for i in range(1, n)], 0.1 / n)))
    reached = F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda edge: F.col(order_col) >= edge)
    bucketed = df.withColumn("_bucket", F.size(reached))
    counts = bucketed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    offsets = counts.select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset"))
    position = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    # At most one offset for each of the n buckets.
    return (bucketed.withColumn("_position", position).join(F.broadcast(offsets), "_bucket")
            .withColumn(rank_col, F.col("_offset") + F.col("_position"))
            .drop("_bucket", "_position", "_offset"))


def max_or_zero(df: DataFrame, col: str) -> Column:
    """The column's maximum over ``df`` as a scalar subquery, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint")).scalar()
