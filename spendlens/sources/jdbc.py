"""Relational databases over JDBC, the ledger's legacy store.

Appends use batched inserts; reads split the table into ranges of a numeric
key so that every executor reads one range in parallel. Bounds of the key
come from the database itself, so ranges cover every row exactly once
whatever their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources.tables import EXPENSE_COLUMNS


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10000) -> None:
    """Append rows to a database table (created with matching columns when missing)."""
    (df.write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
     .options(**(properties or {})).save())


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest key, read with one small query pushed to the database."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = (spark.read.format("jdbc").option("url", url).option("dbtable", q)
           .options(**(properties or {})).load().first())
    values = {k.lower(): v for k, v in row.asDict().items()}
    lo = values["lo"] if values["lo"] is not None else 0
    hi = values["hi"] if values["hi"] is not None else lo
    return int(lo), int(hi)


def read_table_in_ranges(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table split into ``num_partitions`` ranges of ``key``.

    The first and last ranges are open-ended and rows with a NULL key go to
    the first, so every row is read exactly once.
    """
    lo, hi = key_bounds(spark, url, table, key, properties)
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", key).option("lowerBound", str(lo))
            .option("upperBound", str(max(hi, lo + 1))).option("numPartitions", str(num_partitions))
            .option("preferTimestampNTZ", "true")
            .options(**(properties or {})).load())


def expense_round_trip(expense: DataFrame, url: str, table: str, num_partitions: int,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Append the expense rows to a database table and read them back in key ranges."""
    append_table(expense.select(*EXPENSE_COLUMNS), url, table, properties)
    back = read_table_in_ranges(expense.sparkSession, url, table, "ex_id", num_partitions, properties)
    lower = {c.lower(): c for c in back.columns}
    types = {f.name: f.dataType for f in expense.schema.fields}
    return back.select(*[F.col(lower[c]).cast(types[c]).alias(c) for c in EXPENSE_COLUMNS])
