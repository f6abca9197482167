"""Parquet table folders used as the ledger's writable tables.

A table is a folder of Parquet files, optionally partitioned. Appends add
files; a new version of a whole table is written to a new folder, so readers
of the previous version are never disturbed. Writes go through Spark's
commit protocol: a failed job leaves no partial files behind.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder has been committed at ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")) or (
        fs.exists(p) and any(s.getPath().getName().startswith("part-") or "=" in s.getPath().getName()
                             for s in fs.listStatus(p)))


def read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` if none exists yet."""
    if exists(spark, path):
        return read(spark, path, schema)
    return spark.createDataFrame([], schema)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a complete new table version to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def join(*parts: str) -> str:
    return os.path.join(*parts)
