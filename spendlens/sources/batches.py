"""Tables that grow by numbered batches, each written exactly once.

A batch can be a stream's micro-batch or one run of a job. Readers see finished
batches only, so a job that stops halfway is simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


def committed(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of a finished attempt for every micro-batch under ``path``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(path, "batch_id=*/attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    attempts = sorted((s.getPath().getParent() for s in found or []), key=str, reverse=True)
    return {int(a.getParent().getName().split("=")[1]): f"{path}/{a.getParent().getName()}/{a.getName()}" for a in attempts}


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch, exactly once.

    Every attempt writes to a folder of its own, and only a finished one
    carries Spark's success marker. A replay after a restart writes nothing if
    an earlier attempt finished; what a broken attempt left is never read.
    """
    if batch_id not in committed(df.sparkSession, path):
        df.write.parquet(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4()}")


def read_batches(spark: SparkSession, path: str, schema: StructType,
                 before_batch: int | None = None, after_batch: int | None = None) -> DataFrame:
    """All rows of finished micro-batches (optionally only those before or after one)."""
    full = StructType(list(schema.fields)).add("batch_id", LongType())
    folders = [folder for batch, folder in committed(spark, path).items()
               if (before_batch is None or batch < before_batch) and (after_batch is None or batch > after_batch)]
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(*folders).select(*full.fieldNames())


def written_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, made and written on the first finished call and only read by later ones."""
    if 0 not in committed(spark, path):
        write_batch(make(), path, 0)
    return spark.read.parquet(committed(spark, path)[0])


def read_latest(spark: SparkSession, path: str, schema: StructType, keys: list[str],
                values: list[str]) -> DataFrame:
    """The newest row per key of a micro-batch changelog.

    Reads the most recent snapshot (see :func:`compact_changelog`), if any,
    plus only the micro-batches written after it.
    """
    last = max(committed(spark, path + "_snapshot"), default=None)
    changes = read_batches(spark, path, schema, after_batch=last)
    if last is not None:
        changes = changes.unionByName(read_batches(spark, path + "_snapshot", schema, after_batch=last - 1))
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return (changes.groupBy(*keys).agg(newest)
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def compact_changelog(spark: SparkSession, path: str, schema: StructType, keys: list[str],
                      values: list[str], every: int = 100) -> None:
    """Write a snapshot of the newest row per key once ``every`` micro-batches
    have accumulated since the last one, so that readers stop scanning the
    whole history. Earlier micro-batch partitions are left in place."""
    last = max(committed(spark, path + "_snapshot"), default=-1)
    since = [batch for batch in committed(spark, path) if batch > last]
    if len(since) < every:
        return
    latest = read_latest(spark, path, schema, keys, values)
    write_batch(latest.select(*[f.name for f in schema.fields]), path + "_snapshot", max(since))
