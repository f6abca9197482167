"""A ledger table by purchase month whose versions share the months that didn't change.

Every version is a small list that names the folder of each month. A new version
writes the months it changes to new folders and takes over the other months'
folders from the version before it. Readers keep the version they opened, nothing
is deleted, and a version that was not finished is never read. One job at a time
may write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from spendlens.functions.dates import month_start
from spendlens.sources.batches import committed, read_batches, write_batch

MONTH = "purchase_month"
_LIST = StructType().add("folder", StringType()).add("month", StringType())


def last_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest finished version (optionally of those before one), or None."""
    return max((v for v in committed(spark, f"{path}/versions") if before is None or v < before), default=None)


def _months(spark: SparkSession, path: str, version: int) -> dict[str, str]:
    """Month folder name to the write that holds it; as many entries as the ledger has months."""
    rows = read_batches(spark, f"{path}/versions", _LIST, before_batch=version + 1, after_batch=version - 1)
    return {r["month"]: r["folder"] for r in rows.collect()}


def month_folder(month) -> str:
    """Name of the folder in which Spark keeps a month's rows."""
    return f"{MONTH}={'__HIVE_DEFAULT_PARTITION__' if month is None else month}"


def read(spark: SparkSession, path: str, schema: StructType, version: int | None = None,
         months: set[str] | None = None) -> DataFrame:
    """Rows of a version (by default the last), optionally of some month folders only."""
    version = last_version(spark, path) if version is None else version
    full = StructType(list(schema.fields)).add(MONTH, DateType())
    held = _months(spark, path, version)
    folders = [f"{path}/rows/{folder}/{month}" for month, folder in held.items() if months is None or month in months]
    if not folders:
        return spark.createDataFrame([], full)
    stored = StructType(list(full.fields)).add("written", StringType())
    return spark.read.schema(stored).option("basePath", f"{path}/rows").parquet(*folders).select(*full.fieldNames())


def write_months(rows: DataFrame, path: str, version: int) -> None:
    """Commit a version in which ``rows`` are the whole content of the months they fall into.

    Rows are spread over files by month and user and sorted within, so that no month
    lands in one task and a filter on a user skips most of a month's row groups.
    """
    spark = rows.sparkSession
    if version in committed(spark, f"{path}/versions"):
        return
    before = last_version(spark, path, before=version)
    held = {} if before is None else _months(spark, path, before)
    folder = f"written={uuid.uuid4().hex}"
    (rows.withColumn(MONTH, month_start(F.col("dateofpurchase")))
     .repartitionByRange(MONTH, "u_id").sortWithinPartitions(MONTH, "u_id", "dateofpurchase")
     .write.partitionBy(MONTH).parquet(f"{path}/rows/{folder}"))
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/rows/{folder}")
    listed = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(place)
    held |= {name: folder for name in (s.getPath().getName() for s in listed) if name.startswith(MONTH)}
    write_batch(spark.createDataFrame([(f, m) for m, f in held.items()], _LIST).coalesce(1), f"{path}/versions", version)
