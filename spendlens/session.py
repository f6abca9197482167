"""Session construction and shared working folders.

The settings below are the ones every ledger job relies on: UTC session time
zone (month keys are dates, timestamps are zone-less), ANSI mode (raw input is
parsed with ``try_*`` functions, never silently coerced), and adaptive query
execution so that shuffle partition counts and skewed joins are re-planned at
run time from real sizes.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

LEDGER_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffled ledger rows take some 20 times their size while a task sorts and sums them.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    # Streaming de-duplication and aggregation state lives in RocksDB on local
    # disk (checkpointed to the shared folder), not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "spendlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the ledger settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(LEDGER_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_ledger_conf(spark)
    return spark


def apply_ledger_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in LEDGER_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of a running session stay as they are
            pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. Jobs
    that write tables put them under this folder so that every executor sees
    them; a missing setting is an error rather than a silent local fallback.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write tables")
    return path


def job_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "spendlens", job_name, uuid.uuid4().hex)
