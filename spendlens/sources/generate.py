"""Distributed generation of load-test rows in the shapes of the ledger.

Generated on the executors from ``spark.range`` (no driver-side loop), with
pseudo-random choices taken from a seeded hash of the row id, so a run is
reproducible and independent of partitioning. Used to load-test the jobs at
sizes beyond the stored tables; the jobs themselves never read generated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import ts_lit
from spendlens.functions.money import MONEY
from spendlens.operators.users import display_name
from spendlens.sources.tables import EXPENSE_COLUMNS, USERS


def generate_expenses(spark: SparkSession, n: int, as_of, first_ex_id: int = 1, u_id: int = 1,
                      num_partitions: int | None = None) -> DataFrame:
    """``n`` expenses of 100.00 for one user: row ``i`` is named ``test_ex_name<i>``,
    filed under category ``i % 20`` and purchased ``i % 3`` months before ``as_of``."""
    now = ts_lit(as_of)
    i = F.col("id")
    rows = spark.range(1, n + 1, numPartitions=num_partitions).select(
        (i + F.lit(first_ex_id - 1)).alias("ex_id"),
        F.concat(F.lit("test_ex_name"), i.cast("string")).alias("ex_name"),
        (i % 20).cast("int").alias("cat_id"),
        F.lit(u_id).cast("bigint").alias("u_id"),
        now.alias("addeddatetime"), now.alias("lastmodificationdate"),
        F.timestamp_add("MONTH", -(i % 3), now).alias("dateofpurchase"),
        F.lit(None).cast("string").alias("description"),
        F.lit(100).cast(MONEY).alias("price"),
        F.lit(False).alias("deleted"))
    return rows.select(*EXPENSE_COLUMNS)


def _unit(seed: int, salt: str) -> F.Column:
    """A reproducible value in [0, 1) per row id."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")), F.lit(1 << 30)) / F.lit(float(1 << 30)))


def generate_users(spark: SparkSession, first_id: int, last_id: int, as_of, seed: int = 0,
                   domain: str = "example.com", num_partitions: int | None = None) -> DataFrame:
    """Users ``first_id`` to ``last_id``: role ``User``, registered 100 or 200 days
    before ``as_of``, email ``user<id>@<domain>``, 19-character hex names and a
    theme from 1 to 3."""
    now = ts_lit(as_of)

    def hex_name(salt: str) -> F.Column:
        return F.substring(F.md5(F.concat_ws(":", F.lit(seed), F.lit(salt), F.col("id").cast("string"))), 1, 19)

    days = F.when(_unit(seed, "days") < 0.5, F.lit(100)).otherwise(F.lit(200))
    rows = spark.range(first_id, last_id + 1, numPartitions=num_partitions).select(
        F.col("id").alias("u_id"), F.lit("User").alias("u_role"),
        F.timestamp_add("DAY", -days, now).alias("registrationdate"),
        F.concat(F.lit("user"), F.col("id").cast("string"), F.lit("@" + domain)).alias("u_primaryemail"),
        hex_name("first").alias("u_firstname"), hex_name("last").alias("u_lastname"),
        (F.floor(_unit(seed, "theme") * 3) + 1).cast("int").alias("col_id"))
    rows = rows.withColumn("u_name", display_name(F.col("u_firstname"), F.col("u_lastname")))
    return rows.select(*[f.name for f in USERS.fields])
