"""Declared schemas of the ledger tables and typed Parquet scans.

Every job starts from :func:`read_table`, which reads with the declared
``StructType`` (no inference) so that column names and types are fixed and the
scan's ``ReadSchema`` carries only the columns a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

USERS = T.StructType([
    T.StructField("u_id", T.LongType()),
    T.StructField("u_role", T.StringType()),
    T.StructField("registrationdate", T.TimestampNTZType()),
    T.StructField("u_primaryemail", T.StringType()),
    T.StructField("u_firstname", T.StringType()),
    T.StructField("u_lastname", T.StringType()),
    T.StructField("u_name", T.StringType()),
    T.StructField("col_id", T.IntegerType()),
])

USERLOGIN = T.StructType([
    T.StructField("u_email", T.StringType()),
    T.StructField("u_id", T.LongType()),
])

COLORS = T.StructType([
    T.StructField("col_id", T.IntegerType()),
    T.StructField("col_name", T.StringType()),
    T.StructField("col_filename", T.StringType()),
])

BUDGET = T.StructType([
    T.StructField("b_id", T.LongType()),
    T.StructField("b_amount", MONEY),
    T.StructField("b_starting_date", T.TimestampNTZType()),
    T.StructField("u_id", T.LongType()),
    T.StructField("b_active", T.BooleanType()),
    T.StructField("addeddate", T.TimestampNTZType()),
])

CATEGORY = T.StructType([
    T.StructField("cat_id", T.IntegerType()),
    T.StructField("cat_name", T.StringType()),
    T.StructField("cat_superior_cat_id", T.IntegerType()),
])

EXPENSE = T.StructType([
    T.StructField("ex_id", T.LongType()),
    T.StructField("ex_name", T.StringType()),
    T.StructField("cat_id", T.IntegerType()),
    T.StructField("u_id", T.LongType()),
    T.StructField("addeddatetime", T.TimestampNTZType()),
    T.StructField("lastmodificationdate", T.TimestampNTZType()),
    T.StructField("dateofpurchase", T.TimestampNTZType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("deleted", T.BooleanType()),
])

EXPENSE_COLUMNS = [f.name for f in EXPENSE.fields]

EXPENSE_SUBMISSIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("purchaseDate", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
])

DELETE_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ex_id", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
])

BUDGET_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("u_id", T.LongType()),
    T.StructField("b_amount", MONEY),
    T.StructField("changed_at", T.TimestampNTZType()),
])

THEME_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("u_id", T.LongType()),
    T.StructField("col_id", T.IntegerType()),
])

SIGNUPS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("u_role", T.StringType()),
    T.StructField("u_primaryemail", T.StringType()),
    T.StructField("u_firstname", T.StringType()),
    T.StructField("u_lastname", T.StringType()),
    T.StructField("col_id", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "userlogin": USERLOGIN,
    "colors": COLORS,
    "budget": BUDGET,
    "category": CATEGORY,
    "expense": EXPENSE,
    "expense_submissions": EXPENSE_SUBMISSIONS,
    "delete_requests": DELETE_REQUESTS,
    "budget_requests": BUDGET_REQUESTS,
    "theme_requests": THEME_REQUESTS,
    "signups": SIGNUPS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ledger tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Typed scan of one ledger table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Ledger:
    """Lazy handles on the tables of one ledger folder.

    Attribute access (``ledger.expense``) returns a typed scan; nothing is read
    until an action runs, and Catalyst prunes each scan to the columns and
    row groups a plan needs. With ``ledger_path`` the expenses come from a
    clean ledger partitioned by purchase month (one row per ``ex_id``), and
    ``unique`` tells operators to skip de-duplication.
    """

    def __init__(self, spark: SparkSession, base_dir: str, ledger_path: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.ledger_path = ledger_path
        self.unique = ledger_path is not None

    def __getattr__(self, name: str) -> DataFrame:
        if name == "expense" and self.ledger_path is not None:
            return read_ledger(self.spark, self.ledger_path)
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


LEDGER = T.StructType(list(EXPENSE.fields) + [T.StructField("purchase_month", T.DateType())])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A clean ledger (one row per ``ex_id``) partitioned by ``purchase_month``.

    Operators given this frame (with ``already_unique=True``) skip the
    de-duplication shuffle, and their purchase-date bounds prune month
    partitions.
    """
    return spark.read.schema(LEDGER).parquet(path)
