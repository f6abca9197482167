"""Bulk load of delimited text files into the partitioned expense table.

Files are read with the fixed expense schema, never inferred. Quoting
follows RFC 4180 (a quote inside a field is doubled) and fields may span
lines; an empty unquoted field is NULL while a quoted empty field is the
empty string, and blanks are kept as they are.

Spark compares every parsed field with the null marker, so reading with an
empty null marker would also turn quoted empty strings into NULL. The reader
therefore uses a marker that cannot occur in text (U+0000), which the CSV
parser substitutes only for empty unquoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources.tables import EXPENSE, EXPENSE_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0000", emptyValue="")
WRITE_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")}


def read_expense_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Typed read of header-first expense CSV files.

    A file whose fields may hold line breaks is read by one task, so such files
    are best delivered in pieces of 100 to 500 MB. Without ``line_breaks`` Spark
    splits files of any size.
    """
    return spark.read.schema(EXPENSE).options(**READ_OPTIONS).option("multiLine", line_breaks).csv(path)


def write_expense_csv(expense: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write expense rows as header-first CSV files in the format the loader reads.

    No file has more than ``rows_per_file`` rows, about 100 MB, since the loader
    reads a file whose fields may hold line breaks in one task.
    """
    (expense.select(*EXPENSE_COLUMNS).write.mode("errorifexists")
     .options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path))


def bulk_load_expense_files(spark: SparkSession, csv_path: str, table_path: str, line_breaks: bool = True) -> DataFrame:
    """Load CSV files into a Parquet table partitioned by purchase month; return the table."""
    rows = read_expense_csv(spark, csv_path, line_breaks).withColumn(
        "purchase_month", F.trunc(F.col("dateofpurchase"), "month"))
    # Rows of a month come together first, or every task would add a small file to every month.
    laid_out = rows.repartitionByRange("purchase_month", "u_id").sortWithinPartitions("purchase_month", "u_id")
    laid_out.write.mode("errorifexists").partitionBy("purchase_month").parquet(table_path)
    return spark.read.parquet(table_path).select(*EXPENSE_COLUMNS, "purchase_month")
