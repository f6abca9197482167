"""JSON exports of reports as the charts and tables of the web front end receive them.

Every field is text. Records are written as JSON lines (one object per
line) by Spark's JSON writer, which escapes text as JSON requires, and read
back with an explicit all-string schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.money import two_places


def iso_local_datetime(ts: Column) -> Column:
    """ISO-8601 local date-time as ``LocalDateTime.toString`` prints it:
    ``yyyy-MM-ddTHH:mm``, then ``:ss`` unless seconds and fraction are zero,
    then the fraction as 3 digits when it is whole milliseconds, else 6."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm")
    secs = F.date_format(ts, "ss")
    frac = F.date_format(ts, "SSSSSS")
    return (F.when(ts.isNull(), F.lit(None))
            .when((secs == "00") & (frac == "000000"), base)
            .when(frac == "000000", F.concat(base, F.lit(":"), secs))
            .when(F.substring(frac, 4, 3) == "000",
                  F.concat(base, F.lit(":"), secs, F.lit("."), F.substring(frac, 1, 3)))
            .otherwise(F.concat(base, F.lit(":"), secs, F.lit("."), frac)))


def history_records(history: DataFrame) -> DataFrame:
    """The history table's twelve text fields for each expense."""
    cat = F.coalesce(F.col("cat_name"), F.lit(""))
    return history.select(
        F.col("ex_id").cast("string").alias("id"),
        F.col("ex_name").alias("name"),
        F.col("cat_id").cast("string").alias("category_id"),
        cat.alias("category_name"),
        F.col("u_id").cast("string").alias("user_id"),
        iso_local_datetime(F.col("addeddatetime")).alias("added_date"),
        iso_local_datetime(F.col("lastmodificationdate")).alias("last_mod_date"),
        F.date_format(F.col("dateofpurchase"), "yyyy-MM-dd HH:mm").alias("purchase_date"),
        F.coalesce(F.col("description"), F.lit("")).alias("desc"),
        two_places(F.col("price")).alias("price"),
        F.when(F.col("deleted"), F.lit("true")).otherwise(F.lit("false")).alias("deleted"),
        cat.alias("category"))


def category_total_records(totals: DataFrame) -> DataFrame:
    """``{user_id, category_name, price}`` per category total."""
    return totals.select(F.col("u_id").cast("string").alias("user_id"),
                         F.col("cat_name").alias("category_name"),
                         two_places(F.col("total")).alias("price"))


def comparison_records(comparison: DataFrame) -> DataFrame:
    """``{user_id, month, year, sum, difference}``; month without padding."""
    return comparison.select(
        F.col("u_id").cast("string").alias("user_id"),
        F.month(F.col("month_start")).cast("string").alias("month"),
        F.col("year"),
        two_places(F.col("sum")).alias("sum"),
        two_places(F.col("difference")).alias("difference"))


def write_json_lines(records: DataFrame, path: str, compression: str = "none") -> None:
    (records.write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("zlib.compress.level", "BEST_SPEED").json(path, compression=compression))


def read_json_lines(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).json(path).select(*columns)


def export(records: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Write records as JSON lines and return them as read back from the files."""
    write_json_lines(records, path, compression)
    return read_json_lines(records.sparkSession, path, records.columns)
