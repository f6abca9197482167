"""Export jobs: reports written as JSON lines of text fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.plans import defaults as D
from spendlens.plans import reports
from spendlens.session import job_dir
from spendlens.sources import exports


def _path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or job_dir(spark, name)


def expense_history_export(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           **params) -> DataFrame:
    """The filtered history as JSON records of twelve text fields.

    The files are compressed with gzip, as the field names repeated in every
    record make up much of them.
    """
    history = reports.history_rows(spark, base_dir, **params)
    return exports.export(exports.history_records(history), _path(spark, out_dir, "expense_history_export"), "gzip")


def category_totals_export(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           **params) -> DataFrame:
    """Per-category totals as JSON records ``{user_id, category_name, price}``."""
    totals = reports.sum_by_category(spark, base_dir, **params)
    return exports.export(exports.category_total_records(totals),
                          _path(spark, out_dir, "category_totals_export"))


def monthly_comparison_export(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              start=D.START, end=D.END, **params) -> DataFrame:
    """The month comparison as JSON records ``{user_id, month, year, sum, difference}``."""
    comparison = reports.monthly_comparison(spark, base_dir, start=start, end=end, **params)
    return exports.export(exports.comparison_records(comparison),
                          _path(spark, out_dir, "monthly_comparison_export"))
