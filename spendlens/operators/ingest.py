"""Validation of raw add-expense submissions.

Each submission is judged on its own, with built-in expressions only: pattern
checks with ``rlike`` and parsing with ``try_*`` functions, which give NULL
instead of failing under ANSI mode. The first failing check names the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import MONEY
from spendlens.functions.text import (FORM_DATETIME_TEXT, has_visible_char, is_decimal_text,
                                      is_integer_text)

NEW_ROW_COLUMNS = ["u_id", "ex_name", "price", "dateofpurchase", "cat_id", "description"]


def parse_form_datetime(text):
    """``yyyy-MM-dd'T'HH:mm`` to ``timestamp_ntz``; NULL when malformed or not
    a real calendar time (31 February is rejected, not clamped)."""
    def part(pos: int, length: int):
        return F.substring(text, pos, length).cast("int")

    shaped = text.isNotNull() & text.rlike(FORM_DATETIME_TEXT)
    return F.when(shaped, F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)))


def validate_expense_submissions(submissions: DataFrame, users: DataFrame) -> DataFrame:
    """One row per submission: accepted with typed values, or the first reason it fails."""
    uid_text = F.col("user_id")
    parsed = submissions.select(
        "seq",
        F.when(is_integer_text(uid_text), uid_text.try_cast("bigint")).alias("_uid"),
        F.col("name").alias("_name"),
        F.when(is_decimal_text(F.col("amount")), F.col("amount").try_cast(MONEY)).alias("_price"),
        parse_form_datetime(F.col("purchaseDate")).alias("_dop"),
        F.when(is_integer_text(F.col("category")), F.col("category").try_cast("int")).alias("_cat"),
        F.nullif(F.col("description"), F.lit("")).alias("_desc"))
    known = users.select(F.col("u_id").alias("_known"))
    checked = parsed.join(known, parsed._uid == known._known, "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_user"))
              .when(~has_visible_char(F.col("_name")), F.lit("empty_name"))
              .when(F.col("_price").isNull(), F.lit("bad_amount"))
              .when(F.col("_dop").isNull(), F.lit("bad_date"))
              .when(F.col("_cat").isNull(), F.lit("bad_category")))
    checked = checked.withColumn("reason", reason)
    ok = F.col("reason").isNull()

    def keep(c: str):
        return F.when(ok, F.col(c))

    return checked.select(
        "seq", ok.alias("accepted"), "reason",
        keep("_uid").alias("u_id"), keep("_name").alias("ex_name"), keep("_price").alias("price"),
        keep("_dop").alias("dateofpurchase"), keep("_cat").alias("cat_id"),
        keep("_desc").alias("description"))
