"""Analytics over the ledger: approximate counts and quantiles, recurring
purchases, category suggestions, spending forecasts and unusual amounts.

All of them aggregate with partial (map-side) aggregation or mergeable
sketches, so a user or category that holds a large share of rows is reduced
on every partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import as_ts, month_start, ts_lit
from spendlens.functions.money import MONEY, money_sum, or_zero
from spendlens.functions.text import normalize_name
from spendlens.operators.expenses import live_only, unique_expenses
from spendlens.operators.hotkeys import splittable


def approx_active_spenders_by_month(expense: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users with live spending per purchase month (HyperLogLog++).

    Repeats of a row do not change a distinct count, so no de-duplication
    shuffle is needed.
    """
    rows = live_only(expense.select("u_id", "dateofpurchase", "deleted"))
    return (rows.groupBy(month_start(F.col("dateofpurchase")).alias("month_start"))
            .agg(F.approx_count_distinct("u_id", rsd).alias("spenders")))


def approx_price_quantiles_by_category(expense: DataFrame, accuracy: int = 10000,
                                       already_unique: bool = False) -> DataFrame:
    """Exact count and approximate median and 90th percentile of live prices per category.

    ``percentile_approx`` keeps a mergeable quantile sketch per group whose
    rank error is at most ``1/accuracy`` of the group size.
    """
    rows = unique_expenses(live_only(expense.select("ex_id", "cat_id", "price", "deleted"))
                           .drop("deleted"), already_unique)
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (rows.groupBy("cat_id").agg(F.count("*").alias("n"), q.alias("q"))
            .select("cat_id", "n", F.col("q")[0].cast(MONEY).alias("p50"),
                    F.col("q")[1].cast(MONEY).alias("p90")))


def top_expense_names(expense: DataFrame, k: int = 5, salt_buckets: int = 32,
                      already_unique: bool = False) -> DataFrame:
    """Each user's ``k`` most frequent normalised purchase names.

    Exact top-k in two stages so that a user with very many distinct names
    is never ranked in one task: names are spread over ``salt_buckets``
    sub-groups by a hash, each sub-group keeps its own top ``k`` (the overall
    top ``k`` is always among them), and a final ranking per user runs over
    at most ``k * salt_buckets`` rows.
    """
    rows = unique_expenses(live_only(expense.select("ex_id", "u_id", "ex_name", "price", "deleted"))
                           .drop("deleted"), already_unique)
    named = rows.select("u_id", normalize_name(F.col("ex_name")).alias("name"), "price").where(
        F.col("name") != "")
    counts = named.groupBy("u_id", "name").agg(F.count("*").alias("n"), money_sum(F.col("price")).alias("total"))
    order = [F.col("n").desc(), F.col("name").asc()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("name"), F.lit(salt_buckets)))
    first = (salted.withColumn("_r", F.row_number().over(Window.partitionBy("u_id", "_salt").orderBy(*order)))
             .where(F.col("_r") <= k))
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("u_id").orderBy(*order)))
    return final.where(F.col("rank") <= k).select("u_id", F.col("rank").cast("int"), "name", "n", "total")


def canonical_name(c):
    """Looser name key: lower-case, ``#n`` suffixes and non-letters removed,
    white space collapsed."""
    text = F.lower(c)
    text = F.regexp_replace(text, r"#\s*\d+", " ")
    text = F.regexp_replace(text, r"(?U)[^\p{L}]+", " ")
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _mode(df: DataFrame, key: str, label: str = "cat_id") -> DataFrame:
    """Most frequent label per key, ties to the lowest label."""
    counted = df.groupBy(key, label).agg(F.count("*").alias("_n"))
    return (counted.groupBy(key)
            .agg(F.max(F.struct(F.col("_n"), (-F.col(label)).alias("_neg"))).alias("_best"))
            .select(key, (-F.col("_best._neg")).cast("int").alias(f"{key}_cat")))


def train_category_model(labelled: DataFrame) -> dict[str, DataFrame]:
    """Fit name-to-category lookups from ``(ex_name, cat_id)`` rows.

    Three back-off levels: the exact normalised name, a looser canonical
    name, and single words of the canonical name (each word votes with its
    per-category counts). The most frequent category overall is the last
    resort.
    """
    rows = labelled.select(normalize_name(F.col("ex_name")).alias("exact"),
                           canonical_name(F.col("ex_name")).alias("canon"), "cat_id")
    words = (rows.select(F.explode(F.split(F.col("canon"), " ")).alias("word"), "cat_id")
             .where(F.col("word") != "")
             .groupBy("word", "cat_id").agg(F.count("*").alias("votes")))
    overall = (rows.groupBy("cat_id").agg(F.count("*").alias("_n"))
               .agg(F.max(F.struct(F.col("_n"), (-F.col("cat_id")).alias("_neg"))).alias("_b"))
               .select((-F.col("_b._neg")).cast("int").alias("cat_id")))
    return {"exact": _mode(rows, "exact"), "canon": _mode(rows, "canon"), "words": words,
            "overall": overall}


def predict_category(model: dict[str, DataFrame], items: DataFrame, key: str) -> DataFrame:
    """``(key, predicted_cat_id)`` for rows of ``items`` with an ``ex_name``."""
    q = items.select(key, normalize_name(F.col("ex_name")).alias("exact"),
                     canonical_name(F.col("ex_name")).alias("canon"))
    q = q.join(model["exact"], "exact", "left").join(model["canon"], "canon", "left")
    word_votes = (q.where(F.col("exact_cat").isNull() & F.col("canon_cat").isNull())
                  .select(key, F.explode(F.array_distinct(F.split(F.col("canon"), " "))).alias("word"))
                  .join(model["words"], "word")
                  .groupBy(key, "cat_id").agg(F.sum("votes").alias("_v"))
                  .groupBy(key).agg(F.max(F.struct(F.col("_v"), (-F.col("cat_id")).alias("_neg"))).alias("_b"))
                  .select(key, (-F.col("_b._neg")).cast("int").alias("word_cat")))
    overall = model["overall"].select(F.col("cat_id").alias("overall_cat")).scalar()
    return (q.join(word_votes, key, "left")
            .select(key, F.coalesce("exact_cat", "canon_cat", "word_cat", overall)
                    .cast("int").alias("predicted_cat_id")))


def labelled_expenses(expense: DataFrame, category: DataFrame,
                      already_unique: bool = False) -> DataFrame:
    """Distinct live expenses whose category exists: ``(ex_id, ex_name, cat_id)``."""
    rows = unique_expenses(live_only(expense.select("ex_id", "ex_name", "cat_id", "deleted"))
                           .drop("deleted"), already_unique)
    return rows.join(category.select("cat_id"), "cat_id", "left_semi")


def split_holdout(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (``ex_id % 5 != 0``) and held-out rows (``ex_id % 5 == 0``)."""
    held = F.pmod(F.col("ex_id"), F.lit(5)) == 0
    return labelled.where(~held), labelled.where(held)


def suggest_expense_category(expense: DataFrame, category: DataFrame,
                             accepted: DataFrame) -> DataFrame:
    """A suggested category for each accepted submission (``seq``, ``ex_name``)."""
    train, _ = split_holdout(labelled_expenses(expense, category))
    model = train_category_model(train)
    return predict_category(model, accepted.select("seq", "ex_name"), "seq").select(
        "seq", F.col("predicted_cat_id").alias("suggested_cat_id"))


def holdout_accuracy(expense: DataFrame, category: DataFrame) -> DataFrame:
    """Held-out accuracy of the suggestion model next to the exact-name baseline."""
    train, held = split_holdout(labelled_expenses(expense, category))
    model = train_category_model(train)
    pred = predict_category(model, held.select("ex_id", "ex_name"), "ex_id")
    exact = held.select("ex_id", "cat_id", normalize_name(F.col("ex_name")).alias("exact")).join(
        model["exact"], "exact", "left")
    overall = model["overall"].select(F.col("cat_id").alias("o")).scalar()
    scored = exact.join(pred, "ex_id")
    return scored.agg(
        F.avg((F.col("predicted_cat_id") == F.col("cat_id")).cast("double")).alias("model_accuracy"),
        F.avg((F.coalesce("exact_cat", overall) == F.col("cat_id")).cast("double")).alias("baseline_accuracy"),
        F.count("*").alias("held_out"))


def forecast_next_month_spend(expense: DataFrame, as_of, half_life_months: float = 12.0,
                              already_unique: bool = False) -> DataFrame:
    """Forecast each active user's live spending for the month after as_of's month.

    The forecast is a weighted median of the user's whole months, from the
    first one with spending on; months without spending count as 0, and a
    month's weight halves every ``half_life_months``. A median is not moved by
    one purchase entered a thousand times too large. Only expenses made and
    entered by ``as_of`` count. A user without a whole month yet gets 0.
    ``avg_month`` is the plain mean of the same months.
    """
    now = ts_lit(as_of)
    cur = month_start(now)
    rows = live_only(expense.where((F.col("dateofpurchase") <= now) & (F.col("addeddatetime") <= now))
                     .select("ex_id", "u_id", "dateofpurchase", "price", "deleted")).drop("deleted")
    age = F.months_between(cur, month_start(F.col("dateofpurchase"))).cast("int")
    monthly = unique_expenses(rows, already_unique).groupBy("u_id", age.alias("age")).agg(F.sum("price").alias("t"))
    # One entry per month of a user's history, so the map stays small however many purchases there are.
    months = (monthly.groupBy("u_id").agg(F.map_from_entries(F.collect_list(F.struct("age", "t"))).alias("totals"),
                                          F.max("age").alias("oldest"))
              .select("u_id", "totals", F.explode(F.sequence(F.lit(0), F.col("oldest"))).alias("age"))
              .select("u_id", "age", F.coalesce(F.try_element_at("totals", F.col("age")), F.lit(0)).cast(MONEY).alias("t")))
    weight = F.when(F.col("age") == 0, 0).otherwise(
        F.ceil(F.lit(1e6) * F.pow(F.lit(0.5), F.col("age") / F.lit(half_life_months)))).cast("bigint")
    forecast = F.coalesce(F.percentile("t", 0.5, weight), F.lit(0.0))
    return months.groupBy("u_id").agg(
        F.greatest(forecast, F.lit(0.0)).cast(MONEY).alias("forecast"),
        F.coalesce(F.avg(F.when(F.col("age") > 0, F.col("t"))), F.lit(0)).cast(MONEY).alias("avg_month"),
        F.sum(F.when(F.col("age") == 0, F.col("t"))).cast(MONEY).alias("month_to_date"),
    ).select("u_id", F.add_months(cur, 1).alias("forecast_month"), "forecast", "avg_month", "month_to_date")


def unusual_expense_flags(expense: DataFrame, factor: float = 100.0, category_weight: float = 5.0,
                          already_unique: bool = False) -> DataFrame:
    """Flag live expenses whose price is far from what the user usually pays there.

    The typical price is a geometric mean of the user's median price in that
    category, weighted by the number of the user's purchases there, and the
    category's usual price over all users, weighted as ``category_weight``
    purchases. A price more than ``factor`` times the typical one is flagged.
    All figures come from one small aggregate per user and category.
    """
    rows = unique_expenses(live_only(expense.select("ex_id", "u_id", "cat_id", "price", "deleted"))
                           .drop("deleted"), already_unique)
    per_user = rows.where(F.col("price") > 0).groupBy("u_id", "cat_id").agg(
        F.ln(F.percentile_approx("price", 0.5, 1000).cast("double")).alias("own"), F.count("*").alias("n"))
    per_cat = per_user.groupBy("cat_id").agg((F.sum(F.col("own") * F.col("n")) / F.sum("n")).alias("usual"))
    blended = (F.col("own") * F.col("n") + F.col("usual") * category_weight) / (F.col("n") + category_weight)
    typical = per_user.join(per_cat, "cat_id").select("u_id", "cat_id", F.exp(blended).alias("typical"))
    ratio = F.col("price").cast("double") / F.col("typical")
    return (rows.join(splittable(typical), ["u_id", "cat_id"]).where(ratio > factor)
            .select("ex_id", "u_id", "cat_id", "price", F.col("typical").cast(MONEY).alias("typical_price"),
                    F.round(ratio, 2).alias("ratio")))


def forecast_backtest(expense: DataFrame, as_of, half_life_months: float = 12.0,
                      already_unique: bool = False) -> DataFrame:
    """Forecasts made at ``as_of`` next to the live spending that followed.

    One row per user forecast at ``as_of``: the forecast for the next month,
    the plain monthly mean as a yardstick, the actual live spending of that
    month (0 if none) and the forecast's absolute error.
    """
    forecast = forecast_next_month_spend(expense, as_of, half_life_months, already_unique)
    lo = F.add_months(month_start(ts_lit(as_of)), 1)
    when = F.col("dateofpurchase")
    rows = live_only(expense.where((when >= as_ts(lo)) & (when < as_ts(F.add_months(lo, 1))))
                     .select("ex_id", "u_id", "price", "deleted")).drop("deleted")
    actual = unique_expenses(rows, already_unique).groupBy("u_id").agg(money_sum(F.col("price")).alias("actual"))
    return (forecast.join(actual, "u_id", "left")
            .select("u_id", "forecast_month", "forecast", "avg_month", or_zero(F.col("actual")).alias("actual"))
            .withColumn("abs_error", F.abs(F.col("forecast") - F.col("actual")).cast(MONEY)))
