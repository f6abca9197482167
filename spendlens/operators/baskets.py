"""Spending categories that turn up in the same months of the same users."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.expenses import live_only


def categories_bought_together(expense: DataFrame, category: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Sets of two or more categories that at least ``min_share`` of all user-months contain.

    A basket is the set of known categories among a user's live expenses of one
    month. Repeated rows change no basket, so nothing is de-duplicated first, and
    a basket holds each category once, however many expenses are behind it.
    ``lift`` compares a set's share with what its categories' own shares would
    give by chance.
    """
    rows = (live_only(expense.select("u_id", "cat_id", "dateofpurchase", "deleted"))
            .join(category.select("cat_id"), "cat_id", "left_semi"))
    baskets = (rows.groupBy("u_id", F.trunc("dateofpurchase", "month").alias("month"))
               .agg(F.collect_set("cat_id").alias("items")).select("items").checkpoint())
    n = baskets.count()
    # The search gets a slightly lower bound, as its own is rounded; the exact one follows.
    found = FPGrowth(itemsCol="items", minSupport=min_share * (1 - 1e-9)).fit(baskets).freqItemsets.where(
        F.col("freq") / F.lit(n) >= min_share).checkpoint()
    single = found.where(F.size("items") == 1).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("items")[0], F.col("freq") / F.lit(n))))).scalar()
    chance = F.aggregate("categories", F.lit(1.0), lambda product, c: product * F.get(F.map_values(F.map_filter(
        "single", lambda k, _: k == c)), F.lit(0)))
    return (found.where(F.size("items") > 1)
            .select(F.array_sort("items").alias("categories"), F.col("freq").alias("baskets"), (F.col("freq") / F.lit(n)).alias("share"),
                    single.alias("single"))
            .select("categories", "baskets", "share", (F.col("share") / chance).alias("lift")))
