"""Training texts from logged conversations, without cumulative snapshots.

Applications often log a conversation again after every turn. A rolling hash
over the turns names every prefix of a conversation; one whose whole hash is a
shorter prefix of another is dropped, and of equal ones the smallest id stays.
What is left is rendered with role markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.corpus import read_corpus


def prefix_hashes(turns: Column) -> Column:
    """The hash of each prefix, shortest first; it covers roles, texts and their bounds."""

    def extend(hashes: Column, turn: Column) -> Column:
        part = F.to_json(F.struct(turn["role"].alias("r"), turn["text"].alias("t")))
        before = F.when(F.size(hashes) > 0, F.element_at(hashes, -1)).otherwise(F.lit(""))
        return F.concat(hashes, F.array(F.md5(F.concat(before, part).cast("binary"))))

    return F.aggregate(turns, F.array().cast("array<string>"), extend)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) of conversations that no longer one begins with.

    ``turns`` has conv_id, turn, role and text. Repeated rows count once; rows
    that share a turn number follow each other by role and text; null turn
    numbers come first. Rows without a conversation id are left out, as they
    can't be put together.
    """
    rows = turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull()).distinct()
    whole = (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
        .withColumn("hashes", prefix_hashes(F.col("turns"))).withColumn("whole", F.element_at("hashes", -1)).checkpoint())
    # One id per distinct conversation and one row per distinct prefix: copies of one text load no task.
    kept = whole.groupBy("whole").agg(F.min("conv_id").alias("conv_id"))
    begun = whole.select(F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("whole")).distinct()
    return whole.select("conv_id", "turns").join(kept.join(begun, "whole", "left_anti").select("conv_id"), "conv_id")


def render(turns: Column, start: str = "<|im_start|>", end: str = "<|im_end|>") -> Column:
    """Turns between role markers. Markers inside a text lose their bars, so that no text can forge a turn."""

    def safe(text: Column) -> Column:
        for marker in (start, end):
            text = F.replace(text, F.lit(marker), F.lit(marker.replace("|", "")))
        return text

    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(start), safe(t["role"]), F.lit("\n"), safe(t["text"]), F.lit(end))), "\n")


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One rendered text for every maximal conversation."""
    kept = maximal_conversations(read_corpus(spark, base_dir, "conversations"))
    return kept.select("conv_id", F.size("turns").alias("n_turns"), render(F.col("turns")).alias("text"))
