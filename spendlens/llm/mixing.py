"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in a shuffled order. A document finishes at the
virtual time at which its source, served in proportion to its weight, has sent
all words up to it. Reading the corpus in the order of virtual time gives every
prefix the target weights, and cutting it at the total budget gives the mix.
A source may be read ``max_passes`` times; one that runs out leaves its share
to the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.corpus import fresh_name, read_corpus

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, max_passes: int) -> DataFrame:
    """(source, source_size, weight, target, cut) from (source, size) rows.

    Weights go round the sources in code-point order, null last. With every
    source limited to ``max_passes`` times its size, the virtual time ``cut``
    at which the budget is spent is the largest of the times at which it would
    be spent if only the first k sources to run out had done so. The windows
    see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.element_at(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
              .withColumn("limit", F.col("source_size") * float(max_passes)))
    everyone = Window.partitionBy(F.lit(0))
    earlier = (Window.partitionBy(F.lit(0)).orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    spent = F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    gone = F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (totals.withColumn("all_words", F.sum("source_size").over(everyone) * F.lit(float(budget)))
            .withColumn("all_weights", F.sum("weight").over(everyone))
            .withColumn("time", (F.col("all_words") - spent) / (F.col("all_weights") - gone))
            .withColumn("cut", F.max("time").over(everyone))
            .select("source", "source_size", "weight", F.least("limit", F.col("cut") * F.col("weight")).alias("target"), "cut"))


def fair_shares(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, max_passes: int = 2) -> DataFrame:
    """One row per document: how often the mix takes it, and when.

    Returns (id, size, source, source_size, target, finish), where ``finish``
    holds the virtual time of each copy taken, so its length is the number of
    copies. Sizes are words; null texts have none and such documents are never
    taken. ``budget`` is a share of all words and at most ``max_passes``.
    The order within a source is a hash of the id, so reruns agree.

    A source may hold most rows. Its running total is therefore summed within
    slices of the hash range first and carried over from slice to slice; with
    the square root of the number of documents as the number of slices, slices
    and slice totals grow alike.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"),
                       F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    slices = max(1, int(rows.count() ** 0.5))
    lot = F.xxhash64("id", F.lit("mixing order"))
    rows = rows.withColumn("lot", lot).withColumn("slice", F.pmod(F.shiftrightunsigned("lot", 20), F.lit(slices)))
    sums = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("source", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("carried"))
    targets = source_targets(rows, weights, budget, max_passes)
    slice_facts = carried.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        "c.source", "slice", "carried", "source_size", "weight", "target", "cut")
    within = Window.partitionBy("source", "slice").orderBy("lot", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.withColumn("upto", F.sum("size").over(within)).alias("r").join(
        slice_facts.alias("f"), F.col("r.source").eqNullSafe(F.col("f.source")) & (F.col("r.slice") == F.col("f.slice")))
    # The middle of a document decides, so a source's total strays from its target by half a document at most.
    middle = F.col("carried") + F.col("upto") - F.col("size") / 2
    passes = F.array(*[(middle + F.col("source_size") * F.lit(k)) / F.col("weight") for k in range(max_passes)])
    taken = F.when(F.col("size") > 0, F.filter(passes, lambda t: t * F.col("weight") <= F.col("target")))
    return queued.select("id", "size", "r.source", "source_size", "target",
                         F.coalesce(taken, F.array().cast("array<double>")).alias("finish"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **shares: object) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as taken, globally sorted by virtual time.

    Rows with equal id, text and source are taken equally often; ids may repeat
    or be null. A column ``mix_time`` (with underscores added if the name is
    taken) holds the virtual time.
    """
    key, time = fresh_name(docs, "mixed_id"), fresh_name(docs, "mix_time")
    keyed = docs.withColumn(key, F.xxhash64(doc_id, text, source))
    order = (fair_shares(keyed, key, text, source, **shares).groupBy(F.col("id").alias(key))
             .agg(F.max("finish").alias("finish")).select(key, F.explode("finish").alias(time)))
    return keyed.join(order, key).drop(key).orderBy(time, doc_id)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes from each document."""
    shares = fair_shares(read_corpus(spark, base_dir, "documents"))
    return shares.select(F.col("id").alias("doc_id"), "size", "source", "source_size", "target",
                         (F.col("size") * F.size("finish")).alias("taken"))
