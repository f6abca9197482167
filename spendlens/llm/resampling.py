"""Importance resampling: draw the documents that look most like a target text collection.

A text's features are its runs of one to three words, hashed into buckets. What a
bucket is worth follows from how often its features occur in the target and in all
documents. A document weighs as much as its features together; with random noise
added (the Gumbel trick), taking the highest scores samples without replacement in
proportion to the weights.

Hashing is done for many documents at once. Equal runs are hashed once, and runs of
equal length in bytes form a matrix whose columns update all their CRCs in one step.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.corpus import plain_words, read_corpus

LONGEST_RUN = 3
#: Words hashed together; longer texts are cut into overlapping stretches.
STRETCH = 200_000
#: Hardly any runs longer than this share their length, so each is hashed alone.
LONG_BYTES = 96
_CRC_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC_TABLE = (_CRC_TABLE >> 1) ^ np.where(_CRC_TABLE & 1, np.uint32(0xEDB88320), np.uint32(0))


def crc32_of_slices(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of ``flat[start:start + length]`` for every pair of start and length."""
    crcs = np.zeros(len(start), dtype=np.uint32)
    short = np.minimum(length, LONG_BYTES + 1).astype(np.uint8)
    order = np.argsort(short, kind="stable")
    ends = np.cumsum(np.bincount(short))
    for n, (begin, end) in enumerate(zip(ends - np.bincount(short), ends, strict=True)):
        alike = order[begin:end]
        if n > LONG_BYTES:
            crcs[alike] = [zlib.crc32(flat[s:s + k]) for s, k in zip(start[alike], length[alike], strict=True)]
        elif len(alike):
            crc = np.full(len(alike), 0xFFFFFFFF, dtype=np.uint32)
            for column in np.ascontiguousarray(sliding_window_view(flat, n)[start[alike]].T):
                crc = _CRC_TABLE.take(crc.astype(np.uint8) ^ column) ^ (crc >> 8)
            crcs[alike] = ~crc
    return crcs


def hashed_runs(texts: Iterable[str | None], buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(words in a run, index of each run's text, its bucket), for all runs of all texts in turn."""
    pieces: list[tuple[int, list[bytes], int]] = []
    size = 0
    for index, text in enumerate(texts):
        words = plain_words(text)
        for at in range(0, len(words), STRETCH):
            # Runs begin at the first `own` words; the others only complete them.
            own = min(STRETCH, len(words) - at)
            pieces.append((index, words[at:at + own + LONGEST_RUN - 1], own))
            size += own
            if size >= STRETCH:
                yield from _hash_pieces(pieces, buckets)
                pieces, size = [], 0
    if pieces:
        yield from _hash_pieces(pieces, buckets)


def _hash_pieces(pieces: list[tuple[int, list[bytes], int]], buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    words = [word for _, piece, _ in pieces for word in piece]
    index, n, own = (np.array(x, dtype=np.int64) for x in zip(*((i, len(p), o) for i, p, o in pieces), strict=True))
    end = np.cumsum(n)
    piece = np.repeat(np.arange(len(n)), n)
    at = np.flatnonzero(np.arange(len(words)) < (end - n + own)[piece])
    flat = np.frombuffer(b" ".join(words), dtype=np.uint8)
    length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    start = np.cumsum(length + 1) - length - 1
    word, vocabulary = pd.factorize(np.array(words, dtype=object))
    run = np.zeros(len(at), dtype=np.int64)
    for more in range(LONGEST_RUN):
        whole = at + more < end[piece[at]]
        at, run = at[whole], run[whole]
        run, distinct = pd.factorize(run * len(vocabulary) + word[at + more])
        example = np.empty(len(distinct), dtype=np.int64)
        example[run] = at
        last = example + more
        crcs = crc32_of_slices(flat, start[example], start[last] + length[last] - start[example])
        yield more + 1, index[piece[at]], (crcs % buckets).astype(np.int64)[run]


def bucket_counts(texts: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, bucket in hashed_runs(batch["text"], buckets):
                total += np.bincount(bucket, minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    found = (texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"].to_numpy(dtype=np.int64)] = found["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier a bucket is in the target, each count raised by one, rounded down."""
    n = len(source)
    s_all, t_all = float(source.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weight_of(text: Column, gains: np.ndarray) -> Column:
    """Struct of n_words, n_features and weight for every text; zeros for null and for texts without words."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        out = np.zeros((3, len(texts)))
        for words, index, bucket in hashed_runs(texts, len(gains)):
            n = np.bincount(index, minlength=len(texts))
            out += [n if words == 1 else 0 * n, n, np.bincount(index, gains[bucket], len(texts))]
        return pd.DataFrame(out.T.astype(np.int64), columns=["n_words", "n_features", "weight"])

    return weigh(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a Gumbel variate, rounded down, that depends on seed and key alone; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def rank_highest(scored: DataFrame, percent: int, taking_part: Column, key: str = "doc_id") -> DataFrame:
    """Add ``rank`` (1, 2, ... by falling ``score``, ties by ``key``) to the top rows; it is null for the rest.

    ``percent`` of the rows that take part are ranked. Only those near the top are
    shuffled: quantiles cut them into score ranges, each sorted by a task of its own,
    and a range's ranks go on where those of higher ranges end. Equal rows get
    different ranks.
    """
    n = min(200, int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    points = [max(0.0, 1 - percent / 100 * i / n) for i in range(1, 2 * n + 1)]
    edges = sorted(set(scored.where(taking_part).approxQuantile("score", points, percent / 100 / n / 4)), reverse=True)
    above = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda edge: edge > F.col("score")))
    placed = scored.withColumn("_range", F.when(taking_part, above))
    rows = dict(placed.where("_range is not null").groupBy("_range").count().collect())
    drawn, before, offsets = percent * sum(rows.values()) // 100, 0, []
    for at in range(max(rows, default=-1) + 1):
        offsets.append(before)
        before += rows.get(at, 0)
    reached = sum(offset < drawn for offset in offsets)
    rest = placed.where(F.coalesce(F.col("_range") >= reached, F.lit(True))).withColumn("rank", F.lit(None).cast("long"))
    if not drawn:
        return rest.drop("_range")
    order = Window.partitionBy("_range").orderBy(F.desc("score"), F.asc_nulls_last(key))
    rank = F.get(F.array(*map(F.lit, offsets)), F.col("_range")) + F.row_number().over(order)
    top = placed.where(F.col("_range") < reached).withColumn("rank", rank.cast("long"))
    return top.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest).drop("_range")


def resample_towards(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 5,
                     min_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Score every document by its likeness to the ``target`` texts and draw the best.

    Returns doc_id, n_words, n_features, weight, score and rank, one row for every
    row of ``docs``; rank is null where a document was not drawn. ``percent`` of the
    documents with at least ``min_words`` words are drawn. Repeated rows count and
    are drawn each on their own. Null and empty texts have no features and weigh 0.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, text, buckets))
    scored = (docs.select(F.col(doc_id).alias("doc_id"), weight_of(F.col(text), gains).alias("found"))
              .select("doc_id", "found.*")
              .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).checkpoint())
    return rank_highest(scored, percent, F.col("n_words") >= min_words)


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their likeness to the benchmark texts; the drawn 5 % carry a rank."""
    drawn = resample_towards(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
