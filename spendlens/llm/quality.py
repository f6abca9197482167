"""Text quality scores from document statistics.

Each text is reduced to a few statistics of its characters, words and lines.
Random Fourier features of them approximate a Gaussian kernel, and a ridge
regression on the features is fitted from normal equations that every
partition sums over its own labelled rows. An isotonic curve, fitted on scores
of folds that the regression did not see, turns raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from spendlens.llm.corpus import fresh_name, held_out, read_corpus

STATISTICS = ("log_words", "word_length", "upper_share", "digit_share", "symbol_share", "bar_share", "stop_share",
              "exclamation_share", "distinct_words", "top_word_share", "repeat_share", "line_length")
FOLDS = 4
_CLASSES = np.zeros(256, dtype=np.uint8)
for _code, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+/<=>@\\^_`~{}", b"|", b".,;:?", b"!"), 1):
    _CLASSES[list(_chars)] = _code


def text_statistics(text: str | None) -> list[float]:
    """The statistics of one whole text; null and empty texts give zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    upper, digit, symbol, bar, stop, exclamation = np.bincount(_CLASSES[raw], minlength=7)[1:7] / len(raw)
    counts, n = Counter(words), len(words)
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return [np.log1p(n), np.log1p(len(raw) / n), upper, digit, symbol, bar, stop, exclamation,
            len(counts) / n, max(counts.values()) / n, repeats / n, np.log1p(n / (text.count("\n") + 1))]


@dataclass
class QualityModel:
    """Everything that a score needs; a few kilobytes."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    knots: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        scaled = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.knots, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.concatenate([np.full(int(n), v) for v, _, n in blocks])


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(t) for t in texts])


def train_quality_model(labelled: DataFrame, text: str = "text", label: str = "quality", doc_id: str = "doc_id",
                        waves: int = 96, ridge: float = 1e-3, seed: int = 11) -> QualityModel | None:
    """Fit on every row of ``labelled`` whose label is 0 or 1.

    Three passes run over the rows' statistics, which are checkpointed once:
    moments, normal equations per fold, and calibration. Only sums reach the
    driver, as many for any number of rows. Without labelled rows the result
    is None.
    """
    fold = F.pmod(F.xxhash64(F.col(doc_id), F.lit("fold")), F.lit(FOLDS)).cast("int")
    rows = (labelled.where(F.col(label).isin(0, 1))
            .select(fold.alias("fold"), F.col(label).cast("double").alias("y"), F.col(text).alias("stats")))
    if dict(labelled.dtypes)[text] == "string":
        rows = rows.withColumn("stats", statistics_of("stats"))
    rows = rows.checkpoint()
    if rows.isEmpty():
        return None
    moments = rows.select(Summarizer.metrics("count", "mean", "std").summary(array_to_vector("stats")).alias("m")).select(
        "m.count", vector_to_array("m.mean").alias("mean"), vector_to_array("m.std").alias("std")).first()
    rng, scale = np.random.default_rng(seed), np.array(moments["std"])
    model = QualityModel(np.array(moments["mean"]), np.where(scale > 1e-9, scale, 1.0),
                         rng.normal(0, 1 / np.sqrt(len(STATISTICS)), (len(STATISTICS), waves)),
                         rng.uniform(0, 2 * np.pi, waves))

    def partition_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, waves + 1, waves + 2))
        for batch in batches:
            z, y = model.features(np.stack(batch["stats"])), batch["y"].to_numpy()[:, None]
            for k in np.unique(batch["fold"]):
                at = (batch["fold"] == k).to_numpy()
                sums[k] += z[at].T @ np.hstack([z[at], y[at]])
        used = [k for k in range(FOLDS) if sums[k].any()]
        if used:  # Arrow can't convert an empty column of arrays
            yield pd.DataFrame({"fold": used, "sums": [sums[k].ravel() for k in used]})

    totals = np.zeros((FOLDS, waves + 1, waves + 2))
    for r in (rows.mapInPandas(partition_sums, "fold int, sums array<double>").groupBy("fold")
              .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).collect()):
        totals[r["fold"]] = np.reshape(r["sums"], totals.shape[1:])

    def solve(sums: np.ndarray) -> np.ndarray:
        penalty = ridge * max(sums[-1, -2], 1.0) / waves
        return np.linalg.solve(sums[:, :-1] + penalty * np.eye(waves + 1), sums[:, -1])

    unseen = np.stack([solve(totals.sum(axis=0) - totals[k]) for k in range(FOLDS)])
    model.weights = solve(totals.sum(axis=0))

    @F.pandas_udf("double")
    def raw_score(stats: pd.Series, folds: pd.Series) -> pd.Series:
        z = model.features(np.stack(stats))
        return pd.Series((z * unseen[folds.to_numpy()]).sum(axis=1))

    bins = (rows.select(F.round(F.least(F.greatest(raw_score("stats", "fold"), F.lit(-0.5)), F.lit(1.5)), 2).alias("raw"), "y")
            .groupBy("raw").agg(F.sum("y").alias("good"), F.count("*").alias("n")).orderBy("raw").toPandas())
    n = bins["n"].to_numpy(float)
    prior = bins["good"].sum() / n.sum()
    model.knots = bins["raw"].to_numpy(float)
    # One pseudo-row of the overall rate keeps sparse bins from claiming certainty.
    model.levels = np.clip(isotonic((bins["good"].to_numpy(float) + prior) / (n + 1), n + 1), 0.0, 1.0)
    return model


def quality_of(text: Column, model: QualityModel | None) -> Column:
    """Probability of good quality, 0 to 1, for every text, null and empty ones too; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts], dtype=float).reshape(len(texts), -1)))

    return score(text)


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of labelled documents outside the held-out quarter.

    Texts shrink to their statistics before the join, so no text is shuffled.
    """
    learn = docs.where(~held_out(F.col("doc_id"))).select("doc_id", statistics_of("text").alias("stats"))
    marks = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    return learn.join(marks, "doc_id")


def keep_good(docs: DataFrame, model: QualityModel | None, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """Drop documents that score under ``min_score``."""
    found = fresh_name(docs, "quality_score")
    return docs.withColumn(found, quality_of(F.col(text), model)).where(F.col(found) >= min_score).drop(found)


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document and whether it reaches ``threshold``."""
    docs = read_corpus(spark, base_dir, "documents")
    model = train_quality_model(labelled_statistics(docs, read_corpus(spark, base_dir, "labels")), text="stats")
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_of(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
