"""Language identification with a small convolutional network over bytes.

The network slides filters of several widths over one-hot UTF-8 bytes, keeps
each filter's largest response in a window and feeds those to a softmax. A
filter over one-hot bytes is a table lookup per position, so a window costs a
few gathers and additions. It is trained in numpy on a bounded sample of
labelled text and applied to every fixed-length window of a text; the text's
language has the highest window probability on average, weighted by bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.corpus import fresh_name, held_out, read_corpus

UNDETERMINED = "und"
WINDOW = 256


def byte_windows(texts: list[str], length: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into zero-padded windows: (bytes, owner text, used bytes)."""
    rows, owner, used = [], [], []
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        n = max(1, -(-len(raw) // length))
        padded = np.zeros(n * length, dtype=np.uint8)
        padded[:len(raw)] = raw
        rows.append(padded.reshape(n, length))
        owner.append(np.full(n, i))
        filled = np.full(n, length)
        filled[-1] = max(1, len(raw) - (n - 1) * length)
        used.append(filled)
    return np.concatenate(rows), np.concatenate(owner), np.concatenate(used)


class ByteConvNet:
    """Byte filters of even widths, max pooling over positions, softmax.

    To classify, neighbouring taps are merged into tables over byte pairs, so
    that a filter of width 4 needs two lookups per position instead of four.
    """

    def __init__(self, classes: list[str], widths: tuple[int, ...] = (2, 4), filters: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.classes, self.widths, self.filters = classes, widths, filters
        self.params = {f"taps{w}": rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in widths}
        self.params["out"] = rng.normal(0, 0.1, (filters * len(widths), len(classes))).astype(np.float32)
        self.params["bias"] = np.zeros(len(classes), dtype=np.float32)

    def _responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        taps, positions = self.params[f"taps{width}"], windows.shape[1] - width + 1
        total = taps[0].take(windows[:, :positions], axis=0)
        for k in range(1, width):
            total += taps[k].take(windows[:, k:k + positions], axis=0)
        return total

    def _pair_tables(self) -> list[np.ndarray]:
        """Per offset 0, 2, ...: the summed taps of every filter that reaches there, by byte pair."""
        tables = []
        for at in range(0, max(self.widths), 2):
            taps = [self.params[f"taps{w}"] for w in sorted(self.widths, reverse=True) if w > at]
            tables.append(np.concatenate([(t[at][:, None] + t[at + 1][None, :]).reshape(65536, -1) for t in taps], axis=1))
        return tables

    def probabilities(self, windows: np.ndarray, block: int = 32) -> np.ndarray:
        """Class probabilities per window; blocks stay in the CPU cache."""
        tables, span = self._pair_tables(), windows.shape[1]
        # Tables hold the widest filters first; the softmax has them in the order of ``widths``.
        order = np.argsort([-w for w in self.widths], kind="stable")
        weights = self.params["out"].reshape(len(self.widths), self.filters, -1)[order].reshape(-1, len(self.classes))
        out = np.empty((len(windows), len(self.classes)), dtype=np.float32)
        for start in range(0, len(windows), block):
            part = windows[start:start + block].T.astype(np.intp)
            pairs, positions = part[:-1] * 256 + part[1:], span - max(self.widths) + 1
            total = np.take(tables[0], pairs[:positions], axis=0, mode="clip")
            for i, table in enumerate(tables[1:], 1):
                total[..., :table.shape[1]] += np.take(table, pairs[2 * i:2 * i + positions], axis=0, mode="clip")
            pooled = total.reshape(positions, -1).max(axis=0).reshape(part.shape[1], -1)
            out[start:start + block] = softmax(np.tanh(pooled) @ weights + self.params["bias"])
        return out

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 4, batch: int = 64,
            rate: float = 0.01, seed: int = 7) -> ByteConvNet:
        """Adam on the cross entropy. Only the winning position of a filter gets a gradient."""
        rng, step = np.random.default_rng(seed), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.params.items()}
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                pick = order[at:at + batch]
                grads, step = self._gradients(windows[pick].astype(np.intp), labels[pick]), step + 1
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.params[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        n, wins, pooled = len(windows), {}, []
        for w in self.widths:
            responses = self._responses(windows, w)
            wins[w] = responses.argmax(axis=1)
            pooled.append(np.take_along_axis(responses, wins[w][:, None, :], axis=1)[:, 0])
        hidden = np.tanh(np.concatenate(pooled, axis=1))
        error = softmax(hidden @ self.params["out"] + self.params["bias"])
        error[np.arange(n), labels] -= 1
        error /= n
        grads = {"out": hidden.T @ error, "bias": error.sum(axis=0)}
        back = (error @ self.params["out"].T) * (1 - hidden ** 2)
        filters = np.arange(self.filters)[None, :]
        for i, w in enumerate(self.widths):
            grads[f"taps{w}"] = np.zeros_like(self.params[f"taps{w}"])
            for k in range(w):
                byte = np.take_along_axis(windows, wins[w] + k, axis=1)
                np.add.at(grads[f"taps{w}"][k], (byte, filters), back[:, i * self.filters:(i + 1) * self.filters])
        return grads

    def classify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language and its mean probability for each text."""
        windows, owner, used = byte_windows(texts)
        weighted = self.probabilities(windows) * used[:, None]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        mean = np.add.reduceat(weighted, starts, axis=0) / np.add.reduceat(used, starts)[:, None]
        return [self.classes[i] for i in mean.argmax(axis=1)], np.clip(mean.max(axis=1), 0.0, 1.0).astype(float)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                         texts_per_language: int = 1000, windows_per_text: int = 4) -> ByteConvNet | None:
    """Fit the network on about ``texts_per_language`` labelled texts of each language.

    Texts are picked by a hash of their id, and from each at most
    ``windows_per_text`` evenly spaced windows travel to the driver, so the
    training set is bounded whatever the corpus holds. Rows without text or
    label are ignored; without any labelled row there is no model (None).
    """
    known = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])
    chance = F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1 << 20)) / float(1 << 20)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text_, lang_ in zip(batch["text"], batch["lang"], strict=True):
                windows, _, _ = byte_windows([text_])
                at = np.unique(np.linspace(0, len(windows) - 1, windows_per_text).astype(int))
                yield pd.DataFrame({"lang": lang_, "window": [windows[i].tobytes() for i in at]})

    sample = (known.where(chance < F.element_at(share, F.col("lang"))).select("text", "lang")
              .mapInPandas(cut, "lang string, window binary").toPandas().sort_values(["window", "lang"]))
    classes = sorted(counts)
    windows = np.frombuffer(b"".join(sample["window"]), dtype=np.uint8).reshape(-1, WINDOW).copy()
    rng = np.random.default_rng(7)
    for i in np.flatnonzero(rng.random(len(windows)) < 0.2):  # short texts must be recognised too
        windows[i, rng.integers(8, WINDOW):] = 0
    labels = np.array([classes.index(x) for x in sample["lang"]])
    return ByteConvNet(classes).fit(windows, labels)


def language_of(text: Column, model: ByteConvNet | None) -> Column:
    """struct(lang, score) of a text column.

    Null texts and texts without any letter (empty ones included) are
    ``und`` with score 0, as is everything when there is no model.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return nothing

    @F.pandas_udf("lang string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        langs, scores = model.classify([t or "" for t in texts])
        return pd.DataFrame({"lang": langs, "score": scores})

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), classify(text)).otherwise(nothing)


def keep_identified(docs: DataFrame, model: ByteConvNet | None, text: str = "text",
                    min_score: float = 0.4) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or a mean probability under ``min_score``."""
    found = fresh_name(docs, "language")
    tagged = docs.withColumn(found, language_of(F.col(text), model))
    return tagged.where((F.col(found)["lang"] != UNDETERMINED) & (F.col(found)["score"] >= min_score)).drop(found)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, with a mark on those the model never saw."""
    docs = read_corpus(spark, base_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_of(F.col("text"), model).alias("language"))
    return found.select("doc_id", "held_out", F.col("language")["lang"].alias("lang_pred"),
                        F.col("language")["score"].alias("score"))
