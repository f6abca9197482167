"""Ranked lexical search of a document table for many short texts at once.

The terms of all search items form one Aho-Corasick automaton, each guarded by a
blank on both sides so that only whole words match. The automaton goes to the tasks
and reads every document's text directly; no index of the documents is built. A
first pass counts how many documents hold each term, a second one scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.corpus import PLAIN, plain_words, read_corpus

#: Items whose texts make up more than this are searched for in several passes.
BLOCK_BYTES = 2_000_000


class ItemTerms:
    """The distinct terms of some items, and which items each term belongs to."""

    def __init__(self, items: list[tuple[object, list[str]]]):
        self.ids = [item for item, _ in items]
        held = [sorted({w for text in texts for w in plain_words(text)}) for _, texts in items]
        self.terms = sorted({w for words in held for w in words})
        number = {w: i for i, w in enumerate(self.terms)}
        term = np.array([number[w] for words in held for w in words], dtype=np.int64)
        item = np.repeat(np.arange(len(held)), [len(words) for words in held])
        self.items = item[np.argsort(term, kind="stable")]
        self.n_items = np.bincount(term, minlength=len(self.terms))
        self.first = np.cumsum(self.n_items) - self.n_items

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Built where it is used."""
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, term in enumerate(self.terms):
            found.add_word(f" {term.decode()} ", i)
        found.make_automaton()
        return found

    def count(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of words in a text, the terms that it holds and how often each occurs."""
        plain = b" " + (text or "").encode("utf-8", "replace").translate(PLAIN) + b" "
        hits = np.fromiter((term for _, term in self.automaton.iter(plain.decode())), dtype=np.int64)
        terms, times = np.unique(hits, return_counts=True)
        return len(plain.split()), terms, times

    def spread(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Each item's sum of the values of its terms."""
        n = self.n_items[terms]
        rows = np.repeat(self.first[terms] - np.cumsum(n) + n, n) + np.arange(n.sum())
        # Sums stay under 2^53, so doubles hold them exactly.
        return np.bincount(self.items[rows], np.repeat(values, n), len(self.ids)).astype(np.int64)


def item_blocks(items: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[ItemTerms]:
    """The items in blocks of about ``block_bytes`` text; several texts of one item count together."""
    rows = items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text is not null").distinct()
    blocks = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        yield ItemTerms([tuple(r) for r in own.groupBy("id").agg(F.collect_list("text")).collect()])


def term_statistics(docs: DataFrame, text: str, block: ItemTerms) -> tuple[int, int, np.ndarray]:
    """Documents with at least one word, words in all documents, and documents that hold each term of the block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, words = np.zeros(len(block.terms), dtype=np.int64), 0, 0
        for batch in batches:
            for value in batch.column(0).to_pylist():
                n, terms, _ = block.count(value)
                holding[terms] += 1
                filled, words = filled + (n > 0), words + n
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *at.tolist()], pa.int64()),
                                          pa.array([filled, words, *holding[at].tolist()], pa.int64())], ["term", "n"])

    found = dict(docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    holding = np.array([found.get(i, 0) for i in range(len(block.terms))], dtype=np.int64)
    return found.get(-2, 0), found.get(-1, 0), holding


def best_of_each_task(docs: DataFrame, doc_id: str, text: str, block: ItemTerms, top: int) -> DataFrame:
    """(item, doc_id, score, part) of the ``top`` documents for every item within each task."""
    filled, words, holding = term_statistics(docs, text, block)
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in block.ids]
        least = np.ones(len(best), dtype=np.int64)
        kind = pa.int64()
        for batch in batches:
            kind = batch.column(0).type
            ids, grown = batch.column(0), set()
            for row, value in enumerate(batch.column(1).to_pylist()):
                n, terms, times = block.count(value)
                if not len(terms):
                    continue
                length = 10 + 90 * n * filled // words
                scores = block.spread(terms, weight[terms] * (1_000_000_000 * times // (1000 * times + 8 * length)))
                for item in np.flatnonzero(scores >= least).tolist():
                    key = ids[row].as_py()
                    best[item].append((-int(scores[item]), key is None, key))
                    grown.add(item)
            for item in grown:
                best[item] = sorted(best[item], key=lambda x: x[:2] if x[1] else x)[:top]
                if len(best[item]) == top:
                    least[item] = -best[item][-1][0]
        rows = [(item, key, -score) for item, found in enumerate(best) for score, _, key in found]
        item, key, score = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(key, kind), pa.array(score, pa.int64())],
                                         ["item", "doc_id", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(search, f"item int, doc_id {kind}, score long")


def search_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                     item_text: str = "text", top: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents for every item: (item_id, rank, doc_id, score), equal scores by ascending id.

    Items and documents without words find nothing and are not found. Repeated rows
    of a document are ranked each on their own; null ids come last among equals.
    Rows reach the final ranking only from the best of each task, which is narrowed
    down in two steps.
    """
    kind = items.schema[item_id].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id {docs.schema[doc_id].dataType.simpleString()}, score long")
    for block in item_blocks(items, item_id, item_text, block_bytes):
        found = best_of_each_task(docs, doc_id, text, block, top).withColumn("part", F.spark_partition_id() % 64)
        for group in (["item", "part"], ["item"]):
            order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ids = docs.sparkSession.createDataFrame(list(enumerate(block.ids)), f"item int, item_id {kind}")
        out = out.unionByName(found.join(ids, "item").select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
