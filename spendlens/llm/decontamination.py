"""Benchmark passages inside documents, edited ones too, by the q-gram lemma.

An edit destroys at most q of a passage's q-grams, so a copy with k edits still
shares ``length - q + 1 - k * q`` of them, and they lie on neighbouring
diagonals (text position minus passage position). Shared q-grams are counted
in overlapping diagonal bands; only bands that reach the bound are aligned.
Passages too short for that bound are looked for by shorter q-grams. Runs of one
blank or sign count as a single one, and q-grams that a passage repeats don't count.

The benchmark is the query set: it goes to the tasks in blocks of bounded size,
one pass over the documents for each block, and no document is shuffled.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.corpus import fresh_name, read_corpus

Q, SHORT_Q = 12, 8
BLOCK_BYTES = 4_000_000
_BLANKS = bytes.maketrans(b"\t\n\r\v\f", b"     ")
_SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOUND = "array<struct<item_id:long,start:int,end:int,edits:int>>"


def plain_bytes(text: str | None) -> bytes:
    """UTF-8 in lower case, with plain blanks for white space. It has as many characters as the text."""
    # The dotted capital I is the one letter whose lower case has two characters.
    return (text or "").replace("\u0130", "i").lower().encode("utf-8", "replace").translate(_BLANKS)


def without_runs(plain: bytes) -> tuple[bytes, np.ndarray]:
    """The text with every run of one ASCII blank or sign cut to its first, and where the remaining bytes stood."""
    raw = np.frombuffer(plain, dtype=np.uint8)
    kept = np.flatnonzero(~(_SIGNS[raw] & (np.diff(raw, prepend=np.uint8(0)) == 0)))
    return raw[kept].tobytes(), kept


def gram_hashes(raw: bytes, q: int = Q) -> np.ndarray:
    """A 64-bit hash of every run of ``q`` bytes (8 to 16), from two overlapping 8-byte words."""
    n = len(raw) - q + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    words = np.ndarray((len(raw) - 7,), np.uint64, raw, strides=(1,))
    return words[:n] * np.uint64(0x9E3779B97F4A7C15) ^ words[q - 8:] * np.uint64(0xBF58476D1CE4E5B9)


def banded_edits(passage: bytes, text: bytes, band: int) -> tuple[int, int]:
    """Fewest edits between the whole passage and a stretch of ``text``, and where that ends.

    The stretch may begin at any of the first ``band`` positions, and the
    alignment stays within ``band`` diagonals.
    """
    if (at := text.find(passage)) >= 0:
        return 0, at + len(passage)
    p = np.frombuffer(passage, np.uint8)
    t = np.concatenate([np.frombuffer(text, np.uint8), np.zeros(max(0, len(p) + band - len(text)), np.uint8)])
    shift = np.arange(band)
    costs = np.zeros(band, dtype=np.int64)
    for j, byte in enumerate(p):
        step = costs + (t[j:j + band] != byte)
        step[:-1] = np.minimum(step[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(step - shift) + shift
    best = int(costs.argmin())
    return int(costs[best]), min(len(text), len(p) + best)


class PassageIndex:
    """The q-grams of one block of benchmark items; built where it is used."""

    def __init__(self, ids: list[int], passages: list[bytes], edit_rate: float, q: int = Q):
        self.ids, self.passages, self.q = ids, [without_runs(p)[0] for p in passages], q
        self.budget = np.array([int(len(p) * edit_rate) for p in self.passages], dtype=np.int64)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "grams"}

    def counted(self, hashes: np.ndarray, budget: int) -> np.ndarray:
        """Places of a passage's q-grams that occur in it once; of all, if too few do to stand the edits."""
        _, place, times = np.unique(hashes, return_index=True, return_counts=True)
        once = np.sort(place[times == 1])
        return once if len(once) > self.q * budget else np.arange(len(hashes))

    @cached_property
    def grams(self) -> tuple[np.ndarray, ...]:
        """Distinct hashes, their first row and row count, the rows' item and position, a bitmap of hashes, and least hits per item."""
        hashes = [gram_hashes(p, self.q) for p in self.passages]
        places = [self.counted(h, b) for h, b in zip(hashes, self.budget, strict=True)]
        flat = np.concatenate([h[at] for h, at in zip(hashes, places, strict=True)])
        order = np.argsort(flat, kind="stable")
        item = np.repeat(np.arange(len(hashes)), [len(at) for at in places])[order]
        place = np.concatenate(places)[order]
        distinct, first, count = np.unique(flat[order], return_index=True, return_counts=True)
        seen = np.zeros(1 << 22, dtype=bool)
        seen[distinct >> np.uint64(42)] = True
        return distinct, first, count, item, place, seen, np.array([len(at) for at in places]) - self.q * self.budget

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) in characters for every benchmark item that the text holds."""
        plain = plain_bytes(text)
        raw, kept = without_runs(plain)
        distinct, first, count, item, place, seen, bound = self.grams
        hashes = gram_hashes(raw, self.q)
        at = np.flatnonzero(seen.take((hashes >> np.uint64(42)).astype(np.intp), mode="clip")) if len(hashes) else []
        if not len(at):
            return []
        slot = np.minimum(np.searchsorted(distinct, hashes[at]), len(distinct) - 1)
        same = distinct[slot] == hashes[at]
        at, slot = at[same], slot[same]
        n = count[slot]
        rows = np.repeat(first[slot] - np.cumsum(n) + n, n) + np.arange(n.sum())
        items, diagonal = item[rows], np.repeat(at, n) - place[rows]
        step = self.budget[items] + 1
        # Each band spans two steps and begins one step after the last, so that any run of budget + 1 diagonals fits into one.
        band = np.floor_divide(diagonal, step)
        keys = np.concatenate([np.stack([items, band], 1), np.stack([items, band - 1], 1)])
        bands, hits = np.unique(keys, axis=0, return_counts=True)
        found: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for i, b in bands[hits >= bound[bands[:, 0]]]:
            passage, width = self.passages[i], int(self.budget[i]) + 1
            begin = int(b) * width
            # A copy may lack the passage's first bytes; fillers before the text stand in for them.
            stretch = bytes(max(0, -begin)) + raw[max(0, begin):max(0, begin + 2 * width + len(passage))]
            edits, end = banded_edits(passage, stretch, 2 * width)
            if edits <= self.budget[i]:
                stop = begin + end
                near = next((k for k in found if k[0] == i and abs(k[1] - stop) <= width), (i, stop))
                if near not in found or edits < found[near][3]:
                    begins, ends = kept[max(0, stop - len(passage))], kept[stop - 1] + 1
                    found[near] = (self.ids[i], *(len(plain[:at].decode("utf-8", "ignore")) for at in (begins, ends)), edits)
        return sorted(found.values())


def passage_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                   edit_rate: float = 0.06, block_bytes: int = BLOCK_BYTES) -> list[PassageIndex]:
    """The benchmark in indexes of about ``block_bytes`` text each.

    Items of under 12 bytes without runs, null ones included, can't be told from chance and
    are left out. ``edit_rate`` is the share of edited bytes that still counts
    as a copy; the lemma needs it to stay below 1/12.
    """
    items = benchmark.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where(F.octet_length("text") >= Q).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        passages = [(r["id"], p) for r in rows if len(p := without_runs(plain_bytes(r["text"]))[0]) >= Q]
        needs = [SHORT_Q if len(p) - Q + 1 <= Q * int(len(p) * edit_rate) else Q for _, p in passages]
        for q in (Q, SHORT_Q):
            if own := [x for x, need in zip(passages, needs, strict=True) if need == q]:
                found.append(PassageIndex(*map(list, zip(*own, strict=True)), edit_rate, q))
    return found


def passages_in(text: Column, blocks: list[PassageIndex]) -> Column:
    """Array of (item_id, start, end, edits) for the benchmark items in a text; empty for null and clean texts."""

    def searching(block: PassageIndex) -> Column:
        @F.pandas_udf(_FOUND)
        def search(texts: pd.Series) -> pd.Series:
            return pd.Series([[dict(zip(("item_id", "start", "end", "edits"), x, strict=True)) for x in block.find(t)] for t in texts])

        return search(text)

    return F.concat(F.array().cast(_FOUND), *[searching(b) for b in blocks])


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Drop every document that holds a benchmark item."""
    found = fresh_name(docs, "passages")
    return docs.withColumn(found, passages_in(F.col(text), passage_blocks(benchmark))).where(F.size(found) == 0).drop(found)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item: (doc_id, item_id, start, end, edits)."""
    blocks = passage_blocks(read_corpus(spark, base_dir, "benchmark"))
    docs = read_corpus(spark, base_dir, "documents")
    return docs.select("doc_id", F.explode(passages_in(F.col("text"), blocks)).alias("leak")).select("doc_id", "leak.*")
