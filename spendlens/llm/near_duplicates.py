"""Near-duplicate documents by one-permutation min-hashing of word shingles.

Every shingle is hashed once. The range of hash values is cut into bins; the
smallest value of each bin is one signature entry, and an empty bin borrows
the entry of a bin picked by its own random order (optimal densification).
Bands of entries are bucket keys. Documents with equal shingle sets first
collapse to one, then each bucket proposes a star, every member against one
centre, so a bucket of n costs n - 1 pairs. Pairs are confirmed on the full
shingle sets. Members that a star leaves apart are compared with other centres
in further turns. Where a bucket then still holds several components, its
members outside the largest are compared with all others, so that no pair is
left out. Distinct sets carry numbers of their own meanwhile, so that texts
that share a document id stay apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.corpus import fresh_name, read_corpus
from spendlens.operators.components import connected_components
from spendlens.operators.hotkeys import splittable

BANDS, BAND_SIZE = 28, 5
BINS = BANDS * BAND_SIZE
#: Large buckets are compared in parts of about so many shingles.
PART_SHINGLES = 200_000
_RNG = np.random.default_rng(2024)
_BYTE = _RNG.integers(1, 2 ** 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: For each bin, the order in which it looks for a bin to borrow from.
_DONOR_RANK = np.argsort(_RNG.random((BINS, BINS)), axis=1).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones((2, 1), dtype=np.uint64)


def _powers(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, kept for the next text."""
    global _POWERS
    if _POWERS.shape[1] < n:
        steps = np.array([[_BASE], [pow(_BASE, -1, 2 ** 64)]], dtype=np.uint64)
        _POWERS = np.cumprod(np.hstack([np.ones((2, 1), np.uint64), np.repeat(steps, 2 * n, axis=1)]), axis=1, dtype=np.uint64)
    return _POWERS[:, :n]


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``size`` words.

    Words are runs of non-white-space, A-Z in lower case. A text of fewer
    words is one shingle; a null text or one without words has none.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(~_SPACE[raw], prepend=False, append=False))
    if not len(edges):
        return np.empty(0, dtype=np.uint64)
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * up[:-1], dtype=np.uint64)])
    words = _mix((sums[ends] - sums[starts]) * down[starts])
    size = min(size, len(words))
    hashes = words[:len(words) - size + 1]
    for k in range(1, size):
        hashes = _mix(hashes * np.uint64(_BASE) + words[k:len(words) - size + 1 + k])
    return np.unique(hashes)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a non-empty sorted shingle set, one per band."""
    # The values are sorted and bins are ranges of values, so a bin's first value is its smallest.
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins.astype(np.int64), prepend=-1))
    filled = bins[first].astype(np.int64)
    source = np.full(BINS, -1)
    source[filled] = first
    empty = np.flatnonzero(source < 0)
    if len(empty):
        source[empty] = first[_DONOR_RANK[np.ix_(empty, filled)].argmin(axis=1)]
    entries = shingles[source].reshape(BANDS, BAND_SIZE)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_SIZE):
        keys = _mix(keys * np.uint64(_BASE) + entries[:, k])
    return keys.view(np.int64)


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def signatures(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """(id, text_hash, n_shingles, set_key, bands) per document; key and bands are null for an empty set."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "text_hash": batch["text_hash"], "n_shingles": [len(s) for s in sets],
                "set_key": [set_key(s) if len(s) else None for s in sets],
                "bands": [band_keys(s) if len(s) else None for s in sets]})

    # Ids travel as text: next to a null, pandas would turn numbers into floats.
    return docs.select(F.col(doc_id).cast("string").alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")).mapInPandas(
        sign, "id string, text_hash long, n_shingles long, set_key binary, bands array<long>"
    ).withColumn("id", F.col("id").cast(dict(docs.dtypes)[doc_id]))


def distinct_sets(signed: DataFrame) -> DataFrame:
    """(set_key, id, bands, rep): each distinct shingle set, the smallest id that has it and a number ``rep`` for the set."""
    sets = signed.where(F.col("set_key").isNotNull() & F.col("id").isNotNull()).groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"))
    return sets.withColumn("rep", F.monotonically_increasing_id()).checkpoint()


def crowded_buckets(reps: DataFrame) -> DataFrame:
    """(bucket, rep, weight) of every bucket with several of the ``distinct_sets``.

    The weight of a set is the total size of its buckets; the text that others
    were copied from has most.
    """
    members = reps.select("rep", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    found = members.join(splittable(sizes), "bucket").checkpoint()
    weights = found.groupBy("rep").agg(F.sum("members").alias("weight"))
    return found.drop("members").join(weights, "rep").checkpoint()


def stars(members: DataFrame, turn: int) -> DataFrame:
    """(bucket, rep, centre, apart, more): the members of open buckets next to their bucket's centre.

    The heaviest member is the centre on the first turn; later each bucket
    draws one by lot. ``members`` holds (bucket, rep, weight, star). A bucket
    of one star is settled. Members of another star than the centre's are
    ``apart`` and to be compared with it; then the centre is done, and
    ``more`` tells whether the bucket has other pairs.
    """
    lot = F.col("weight") if turn == 0 else F.xxhash64("rep", "bucket", F.lit(turn))
    centres = (members.groupBy("bucket").agg(
        F.max(F.struct(lot.alias("lot"), "rep", "star")).alias("centre"), F.count("*").alias("size"),
        F.min("star").alias("least"), F.max("star").alias("most")).where("least < most"))
    return (members.join(splittable(centres), "bucket").where(F.col("rep") != F.col("centre")["rep"])
            .select("bucket", "rep", "weight", F.col("centre")["rep"].alias("centre"),
                    (F.col("star") != F.col("centre")["star"]).alias("apart"), (F.col("size") > 2).alias("more")))


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (low, high) pairs whose full sets share ``percent`` of their union at least."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            same = []
            for a, b in zip(batch["low_set"], batch["high_set"], strict=True):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                shared = len(a) + len(b) - len(np.union1d(a, b))
                same.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.loc[same, ["low", "high"]]

    low = sets.select(F.col("rep").alias("low"), F.col("shingles").alias("low_set"))
    high = sets.select(F.col("rep").alias("high"), F.col("shingles").alias("high_set"))
    return pairs.join(high, "high").join(low, "low").mapInPandas(compare, "low long, high long")


def joining_pairs(sets: list[np.ndarray], labels: np.ndarray, parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Positions of similar sets that join different labels, until no such pair is left.

    Sets in one part are compared only if there is no other part.
    """
    sizes, labels, across = np.array([len(s) for s in sets]), labels.copy(), len(np.unique(parts)) > 1
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    marked, found = np.zeros(sizes.sum(), dtype=bool), []
    for i in range(len(sets) - 1):
        low, high = np.minimum(sizes[i], sizes[i + 1:]), np.maximum(sizes[i], sizes[i + 1:])
        others = i + 1 + np.flatnonzero((labels[i + 1:] != labels[i]) & (100 * low >= percent * high) & (not across or parts[i + 1:] != parts[i]))
        if len(others):
            marked[codes[i]] = True
            starts = np.cumsum(sizes[others]) - sizes[others]
            shared = np.add.reduceat(marked[np.concatenate([codes[j] for j in others])], starts, dtype=np.int64)
            marked[codes[i]] = False
            for j in others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]:
                if labels[j] != labels[i]:
                    found.append((i, j))
                    labels[labels == labels[j]] = labels[i]
    return found


def remaining_links(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(low, high) links that join the components which still meet in a bucket.

    ``members`` holds (bucket, rep), ``groups`` (rep, component). A bucket
    beyond ``PART_SHINGLES`` is dealt into parts; two parts meet in a group of
    their own. Parts of its largest component, the bulk, don't meet each
    other, so a few stragglers in a large bucket cost one pass over it.
    """
    placed = members.join(groups, "rep", "left").select("bucket", "rep", F.coalesce("component", "rep").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    sizes = sets.select("rep", (F.octet_length("shingles") / 8).alias("size")).distinct()
    placed = placed.join(splittable(mixed.select("bucket")), "bucket").join(sizes, "rep").checkpoint()
    shares = placed.groupBy("bucket", "component").agg(F.sum("size").alias("size"))
    bulks = shares.groupBy("bucket").agg(F.sum("size").alias("total"), F.max(F.struct("size", "component")).alias("bulk"))
    large = F.col("total") > PART_SHINGLES
    bulks = bulks.select(
        "bucket", F.when(large, F.col("bulk.component")).alias("bulk"),
        F.when(large, F.ceil(F.col("bulk.size") / PART_SHINGLES)).otherwise(0).cast("int").alias("bulk_parts"),
        F.when(large, F.greatest(F.lit(1), F.ceil((F.col("total") - F.col("bulk.size")) / PART_SHINGLES))).otherwise(1).cast("int").alias("rest_parts"))
    in_bulk, lot = F.col("component").eqNullSafe(F.col("bulk")), F.xxhash64("rep")
    dealt = (placed.join(splittable(bulks), "bucket")
             .withColumn("part", F.when(in_bulk, F.pmod(lot, F.greatest("bulk_parts", F.lit(1))))
                         .otherwise(F.col("bulk_parts") + F.pmod(lot, "rest_parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.when(in_bulk, F.col("bulk_parts")).otherwise(0), F.col("bulk_parts") + F.col("rest_parts") - 1)))
             .select("bucket", "rep", "component", "part", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, parts = group["rep"].to_numpy(), group["part"].to_numpy()
        pairs = []
        if group["one"].iloc[0] == group["two"].iloc[0] or len(np.unique(parts)) > 1:
            pairs = joining_pairs([np.frombuffer(s, np.uint64) for s in group["shingles"]], pd.factorize(group["component"])[0], parts, percent)
        return pd.DataFrame([sorted((ids[i], ids[j])) for i, j in pairs], columns=["low", "high"])

    return dealt.join(sets, "rep").groupBy("bucket", "one", "two").applyInPandas(compare, "low long, high long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 5, percent: int = 80, turns: int = 3) -> DataFrame:
    """(id, text_hash, n_shingles, component, kept) per document.

    Two documents are linked when their shingle sets share ``percent`` of
    their union at least; a component is the smallest id that links lead to,
    and only that document is ``kept``. Texts without words link to nothing.
    Rows without an id keep a null component and are kept. Rows that share an
    id are judged by their own texts, which ``text_hash`` tells apart. A pair at exactly
    80 % misses every bucket with a probability of 0.00002. After ``turns``
    centres, what a bucket has left is compared pair by pair.
    """
    signed = signatures(docs, doc_id, text, shingle_words).checkpoint()
    reps = distinct_sets(signed)
    members = crowded_buckets(reps)

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series, keys: pd.Series) -> pd.Series:
        found = (shingle_set(t, shingle_words) for t in texts)
        return pd.Series([s.tobytes() if set_key(s) == bytes(key) else None for s, key in zip(found, keys, strict=True)], dtype=object)

    wanted = reps.select("id", "set_key", "rep").join(members.select("rep").distinct(), "rep", "left_semi")
    sets = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(wanted, "id")
            .select("rep", shingles("text", "set_key").alias("shingles")).where("shingles IS NOT NULL").checkpoint())
    placed, links = members.withColumn("star", F.col("rep")), None
    for turn in range(turns):
        met = stars(placed, turn).checkpoint()
        pairs = met.where("apart").select(F.least("rep", "centre").alias("low"), F.greatest("rep", "centre").alias("high")).distinct()
        found = confirm(pairs, sets, percent).checkpoint()
        links = found if links is None else links.union(found)
        # Members linked to one centre need no comparison with each other.
        ends = links.select(F.col("low").alias("rep"), F.col("high").alias("other")).union(links.select("high", "low"))
        nearest = ends.groupBy("rep").agg(F.min(F.least("rep", "other")).alias("star"))
        placed = (met.where("more").select("bucket", "rep", "weight").join(nearest, "rep", "left")
                  .withColumn("star", F.coalesce("star", "rep")))
    groups = connected_components(links, "low", "high").select(F.col("node").alias("rep"), "component")
    more = remaining_links(met.where("more").select("bucket", "rep"), groups, sets, percent).checkpoint()
    if not more.isEmpty():
        groups = connected_components(groups.toDF("low", "high").union(more), "low", "high").select(F.col("node").alias("rep"), "component")
    grouped = reps.select("set_key", "id", "rep").join(groups, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    smallest = grouped.groupBy("component").agg(F.min("id").alias("first_id"))
    named = grouped.join(splittable(smallest), "component").select("set_key", F.col("first_id").alias("component"))
    return (signed.drop("bands").join(named, "set_key", "left")
            .select("id", "text_hash", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates; of each group the smallest id stays.

    Rows repeated with their id and text count once. Of rows that share an id
    only those go whose own text is a copy; texts of one group that share its
    smallest id all stay.
    """
    gone_id, gone_hash = fresh_name(docs, "dropped_id"), fresh_name(docs, "dropped_hash")
    gone = near_duplicate_groups(docs, doc_id, text, shingle_words, percent).where(~F.col("kept")).select(
        F.col("id").alias(gone_id), F.col("text_hash").alias(gone_hash))
    # A range of one value is no key of the join: rows stay laid out by id alone, as the last step needs them.
    same = (F.col(doc_id) == F.col(gone_id)) & F.xxhash64(text).between(F.col(gone_hash), F.col(gone_hash))
    return docs.join(gone, same, "left_anti").dropDuplicates([doc_id, text])


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on pairs of words."""
    groups = near_duplicate_groups(read_corpus(spark, base_dir, "documents"), shingle_words=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")
