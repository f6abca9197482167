"""Nearest vectors by inner product with multi-probe p-stable hashing.

A table hashes a vector's direction to a bucket, so that lengths play no part
in what a bucket holds: the cells that a few Gaussian (2-stable)
projections fall into. A query visits buckets in the order of the estimated
probability that a neighbour of given similarity lies there, until those
visited hold it with a set probability. Buckets are packed into blocks of
bounded size; a block meets the queries that visit it, in blocks as well,
scores them exactly and passes on each query's best. The tables' candidates
are merged at the end.
"""

from __future__ import annotations

from itertools import product
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.corpus import read_corpus

#: Cells of a projection end here; the outer two are open.
BOUNDS = np.array([-0.85, 0.0, 0.85])
TABLES, PROJECTIONS = 2, 4
#: Neighbours from distant to close; visited buckets serve all of them.
SIMILARITIES = (0.3, 0.6, 0.9)
BLOCK_ROWS, QUERY_ROWS = 20_000, 5_000
_NORMAL = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))))
_CELLS = np.array(list(product(range(len(BOUNDS) + 1), repeat=PROJECTIONS)))


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(F.coalesce(x, F.lit(0.0))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class StableTables:
    """Random projections of vectors brought to length 1.

    A long vector can be among the best at a wide angle; the lowest
    of the similarities provides for it.
    """

    def __init__(self, dimension: int, seed: int = 5):
        self.axes = np.random.default_rng(seed).normal(size=(TABLES, dimension, PROJECTIONS))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table: [rows, tables]."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        cells = np.searchsorted(BOUNDS, np.einsum("nd,tdp->ntp", unit, self.axes), side="right")
        return cells @ (len(BOUNDS) + 1) ** np.arange(PROJECTIONS)[::-1]

    def probes(self, queries: np.ndarray, success: float) -> np.ndarray:
        """Which buckets each query visits: boolean [rows, tables, buckets]."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        middle = np.einsum("nd,tdp->ntp", unit, self.axes)
        visited = np.zeros((*middle.shape[:2], len(_CELLS)), dtype=bool)
        edges = np.concatenate([[-50.0], BOUNDS, [50.0]])
        for s in SIMILARITIES:
            cell = np.diff(_NORMAL((edges - s * middle[..., None]) / sqrt(1 - s * s)), axis=-1)
            chance = np.prod([cell[:, :, p, _CELLS[:, p]] for p in range(PROJECTIONS)], axis=0)
            order = np.argsort(-chance, axis=-1)
            ranked = np.take_along_axis(chance, order, axis=-1)
            enough = np.cumsum(ranked, axis=-1) - ranked < success
            here = np.zeros_like(visited)
            np.put_along_axis(here, order, enough, axis=-1)
            visited |= here
        return visited


def nearest_vectors(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    k: int = 20, success: float = 0.85) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` best found, without itself.

    Scores are inner products of the original vectors in double precision;
    ties go to the smaller id. Vectors that are null, zero, of another length
    than most or hold null or non-finite components take no part. ``success``
    is the estimated chance of finding a neighbour in one table.
    """

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector")).where(usable(F.col("vector")))

    rows, asked = clean(vectors), clean(queries)
    dimension = rows.agg(F.mode(F.size("vector"))).first()[0] or 1
    tables = StableTables(dimension)
    rows, asked = rows.where(F.size("vector") == dimension), asked.where(F.size("vector") == dimension)

    @F.pandas_udf("array<int>")
    def bucket(column: pd.Series) -> pd.Series:
        return pd.Series(list(tables.buckets(np.stack(column)))) if len(column) else pd.Series([], dtype=object)

    placed = rows.withColumn("buckets", bucket("vector"))
    # At most 256 buckets a table: a plan of which blocks hold each of them fits the driver.
    counts = placed.select(F.posexplode("buckets").alias("table", "bucket")).groupBy("table", "bucket").count().orderBy("table", "bucket").collect()
    blocks: dict[tuple[int, int], list[int]] = {}
    block, filled, table = 0, 0, 0
    for r in counts:
        if r["table"] != table or filled and filled + r["count"] > BLOCK_ROWS:
            block, filled, table = block + 1, 0, r["table"]
        parts = -(-r["count"] // BLOCK_ROWS)
        blocks[r["table"], r["bucket"]] = list(range(block, block + parts))
        block, filled = block + parts - 1, filled + r["count"] if parts == 1 else BLOCK_ROWS
    sizes = np.zeros(len(_CELLS), dtype=int)
    for r in counts:
        if r["table"] == 0:
            sizes[r["bucket"]] = r["count"]
    groups = max(1, -(-asked.count() // QUERY_ROWS))

    @F.pandas_udf("array<struct<block:int,bucket:int>>")
    def home(ids: pd.Series, buckets: pd.Series) -> pd.Series:
        return pd.Series([[{"block": (b := blocks[t, int(c)])[i % len(b)], "bucket": int(c)} for t, c in enumerate(cells)]
                          for i, cells in zip(ids, buckets, strict=True)])

    @F.pandas_udf("array<struct<block:int,visits:array<int>>>")
    def tour(column: pd.Series) -> pd.Series:
        tours = []
        for visited in tables.probes(np.stack(column), success) if len(column) else []:
            # A visit that may find fewer than k others goes on through the whole first table.
            visited[0] |= sizes[visited[0]].sum() <= k
            stops: dict[int, list[int]] = {}
            for t, c in np.argwhere(visited):
                for b in blocks.get((t, c), ()):
                    stops.setdefault(b, []).append(int(c))
            tours.append([{"block": b, "visits": c} for b, c in stops.items()])
        return pd.Series(tours, dtype=object)

    def search(held: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(visitors):
            ids, matrix, cells = held["id"].to_numpy(), np.stack(held["vector"]), held["bucket"].to_numpy()
            for at in range(0, len(visitors), 100):
                part = visitors.iloc[at:at + 100]
                scores = np.stack(part["vector"]) @ matrix.T
                for query, vector, visits, row in zip(part["id"], part["vector"], part["visits"], scores, strict=True):
                    open_ = np.zeros(len(_CELLS), dtype=bool)
                    open_[visits] = True
                    row[~open_[cells] | (ids == query)] = -np.inf
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    near = np.flatnonzero((row >= least - 1e-9 * abs(least)) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
                    # The same sum for each row, so that equal vectors tie exactly.
                    exact = (matrix[near] * vector).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    index = (placed.select("id", "vector", F.explode(home("id", "buckets")).alias("at"))
             .select("id", "vector", "at.*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("turn")))
    visits = (asked.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("turn"), F.explode(tour("vector")).alias("stop"))
              .select("id", "vector", "turn", "stop.*"))
    found = index.groupBy("block", "turn").cogroup(visits.groupBy("block", "turn")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_corpus(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
