"""Connected components of large graphs by alternating stars.

Each round points every node's larger neighbours at the smallest node it can
see (large star), then does the same among smaller neighbours (small star).
Paths shrink geometrically, so a few rounds suffice, and the number of edges
never grows. Minima are pre-aggregated before each shuffle, and the joins that
hand them out let adaptive execution split a hub's links among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.hotkeys import splittable


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that ``links`` names; a component is its smallest node.

    Links are undirected. Rows with a null end are ignored; a node linked only
    with itself forms its own component. Needs a checkpoint folder, as the
    plan is cut after every round.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct().checkpoint()
    before = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("low").alias("component"))
        before = state


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low"))).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("lowest"))
    return (both.where(F.col("other") >= F.col("node")).join(splittable(lowest), "node")
            .select(F.col("other").alias("node"), F.col("lowest").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("low").alias("lowest"))
    pointed = edges.join(splittable(lowest), "node")
    return (pointed.select(F.col("low").alias("node"), F.col("lowest").alias("low"))
            .union(lowest.select("node", F.col("lowest").alias("low"))).distinct())
