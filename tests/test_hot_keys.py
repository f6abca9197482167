"""A hub with a third of all links is split among tasks; the graph is made up for the test."""

import pytest
from pyspark.sql import functions as F

from spendlens.operators import components

LOW_LIMITS = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
              "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture()
def low_limits(spark):
    before = {k: spark.conf.get(k, None) for k in LOW_LIMITS}
    for k, v in LOW_LIMITS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


@pytest.mark.parametrize("hub", [-1, 10 ** 9])
def test_links_of_a_hub_are_split(spark, low_limits, hub):
    pairs = spark.range(0, 100_000, 1, 16).select(
        F.when(F.col("id") % 3 == 0, hub).otherwise(F.col("id") - F.col("id") % 3).alias("a"), F.col("id").alias("b"))
    edges = pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).checkpoint()
    star = (components._large_star if hub < 0 else components._small_star)(edges)
    star.collect()
    assert "skew=true" in star._jdf.queryExecution().executedPlan().toString()


def test_components_around_a_hub(spark):
    pairs = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, 10 ** 9).otherwise(F.col("id") - F.col("id") % 3).alias("a"), F.col("id").alias("b"))
    found = components.connected_components(pairs, "a", "b")
    assert found.agg(F.count("*"), F.countDistinct("component"), F.min("component")).first()[:] == (3001, 1, 0)
