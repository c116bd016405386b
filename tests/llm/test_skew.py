"""Tests that joins with a lookup too large to broadcast return the same rows while avoiding text sorts and hot-key skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from cohortwise import runtime
from cohortwise.llm.skew import join_lookup, prepare_join_side

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(autouse=True)
def large_lookups(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    for name, value in LARGE_TABLE_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_TABLE_SETTINGS:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    ("how", "ids"),
    [("inner", range(40)), ("left", range(100)), ("left_anti", range(40, 100))],
)
def test_large_lookup_uses_shuffled_hash_join_without_sort(spark, how, ids):
    texts = spark.range(100).selectExpr("id", "repeat('x', int(id)) AS text")
    joined = texts.join(prepare_join_side(spark.range(40)), "id", how)
    assert sorted(joined.collect()) == [(row_id, "x" * row_id) for row_id in ids]
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_hot_join_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    lookup = skewed_df.groupBy("key").agg(
        count("*").alias("weight"), F.min("id").alias("first")
    )
    joined = join_lookup(skewed_df, lookup, "key", spread_by="id")
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 18_000
