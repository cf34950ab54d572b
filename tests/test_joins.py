"""Tests for join correctness and partition balance with skewed join keys."""

import pytest
from pyspark.sql import functions as F

from factlake.operators.joins import join_null_safe, lookup_join, tiled_join
from factlake.runtime import sizing
from factlake.runtime.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan, to_sorted_tuples


def test_null_keys_match_only_in_null_safe_join(spark):
    left = spark.sql("SELECT * FROM VALUES (1), (NULL) AS t(key)")
    right = left.selectExpr("key", "true AS found")
    assert to_sorted_tuples(join_null_safe(left, right, ["key"], "left")) == [
        (None, True),
        (1, True),
    ]
    assert to_sorted_tuples(lookup_join(left, right, ["key"], "left")) == [
        (None, None),
        (1, True),
    ]


def test_lookup_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(50_000).selectExpr("id", "if(id % 10 > 0, 0, id) AS key")
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.usefixtures("many_partitions")
def test_tiled_join_distributes_hot_key_across_partitions(spark):
    left = spark.range(400).selectExpr("if(id < 390, 0, id) AS key", "id AS a")
    right = left.withColumnRenamed("a", "b").filter("b % 5 = 0")
    joined_df = tiled_join(left, right, "key", tile_rows=10)
    assert_same_rows(joined_df, left.join(right, "key"))
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = materialize(spark.range(100))

    def get_join_plan():
        return get_executed_plan(
            spark.range(10).join(sizing.broadcast_if_small(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10)
    assert "BroadcastHashJoin" not in get_join_plan()
