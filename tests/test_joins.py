"""Tests that skew-tolerant joins match Spark's built-in joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, spark_partition_id, when

from taxaloom.operators.joins import (
    anti_join,
    flag_present,
    lookup,
    full_outer_join,
    skew_left_join,
    semi_join,
    salted_lookup,
    update_from,
)
from tests.support import to_multiset, get_executed_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Lower the AQE thresholds so a few hundred kilobytes simulate an oversized partition on a cluster.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.shuffle.partitions": 64,
}


@pytest.fixture
def left(spark):
    return spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, ours string"
    )


@pytest.fixture
def right(spark):
    return spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, "z"), (None, "n")], "key long, theirs string"
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(300_000, numPartitions=16).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 5000)")
    )


def test_joins_match_builtin_joins(left, right):
    unique_df = right.filter("theirs != 'y'")
    assert to_multiset(lookup(left, unique_df, "key")) == to_multiset(
        left.join(unique_df, "key", "left")
    )
    assert to_multiset(skew_left_join(left, right, "key")) == to_multiset(
        left.join(right, "key", "left")
    )
    assert to_multiset(full_outer_join(left, unique_df, "key")) == to_multiset(
        left.join(unique_df, "key", "full")
    )
    assert to_multiset(semi_join(left, right, "key")) == to_multiset(
        left.join(right, "key", "left_semi")
    )
    assert to_multiset(anti_join(left, right, "key")) == to_multiset(
        left.join(right, "key", "left_anti")
    )


def test_null_keys_match_only_when_null_safe(left, right):
    match_flags = {
        row.ours: row.found
        for row in flag_present(left, right, "key", "found").collect()
    }
    assert match_flags == {"a": True, "b": True, "c": False, "d": False}
    assert (
        lookup(left, right, "key", null_safe=True).filter("ours = 'd'").first().theirs
        == "n"
    )


def test_update_overwrites_with_nulls_and_preserves_unmatched_rows(spark):
    target_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", 3)], "value string, key int"
    )
    updates_df = spark.createDataFrame(
        [(1, "new", 10), (2, None, 20), (4, "x", 40)], "key int, value string, more int"
    )
    assert to_multiset(update_from(target_df, updates_df, "key")) == to_multiset(
        [("new", 1, 10), (None, 2, 20), ("c", 3, None)]
    )


def test_splits_skewed_partition_when_right_side_is_grouped_by_join_key(
    configure, skewed
):
    configure(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    joined_df = lookup(skewed, skewed.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
    )


def test_splits_skewed_partition_on_right_side(spark, configure, skewed):
    configure(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    assert "skew=true" in get_executed_plan(
        skew_left_join(spark.range(6000).toDF("key"), skewed, "key").agg(F.max("id"))
    )


def test_salting_distributes_hot_key_without_aqe(spark, configure, skewed):
    configure(
        NO_BROADCAST_CONF
        | {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    )
    lookup_df = spark.range(4000).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    joined_df = salted_lookup(skewed, lookup_df, "key", spread_by=["id"])
    mismatch_count = count_if(
        ~col("value").eqNullSafe(when(col("key") < 4000, col("key") + 1))
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), mismatch_count.alias("wrong"))
        .collect()
    )
    assert sum(stats.rows for stats in partition_stats) == 300_000
    assert not any(stats.wrong for stats in partition_stats)
    assert max(stats.rows for stats in partition_stats) < 300_000 / 10


def test_spread_by_distributes_null_keys_across_partitions(spark, configure):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": False})
    df = spark.range(8000).withColumn("key", when(col("id") < 3, col("id")))
    joined_df = lookup(
        df, spark.range(2).selectExpr("id AS key", "id AS found"), "key", spread_by="id"
    )
    assert to_multiset(joined_df.dropna()) == to_multiset([(0, 0, 0), (1, 1, 1)])
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1200
    )
