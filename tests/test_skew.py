"""Tests that skew handling spreads hot keys across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lit, spark_partition_id, struct, when

from changeflow.operators.skew import (
    SkewAwareWindow,
    broadcast_if_small,
    earlier,
    later,
    skew_left_join,
    broadcast_or_salted_join,
)
from tests.compare import get_physical_plan, collect_sorted

NUM_ROWS = 30_000


@pytest.fixture
def many_tasks(setting):
    setting("spark.sql.shuffle.partitions", 16)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    value = when(col("id") % 5 != 0, F.hash("id").cast("long"))
    return (
        spark.range(NUM_ROWS)
        .select(key, struct("id"), value)
        .toDF("key", "at", "value")
    )


def get_max_task_fraction(df) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_skew_aware_window_matches_standard_window_and_spreads_hot_keys(
    skewed, many_tasks
):
    value = col("value")
    actual_df = SkewAwareWindow(skewed, ["key"], "at").scan(
        skewed,
        total=earlier(F.sum, value),
        previous=earlier(F.max, struct("at", value)),
        least_ahead=later(F.min, value),
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.sum(value).over(preceding_window.orderBy("at")),
        lag(struct("at", value)).over(key_window.orderBy("at")),
        F.min(value).over(preceding_window.orderBy(desc("at"))),
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert (
        get_max_task_fraction(actual_df)
        < 0.17
        < 0.33
        < get_max_task_fraction(expected_df)
    )


def test_skew_aware_window_is_correct_when_planned_on_different_rows(skewed):
    window = SkewAwareWindow(skewed, ["key"], "at")
    sparse_df = skewed.where("key = 7 AND (at.id < 10 OR at.id > 29990)")
    counts_df = window.scan(sparse_df, before=earlier(F.sum, lit(1)))
    counts = [count for _, count in collect_sorted(counts_df, "at", "before")]
    assert counts == [None, *range(1, sparse_df.count())]


def test_skew_aware_window_shuffles_once_without_hot_keys(spark):
    df = spark.range(NUM_ROWS).withColumn("key", col("id") % 1000)
    result_df = SkewAwareWindow(df, ["key"], "id").scan(
        df, total=earlier(F.sum, col("id"))
    )
    assert get_physical_plan(result_df).count("Exchange") == 1


def test_skew_left_join_matches_left_join_and_spreads_hot_keys(
    spark, skewed, many_tasks
):
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    salted_df = skew_left_join(skewed, lookup_df, ["key"], col("at"))
    expected_df = skewed.join(lookup_df, "key", "left")
    assert collect_sorted(salted_df) == collect_sorted(expected_df)
    assert (
        get_max_task_fraction(salted_df)
        < 0.17
        < 0.33
        < get_max_task_fraction(expected_df)
    )


def test_broadcasts_only_tables_within_size_limit(spark, skewed, many_tasks):
    lookup_df = spark.range(500).toDF("key")
    broadcast_df, shuffled_df = (
        skewed.join(broadcast_if_small(lookup_df, limit), "key")
        for limit in (9999, 999)
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert broadcast_df.count() == shuffled_df.count()


def test_stream_static_join_is_salted_above_broadcast_limit(spark, tmp_path):
    df = spark.range(300).withColumn("key", col("id") % 3)
    df.write.parquet(f"{tmp_path}/rows")
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/rows")
    lookup_df = spark.range(2).selectExpr("id AS key", "-id AS found")
    writer = broadcast_or_salted_join(
        stream_df, lookup_df, ["key"], col("id"), max_bytes=0
    ).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/state"
    )
    writer.start(f"{tmp_path}/joined").awaitTermination()
    joined_df = spark.read.parquet(f"{tmp_path}/joined")
    assert collect_sorted(joined_df) == collect_sorted(
        df.join(lookup_df, "key", "left")
    )
