"""Change feed metrics: progress, volume, lag, hot keys and delivery gaps."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    percentile_approx,
    spark_partition_id,
    struct,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)

from changeflow.functions.temporal import hour_start, period_number, utc_date
from changeflow.operators.changelog import affected_key
from changeflow.operators.schemas import TABLE_KEY
from changeflow.session import materialized, get_shuffle_partitions

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 KB per group.
_SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def get_resume_positions(changes: DataFrame) -> DataFrame:
    """Return each table's latest position and change time, and its lag behind the freshest one."""
    table_stats = changes.groupBy(*TABLE_KEY).agg(
        F.max("position").alias("position"),
        count("*").alias("messages"),
        F.max("changed_at").alias("newest_change_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.max("source_ts_ms").alias("newest_ms"),
    )
    table_stats = materialized(table_stats, "table-positions")
    max_source_ts_ms = table_stats.agg(F.max("newest_ms")).scalar()
    return table_stats.select(
        *TABLE_KEY,
        "position.*",
        "messages",
        "newest_change_at",
        "last_arrived_at",
        try_subtract(max_source_ts_ms, col("newest_ms")).alias("behind_ms"),
    )


def get_hourly_increments(changes: DataFrame) -> DataFrame:
    """Return each change's counter increments, keyed by table and UTC hour of source time."""
    counter_ops = {
        "snapshot_reads": "r",
        "inserts": "c",
        "updates": "u",
        "deletes": "d",
    }
    return changes.select(
        *TABLE_KEY,
        hour_start(col("changed_at")).alias("hour_start"),
        *(
            (col("op") == op).cast("int").alias(name)
            for name, op in counter_ops.items()
        ),
        octet_length("payload").alias("payload_bytes"),
    )


def changed_keys(changes: DataFrame) -> DataFrame:
    """Estimate distinct changed keys per table, for each UTC day and overall (period ``all``).

    The overall estimate merges the daily sketches, so each change is added to only one sketch.
    """
    daily_sketches = (
        changes.where(col("msg_key").isNotNull())
        .groupBy(*TABLE_KEY, utc_date(col("changed_at")).alias("day"))
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg(xxhash64("msg_key"), _SKETCH_BITS).alias("keys"),
        )
    )
    periods = explode(array(col("day").cast("string"), lit("all")))
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy(*TABLE_KEY, "period")
        .agg(
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("changed_keys"),
        )
    )


def _find_frequent_hashes(keys: DataFrame, min_share: float) -> list[int]:
    """Return up to ``4 / min_share`` hashes, including all whose share exceeds ``min_share``.

    Each task merges the sketches of a group of input partitions, and the estimates are summed. A
    sketch of this size only omits values found in less than ``min_share / 2`` of its own rows.
    """
    top_k = math.ceil(4 / min_share)
    sketch = call_function("approx_top_k", col("hash"), lit(top_k), lit(4 * top_k))
    group_id = spark_partition_id() % get_shuffle_partitions(keys.sparkSession)
    top_items = (
        keys.withColumn("group", group_id).groupBy("group").agg(sketch.alias("top"))
    )
    totals = (
        top_items.select(inline("top"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    return [row.item for row in totals.sort(desc("count")).take(top_k)]


def find_hot_keys(
    changes: DataFrame, key: Sequence[str], min_share: float
) -> DataFrame:
    """Find the keys with more than ``min_share`` of all changes, without shuffling every key.

    Frequent-items sketches select candidates with no false negatives. A second scan counts only
    those candidates, so the reported counts are exact.
    """
    keys = changes.select(struct(*affected_key(key)).alias("key"))
    keys = keys.withColumn("hash", xxhash64("key"))
    candidates = _find_frequent_hashes(keys, min_share)
    counts = keys.groupBy(
        when(col("hash").isin(candidates), col("key")).alias("key")
    ).count()
    return (
        counts.withColumn("total_changes", counts.agg(F.sum("count")).scalar())
        .where(
            col("key").isNotNull() & (col("count") > min_share * col("total_changes"))
        )
        .select("key.*", col("count").alias("estimated_changes"), "total_changes")
    )


def with_lag(changes: DataFrame) -> DataFrame:
    """Add ``lag_ms``, the delay from source time to delivery. Clock skew can make it negative."""
    return changes.withColumn(
        "lag_ms", try_subtract(unix_millis("arrived_at"), "source_ts_ms")
    )


def compute_capture_lag(
    changes: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate lag percentiles and the exact maximum per table and UTC arrival date."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("lag_ms", quantiles, _PERCENTILE_ACCURACY)
    return (
        with_lag(changes)
        .groupBy(*TABLE_KEY, utc_date(col("arrived_at")).alias("arrival_date"))
        .agg(
            count("*").alias("messages"),
            *(
                estimates[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ),
            F.max("lag_ms").alias("max_ms"),
        )
    )


def merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge spans at most ``max_gap`` apart for each ``table_name``, summing ``messages``.

    Spans that start in the same ``max_gap``-wide time bucket always merge, so they are
    pre-aggregated. The window then processes at most one row per bucket, regardless of volume.
    """
    gap_micros = max_gap // timedelta(microseconds=1)

    def aggregate_spans(df: DataFrame, group_id) -> DataFrame:
        return (
            df.withColumn("_group", group_id)
            .groupBy("table_name", "_group")
            .agg(
                F.min("span_start").alias("span_start"),
                F.max("span_end").alias("span_end"),
                F.sum("messages").alias("messages"),
            )
            .drop("_group")
        )

    window = Window.partitionBy("table_name").orderBy("span_start")
    prev_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = aggregate_spans(
        spans, period_number(col("span_start"), gap_micros)
    ).withColumn(
        "_after_gap", unix_micros("span_start") - unix_micros(prev_max_end) > gap_micros
    )
    return aggregate_spans(buckets, count_if("_after_gap").over(window))
