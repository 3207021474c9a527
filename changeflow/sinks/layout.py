"""Partitioning and bucketing helpers for partition pruning and data skipping."""

from collections.abc import Sequence
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import StringType

from changeflow.functions.names import safe_directory_name

BUCKET_COLUMN = "_bucket"

_PARTITION_SUFFIX = "_folder"
_NUM_BUCKETS = 1 << 16
_MAX_RANGES_PER_SCAN = 256
# For smaller gaps, evaluating an extra range predicate per row costs more than skipping saves.
_MIN_BUCKET_GAP = 64


def with_partition_columns(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return ``rows`` prepared for partitioning by ``columns``, and the partition column names.

    String values can be empty, too long or invalid in a path. They are therefore stored in the
    data files, and a sanitized copy is used as the partition value.
    """
    string_columns = [
        name for name in columns if isinstance(rows.schema[name].dataType, StringType)
    ]
    sanitized = {
        name + _PARTITION_SUFFIX: safe_directory_name(col(name))
        for name in string_columns
    }
    partition_columns = [
        name + _PARTITION_SUFFIX if name in string_columns else name for name in columns
    ]
    return (rows.withColumns(sanitized) if sanitized else rows), partition_columns


def prune_partitions(rows: DataFrame, **partition_values: object) -> DataFrame:
    """Filter on partition column values so that other partitions are not scanned."""
    for name, value in partition_values.items():
        rows = rows.where(col(name) == lit(value))
        if name + _PARTITION_SUFFIX in rows.columns:
            rows = rows.where(
                col(name + _PARTITION_SUFFIX) == safe_directory_name(lit(value))
            )
    return rows


def rebalance_for_write(rows: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid a small file per task in every partition.

    Skewed partitions are still split across tasks.
    """
    return rows.hint("rebalance", *partition_columns) if partition_columns else rows


def _bucket(columns: Sequence[str]) -> Column:
    return pmod(
        xxhash64(*(col(name).cast("string") for name in columns)), lit(_NUM_BUCKETS)
    )


def sort_by_bucket(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort within partitions by the hash bucket of ``columns`` to cluster rows with equal keys."""
    return rows.withColumn(BUCKET_COLUMN, _bucket(columns)).sortWithinPartitions(
        BUCKET_COLUMN
    )


def build_bucket_filter(keys_df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate that covers every key in ``keys_df`` and enables Parquet page skipping.

    The predicate is an OR of bucket ranges that excludes the widest gaps between required buckets.
    """
    buckets = sorted(keys_df.agg(collect_set(_bucket(columns))).first()[0])
    gaps = [
        (start, end)
        for start, end in pairwise(buckets)
        if end > start + _MIN_BUCKET_GAP
    ]
    gaps = nlargest(_MAX_RANGES_PER_SCAN - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = sorted([*buckets[:1], *chain.from_iterable(gaps), *buckets[-1:]])

    def build_range_sql(bounds: list[int]) -> str:
        if len(bounds) == 2:
            return f"{BUCKET_COLUMN} >= {bounds[0]} AND {BUCKET_COLUMN} <= {bounds[1]}"
        middle = len(bounds) // 4 * 2
        return f"({build_range_sql(bounds[:middle])}) OR ({build_range_sql(bounds[middle:])})"

    return expr(build_range_sql(bounds) if bounds else "false")
