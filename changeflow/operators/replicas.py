"""Reconcile a replica with its source, and split a table into key ranges for copying."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    conv,
    count,
    count_if,
    first,
    lit,
    percentile_approx,
    pmod,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from changeflow.functions.columns import any_of, fields

# The quantile sketch stores doubles, which lose integer precision from 2^53, with gaps up to 2^10.
_EXACT_IN_DOUBLE, _DOUBLE_SPACING = 2**53, 2**10


def _union_source_and_replica(source: DataFrame, replica: DataFrame) -> DataFrame:
    return source.withColumn("_in_source", lit(True)).unionByName(
        replica.withColumn("_in_source", lit(False))
    )


def compute_repair_changes(
    source: DataFrame, replica: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute the inserts, updates and deletes that make ``replica`` match ``source``.

    The replica may have duplicate keys: ``copy_rows`` is its row count per key, and a count above
    one requires an update. Duplicates are aggregated rather than joined, so they cause no fan-out.
    """
    value_cols = [name for name in source.columns if name not in key]
    in_source = col("_in_source")
    row = struct(*value_cols)
    compared = (
        _union_source_and_replica(source, replica)
        .groupBy(*key)
        .agg(
            first(when(in_source, row), ignorenulls=True).alias("_source"),
            first(when(~in_source, row), ignorenulls=True).alias("_copy"),
            count_if(~in_source).alias("copy_rows"),
        )
    )
    source_row = col("_source")
    replica_row = col("_copy")
    op = when(replica_row.isNull(), "c").when(source_row.isNull(), "d").otherwise("u")
    return compared.where(
        (col("copy_rows") > 1) | ~source_row.eqNullSafe(replica_row)
    ).select(*key, op.alias("op"), *fields(source_row, value_cols), "copy_rows")


def compare_range_checksums(
    source: DataFrame, replica: DataFrame, key: str, width: int
) -> DataFrame:
    """Check whether both tables have the same rows, with duplicates, per range of ``width`` keys.

    Rows are never shuffled. Two 60-bit chunks of each row's SHA-256 digest are added to the range's
    checksums, or subtracted for replica rows. A range is in sync if its row counts match and both
    checksums are zero.
    """
    in_source = col("_in_source")
    row_json = to_json(array(*(col(name).cast("string") for name in source.columns)))
    digests = _union_source_and_replica(source, replica).select(
        (col(key) - pmod(col(key), lit(width))).alias("range_start"),
        in_source,
        sha2(row_json, 256).alias("_digest"),
    )

    def checksums_match(offset: int) -> Column:
        chunk = conv(substring("_digest", offset, 15), 16, 10).cast("long")
        return (
            F.sum(when(in_source, chunk).otherwise(-chunk).cast("decimal(28,0)")) == 0
        )

    source_count = count_if(in_source)
    replica_count = count_if(~in_source)
    return digests.groupBy("range_start").agg(
        source_count.alias("source_rows"),
        replica_count.alias("copy_rows"),
        (
            (source_count == replica_count) & checksums_match(1) & checksums_match(16)
        ).alias("in_sync"),
    )


def _range_number(key: str, upper_bounds: Sequence[int]) -> Column:
    bounds = lit(sorted(set(upper_bounds))[:-1]).cast("array<bigint>")
    return (array_size(F.filter(bounds, lambda bound: bound < col(key))) + 1).alias(
        "range_no"
    )


def _refine_boundaries(
    df: DataFrame, key: str, approx_bounds: Sequence[int]
) -> list[int]:
    """Resolve boundaries that were rounded to doubles to exact keys, using the keys near each.

    Keys are unique, so no more than about two thousand rows per boundary are collected.
    """
    exact_key = col(key).cast("decimal(20,0)")
    is_near_bound = any_of(
        F.abs(exact_key - bound) <= _DOUBLE_SPACING for bound in set(approx_bounds)
    )
    buckets = df.groupBy(
        _range_number(key, approx_bounds), when(is_near_bound, col(key))
    )
    max_keys, row_counts = zip(
        *sorted(row[2:] for row in buckets.agg(F.max(key), count("*")).collect())
    )
    ranks = np.cumsum(row_counts)
    num_ranges = len(approx_bounds)
    target_ranks = (
        math.ceil(ranks[-1] * i / num_ranges) for i in range(1, num_ranges + 1)
    )
    return [max_keys[np.abs(ranks - rank).argmin()] for rank in target_ranks]


def compute_key_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Split a table with a unique integer key into ``num_ranges`` ranges of nearly equal size.

    Boundaries come from a mergeable quantile sketch with an error of at most 1% of a range, so the
    table is never sorted or shuffled. A table with fewer keys than ranges gets one range per key.
    """
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    upper_bounds = (
        df.agg(percentile_approx(key, quantiles, accuracy=200 * num_ranges)).first()[0]
        or []
    )
    if any(abs(bound) >= _EXACT_IN_DOUBLE for bound in upper_bounds):
        upper_bounds = _refine_boundaries(df, key, upper_bounds)
    return df.groupBy(_range_number(key, upper_bounds)).agg(
        F.min(key).alias("low_id"),
        F.max(key).alias("high_id"),
        count("*").alias("row_count"),
    )
