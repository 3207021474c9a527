"""Skew-aware windows and joins that stay parallel when one key dominates the data.

Hot keys are detected by sampling. The sample only affects partitioning: every row is processed,
and the result does not depend on which keys are detected.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from changeflow.operators.changelog import ORDER
from changeflow.session import materialized, get_shuffle_partitions

# Each split of a hot key holds a quarter of an average task's rows, so tasks stay balanced.
_SPLITS_PER_TASK = 4
_SAMPLES_PER_SPLIT = 64
_SPLIT_COLUMN = "_piece"
_BROADCAST_THRESHOLD_BYTES = 32 << 20
_STREAM_SALT_BUCKETS = 32


def _sample_split_points(points: DataFrame) -> list[Row]:
    """Sample evenly spaced ``(key, order)`` split points for keys larger than an average partition.

    Returns at most about ``_SPLITS_PER_TASK`` points per shuffle partition, for any input size.
    """
    num_partitions = get_shuffle_partitions(points.sparkSession)
    row_count = points.count()
    if row_count == 0:
        return []
    sample_size = min(row_count, num_partitions * _SPLITS_PER_TASK * _SAMPLES_PER_SPLIT)
    stride = max(1, sample_size // (num_partitions * _SPLITS_PER_TASK))
    key_window = Window.partitionBy("key")
    ranked = points.sample(fraction=sample_size / row_count, seed=0).select(
        "*",
        row_number().over(key_window.orderBy("order")).alias("rank"),
        count("*").over(key_window).alias("sampled"),
    )
    split_points = ranked.where(
        (col("sampled") > sample_size / num_partitions) & (col("rank") % stride == 0)
    )
    return sorted(
        split_points.select("key", "rank", to_json(struct("key", "order"))).collect()
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding or following rows with the same key."""

    combine: Callable[[Column], Column]
    value: Column
    backward: bool

    def over(self, name: str, window: WindowSpec, order: str) -> Column:
        """Aggregate column ``name``. Null-``order`` rows are in the frame of every ordered row."""
        direction = asc_nulls_first if self.backward else desc_nulls_first
        frame = window.orderBy(direction(order)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self.combine(col(name)).over(frame)


def earlier(agg_func: Callable[[Column], Column], value: Column) -> RunningAggregate:
    """Aggregate ``value`` over a key's strictly preceding rows with ``F.sum``, ``F.min`` or ``F.max``."""
    return RunningAggregate(agg_func, value, backward=True)


def later(agg_func: Callable[[Column], Column], value: Column) -> RunningAggregate:
    """Aggregate ``value`` over a key's strictly following rows with ``F.sum``, ``F.min`` or ``F.max``."""
    return RunningAggregate(agg_func, value, backward=False)


class SkewAwareWindow:
    """Ordered running aggregates per key, with hot keys distributed across tasks.

    A standard window sends all rows of a key to one task. This class range-partitions a hot key's
    rows into splits by the order column. Each split is pre-aggregated and receives the partial
    aggregates of the other splits as one extra row, and the window then runs per split. Other keys
    have a single split each, so the data is shuffled once. To get the previous row, take the
    ``max`` of a struct that starts with the order column; for the next row, take the ``min``.
    """

    def __init__(self, reference_df: DataFrame, key: Sequence[str], order: str = ORDER):
        """Plan splits from ``reference_df``'s distribution. It is read twice and should be cheap."""
        self.key = list(key)
        self.order = order
        self._point = struct(xxhash64(*key).alias("key"), col(order).alias("order"))
        points = reference_df.select(self._point.alias("point")).select("point.*")
        self._cuts = _sample_split_points(points)
        self._cuts_type = ArrayType(points.schema)
        self._is_hot = xxhash64(*key).isin({point.key for point in self._cuts})

    @property
    def has_hot_keys(self) -> bool:
        """Whether any hot keys were detected. If so, :meth:`scan` reads its input twice."""
        return bool(self._cuts)

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column per aggregate. The order column must be non-null; ties break arbitrarily."""
        df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
        partition_columns = self.key
        if self.has_hot_keys:
            partition_columns = [*self.key, _SPLIT_COLUMN]
            df = self._with_pieces(df)
            df = df.unionByName(
                self._other_pieces(df, aggregates), allowMissingColumns=True
            )
        window = Window.partitionBy(*partition_columns)
        results = {
            name: agg.over(name, window, self.order) for name, agg in aggregates.items()
        }
        return (
            df.withColumns(results)
            .where(col(self.order).isNotNull())
            .drop(_SPLIT_COLUMN)
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        """Assign split IDs to hot-key rows by binary search, using one projection per step.

        Each step embeds only the split points it can probe, so each appears in the plan just once.
        """
        split_id = col(_SPLIT_COLUMN)
        df = df.withColumns(
            {"_point": when(self._is_hot, self._point), _SPLIT_COLUMN: lit(0)}
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            step = 1 << bit
            points_json = ",".join(
                point_json for _, _, point_json in self._cuts[step - 1 :: 2 * step]
            )
            split_points = from_json(lit(f"[{points_json}]"), self._cuts_type)
            in_upper_half = col("_point") >= get(
                split_points, shiftright(split_id, bit + 1)
            )
            df = df.withColumn(
                _SPLIT_COLUMN, when(in_upper_half, split_id + step).otherwise(split_id)
            )
        return df.drop("_point")

    def _other_pieces(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        partial_aggregates = (
            df.where(self._is_hot)
            .groupBy(*self.key, _SPLIT_COLUMN)
            .agg(
                *(
                    agg.combine(col(name)).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        window = Window.partitionBy(*self.key)
        return partial_aggregates.withColumns(
            {
                name: agg.over(name, window, _SPLIT_COLUMN)
                for name, agg in aggregates.items()
            }
        )


def skew_left_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], spread_by: Column
) -> DataFrame:
    """Left-join ``df`` to a ``lookup_df`` that has at most one row per key, salting hot keys.

    Rows with a hot key (which may be null) are salted by a hash of ``spread_by``, and only those
    keys' lookup rows are replicated. The ``on`` columns must have the same types on both sides.
    """
    for name in on:
        if dict(df.dtypes)[name] != dict(lookup_df.dtypes)[name]:
            raise ValueError(f"join column {name} has different types on its two sides")
    key_hash = xxhash64(*on)
    split_points = _sample_split_points(
        df.select(key_hash.alias("key"), lit(0).alias("order"))
    )
    if not split_points:
        return df.join(lookup_df, list(on), "left")
    # Use about one salt bucket per split, rounded to a power of two to limit the CASE branches.
    keys_by_salt_count = defaultdict(list)
    for hot_key, num_splits in Counter(point.key for point in split_points).items():
        keys_by_salt_count[1 << num_splits.bit_length()].append(hot_key)
    salt_count = coalesce(
        *(when(key_hash.isin(keys), n) for n, keys in keys_by_salt_count.items()),
        lit(1),
    )
    return _salted_join(df, lookup_df, on, spread_by, salt_count)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Column,
    salt_count: Column,
) -> DataFrame:
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], "left").drop("_salt")


def skew_semi_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], spread_by: Column
) -> DataFrame:
    """Semi-join ``df`` to ``lookup_df`` using null-safe equality, salting hot keys."""
    join_key = struct(
        *(col(name).try_cast(df.schema[name].dataType).alias(name) for name in on)
    )
    lookup_keys = lookup_df.select(
        join_key.alias("_key"), lit(True).alias("_wanted")
    ).distinct()
    joined_df = skew_left_join(
        df.withColumn("_key", join_key), lookup_keys, ["_key"], spread_by
    )
    return joined_df.where("_wanted").drop("_key", "_wanted")


def _is_broadcastable(df: DataFrame, max_bytes: int) -> bool:
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Column,
    max_bytes: int = _BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, broadcasting it if it fits in ``max_bytes``, else salting.

    A stream cannot be sampled for hot keys, so all of its keys get the same number of salt buckets.
    """
    if _is_broadcastable(lookup_df, max_bytes):
        return df.join(broadcast(lookup_df), list(on), "left")
    if df.isStreaming:
        return _salted_join(df, lookup_df, on, spread_by, lit(_STREAM_SALT_BUCKETS))
    return skew_left_join(df, lookup_df, on, spread_by)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = _BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Prepare a typically small table for a join with heavily skewed data.

    The table is broadcast only if its size as JSON is at most ``max_bytes``. A larger table is
    materialized, which gives a shuffle join whose skewed partitions Spark can split.
    """
    return (
        broadcast(df)
        if _is_broadcastable(df, max_bytes)
        else materialized(df, "join-side")
    )
