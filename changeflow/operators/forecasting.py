"""Forecasts of a feed's change volume and per-key change probability.

Spark aggregates the log to integer counts before any floating-point arithmetic, so results are
deterministic regardless of how the input is partitioned.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_micros,
    when,
)

from changeflow.functions.temporal import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    timestamp_literal,
    period_number,
)
from changeflow.operators.changelog import deduplicate_deliveries, affected_key
from changeflow.operators.schemas import TABLE_KEY
from changeflow.session import materialized

_HOURS_PER_WEEK = 168

# An hourly count is a burst if it exceeds factor * (mean of the same hour in other weeks) + margin.
_BURST_FACTOR, _BURST_MARGIN = 3, 5

# Bursts recur at varying hours, so the forecast is at least this fraction of the mean load.
_MIN_LOAD_SHARE = 0.85

# Change count at which table-level and server-wide seasonality are weighted equally.
_SEASONALITY_PRIOR_COUNT = 5000

# Prior logistic regression weights: active keys are likely to change again, deleted keys are not.
_PRIOR_WEIGHTS = {
    "bias": -1.0,
    "activity": 0.5,
    "recent": 0.0,
    "idle": 0.0,
    "deleted": -3.0,
}


def _count_by_hour_of_week(
    changes: DataFrame, first_hour: Column, weeks: int
) -> DataFrame:
    """Count changes per table and hour of the week (``slot``).

    ``load`` is the total over the training weeks, ``steady`` is that total with the peak clipped
    to the burst threshold, and ``actual`` is the count in the following week.
    """
    training_hours = weeks * _HOURS_PER_WEEK
    hour, count = col("hour"), col("count")
    hourly = (
        changes.withColumn(
            "hour", period_number(col("changed_at"), MICROS_PER_HOUR) - first_hour
        )
        .where(hour.between(0, training_hours + _HOURS_PER_WEEK - 1))
        .groupBy(*TABLE_KEY, "hour")
        .count()
    )
    training_count = when(hour < training_hours, count).otherwise(0)
    non_peak_total = F.sum(training_count) - F.max(training_count)
    burst_threshold = ceil(_BURST_FACTOR * non_peak_total / (weeks - 1)) + _BURST_MARGIN
    return hourly.groupBy(
        *TABLE_KEY, (hour % _HOURS_PER_WEEK).cast("int").alias("slot")
    ).agg(
        F.sum(training_count).alias("load"),
        (non_peak_total + least(F.max(training_count), burst_threshold)).alias(
            "steady"
        ),
        F.sum(count - training_count).alias("actual"),
    )


def _hour_of_day() -> Column:
    return col("slot") % 24


def _day_of_week() -> Column:
    return (col("slot") / 24).cast("int")


def _seasonal_profile() -> Column:
    """Aggregate the slots' ``steady`` load by hour of day, by day of week and in total."""

    def sum_by_bucket(bucket: Column, num_buckets: int) -> Column:
        steady = col("steady")
        return array(
            *(F.sum(when(bucket == n, steady).otherwise(0)) for n in range(num_buckets))
        )

    return struct(
        sum_by_bucket(_hour_of_day(), 24).alias("hours"),
        sum_by_bucket(_day_of_week(), 7).alias("days"),
        F.sum("steady").alias("total"),
    )


def forecast_volume(
    changes: DataFrame, start: datetime, training_weeks: int
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts per table for the week after training.

    The forecast is the table's weekly load times an hour-of-day share times a day-of-week share.
    Bursts are clipped before the shares are estimated, and the shares of low-volume tables are
    shrunk toward the server-wide shares.
    """
    if training_weeks < 2:
        raise ValueError("telling bursts from rhythm takes at least two training weeks")
    first_hour = period_number(timestamp_literal(start), MICROS_PER_HOUR)
    slots = materialized(
        _count_by_hour_of_week(changes, first_hour, training_weeks), "weekly-slots"
    )
    # collect_list is bounded: a table has at most one slot per hour of the week at any volume.
    table_profiles = slots.groupBy(*TABLE_KEY).agg(
        _seasonal_profile().alias("own"),
        F.sum("load").alias("load"),
        map_from_entries(collect_list(struct("slot", "actual"))).alias("actuals"),
    )
    table, server = col("own"), col("server")
    table_weight = table["total"] / (table["total"] + _SEASONALITY_PRIOR_COUNT)

    def blend_shares(name: str, bucket: Column) -> Column:
        table_share, server_share = (
            get(profile[name], bucket) / profile["total"] for profile in (table, server)
        )
        return table_weight * table_share + (1 - table_weight) * server_share

    weekly_load = (
        greatest(table["total"], _MIN_LOAD_SHARE * col("load")) / training_weeks
    )
    forecast = (
        weekly_load
        * blend_shares("hours", _hour_of_day())
        * blend_shares("days", _day_of_week())
    )
    hour = first_hour + training_weeks * _HOURS_PER_WEEK + col("slot")
    return (
        table_profiles.where(col("load") > 0)
        .withColumn("server", slots.agg(_seasonal_profile().alias("server")).scalar())
        .withColumn("slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))))
        .select(
            *TABLE_KEY,
            timestamp_seconds(hour * 3600).alias("hour_start"),
            coalesce(try_element_at("actuals", "slot"), lit(0)).alias("actual"),
            forecast.alias("forecast"),
        )
    )


def _key_features(cutoff: datetime) -> Column:
    """Aggregate a key's changes before ``cutoff`` into features, or null if there are none.

    Counts are log-scaled and quantized in steps of 0.25 to keep feature cardinality low.
    """

    def log_scale(value: Column) -> Column:
        return floor(4 * log2(value)) / 4

    changed_at = col("changed_at")
    end = timestamp_literal(cutoff)
    before_cutoff = changed_at < end
    is_recent = before_cutoff & (
        changed_at >= timestamp_literal(cutoff - timedelta(days=7))
    )
    idle_days = (
        unix_micros(end) - unix_micros(F.max(when(before_cutoff, changed_at)))
    ) / MICROS_PER_DAY
    features = struct(
        lit(1.0).alias("bias"),
        log_scale(count_if(before_cutoff)).alias("activity"),
        log_scale(count_if(is_recent) + 1).alias("recent"),
        log_scale(idle_days + 1).alias("idle"),
        (max_by("op", when(before_cutoff, col("position"))) == "d")
        .cast("double")
        .alias("deleted"),
    )
    return when(count_if(before_cutoff) > 0, features)


def _fit_logistic(training_data: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with L2 regularization toward the prior weights.

    Each row of ``training_data`` is (features..., key count, changed key count).
    """
    prior = np.array(list(_PRIOR_WEIGHTS.values()))
    features = training_data[:, :-2]
    key_counts = training_data[:, -2]
    observed = training_data[:, -1]
    # Using an upper bound on the Hessian instead of the Hessian makes every step improve the fit.
    inverse_bound = np.linalg.inv(
        features.T @ (features * key_counts[:, None]) / 4 + np.eye(len(prior))
    )
    weights = prior
    for _ in range(500):
        expected = key_counts / (1 + np.exp(-features @ weights))
        weights = weights + inverse_bound @ (
            features.T @ (observed - expected) - (weights - prior)
        )
    return weights


def predict_change_probability(
    changes: DataFrame, key: Sequence[str], cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Predict the probability (``score``) that a key changes within ``horizon`` after ``cutoff``.

    Only keys changed before the cutoff are scored. The model is trained on labels from the last
    horizon before the cutoff, with features from earlier changes. Only counts per distinct feature
    vector are collected to the driver. ``changed`` is the actual outcome after the cutoff; it is
    returned for evaluation and does not affect the score.
    """
    changed_at = col("changed_at")

    def changed_in_horizon(start: datetime) -> Column:
        return bool_or(
            (changed_at >= timestamp_literal(start))
            & (changed_at < timestamp_literal(start + horizon))
        )

    events = changes.select(
        *affected_key(key), "position", "delivery_id", "op", "changed_at"
    )
    features = (
        deduplicate_deliveries(events)
        .groupBy(*key)
        .agg(
            count_if(changed_at < timestamp_literal(cutoff)).alias("past_changes"),
            changed_in_horizon(cutoff).alias("changed"),
            _key_features(cutoff).alias("_now"),
            _key_features(cutoff - horizon).alias("_then"),
            changed_in_horizon(cutoff - horizon).alias("_changed_then"),
        )
    )
    features = materialized(features.where(col("past_changes") > 0), "key-features")
    training_data = (
        features.where(col("_then").isNotNull())
        .groupBy(*(col("_then")[name] for name in _PRIOR_WEIGHTS))
        .agg(F.count("*"), count_if("_changed_then"))
    )
    weights = _fit_logistic(
        np.array(sorted(training_data.collect())).reshape(-1, len(_PRIOR_WEIGHTS) + 2)
    )
    logit = sum(
        col("_now")[name] * float(w) for name, w in zip(_PRIOR_WEIGHTS, weights)
    )
    return features.select(
        *key, "past_changes", "changed", (1 / (1 + exp(-logit))).alias("score")
    )
