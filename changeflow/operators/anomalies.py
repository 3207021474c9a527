"""Hourly anomaly detection for change feeds, relative to each table's own baseline."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expm1,
    greatest,
    inline,
    lead,
    least,
    lit,
    log1p,
    percentile,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    when,
)

from changeflow.functions.temporal import (
    MICROS_PER_HOUR,
    timestamp_literal,
    period_number,
)
from changeflow.operators.monitoring import with_lag
from changeflow.session import materialized

#: The ``table_name`` used for feed-level aggregates.
ALL_TABLES = "*"

_SERIES = ["feed", "table_name"]

# The alert raised by a volume spike in each operation type.
_SPIKE_ALERT_BY_OP = {"d": "mass_delete", "u": "runaway_updates", "c": "insert_flood"}

# Lower bound on any series' spread: the standard deviation of the square root of a Poisson count.
_MIN_SPREAD = 0.5

# The 90th percentile of a normal variable's absolute value, in standard deviations.
_NORMAL_P90 = 1.645


def _compute_hourly_metrics(changes: DataFrame) -> DataFrame:
    """Compute the ``observed`` value and ``messages`` count per series, alert and hour."""
    event_hour, arrival_hour = (
        period_number(col(c), MICROS_PER_HOUR) for c in ("changed_at", "arrived_at")
    )
    hourly_totals = (
        with_lag(changes.where(event_hour.isNotNull()))
        .groupBy(
            *_SERIES, "op", event_hour.alias("made"), arrival_hour.alias("arrived")
        )
        .agg(
            count("*").alias("messages"),
            F.sum(log1p(greatest("lag_ms", lit(0)) / 1000)).alias("log_lag"),
        )
    )
    spike_alert = coalesce(
        *(when(col("op") == op, alert) for op, alert in _SPIKE_ALERT_BY_OP.items())
    )
    alert_hours = [
        (spike_alert, "made"),
        (lit("no_deliveries"), "arrived"),
        (lit("high_lag"), "arrived"),
    ]
    geometric_mean_lag = expm1(F.sum("log_lag") / F.sum("messages"))
    observed = when(col("alert") == "high_lag", geometric_mean_lag).otherwise(
        F.sum("messages")
    )
    alert_structs = array(
        *(struct(a.alias("alert"), col(hour).alias("hour")) for a, hour in alert_hours)
    )
    return (
        hourly_totals.withColumn(
            "table_name", explode(array("table_name", lit(ALL_TABLES)))
        )
        .select("*", inline(alert_structs))
        .groupBy(*_SERIES, "alert", "hour")
        .agg(observed.alias("observed"), F.sum("messages").alias("messages"))
    )


def _fill_missing_hours(metrics: DataFrame) -> DataFrame:
    """Zero-fill missing hourly counts on days when a series had at least one delivery.

    Days without deliveries are excluded, so even a long outage cannot become the baseline.
    """
    midnight = (col("hour") - pmod("hour", lit(24))).alias("midnight")
    active_days = (
        metrics.where(col("alert") == "no_deliveries")
        .select(*_SERIES, midnight)
        .distinct()
    )
    hour_spine = active_days.select(
        *_SERIES, explode(sequence("midnight", col("midnight") + 23)).alias("hour")
    ).withColumn("alert", explode(lit([*_SPIKE_ALERT_BY_OP.values(), "no_deliveries"])))
    return (
        metrics.unionByName(hour_spine, allowMissingColumns=True)
        .repartition(*_SERIES, "alert")
        .groupBy(*_SERIES, "alert", "hour")
        .agg(
            *(
                coalesce(F.max(name), lit(0)).alias(name)
                for name in ("observed", "messages")
            )
        )
    )


def _deviation() -> Column:
    alert = col("alert")
    observed = col("observed")
    expected = col("expected")
    return (
        when(alert == "high_lag", log1p(observed) - log1p(expected))
        .when(alert == "no_deliveries", sqrt(expected) - sqrt(observed))
        .otherwise(sqrt(observed) - sqrt(expected))
    )


def _with_baseline(metrics: DataFrame) -> DataFrame:
    """Add the hour-of-day median (``expected``) and a robust standard deviation (``spread``)."""
    series_keys = [*_SERIES, "alert"]
    hour_of_day_window = Window.partitionBy(*series_keys, pmod("hour", lit(24)))
    is_gap = (col("alert") == "no_deliveries") & (col("observed") == 0)
    spread = percentile(when(~is_gap, F.abs(_deviation())), 0.9)
    spread = greatest(
        spread.over(Window.partitionBy(*series_keys)) / _NORMAL_P90, lit(_MIN_SPREAD)
    )
    median = percentile("observed", 0.5).over(hour_of_day_window)
    return metrics.withColumn("expected", median).withColumn("spread", spread)


def _find_delivery_gaps(deliveries: DataFrame, end_hour: Column) -> DataFrame:
    """Return one row per run of consecutive ``hours`` without a delivery, up to ``end_hour``."""
    series_window = Window.partitionBy(*_SERIES, "alert")
    daily_profile = collect_set(
        struct(pmod("hour", lit(24)).alias("time"), "expected")
    ).over(series_window)
    gap_end = least(lead("hour").over(series_window.orderBy("hour")), end_hour)
    hour, gap_hours = col("hour"), col("hours")

    def add_expected(acc: Column, baseline: Column) -> Column:
        occurrences = ceil((gap_hours - pmod(baseline["time"] - hour, lit(24))) / 24)
        return acc + occurrences * baseline["expected"]

    return (
        deliveries.withColumn("day", daily_profile)
        .where(col("observed") > 0)
        .withColumn("hours", gap_end - hour - 1)
        .where(gap_hours > 0)
        .withColumn("hour", hour + 1)
        .withColumns(
            {"observed": lit(0.0), "expected": aggregate("day", lit(0.0), add_expected)}
        )
        .withColumn("messages", col("expected"))
        .drop("day")
    )


def detect_hourly_anomalies(
    changes: DataFrame,
    threshold: float = 4.0,
    min_messages: int = 10,
    now: datetime | None = None,
) -> DataFrame:
    """Return the hours in which a table, or an entire feed, deviates from its baseline.

    ``changes`` are inserts, updates and deletes with a ``feed`` column. The ``alert`` is one of
    ``mass_delete``, ``runaway_updates`` and ``insert_flood``, by event time, or ``no_deliveries``
    and ``high_lag`` (in seconds), by arrival time. A delivery gap is one alert spanning any number
    of ``hours``. An ongoing gap extends to ``now``, which defaults to the last arrival in any feed.

    ``expected`` is the median for that hour of day, summed over the alert's hours. ``score`` is a
    robust z-score, on a square-root scale for counts and a log scale for lag, so the anomalies
    themselves barely affect the baseline. Alerts involving fewer than ``min_messages`` messages
    are suppressed.

    Only the first aggregation scans individual messages. Later steps use per-table hourly rollups.
    """
    metrics = materialized(_compute_hourly_metrics(changes), "hourly-measurements")
    is_delivery = col("alert") == "no_deliveries"
    last_arrival = metrics.where(is_delivery).agg(F.max("hour")).scalar()
    end_hour = (
        period_number(timestamp_literal(now), MICROS_PER_HOUR) if now else last_arrival
    )

    hourly_stats = _with_baseline(_fill_missing_hours(metrics))
    hourly_spans = hourly_stats.where(~is_delivery).withColumn("hours", lit(1))
    spans = hourly_spans.unionByName(
        _find_delivery_gaps(hourly_stats.where(is_delivery), end_hour)
    )
    scored = spans.withColumn("score", _deviation() / col("spread"))
    return scored.where(
        (col("score") >= threshold) & (col("messages") >= min_messages)
    ).select(
        *_SERIES,
        timestamp_seconds(col("hour") * 3600).alias("hour_start"),
        "hours",
        "alert",
        *(F.round(name, 3).alias(name) for name in ("observed", "expected", "score")),
    )
