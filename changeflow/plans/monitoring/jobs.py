"""Jobs that compute change feed metrics, forecasts and alerts."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from changeflow.operators import anomalies, forecasting, monitoring
from changeflow.plans.site import USERS, JobContext
from changeflow.streaming.monitors import ActivitySessions, HourlyCounts

#: Start and length of the training window. Models are evaluated on the following week.
TRAINING_START = datetime(2023, 1, 2, tzinfo=UTC)
TRAINING_WEEKS = 3


def _drop_snapshot_reads(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(col("op") != "r")


def feed_resume_positions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save the latest binlog position of each MySQL table, for restarts and handoffs."""
    ctx = JobContext(spark, data_dir, work_dir)
    return ctx.publish(
        "positions", monitoring.get_resume_positions(ctx.mysql_changes())
    )


def stream_hourly_change_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly change counts per MySQL table, including all late-arriving data."""
    ctx = JobContext(spark, data_dir, work_dir)
    counts = HourlyCounts(spark, ctx.folder("hourly_counts"))
    counts.start(ctx.job, ctx.mysql).awaitTermination()
    return counts.read()


def stream_feed_activity_spans(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each Oracle table's deliveries; a gap over 30 minutes starts a new session."""
    ctx = JobContext(spark, data_dir, work_dir)
    sessions = ActivitySessions(
        spark, ctx.folder("spans"), max_gap=timedelta(minutes=30)
    )
    sessions.start(ctx.job, ctx.oracle).awaitTermination()
    return sessions.read()


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed keys per MySQL table, daily and overall, to size merges."""
    return monitoring.changed_keys(
        _drop_snapshot_reads(JobContext(spark, data_dir).mysql_changes())
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user keys with over 0.2% of all changes, which cause partition skew in a keyed sink."""
    return monitoring.find_hot_keys(
        JobContext(spark, data_dir).user_changes(), USERS.key, min_share=0.002
    )


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily percentiles of change-to-delivery latency for each MySQL table."""
    return monitoring.compute_capture_lag(
        _drop_snapshot_reads(JobContext(spark, data_dir).mysql_changes())
    )


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's hourly change volume per MySQL table, for sink capacity planning."""
    changes_df = _drop_snapshot_reads(JobContext(spark, data_dir).mysql_changes())
    return forecasting.forecast_volume(changes_df, TRAINING_START, TRAINING_WEEKS)


def key_change_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user row's probability of changing next week, to separate hot and cold rows."""
    return forecasting.predict_change_probability(
        JobContext(spark, data_dir).user_changes(),
        USERS.key,
        cutoff=TRAINING_START + timedelta(weeks=TRAINING_WEEKS),
        horizon=timedelta(weeks=1),
    )


def feed_anomaly_alerts(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Flag hourly anomalies that suggest mass deletes, runaway updates or capture failures.

    Covers the MySQL and Oracle feeds. Pass ``now`` when monitoring live feeds; otherwise an
    outage of both feeds cannot be detected.
    """
    ctx = JobContext(spark, data_dir)

    def label_changes(
        changes_df: DataFrame, feed: str, table_name: Column
    ) -> DataFrame:
        series_cols = lit(feed).alias("feed"), table_name.alias("table_name")
        time_cols = ["changed_at", "source_ts_ms", "arrived_at"]
        return _drop_snapshot_reads(changes_df).select(*series_cols, "op", *time_cols)

    mysql_df = label_changes(
        ctx.mysql_changes(), "mysql", concat_ws(".", "db", "table_name")
    )
    oracle_df = label_changes(ctx.oracle_changes(), "oracle", col("full_name"))
    return anomalies.detect_hourly_anomalies(mysql_df.union(oracle_df), now=now)
