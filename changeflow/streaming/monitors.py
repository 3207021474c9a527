"""Streaming aggregations for monitoring a feed.

Neither job uses a watermark, because late messages must still be counted. State grows with the
number of tables and with elapsed time, not with message volume. It is too small to justify a state
store in every shuffle partition, so it is kept in the result table itself.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators.monitoring import get_hourly_increments, merge_spans
from changeflow.operators.rejects import filter_valid
from changeflow.operators.schemas import TABLE_KEY
from changeflow.sinks.tables import CounterTable, MergeTable
from changeflow.sources.messages import MySqlMessageSource, OracleMessageSource
from changeflow.streaming.job import Job


class HourlyCounts:
    """Change counts by operation type, per table and hour of source event time."""

    def __init__(self, spark: SparkSession, path: str):
        self.target = CounterTable(spark, path, [*TABLE_KEY, "hour_start"])

    def start(self, job: Job, source: MySqlMessageSource) -> StreamingQuery:
        """Increment the hourly counts with each batch's changes."""
        increments = get_hourly_increments(filter_valid(source.stream(job.spark)))
        writer = increments.writeStream.foreachBatch(self.target.merge)
        return job.start(writer, [self.target.commit_log])

    def read(self) -> DataFrame:
        """Return the counts as of the last committed batch."""
        return self.target.state()


class ActivitySessions:
    """Session windows of message arrivals per Oracle table, split at gaps over ``max_gap``."""

    def __init__(self, spark: SparkSession, path: str, max_gap: timedelta):
        self.target = MergeTable(
            spark, path, ["table_name"], partial(merge_spans, max_gap=max_gap)
        )

    def start(self, job: Job, source: OracleMessageSource) -> StreamingQuery:
        """Merge each message as a zero-length span, which may bridge two existing sessions."""
        spans = filter_valid(source.stream(job.spark)).select(
            col("full_name").alias("table_name"),
            col("arrived_at").alias("span_start"),
            col("arrived_at").alias("span_end"),
            lit(1).alias("messages"),
        )
        writer = spans.writeStream.foreachBatch(self.target.merge)
        return job.start(writer, [self.target.commit_log])

    def read(self) -> DataFrame:
        """Return the sessions as of the last committed batch, including open ones."""
        return self.target.state()
