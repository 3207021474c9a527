"""Sinks for text messages: JSON Lines, topic-partitioned Parquet, Kafka and the console.

Each accepts a DataFrame with a ``value`` column and optional ``topic``, ``key`` and ``rejected``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, json_tuple, when
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.json_values import lossless_json
from changeflow.sinks.folders import OutputFolder, is_rejected
from changeflow.streaming.job import Job


class MessageSink(Protocol):
    """Interface for streaming message sinks."""

    def start(self, job: Job, rows: DataFrame) -> StreamingQuery:
        """Start the streaming write, resuming from the job's checkpoint if one exists."""


def _value_or_reject(messages_df: DataFrame) -> Column:
    if "rejected" not in messages_df.columns:
        return col("value")
    return coalesce(lossless_json(col("rejected")), "value").alias("value")


class JsonLinesSink(OutputFolder):
    """A text file sink with one message per line. Rejected records are also JSON Lines."""

    file_format = "text"

    def _lay_out(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        output_df, partition_columns = super()._lay_out(rows)
        return (
            output_df.select(_value_or_reject(rows), *partition_columns),
            partition_columns,
        )

    def read(self) -> DataFrame:
        """Read the output lines into a ``value`` column."""
        return self._lines("output")

    def rejects(self) -> DataFrame:
        """Read quarantined rows as ``reason`` and the raw JSON ``record``."""
        reject_fields = json_tuple("value", "reason", "record").alias(
            "reason", "record"
        )
        return self._lines("quarantine").select(reject_fields)

    def _lines(self, outlet: str) -> DataFrame:
        lines_df = self.spark.read.text(self.path)
        is_empty = "outlet" not in lines_df.columns
        return (
            lines_df
            if is_empty
            else lines_df.where(col("outlet") == outlet).select("value")
        )


class ParquetTopicSink(OutputFolder):
    """A Parquet sink partitioned by topic, for deployments without a message broker.

    Set ``few_topics`` to skip the shuffle and write one file per task and topic.
    """

    def __init__(self, spark: SparkSession, path: str, few_topics: bool = False):
        super().__init__(spark, path, partition_by=["topic"])
        self.gathers = not few_topics


@dataclass(frozen=True)
class KafkaSink:
    """A Kafka sink that routes rejected records to the dead-letter topic ``reject_topic``.

    Requires Spark's Kafka connector on the classpath. Delivery is at least once. ``options`` are
    passed to the connector; prefix producer settings with ``kafka.``.
    """

    servers: str
    reject_topic: str = "rejects"
    options: Mapping[str, str] = field(default_factory=dict)

    def records(self, messages_df: DataFrame) -> DataFrame:
        """Convert messages to the schema expected by the Kafka connector."""
        topic = when(is_rejected(messages_df), self.reject_topic).otherwise(
            col("topic")
        )
        key_columns = ["key"] if "key" in messages_df.columns else []
        return messages_df.select(
            topic.alias("topic"), *key_columns, _value_or_reject(messages_df)
        )

    def start(self, job: Job, rows: DataFrame) -> StreamingQuery:
        """Stream each message to the topic in its ``topic`` column."""
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        return job.start(
            self.records(rows).writeStream.format("kafka").options(**options)
        )


@dataclass(frozen=True)
class ConsoleSink:
    """A debugging sink that prints the first ``rows_shown`` messages of each micro-batch."""

    rows_shown: int = 20

    def start(self, job: Job, rows: DataFrame) -> StreamingQuery:
        """Stream messages to the console."""
        writer = rows.select(_value_or_reject(rows)).writeStream.format("console")
        return job.start(writer.options(numRows=self.rows_shown, truncate=False))
