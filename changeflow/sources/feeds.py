"""Input feeds for records. Every feed supports both batch and streaming reads."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from changeflow import storage
from changeflow.session import get_shuffle_partitions

MESSAGE_SCHEMA = (
    "msg_id bigint, topic string, msg_key string, payload string, arrived_at timestamp"
)

_BATCH_BYTES_PER_PARTITION = 256 << 20

# By default Spark skips files that are more than a week older than the newest file it has read.
_UNLIMITED_FILE_AGE = "36500000d"


class Feed(Protocol):
    """A source of rows with a declared schema."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available records as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all existing and future records as a stream."""


@dataclass(frozen=True)
class FileFeed(Feed):
    """A feed that reads a single file, or a directory that receives new files.

    ``options`` are passed to Spark's reader. Unless they set a per-trigger limit, a stream processes
    its backlog in micro-batches sized by the session's shuffle partition count. Each batch then
    fits on the executors' disks, and a failure only requires reprocessing one batch. New files are
    read regardless of their modification time.
    """

    path: str
    schema: str = MESSAGE_SCHEMA
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, self.format, self.schema, **self.options)

    def stream(self, spark: SparkSession, bounded: bool = True) -> DataFrame:
        path = self.path
        options = {name.lower(): value for name, value in self.options.items()}
        options.setdefault("maxfileage", _UNLIMITED_FILE_AGE)
        if bounded and not any(name.endswith("pertrigger") for name in options):
            options["maxBytesPerTrigger"] = (
                get_shuffle_partitions(spark) * _BATCH_BYTES_PER_PARTITION
            )
        if storage.is_file(spark, path):
            # Streaming reads require a directory or glob, so build a glob matching only this file.
            parent, sep, filename = re.sub(
                r"[\\{}\[\]*?,]", r"\\\g<0>", path
            ).rpartition("/")
            path = f"{parent}{sep}{{{filename}}}"
        return spark.readStream.load(path, self.format, self.schema, **options)


@dataclass(frozen=True)
class CombinedFeed(Feed):
    """The union of several feeds that have the same columns and together form one log."""

    feeds: Sequence[Feed]

    def read(self, spark: SparkSession) -> DataFrame:
        return reduce(DataFrame.unionByName, (feed.read(spark) for feed in self.feeds))

    def stream(self, spark: SparkSession) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (feed.stream(spark) for feed in self.feeds)
        )


@dataclass(frozen=True)
class LineFeed(Feed):
    """A feed that reads text files with one JSON message per line.

    Lines have no sequence number, so ``msg_id`` is a hash: changes with the same log position are
    ordered deterministically but arbitrarily.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def _lines(self) -> FileFeed:
        return FileFeed(self.path, "value string", "text", self.options)

    @staticmethod
    def _messages(lines: DataFrame) -> DataFrame:
        return lines.select(
            xxhash64("_metadata.file_path", "value").alias("msg_id"),
            lit(None).cast("string").alias("topic"),
            lit(None).cast("string").alias("msg_key"),
            col("value").alias("payload"),
            col("_metadata.file_modification_time").alias("arrived_at"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(self._lines.read(spark))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._messages(self._lines.stream(spark))


@dataclass(frozen=True)
class KafkaFeed(Feed):
    """A feed of Kafka topics matching a pattern. Requires Spark's Kafka connector on the classpath.

    ``msg_id`` is the offset. Messages with the same key share a partition, so offsets order them.
    The ``Latest`` startup mode scans the topics once to find the head of the log. To skip that scan
    and consume only new messages, set the ``startingOffsets`` option to ``latest`` instead.
    """

    servers: str
    topic_pattern: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def reader_options(self) -> dict[str, str]:
        """The options passed to the Kafka connector."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribePattern": self.topic_pattern,
            "startingOffsets": "earliest",
            **self.options,
        }

    @staticmethod
    def messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to ``MESSAGE_SCHEMA``."""
        return records.select(
            col("offset").alias("msg_id"),
            "topic",
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("payload"),
            col("timestamp").alias("arrived_at"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.messages(spark.read.load(format="kafka", **self.reader_options))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.messages(
            spark.readStream.load(format="kafka", **self.reader_options)
        )
