"""The base interface for change data capture (CDC) sources."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from changeflow.model import TableSpec
from changeflow.operators.changelog import affected_key
from changeflow.sources.feeds import Feed

BINLOG_POSITION = ("log_file", "log_pos", "log_row")


@dataclass(frozen=True)
class ChangeSource(ABC):
    """A feed and the logic to decode it into a change DataFrame."""

    feed: Feed

    #: The leading fields of ``position`` that identify a commit.
    commit_fields: ClassVar[tuple[str, ...]] = BINLOG_POSITION

    @abstractmethod
    def decode(self, df: DataFrame) -> DataFrame:
        """Decode the feed's rows into a change DataFrame, including rejected records."""

    @abstractmethod
    def of_table(self, changes: DataFrame, table: TableSpec) -> DataFrame:
        """Return the changes for one table, with row images cast to its schema."""

    def record_key(self, table: TableSpec) -> Column:
        """Return the key of the row affected by a typed change, as a struct."""
        return struct(*affected_key(table.key))

    def where(self, changes: DataFrame, condition: Column) -> DataFrame:
        """Filter changes by log position or time."""
        return changes.where(condition)

    def read(self, spark: SparkSession, table: TableSpec | None = None) -> DataFrame:
        """Read all available changes as a batch, optionally for a single table."""
        changes = self.decode(self.feed.read(spark))
        return self.of_table(changes, table) if table else changes

    def stream(self, spark: SparkSession, table: TableSpec | None = None) -> DataFrame:
        """Read changes as a stream, optionally for a single table."""
        changes = self.decode(self.feed.stream(spark))
        return self.of_table(changes, table) if table else changes
