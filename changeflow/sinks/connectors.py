"""Keyed sinks that write through a Spark connector with last-write-wins semantics.

These are targets for ``start_database_sync``, which sends each key at most once per batch and
never sends an older change after a newer one. Tasks can therefore write in any order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changeflow.operators.changelog import DELETED, ORDER, get_live_rows
from changeflow.operators.routing import keyed_message_columns
from changeflow.sinks.database import UpsertTarget


@dataclass(frozen=True)
class WarehouseConnector(UpsertTarget):
    """A warehouse table that upserts appended rows on its unique key.

    Deletes are flagged by setting ``delete_column`` to 1. If no delete column is configured,
    deletes are skipped and the deleted keys remain in the table.
    """

    key: Sequence[str]
    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    delete_column: str | None = None

    @property
    def takes_deletes(self) -> bool:
        return self.delete_column is not None

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        output_df = get_live_rows(changes_df)
        if self.takes_deletes:
            flagged_df = changes_df.withColumn(
                self.delete_column, col(DELETED).cast("int")
            )
            output_df = flagged_df.drop(DELETED, ORDER)
        output_df.write.save(format=self.format, mode="append", **self.options)


@dataclass(frozen=True)
class CompactedTopic(UpsertTarget):
    """A topic of keyed upserts and tombstones that matches the table after log compaction."""

    key: Sequence[str]
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    format: str = "kafka"

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        columns = get_live_rows(changes_df).columns
        messages_df = changes_df.select(
            *keyed_message_columns(self.topic, self.key, columns)
        )
        messages_df.write.save(format=self.format, mode="append", **self.options)
