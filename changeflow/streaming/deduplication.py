"""Deduplication of an at-least-once MySQL change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.columns import all_of
from changeflow.operators.changelog import deduplicate_deliveries
from changeflow.operators.rejects import rejected
from changeflow.sinks.tables import BatchTable, MergeTable
from changeflow.sources.messages import MySqlMessageSource
from changeflow.streaming.job import Job

# Snapshot reads share one log position, so the message key is needed to identify a change.
_DEDUP_KEY = ["log_pos", "log_file", "log_row", "db", "table_name", "op", "msg_key"]


class DeduplicatedFeed:
    """An append-only feed that drops duplicates regardless of how late they arrive.

    A watermark cannot guarantee that, and a state store would have to hold every change ever seen.
    Deduplication keys are instead stored in a table that is looked up by log file. A duplicate has
    the same position as the original, so a batch reads only the keys for its own log files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.feed = BatchTable(spark, f"{path}/feed")
        self._seen = MergeTable(
            spark, f"{path}/seen", _DEDUP_KEY, lambda df: df, lookup_by=["log_file"]
        )

    def start(self, job: Job, source: MySqlMessageSource) -> StreamingQuery:
        """Start streaming from ``source``, or resume from the job's checkpoint."""
        changes = source.stream(job.spark).select(
            "db",
            "table_name",
            "position.*",
            "op",
            "msg_key",
            "delivery_id",
            "payload",
            rejected(),
        )
        return job.for_each_batch(changes, self._append_new, [self.feed, self._seen])

    def read(self) -> DataFrame:
        """Return all deduplicated changes written so far."""
        return self.feed.stored()

    def _append_new(self, changes: DataFrame, batch_id: int) -> None:
        deduped = deduplicate_deliveries(changes, _DEDUP_KEY).withColumnRenamed(
            "delivery_id", "msg_id"
        )
        if batch_id > 0:
            seen_keys = self._seen.stored(batch_id - 1, near=changes)
            keys_match = all_of(
                deduped[name].eqNullSafe(seen_keys[name]) for name in _DEDUP_KEY
            )
            deduped = deduped.join(seen_keys, keys_match, "left_anti")
        self.feed.append(deduped, batch_id)
        self._seen.merge(self.feed.batch(batch_id).select(*_DEDUP_KEY), batch_id)
