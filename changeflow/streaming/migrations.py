"""Mirroring of an entire MySQL server as its tables are created, altered, renamed and dropped."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions import json_values as js
from changeflow.model import IMAGES
from changeflow.operators import migration
from changeflow.operators.rejects import rejected
from changeflow.operators.schemas import TABLE_KEY, accept_schema_changes
from changeflow.sinks.tables import BatchTable, KeyedTable, VersionedTable
from changeflow.sources.messages import MySqlMessageSource
from changeflow.streaming.job import Job


class MigratingMirror:
    """A replica of every table on a server, with its current name and columns.

    Rows are stored as they were logged, keyed by row key and schema epoch, and are mapped to the
    current schema on read. A batch without DDL statements merges only its own changes.

    DDL can arrive after the changes that follow it in the log, so decoded changes are retained too.
    Changes in the epochs affected by a batch's DDL are merged again; other tables are untouched.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._changes = BatchTable(spark, f"{path}/changes", lookup_by=TABLE_KEY)
        self._statements = BatchTable(spark, f"{path}/statements")
        self._eras = VersionedTable(spark, f"{path}/eras")
        # Each batch's metadata (notes) records the version of the schema epochs used to merge it.
        self._rows = KeyedTable(spark, f"{path}/rows", migration.ENTRY_KEY)

    def start(
        self, job: Job, source: MySqlMessageSource, catalog: DataFrame
    ) -> StreamingQuery:
        """Start or resume streaming from ``source``, with initial schemas from ``catalog``."""
        messages = accept_schema_changes(source.stream(job.spark))
        images = (js.variant_to_json(col(image)).alias(image) for image in IMAGES)
        events = messages.select(
            *TABLE_KEY, "position", "delivery_id", "op", "ddl", *images, rejected()
        )
        outputs = [self._changes, self._statements, self._rows]
        return job.for_each_batch(events, partial(self._update, catalog), outputs)

    def read(self) -> DataFrame:
        """Return all rows and any changes that failed to apply; see ``migration.migrate_rows``."""
        batch_id = self._rows.last_batch()
        return migration.migrate_rows(
            self._rows.stored(batch_id), self._eras_after(batch_id)
        )

    def catalog(self) -> DataFrame:
        """Return the current columns of each table."""
        return migration.get_latest_catalog(self._eras_after(self._rows.last_batch()))

    def edits(self) -> DataFrame:
        """Return the parse result of each DDL clause, for auditing which ones were skipped."""
        return migration.schema_edits(self._statements.stored())

    def _eras_after(self, batch_id: int) -> DataFrame:
        return self._eras.batch(self._rows.notes(batch_id))

    def _update(self, catalog: DataFrame, events: DataFrame, batch_id: int) -> None:
        is_ddl = col("op") == "ddl"
        statements = events.where(is_ddl).select("db", "position", "delivery_id", "ddl")
        self._statements.append(statements.hint("rebalance"), batch_id)
        self._changes.append(events.where(~is_ddl).drop("ddl"), batch_id)

        version = previous_version = self._rows.notes(batch_id - 1)
        if previous_version is None or not self._statements.batch(batch_id).isEmpty():
            self._eras.publish(migration.build_schema_epochs(self.edits(), catalog))
            version = self._eras.last_batch()
        epochs = self._eras.batch(version)

        changes = migration.with_schema_epoch(self._changes.batch(batch_id), epochs)
        if previous_version not in (None, version):
            changed_ranges = migration.find_changed_log_ranges(
                self._eras.batch(previous_version), epochs
            )
            history = self._changes.stored(batch_id - 1, near=changed_ranges)
            changes = changes.unionByName(
                migration.with_schema_epoch(
                    migration.filter_by_log_ranges(history, changed_ranges), epochs
                )
            )
        self._rows.merge(migration.build_entries(changes), batch_id, notes=version)
