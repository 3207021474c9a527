"""Streaming jobs that maintain a keyed replica of a single source table.

A snapshot is loaded once. Each batch is then reduced to its latest action per key and merged into a
:class:`KeyedTable`, while invalid records go to the job's quarantine. Actions carry their log
position, so the result is independent of delivery order, duplicates, batch boundaries and restarts.
"""

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_filter,
    map_keys,
    max_by,
    struct,
    transform_values,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changeflow.functions import json_values as js
from changeflow.model import TableSpec
from changeflow.operators.changelog import (
    DELETED,
    ORDER,
    to_actions_with_rejects,
    get_live_rows,
)
from changeflow.operators.normalize import Conversions, normalize_changes
from changeflow.operators.schemas import is_schema_change
from changeflow.sinks.tables import KeyedTable, MergeTable, TruncatableTable
from changeflow.sources.base import ChangeSource
from changeflow.streaming.job import Job
from changeflow.streaming.startup import EARLIEST, StartupMode

_EXTRA_FIELDS_COLUMN = "_other_members"


class Mirror:
    """A replica of ``table`` at ``path`` that applies inserts, updates and deletes."""

    def __init__(self, spark: SparkSession, path: str, table: TableSpec):
        self.table = table
        self.target: MergeTable = KeyedTable(spark, path, table.key)

    def start(
        self, job: Job, source: ChangeSource, startup: StartupMode = EARLIEST
    ) -> StreamingQuery:
        """Start streaming from ``source``, or resume from the job's checkpoint."""
        snapshot, changes = startup.open_apart(job, source, self.table)
        load_snapshot = None if snapshot is None else partial(self._load, snapshot)
        return job.for_each_batch(
            self._actions(changes), self._merge, [self.target], load_snapshot
        )

    def read(self) -> DataFrame:
        """Return the live rows as of the last committed batch."""
        return get_live_rows(self.target.state())

    def _actions(self, changes: DataFrame) -> DataFrame:
        return to_actions_with_rejects(changes, self.table.key)

    def _load(self, snapshot: DataFrame) -> None:
        self.target.load(self._actions(snapshot).drop("rejected"))

    def _merge(self, actions: DataFrame, batch_id: int) -> None:
        self.target.merge(actions, batch_id)


class NormalizedMirror(Mirror):
    """A mirror normalized to plain types, using the same rules for snapshot rows and changes."""

    def __init__(
        self, spark: SparkSession, path: str, table: TableSpec, conversions: Conversions
    ):
        super().__init__(spark, path, table)
        self.conversions = conversions

    def _actions(self, changes: DataFrame) -> DataFrame:
        return super()._actions(
            normalize_changes(changes, self.table, self.conversions)
        )


class WarehouseTable(Mirror):
    """A warehouse replica that ignores deletes or records them as soft deletes in ``delete_sign``.

    When deletes are ignored, a deleted key retains its last values. An update that changes the key
    still moves the row to the new key.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: TableSpec, load_deletes: bool
    ):
        super().__init__(spark, path, table)
        self.load_deletes = load_deletes

    def with_delete_signs(self) -> DataFrame:
        """Return the latest row per key, including soft-deleted rows that :meth:`read` omits."""
        flagged_rows = self.target.state().withColumn(
            "delete_sign", col(DELETED).cast("int")
        )
        return flagged_rows.drop(DELETED, ORDER)

    def _actions(self, changes: DataFrame) -> DataFrame:
        changes_to_load = (
            changes if self.load_deletes else changes.where(~col("op").eqNullSafe("d"))
        )
        return super()._actions(changes_to_load)


class TruncateAwareMirror(Mirror):
    """A mirror of a MySQL table that also applies ``TRUNCATE`` statements.

    The latest truncation is stored as a tombstone with a null key and hides all earlier rows.
    No data is physically deleted when it arrives, so it can safely arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str, table: TableSpec):
        super().__init__(spark, path, table)
        self.target = TruncatableTable(spark, path, table.key)

    def read(self) -> DataFrame:
        return self.target.read()

    def _actions(self, changes: DataFrame) -> DataFrame:
        is_truncate = is_schema_change() & col("ddl").rlike(r"(?i)\A\s*truncate")
        relevant_changes = changes.where(is_truncate | ~is_schema_change())
        actions = to_actions_with_rejects(
            relevant_changes, self.table.key, _truncates=is_truncate
        )
        is_row_change = ~col("_truncates")
        overrides = {
            n: when(is_row_change, col(n))
            for n in [*self.table.schema.names, "rejected"]
        }
        overrides[DELETED] = col(DELETED) | ~is_row_change
        return actions.withColumns(overrides).drop("_truncates")


class PartialUpdateMirror(Mirror):
    """A mirror of a table whose JSON updates contain only the key and the changed fields.

    Each column stores its latest value together with the log position of that write. An update
    writes only the fields it contains, including explicit nulls. Other changes write every column.
    """

    def __init__(self, spark: SparkSession, path: str, table: TableSpec):
        super().__init__(spark, path, table)
        self._values = [name for name in table.schema.names if name not in table.key]
        self.target = MergeTable(spark, path, table.key, self._last_per_column)

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumns({name: col(name)["value"] for name in self._values})
        )

    def _actions(self, changes: DataFrame) -> DataFrame:
        is_update = col("op") == "u"
        updated_fields = when(is_update, map_keys(js.members(col("logged_after"))))
        actions = to_actions_with_rejects(
            # An update applies only to its new key, regardless of its before image.
            changes.withColumn("before", when(~is_update, col("before"))),
            self.table.key,
            _written=coalesce(updated_fields, lit(self._values)),
        )
        versioned_columns = {
            name: when(
                array_contains("_written", name),
                struct(ORDER, when(~col(DELETED), col(name)).alias("value")),
            )
            for name in self._values
        }
        return actions.withColumns(versioned_columns).drop("_written")

    def _load(self, snapshot: DataFrame) -> None:
        # A partial update keeps some of a snapshot row's values, so it cannot supersede the row.
        self.target.append(self._actions(snapshot).drop("rejected"), 0)

    def _last_per_column(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.table.key).agg(
            *(max_by(name, col(name)[ORDER]).alias(name) for name in self._values),
            max_by(DELETED, ORDER).alias(DELETED),
            F.max(ORDER).alias(ORDER),
        )


class EvolvingMirror(Mirror):
    """A mirror of a JSON feed with automatic schema evolution; ``table`` declares only the key.

    A new JSON field adds a column that reads as null from older files, so no reload is needed.
    Columns are never dropped. They store JSON strings, because a field's type can also change.
    Once ``max_columns`` is reached, additional fields are stored in the ``_other_members`` map.
    """

    #: Source tables rarely have more columns. More field names imply that the names encode data.
    max_columns = 1000

    def read(self, schema_ddl: str | None = None) -> DataFrame:
        """Return the key and all discovered columns, or only those in ``schema_ddl``.

        Requested columns are cast to their declared types. Type mismatches and columns that never
        appeared are returned as null.
        """
        df = super().read()
        if schema_ddl is None:
            return df

        def parse_field(field_name: str) -> Column:
            column_name = self.column_for(field_name)
            extra_value = try_element_at(_EXTRA_FIELDS_COLUMN, lit(field_name))
            return try_parse_json(
                column_name if column_name in df.columns else extra_value
            )

        schema = StructType.fromDDL(schema_ddl)
        return df.select(
            *self.table.key,
            *(
                js.cast_variant(parse_field(f.name), f.dataType).alias(f.name)
                for f in schema
            ),
        )

    @staticmethod
    def column_for(field_name: str) -> str:
        """Return the name of the column that stores a JSON field.

        Field names are case-sensitive and column names are not, so any name that is not lowercase
        snake_case is sanitized and suffixed with the hex-encoded original.
        """
        if re.fullmatch(r"[a-z][a-z0-9]*(_[a-z0-9]+)*", field_name):
            return field_name
        return f"{re.sub('[^a-z0-9]', '', field_name.lower())}__{field_name.encode().hex()}"

    def _actions(self, changes: DataFrame) -> DataFrame:
        json_fields = when(~col(DELETED), js.members(col("logged_after")))
        return to_actions_with_rejects(changes, self.table.key, _members=json_fields)

    def _load(self, snapshot: DataFrame) -> None:
        raise ValueError(
            "a mirror without declared columns needs its snapshot reads in the feed"
        )

    def _members_with_columns(self, actions: DataFrame) -> list[str]:
        """Return fields that have a column, plus the most frequent others up to ``max_columns``."""
        columns = (
            [] if self.target.last_batch() is None else self.target.stored().columns
        )
        reserved_columns = [*self.table.key, DELETED, ORDER, _EXTRA_FIELDS_COLUMN]
        name_parts = (
            name.partition("__") for name in columns if name not in reserved_columns
        )
        known_fields = [
            bytes.fromhex(suffix).decode() if sep else name
            for name, sep, suffix in name_parts
        ]
        batch_fields = actions.select(explode(map_keys("_members")).alias("name"))
        counts = (
            batch_fields.where(~col("name").isin(*known_fields, *self.table.key))
            .groupBy("name")
            .count()
        )
        new_fields = counts.sort(desc("count"), "name").take(
            max(self.max_columns - len(known_fields), 0)
        )
        return known_fields + sorted(row.name for row in new_fields)

    def _merge(self, actions: DataFrame, batch_id: int) -> None:
        field_names = self._members_with_columns(actions)
        columns = {
            self.column_for(name): js.variant_to_json(
                try_element_at("_members", lit(name))
            )
            for name in field_names
        }
        extra_fields = map_filter(
            "_members", lambda name, _: ~name.isin(*field_names, *self.table.key)
        )
        columns[_EXTRA_FIELDS_COLUMN] = transform_values(
            extra_fields, lambda _, value: js.variant_to_json(value)
        )
        latest = self.target.combine(
            actions.select(*self.table.key, DELETED, ORDER, "_members")
        )
        self.target.append(latest.withColumns(columns).drop("_members"), batch_id)
