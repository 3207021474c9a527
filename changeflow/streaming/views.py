"""Materialized views that are incrementally maintained as their source tables change.

Each view mirrors its source tables and reads previous values from those mirrors. Before images in
the log may be missing or stale, and retracting them would make the view drift. The mirrors are laid
out for key lookups, so a batch reads roughly as much data as it changes.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions import json_values as js
from changeflow.functions.columns import all_of
from changeflow.model import IMAGES, TableSpec
from changeflow.operators.changelog import (
    DELETED,
    to_actions,
    to_actions_with_rejects,
    get_live_rows,
)
from changeflow.operators.rejects import reject_unless, rejected
from changeflow.operators.selection import project_images
from changeflow.operators.skew import skew_semi_join, skew_left_join
from changeflow.session import cached
from changeflow.sinks.tables import KeyedTable, MergeTable
from changeflow.sources.base import ChangeSource
from changeflow.sources.messages import JsonMessageSource, with_typed_images
from changeflow.streaming.job import Job
from changeflow.streaming.startup import EARLIEST, Capture, StartupMode

_WEIGHT_COLUMN = "_weight"


def _consolidate_weights(rows: DataFrame) -> DataFrame:
    """Sum the weights of identical rows and drop rows with a net weight of zero."""
    columns = [col(f"`{name}`") for name in rows.columns if name != _WEIGHT_COLUMN]
    return (
        rows.groupBy(*columns)
        .agg(F.sum(_WEIGHT_COLUMN).alias(_WEIGHT_COLUMN))
        .where(col(_WEIGHT_COLUMN) != 0)
    )


class GroupedSummary:
    """Maintain each group's row count (``rows``) and the sum, min, max and average of a column.

    Counts are stored per group and value, so a retracted minimum or maximum can be recomputed
    without rescanning the table. A batch rewrites only the affected groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: TableSpec,
        groups: Sequence[str],
        measure: str,
    ):
        self.table = table
        self.groups = list(groups)
        self.measure = measure
        self._mirror = KeyedTable(
            spark, f"{path}/mirror", table.key, lookup_by=table.key
        )
        self._value_counts = MergeTable(
            spark,
            f"{path}/value_counts",
            groups,
            _consolidate_weights,
            lookup_by=groups,
        )
        self._summary = KeyedTable(spark, f"{path}/summary", groups)

    def start(
        self, job: Job, source: ChangeSource, startup: StartupMode = EARLIEST
    ) -> StreamingQuery:
        """Start streaming from ``source``, or resume from the job's checkpoint."""
        snapshot, changes = startup.open_apart(job, source, self.table)
        key = self.table.key
        required_columns = list(dict.fromkeys([*key, *self.groups, self.measure]))

        def load_snapshot() -> None:
            self._mirror.load(
                to_actions(project_images(snapshot, required_columns, key), key)
            )
            self._summarize(0)

        return job.for_each_batch(
            to_actions_with_rejects(
                project_images(changes, required_columns, key), key
            ),
            self._update,
            [self._mirror, self._value_counts, self._summary],
            None if snapshot is None else load_snapshot,
        )

    def read(self) -> DataFrame:
        """Return the summary as of the last completed batch."""
        return self._summary.read()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        self._mirror.merge(batch, batch_id)
        self._summarize(batch_id)

    def _summarize(self, batch_id: int) -> None:
        delta = self._mirror.effect_of(batch_id).select(
            *self.groups, self.measure, _WEIGHT_COLUMN
        )
        self._value_counts.merge(delta, batch_id)

        affected_groups = self._value_counts.batch(batch_id).select(*self.groups)
        counts = self._value_counts.state(batch_id, among=affected_groups)
        weight = col(_WEIGHT_COLUMN)
        value = col(self.measure)
        total = F.sum(value * weight)
        summary = (
            # A group whose last row was removed has no counts, but still needs a tombstone.
            counts.unionByName(affected_groups, allowMissingColumns=True)
            .groupBy(*self.groups)
            .agg(
                F.sum(weight).alias("rows"),
                total.alias(f"{self.measure}_sum"),
                F.min(value).alias(f"{self.measure}_min"),
                F.max(value).alias(f"{self.measure}_max"),
                (total / F.sum(when(value.isNotNull(), weight))).alias(
                    f"{self.measure}_avg"
                ),
            )
        )
        self._summary.put(summary, batch_id, deleted=col("rows").isNull())


def _has_key(table: TableSpec) -> Column:
    """Check that a schemaless change has a non-null key (``before`` if deleted, else ``after``)."""
    image = when(col("op") == "d", col("before")).otherwise(col("after"))
    key_values = (
        js.cast_variant(js.member(image, name), table.schema[name].dataType)
        for name in table.key
    )
    return all_of(value.isNotNull() for value in key_values)


class JoinedView:
    """Maintain a left join of ``child`` to ``parent``, with the parent row in a ``parent`` struct.

    ``foreign_key`` lists the child columns that reference the parent's key; ``parent`` is null for
    unmatched rows. A batch rewrites the changed children and the children of changed parents.
    Skewed keys (parents with very many children) are distributed across multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        child: TableSpec,
        parent: TableSpec,
        foreign_key: Sequence[str],
    ):
        self.child = child
        self.parent = parent
        self.foreign_key = list(foreign_key)
        self._children = KeyedTable(
            spark, f"{path}/children", child.key, lookup_by=child.key
        )
        self._parents = KeyedTable(
            spark, f"{path}/parents", parent.key, lookup_by=parent.key
        )
        self._view = KeyedTable(spark, f"{path}/view", child.key, lookup_by=foreign_key)

    def start(
        self, job: Job, source: JsonMessageSource, startup: StartupMode = EARLIEST
    ) -> StreamingQuery:
        """Stream both tables in one pass over ``source``, or resume from the job's checkpoint."""
        is_child = source.is_table(self.child)
        changes = source.where(
            startup.open(job, source), is_child | source.is_table(self.parent)
        )
        has_key = when(is_child, _has_key(self.child)).otherwise(_has_key(self.parent))
        stream = reject_unless(changes, has_key, "no_key").select(
            "op",
            "position",
            "delivery_id",
            *IMAGES,
            is_child.alias("is_child"),
            rejected(),
        )
        return job.for_each_batch(
            stream, self._update, [self._children, self._parents, self._view]
        )

    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""
        return self._view.read()

    def _as_foreign_key(self) -> list[Column]:
        return [
            col(pk).alias(fk)
            for pk, fk in zip(self.parent.key, self.foreign_key, strict=True)
        ]

    def _affected_children(self, batch_id: int) -> DataFrame:
        changed_children = self._children.batch(batch_id)
        if batch_id == 0:
            return changed_children
        key = self.child.key
        changed_parents = self._parents.batch(batch_id).select(self._as_foreign_key())
        # Superseded row versions also match. This only recomputes extra children, and avoids
        # deduplicating all versions.
        view_rows = self._view.stored(batch_id - 1, near=changed_parents)
        matched_children = skew_semi_join(
            view_rows, changed_parents, self.foreign_key, spread_by=struct(*key)
        )
        affected_keys = changed_children.select(*key).union(
            matched_children.select(*key)
        )
        return self._children.state(batch_id, among=affected_keys)

    def _parents_of(self, children: DataFrame, batch_id: int) -> DataFrame:
        parent_keys = (
            children.select(self.foreign_key).toDF(*self.parent.key).distinct()
        )
        parents = get_live_rows(
            self._parents.state(batch_id, among=parent_keys if batch_id else None)
        )
        return parents.select(*self._as_foreign_key(), struct("*").alias("parent"))

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        for table, mirror in (self.child, self._children), (self.parent, self._parents):
            changes = batch.where(col("is_child") == (table is self.child))
            mirror.merge(
                to_actions(with_typed_images(changes, table), table.key), batch_id
            )
        with cached(self._affected_children(batch_id)) as children:
            parents = self._parents_of(children, batch_id)
            joined = skew_left_join(
                children, parents, self.foreign_key, struct(*self.child.key)
            )
            self._view.put(joined, batch_id, deleted=col(DELETED))


def _pack_actions(stream: DataFrame, table_name: str) -> DataFrame:
    """Nest a table's actions in a struct column so that multiple tables can share a stream."""
    action = struct(*(column for column in stream.columns if column != "rejected"))
    return stream.select(action.alias(table_name), "rejected")


def _unpack_actions(batch: DataFrame, table_name: str) -> DataFrame:
    return batch.where(col(table_name).isNotNull()).select(f"{table_name}.*")


class SqlView:
    """Maintain any deterministic SQL query over captured tables as add and retract rows.

    After each batch, the delta from the previous result is published as the next ``version``.
    Version 0 is the result over the snapshots alone. By default, the query is fully recomputed
    over the mirrors. These options describe the query so that it can be refreshed incrementally:

    * ``row_wise``: the query uses only filters, projections and unions. It runs only on the
      changed rows.
    * ``totals``: the query groups a row-wise result by ``independent_by``, and ``totals`` lists its
      remaining columns, all counts or sums. The first must be ``count(*)``, and none may be null.
      It also runs only on the changed rows.
    * ``independent_by`` alone: the query processes each partition of these columns independently,
      and they appear in every table and in the result. It runs only on the partitions that a
      batch affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        query: str,
        tables: Mapping[str, Capture],
        independent_by: Sequence[str] = (),
        row_wise: bool = False,
        totals: Sequence[str] = (),
    ):
        self.spark = spark
        self.query = query
        self.tables = tables
        self.row_wise, self.totals = row_wise, totals
        keys = {name: capture.table.key for name, capture in tables.items()}
        self._mirrors = {
            name: KeyedTable(spark, f"{path}/mirrors/{name}", key, lookup_by=key)
            for name, key in keys.items()
        }
        self._result = MergeTable(
            spark,
            f"{path}/result",
            independent_by,
            _consolidate_weights,
            lookup_by=independent_by,
        )

    def start(self, job: Job) -> StreamingQuery:
        """Start or resume streaming the tables, failing fast if the query is invalid."""
        snapshots, streams = {}, []
        for name, capture in self.tables.items():
            key = capture.table.key
            snapshot, changes = capture.startup.open_apart(
                job, capture.source, capture.table
            )
            if snapshot is None:
                snapshot = capture.source.read(self.spark, capture.table).limit(0)
            snapshots[name] = to_actions(snapshot, key)
            streams.append(_pack_actions(to_actions_with_rejects(changes, key), name))
        self._run({name: get_live_rows(df) for name, df in snapshots.items()})

        def load_snapshots() -> None:
            for name, mirror in self._mirrors.items():
                mirror.load(snapshots[name])
            self._replace(0, self._run(self._contents(0)))

        combined_stream = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
        )
        outputs = [*self._mirrors.values(), self._result]
        return job.for_each_batch(
            combined_stream, self._update, outputs, load_snapshots
        )

    def read(self) -> DataFrame:
        """Return the distinct rows of the current result, with their count in ``copies``."""
        return self._result.state().withColumnRenamed(_WEIGHT_COLUMN, "copies")

    def changes(self, since_version: int = 0) -> DataFrame:
        """Return the rows each version added (``is_add``) or retracted, counted in ``copies``."""
        weight = col(_WEIGHT_COLUMN)
        changelog = self._result.batches(since_version).select(
            col("_batch").alias("version"),
            (weight > 0).alias("is_add"),
            F.abs(weight).alias("copies"),
            "*",
        )
        return changelog.drop("_batch", _WEIGHT_COLUMN)

    def _run(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        query = self.query.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **tables)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        for name, mirror in self._mirrors.items():
            mirror.merge(_unpack_actions(batch, name), batch_id)
        if self.row_wise:
            self._result.merge(self._run_on_changes(batch_id), batch_id)
        elif self.totals:
            self._add_to_totals(batch_id)
        elif self._result.key:
            self._rerun_affected(batch_id)
        else:
            result = self._run(self._contents(batch_id))
            self._replace(batch_id, result, self._result.state(batch_id - 1))

    def _contents(self, version: int) -> dict[str, DataFrame]:
        return {name: mirror.read(version) for name, mirror in self._mirrors.items()}

    def _run_on_changes(self, version: int) -> DataFrame:
        """Run the query on a batch's added rows (weight 1) and retracted rows (weight -1)."""
        deltas = {
            name: mirror.effect_of(version) for name, mirror in self._mirrors.items()
        }

        def run_for_weight(weight: int) -> DataFrame:
            matches_weight = col(_WEIGHT_COLUMN) == weight
            tables = {
                name: df.where(matches_weight).drop(_WEIGHT_COLUMN)
                for name, df in deltas.items()
            }
            return self._run(tables).withColumn(
                _WEIGHT_COLUMN, lit(weight).cast("long")
            )

        return run_for_weight(1).union(run_for_weight(-1))

    def _add_to_totals(self, version: int) -> None:
        with cached(self._run_on_changes(version)) as changes:
            previous = self._result.state(version - 1, among=changes)
            weighted_sums = (
                F.sum(col(name) * col(_WEIGHT_COLUMN))
                .cast(previous.schema[name].dataType)
                .alias(name)
                for name in self.totals
            )
            groups = (
                previous.unionByName(changes)
                .groupBy(*self._result.key)
                .agg(*weighted_sums)
            )
            # A global aggregate (no GROUP BY) returns one row even for empty input.
            should_keep = (col(self.totals[0]) > 0) | (not self._result.key)
            self._replace(
                version,
                groups.where(should_keep).select(changes.columns[:-1]),
                previous,
            )

    def _rerun_affected(self, version: int) -> None:
        key = self._result.key
        delta_keys = (
            mirror.effect_of(version).select(key) for mirror in self._mirrors.values()
        )
        with cached(reduce(DataFrame.union, delta_keys).distinct()) as affected_keys:
            tables = {
                name: skew_semi_join(
                    df, affected_keys, key, struct(*self._mirrors[name].key)
                )
                for name, df in self._contents(version).items()
            }
            self._replace(
                version,
                self._run(tables),
                self._result.state(version - 1, affected_keys),
            )

    def _replace(
        self, version: int, rows: DataFrame, previous: DataFrame | None = None
    ) -> None:
        delta = rows.withColumn(_WEIGHT_COLUMN, lit(1).cast("long"))
        if previous is not None:
            delta = delta.unionByName(
                previous.withColumn(_WEIGHT_COLUMN, -col(_WEIGHT_COLUMN))
            )
        self._result.merge(delta, version)
