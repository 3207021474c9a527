"""Parquet tables that are written incrementally, one batch at a time.

Each write goes to its own directory and becomes visible once a small commit file references it.
Readers never see a partial batch, and replayed batches are skipped. Nothing is overwritten, moved
or deleted, so the tables also work on object stores. Each table supports a single writer.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index, when
from pyspark.sql.types import StructType

from changeflow import storage
from changeflow.functions.columns import all_of, null_safe_semi_join
from changeflow.operators.changelog import (
    DELETED,
    ORDER,
    get_latest_per_key,
    get_live_rows,
)
from changeflow.sinks.layout import (
    build_bucket_filter,
    rebalance_for_write,
    sort_by_bucket,
    prune_partitions,
    with_partition_columns,
)

#: The first and last batch IDs covered by a committed directory.
BatchRange = tuple[int, int]
Scan = Callable[[Sequence[BatchRange]], DataFrame]

_FIRST_BATCH_RANGE = (0, 0)

# A page is Parquet's smallest unit of reading, so its size determines the cost of a point lookup.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1024}


class BatchTable:
    """An append-only table, optionally partitioned by the ``partition_by`` columns.

    Every ``fan_in`` batches, recent commits are compacted into one. This repeats at each higher
    tier, so readers open a logarithmic number of commits. With ``lookup_by``, files are clustered
    so that a lookup of a few values in those columns can skip the remaining data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        lookup_by: Sequence[str] = (),
        fan_in: int = 8,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.lookup_by = lookup_by
        self.fan_in = fan_in
        self.commit_log = f"{path}/_commits"

    def append(self, df: DataFrame, batch_id: int, notes: Any = None) -> None:
        """Append a batch with small JSON metadata (``notes``), unless it is already committed.

        The batch may add new columns to the schema.
        """
        tier_size = 1
        while batch_id and batch_id % (tier_size * self.fan_in) == 0:
            tier_size *= self.fan_in
        if tier_size > 1:
            recent = [
                span
                for span in self._spans(batch_id - 1)
                if span[0] >= batch_id - tier_size
            ]
            self._fold([span for span in recent if span != _FIRST_BATCH_RANGE])
        self._commit(df, (batch_id, batch_id), notes)

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by a single batch."""
        return self._scan([(batch_id, batch_id)])

    def batches(self, since: int = 0) -> DataFrame:
        """Return the rows written from batch ``since`` onward, with the batch ID in ``_batch``."""
        spans = [span for span in self._spans_as_written() if span[1] >= since]
        return self._scan(spans or self._spans(), numbered=True).where(
            col("_batch") >= since
        )

    def last_batch(self) -> int | None:
        """Return the latest batch ID, or ``None`` if the table has no commits."""
        spans = self._spans()
        return spans[-1][1] if spans else None

    def notes(self, upto: int | None = None) -> Any:
        """Return the latest batch's metadata, optionally as of ``upto``, or ``None`` if absent."""
        spans = self._spans(upto)
        return self._read_commit(spans[-1])["notes"] if spans else None

    def stored(
        self, upto: int | None = None, near: DataFrame | None = None, **folders: object
    ) -> DataFrame:
        """Return the stored rows, optionally as of a batch or from selected partitions.

        With ``near``, only the buckets for its ``lookup_by`` values are read. The result contains
        all matching rows and may include a few false positives.
        """
        return self._scan(self._spans(upto), within=self._buckets_of(near), **folders)

    def superseded(self) -> list[str]:
        """List the directories and commit files no longer needed by new readers or restarts.

        Deletion is left to the owner's retention tooling, which knows when old readers are done.
        """
        last_id = self.last_batch() or 0
        active_spans = {*self._spans(), *self._spans(last_id - 1), (last_id, last_id)}
        folders = {
            span: self._read_commit(span)["folders"] for span in self._all_spans()
        }
        in_use = {name for span in active_spans for name in folders.get(span, ())}
        stale_folders = sorted(
            {name for names in folders.values() for name in names} - in_use
        )
        stale_commits = (
            self._commit_file(span) for span in folders if span not in active_spans
        )
        return [*stale_commits, *(f"{self.path}/{name}" for name in stale_folders)]

    def _buckets_of(self, keys_df: DataFrame | None) -> Column | None:
        return (
            build_bucket_filter(keys_df, self.lookup_by)
            if keys_df is not None and self.lookup_by
            else None
        )

    def _commit_file(self, span: BatchRange) -> str:
        return f"{self.commit_log}/{span[0]}-{span[1]}"

    def _commit(self, df: DataFrame, span: BatchRange, notes: Any = None) -> None:
        if storage.exists(self.spark, self._commit_file(span)):
            return
        folder = f"_batches={span[0]}-{span[1]}-{uuid.uuid4().hex}"
        output_df, partition_columns = with_partition_columns(df, self.partition_by)
        output_df = rebalance_for_write(output_df, partition_columns)
        options = {}
        if self.lookup_by:
            output_df = sort_by_bucket(output_df, self.lookup_by)
            options = _SMALL_PAGE_OPTIONS
        writer = output_df.write.options(**options)
        writer.parquet(f"{self.path}/{folder}", partitionBy=partition_columns or None)
        schema = output_df.schema.jsonValue()
        commit = {
            "folders": [folder],
            "schema": schema,
            "columns": df.columns,
            "notes": notes,
        }
        storage.publish_json(self.spark, self._commit_file(span), commit)

    def _fold(self, spans: Sequence[BatchRange]) -> None:
        """Compact several commits into one that references their directories. No data is rewritten."""
        if len(spans) > 1:
            commit_path = self._commit_file((spans[0][0], spans[-1][1]))
            storage.publish_json(self.spark, commit_path, self._as_one_commit(spans))

    def _as_one_commit(self, spans: Sequence[BatchRange]) -> dict[str, Any]:
        commits = [self._read_commit(span) for span in spans]
        merged_fields = {
            field["name"]: field
            for commit in commits
            for field in commit["schema"]["fields"]
        }
        return {
            "folders": [name for commit in commits for name in commit["folders"]],
            "schema": {"type": "struct", "fields": list(merged_fields.values())},
            "columns": list(
                dict.fromkeys(name for commit in commits for name in commit["columns"])
            ),
            "notes": commits[-1]["notes"],
        }

    def _read_commit(self, span: BatchRange) -> dict[str, Any]:
        return storage.read_json(self.spark, self._commit_file(span))

    def _all_spans(self) -> list[BatchRange]:
        names = storage.list_names(self.spark, self.commit_log)
        return [
            (int(first), int(last))
            for first, last in (name.split("-") for name in names)
        ]

    def _spans(self, upto: int | None = None) -> list[BatchRange]:
        """Return the widest committed ranges that cover each batch exactly once, oldest first."""
        spans: list[BatchRange] = []
        for first, last in sorted(
            self._all_spans(), key=lambda span: (span[0], -span[1])
        ):
            if (upto is None or last <= upto) and (not spans or first > spans[-1][1]):
                spans.append((first, last))
        return spans

    def _spans_as_written(self) -> list[BatchRange]:
        """Return the committed ranges whose directories still store each batch separately."""
        return self._spans()

    def _scan(
        self,
        spans: Sequence[BatchRange],
        numbered: bool = False,
        within: Column | None = None,
        **folders: object,
    ) -> DataFrame:
        if not spans:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        commit = self._as_one_commit(spans)
        df = (
            self.spark.read.schema(
                StructType.fromJson(commit["schema"]).add("_batches", "string")
            )
            .option("basePath", self.path)
            .parquet(*(f"{self.path}/{name}" for name in commit["folders"]))
        )
        columns = commit["columns"]
        if numbered:
            columns.append(
                substring_index("_batches", "-", 1).cast("long").alias("_batch")
            )
        df = df if within is None else df.where(within)
        return prune_partitions(df, **folders).select(*columns)


class VersionedTable(BatchTable):
    """A table fully replaced by each run. Readers see the old version until the new one commits."""

    def publish(self, df: DataFrame, notes: Any = None) -> DataFrame:
        """Commit ``df`` and small JSON metadata (``notes``) as the next version and read it back."""
        last_version = self.last_batch()
        version = 0 if last_version is None else last_version + 1
        self._commit(df, (version, version), notes)
        return self.batch(version)

    def read(self, **folders: object) -> DataFrame:
        """Read the latest committed version."""
        return self._scan(self._spans()[-1:], **folders)


class DailyTable(VersionedTable):
    """A date-partitioned table in which each run replaces a range of dates."""

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        super().__init__(spark, path, [date_column])

    def replace(self, df: DataFrame, start_date: date, end_date: date) -> None:
        """Atomically replace the partitions from ``start_date`` through ``end_date`` with ``df``."""
        self.publish(df, notes=[start_date.isoformat(), end_date.isoformat()])

    def read(self, **folders: object) -> DataFrame:
        """Read each date from the latest run that covers it, skipping its older partitions."""
        date_col = col(self.partition_by[0])
        spans = self._spans()
        covering_versions = (
            when(date_col.between(*self._read_commit(span)["notes"]), span[0])
            for span in spans[::-1]
        )
        df = self._scan(spans, numbered=True, **folders)
        return df.where(col("_batch") == coalesce(*covering_versions)).drop("_batch")


class MergeTable(BatchTable):
    """A merge-on-read table whose state is ``combine`` applied to all merged rows.

    ``combine`` must be associative and commutative, and must process each ``key`` independently.
    A merge then writes only the combined batch, so its cost does not grow with the table.
    Compacting commits also combines their rows, so each row is rewritten a logarithmic number of
    times and readers open few directories. The first batch, which is usually a full load, is
    rewritten only by :meth:`compact`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        **layout: Any,
    ):
        super().__init__(spark, path, **layout)
        self.key = list(key)
        self.combine = combine

    def merge(self, df: DataFrame, batch_id: int, notes: Any = None) -> None:
        """Merge a batch into the table idempotently.

        A batch that is already combined can be passed directly to :meth:`append`.
        """
        self.append(self.combine(df), batch_id, notes)

    def state(
        self, upto: int | None = None, among: DataFrame | None = None, **folders: object
    ) -> DataFrame:
        """Return the merged state, optionally as of a batch or only for the keys in ``among``."""
        bucket_filter = (
            self._buckets_of(among) if set(self.lookup_by) <= set(self.key) else None
        )

        def scan(spans: Sequence[BatchRange]) -> DataFrame:
            df = self._scan(spans, within=bucket_filter, **folders)
            return df if among is None else null_safe_semi_join(df, among, self.key)

        return self._combined(self._spans(upto), scan)

    def compact(self, keep: Column | None = None) -> None:
        """Compact all data directories into one, so that reading the table is a plain scan.

        Combined rows that do not satisfy ``keep`` are dropped. This is a no-op if the table
        already consists of a single directory.
        """
        self._fold(self._spans(), keep)

    def _combined(self, spans: Sequence[BatchRange], scan: Scan) -> DataFrame:
        return self.combine(scan(spans)) if len(spans) > 1 else scan(spans)

    def _fold(self, spans: Sequence[BatchRange], keep: Column | None = None) -> None:
        if len(spans) > 1:
            combined_df = self._combined(spans, self._scan)
            span = (spans[0][0], spans[-1][1])
            notes = self._read_commit(spans[-1])["notes"]
            self._commit(
                combined_df if keep is None else combined_df.where(keep), span, notes
            )

    def _spans_as_written(self) -> list[BatchRange]:
        return sorted(span for span in self._all_spans() if span[0] == span[1])


class CounterTable(MergeTable):
    """A table with one row per key, whose non-key columns are summed across merges."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path, key, self._add_up)

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in self.key)
        return df.groupBy(*self.key).agg(*sums)


class KeyedTable(MergeTable):
    """A table with one row per key, maintained by merging upsert and delete actions.

    A deleted key is retained as a tombstone with its log position, so that an older, late-arriving
    update cannot restore the row. :meth:`compact` can purge expired tombstones.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], **layout):
        super().__init__(
            spark, path, key, lambda df: get_latest_per_key(df, key), **layout
        )

    def load(self, snapshot: DataFrame) -> None:
        """Write a snapshot's actions as batch 0, unless it is already committed.

        The actions are already unique per key, so they are written without a shuffle. Later
        batches supersede them.
        """
        self._commit(snapshot, _FIRST_BATCH_RANGE, notes="snapshot")

    def read(self, upto: int | None = None, **folders: object) -> DataFrame:
        """Return the table's rows, excluding tombstones."""
        return get_live_rows(self.state(upto, **folders))

    def put(self, df: DataFrame, batch_id: int, deleted: Column | None = None) -> None:
        """Upsert one row per key, or delete the key where ``deleted`` is true."""
        is_deleted = lit(False) if deleted is None else deleted
        order = lit(batch_id).cast("long")
        self.append(df.withColumns({DELETED: is_deleted, ORDER: order}), batch_id)

    def effect_of(self, batch_id: int) -> DataFrame:
        """Return the old (``_weight`` -1) and new (``_weight`` +1) rows for the keys in a batch."""
        states = {1: self.batch(batch_id)}
        if self._spans(batch_id - 1):
            states[-1] = self.state(batch_id - 1, among=states[1])
            states[1] = self.combine(states[-1].unionByName(states[1]))
        weighted_dfs = (
            get_live_rows(df).withColumn("_weight", lit(w)) for w, df in states.items()
        )
        return reduce(DataFrame.unionByName, weighted_dfs)

    def _combined(self, spans: Sequence[BatchRange], scan: Scan) -> DataFrame:
        if len(spans) < 2 or self._read_commit(spans[0])["notes"] != "snapshot":
            return super()._combined(spans, scan)
        # The anti join avoids shuffling the snapshot as long as the changed keys fit in a broadcast.
        unchanged_df = scan(spans[:1]).join(scan(spans[1:]), self.key, "anti")
        return super()._combined(spans[1:], scan).unionByName(unchanged_df)


class TruncatableTable(KeyedTable):
    """A keyed table in which a null-key tombstone marks a truncation, hiding all earlier rows."""

    def read(self, upto: int | None = None, **folders: object) -> DataFrame:
        return get_live_rows(self.state(upto, **folders).where(self._is_visible(upto)))

    def compact(self, keep: Column | None = None) -> None:
        """Compact and drop truncated rows. The marker is always kept to hide late-arriving rows."""
        keep_condition = lit(True) if keep is None else keep | self._is_truncation()
        super().compact(keep_condition & self._is_visible())

    def _is_truncation(self) -> Column:
        return all_of(col(name).isNull() for name in self.key)

    def _is_visible(self, upto: int | None = None) -> Column:
        truncated_at = (
            self.stored(upto).where(self._is_truncation()).agg(F.max(ORDER)).scalar()
        )
        return ~(col(ORDER) < truncated_at).eqNullSafe(True)
