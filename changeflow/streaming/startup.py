"""Startup modes that determine where a job starts reading the change log."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changeflow.functions.columns import any_of
from changeflow.functions.temporal import timestamp_literal
from changeflow.model import TableSpec
from changeflow.operators import positions
from changeflow.sources.base import ChangeSource
from changeflow.sources.messages import JsonMessageSource
from changeflow.sources.snapshots import Snapshot
from changeflow.streaming.job import Job


class StartupMode(Protocol):
    """Strategy for choosing a job's start position."""

    def open(
        self, job: Job, source: ChangeSource, table: TableSpec | None = None
    ) -> DataFrame:
        """Return the change stream from the start position, for one table or all tables."""

    def open_apart(
        self, job: Job, source: ChangeSource, table: TableSpec
    ) -> tuple[DataFrame | None, DataFrame]:
        """Like :meth:`open`, but return the batch snapshot (or None) and the stream separately."""
        return None, self.open(job, source, table)


@dataclass(frozen=True)
class Earliest(StartupMode):
    """Read the entire feed. Suitable for feeds that begin with their own snapshot read events."""

    def open(
        self, job: Job, source: ChangeSource, table: TableSpec | None = None
    ) -> DataFrame:
        return source.stream(job.spark, table)


@dataclass(frozen=True)
class Initial(StartupMode):
    """Load a snapshot, then stream the log from the snapshot position with no gap or overlap.

    Mirrors load the snapshot before starting the stream. In a feed, it is part of the first
    micro-batch and therefore covered by the checkpoint. Either way, a restart does not reread it.
    Set ``whole_log`` if the log starts at the snapshot, so that every change is applied.
    """

    snapshot: Snapshot
    whole_log: bool = False

    def open(
        self, job: Job, source: ChangeSource, table: TableSpec | None = None
    ) -> DataFrame:
        if table is None and isinstance(source, JsonMessageSource):
            return InitialTables([self.snapshot]).open(job, source)
        return self.snapshot.followed_by(
            self._log(job, source, table or self.snapshot.table)
        )

    def open_apart(
        self, job: Job, source: ChangeSource, table: TableSpec
    ) -> tuple[DataFrame, DataFrame]:
        log = self._log(job, source, table)
        return self.snapshot.changes_like(log), log

    def _log(self, job: Job, source: ChangeSource, table: TableSpec) -> DataFrame:
        log = source.stream(job.spark, table)
        positions.validate_position(self.snapshot.resume_at, log)
        is_after_snapshot = positions.at_or_after(self.snapshot.resume_at)
        return log if self.whole_log else source.where(log, is_after_snapshot)


@dataclass(frozen=True)
class InitialTables(StartupMode):
    """:class:`Initial` for multiple tables in one JSON feed, each from its own snapshot position.

    The feed is read once. Changes to tables without a snapshot are filtered out.
    """

    snapshots: Sequence[Snapshot]

    def open(
        self, job: Job, source: JsonMessageSource, table: TableSpec | None = None
    ) -> DataFrame:
        log = source.stream(job.spark)
        for snapshot in self.snapshots:
            positions.validate_position(snapshot.resume_at, log)
        is_after_snapshot = any_of(
            source.is_table(snapshot.table) & positions.at_or_after(snapshot.resume_at)
            for snapshot in self.snapshots
        )
        snapshot_streams = (
            snapshot.changes_like(log, streaming=True) for snapshot in self.snapshots
        )
        changes = reduce(
            DataFrame.union, snapshot_streams, source.where(log, is_after_snapshot)
        )
        return source.of_table(changes, table) if table else changes


@dataclass(frozen=True)
class TakeSnapshot(StartupMode):
    """Like :class:`Initial`, but snapshot the live table when the job first starts.

    The latest log position is recorded before ``read_table`` is called, and the log is replayed
    from there. Changes already in the snapshot are reapplied in order, so no table lock is needed
    and the replica is consistent as soon as it catches up.
    """

    read_table: Callable[[], DataFrame]

    def open(
        self, job: Job, source: ChangeSource, table: TableSpec | None = None
    ) -> DataFrame:
        return self._initial(job, source, table).open(job, source, table)

    def open_apart(
        self, job: Job, source: ChangeSource, table: TableSpec
    ) -> tuple[DataFrame, DataFrame]:
        return self._initial(job, source, table).open_apart(job, source, table)

    def _initial(
        self, job: Job, source: ChangeSource, table: TableSpec | None
    ) -> Initial:
        if table is None:
            raise ValueError("a job can only take a snapshot if it captures one table")

        def take_snapshot() -> str:
            latest_position = positions.get_latest_position(
                source.read(job.spark), source.commit_fields
            )
            path = f"{job.state_dir}/snapshot-{uuid.uuid4().hex}"
            return Snapshot.save(
                self.read_table(), path, table, latest_position or {}
            ).path

        return Initial(
            Snapshot.load(job.spark, job.remember("snapshot", take_snapshot), table)
        )


@dataclass(frozen=True)
class Latest(StartupMode):
    """Read only changes committed after the job first starts.

    The latest log position is persisted on the first start and reused on restarts, so older changes
    that arrive late are excluded. ``started_at`` backdates the first start to replay a stored feed.
    """

    started_at: datetime | None = None

    def open(
        self, job: Job, source: ChangeSource, table: TableSpec | None = None
    ) -> DataFrame:
        def find_start_position() -> dict[str, int] | None:
            delivered = source.read(job.spark)
            if self.started_at:
                delivered = delivered.where(
                    col("arrived_at") < timestamp_literal(self.started_at)
                )
            return positions.get_latest_position(delivered, source.commit_fields)

        start_position = job.remember("start_position", find_start_position)
        changes = source.stream(job.spark, table)
        if self.started_at:
            # Earlier deliveries cannot be past the start position, so avoid decoding them again.
            changes = changes.where(
                col("arrived_at") >= timestamp_literal(self.started_at)
            )
        return (
            source.where(changes, positions.after(start_position))
            if start_position
            else changes
        )


@dataclass(frozen=True)
class FromTimestamp(StartupMode):
    """Replay changes made at or after a source timestamp, excluding snapshot read events."""

    epoch_millis: int

    def open(
        self, job: Job, source: ChangeSource, table: TableSpec | None = None
    ) -> DataFrame:
        changes = source.stream(job.spark, table).where(~col("op").eqNullSafe("r"))
        return source.where(changes, col("source_ts_ms") >= self.epoch_millis)


EARLIEST = Earliest()
LATEST = Latest()


@dataclass(frozen=True)
class Capture:
    """A table to capture, with its change source and startup mode."""

    source: ChangeSource
    table: TableSpec
    startup: StartupMode = EARLIEST
