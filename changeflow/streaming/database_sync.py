"""Streaming sync of change events to a table in an external database."""

import logging
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions.columns import all_of, field_names, fields
from changeflow.model import TableSpec
from changeflow.operators.changelog import (
    DELETED,
    ORDER,
    to_actions_with_rejects,
    get_latest_per_key,
)
from changeflow.sinks.database import UpsertTarget
from changeflow.sinks.tables import KeyedTable
from changeflow.sources.base import ChangeSource
from changeflow.streaming.job import Job
from changeflow.streaming.startup import LATEST, StartupMode

logger = logging.getLogger(__name__)


def _write_to_ledger(actions: DataFrame, ledger: KeyedTable, batch_id: int) -> None:
    """Merge a batch's actions into the ledger and record the highest log position so far."""
    positions = (
        ledger.notes(batch_id - 1),
        actions.agg(F.max(_place(actions))).first()[0],
    )
    max_position = max(filter(None, positions), default=None)
    ledger.merge(
        actions.select(*ledger.key, DELETED, ORDER), batch_id, notes=max_position
    )


def _place(actions: DataFrame) -> Column:
    """Return an action's log position as a sortable, JSON-serializable array of numbers."""
    order_fields = fields(ORDER, field_names(actions, ORDER))
    return array(*(coalesce(field, lit(-(2**63))) for field in order_fields))


def _drop_stale_actions(
    actions: DataFrame, ledger: KeyedTable, batch_id: int
) -> DataFrame:
    """Return a batch's latest action per key, unless an earlier batch superseded it.

    Only late-arriving actions can be stale, so only their keys are looked up. The cost scales with
    the number of late changes, not with how late they are or the size of the table.
    """
    latest = get_latest_per_key(actions, ledger.key)
    if not (max_position := ledger.notes(batch_id - 1)):
        return latest
    late_actions = actions.where(
        _place(actions) <= lit(max_position).cast("array<bigint>")
    )
    applied = ledger.stored(batch_id - 1, near=late_actions)
    keys_match = all_of(latest[name] == applied[name] for name in ledger.key)
    return latest.join(applied, keys_match & (applied[ORDER] >= latest[ORDER]), "anti")


def start_database_sync(
    job: Job,
    source: ChangeSource,
    table: TableSpec,
    target: UpsertTarget,
    startup: StartupMode = LATEST,
    retries: int = 2,
    retry_pause_seconds: float = 1.0,
) -> StreamingQuery:
    """Apply a table's upserts and deletes to ``target``, leaving other keys unchanged.

    The target does not store log positions, so the job tracks the last applied position per key in
    a ledger table. Only the latest action per key is written, and only if it is newer than that
    position. A failed write is retried up to ``retries`` times before the job fails.
    """
    key_columns = list(target.key)
    ledger = KeyedTable(
        job.spark, f"{job.state_dir}/applied", key_columns, lookup_by=key_columns
    )

    def sync_batch(actions: DataFrame, batch_id: int) -> None:
        _write_to_ledger(actions, ledger, batch_id)
        new_actions = _drop_stale_actions(actions, ledger, batch_id)
        for attempt in range(1, retries + 1):
            try:
                return target.apply(new_actions, batch_id)
            except Exception:
                logger.warning(
                    "attempt %d at batch %d failed", attempt, batch_id, exc_info=True
                )
                time.sleep(retry_pause_seconds * attempt)
        return target.apply(new_actions, batch_id)

    changes = startup.open(job, source, table)
    if not target.takes_deletes:
        changes = changes.where(~col("op").eqNullSafe("d"))
    return job.for_each_batch(
        to_actions_with_rejects(changes, key_columns), sync_batch, [ledger]
    )
