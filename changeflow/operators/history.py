"""Table history, reconstructed from a snapshot and the subsequent changelog.

``log`` always holds the table's valid changes since the snapshot. When deduplicating
redeliveries, a position is assumed to uniquely identify a change.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_millis,
    when,
    xxhash64,
)

from changeflow.functions.columns import field_names, fields
from changeflow.functions.temporal import utc_date
from changeflow.operators import positions
from changeflow.operators.changelog import (
    DELETED,
    ORDER,
    to_actions,
    deduplicate_log,
    get_latest_per_key,
    values_unless_deleted,
    position_columns,
    replay,
    value_column_names,
)
from changeflow.operators.skew import SkewAwareWindow, earlier, later
from changeflow.session import materialized
from changeflow.sources.snapshots import Snapshot


def _new_state() -> Column:
    """Return the row state after an action, or null for a delete, for use with ``to_actions``."""
    return when(~col(DELETED), col("after"))


def _diff_columns(before: Column, after: Column, names: Sequence[str]) -> list[Column]:
    """Return ``op`` and the before and after values for two different states of a key."""
    op = when(before.isNull(), "c").when(after.isNull(), "d").otherwise("u")
    return [
        op.alias("op"),
        *fields(before, names, "before_"),
        *fields(after, names, "after_"),
    ]


def build_key_timeline(snapshot: Snapshot, log: DataFrame) -> SkewAwareWindow:
    """Build a skew-aware window by primary key, planned from only the key and position columns."""
    key = snapshot.table.key
    return SkewAwareWindow(to_actions(snapshot.followed_by(log), key), key)


def transitions(
    snapshot: Snapshot, log: DataFrame, window: SkewAwareWindow, **extra_columns: Column
) -> DataFrame:
    """Return each action with the replayed row state before (``_old``) and after (``_new``) it.

    A state is null if the key does not exist at that point. Redeliveries are dropped.
    """
    key = snapshot.table.key
    changes = snapshot.followed_by(deduplicate_log(log, "changed_at"))
    actions = to_actions(changes, key, _new=_new_state(), **extra_columns).select(
        *key, ORDER, "_new", *extra_columns
    )
    scanned = window.scan(actions, _old=earlier(F.max, struct(ORDER, "_new")))
    return scanned.withColumn("_old", col("_old._new"))


def _changes_state() -> Column:
    return ~col("_old").eqNullSafe(col("_new"))


def normalize_changelog(snapshot: Snapshot, log: DataFrame) -> DataFrame:
    """Rebuild the log's before images from replayed state, so every retraction matches an add.

    Returns one row per change and affected key, excluding no-ops.
    """
    key = snapshot.table.key
    delivery_id = col(ORDER)["delivery_id"]
    state_transitions = transitions(snapshot, log, build_key_timeline(snapshot, log))
    return state_transitions.where(_changes_state() & delivery_id.isNotNull()).select(
        delivery_id.alias("delivery_id"),
        *key,
        *_diff_columns(col("_old"), col("_new"), value_column_names(log, key)),
    )


def build_scd2_history(snapshot: Snapshot, log: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per key version, with its validity interval in source time.

    Versions are numbered in log order. ``valid_from`` is null for a version from the snapshot, and
    ``valid_to`` is null for the current version. No-op changes do not create a version.
    """
    window = build_key_timeline(snapshot, log)
    state_transitions = transitions(snapshot, log, window, _at=col("changed_at"))
    state_transitions = state_transitions.where(_changes_state()).drop("_old")
    starts_version = col("_new").isNotNull()
    versions = window.scan(
        (
            materialized(state_transitions, "transitions")
            if window.has_hot_keys
            else state_transitions
        ),
        _versions_before=earlier(F.sum, starts_version.cast("long")),
        _end=later(F.min, struct(ORDER, "_at")),
    )
    return versions.where(starts_version).select(
        *snapshot.table.key,
        (coalesce("_versions_before", lit(0)) + 1).alias("version_no"),
        *fields("_new", value_column_names(log, snapshot.table.key)),
        col("_at").alias("valid_from"),
        col("_end._at").alias("valid_to"),
        col("_end").isNull().alias("is_current"),
    )


def snapshot_before(snapshot: Snapshot, log: DataFrame, epoch_millis: int) -> DataFrame:
    """Return the table state after applying only the changes before a source timestamp.

    A feed starting at the same timestamp supplies exactly the remaining changes.
    """
    before_cutoff = col("changed_at") < timestamp_millis(lit(epoch_millis))
    return replay(snapshot.followed_by(log.where(before_cutoff)), snapshot.table.key)


def build_daily_snapshots(
    snapshot: Snapshot, log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a full table snapshot as of the end of each UTC day, identified by ``snapshot_date``.

    The log is reduced to one action per key and day before windowing, so each window partition has
    at most one row per day. Rows are exploded to individual dates only in the final step.
    """
    key = snapshot.table.key
    day = greatest(utc_date(col("changed_at")), lit(start_date))
    actions = to_actions(snapshot.followed_by(log), key, _new=_new_state(), _day=day)
    actions = actions.where(col("_day") <= lit(end_date)).select(
        *key, "_day", ORDER, "_new"
    )

    day_window = Window.partitionBy(*key).orderBy("_day")
    periods = get_latest_per_key(actions, [*key, "_day"]).select(
        # Source time is not monotonic, so a later day's action may be earlier in log order.
        max_by("_new", ORDER).over(day_window).alias("_row"),
        "_day",
        coalesce(date_sub(lead("_day").over(day_window), 1), lit(end_date)).alias(
            "_until"
        ),
    )
    return periods.where(col("_row").isNotNull()).select(
        explode(sequence("_day", "_until")).alias("snapshot_date"),
        *fields("_row", field_names(log, "after")),
    )


def compute_net_changes(
    snapshot: Snapshot,
    log: DataFrame,
    old_end: positions.LogPosition,
    new_end: positions.LogPosition,
) -> DataFrame:
    """Return the minimal changes to advance a replica from ``old_end`` to ``new_end``.

    Both positions are exclusive.
    """
    key = snapshot.table.key
    changes = snapshot.followed_by(log.where(~positions.at_or_after(new_end)))
    before_old_end = col("delivery_id").isNull() | ~positions.at_or_after(old_end)
    states = (
        to_actions(changes, key, _state=_new_state(), _in_old=before_old_end)
        .groupBy(*key)
        .agg(
            max_by("_state", when(col("_in_old"), col(ORDER))).alias("_old"),
            max_by("_state", ORDER).alias("_new"),
        )
    )
    return states.where(_changes_state()).select(
        *key, *_diff_columns(col("_old"), col("_new"), value_column_names(log, key))
    )


def compact_log(
    log: DataFrame,
    key: Sequence[str],
    keep_from: positions.LogPosition,
    purge_before: positions.LogPosition,
) -> DataFrame:
    """Compact the log without changing the result of replaying it.

    All entries at or after ``keep_from`` are retained. Of the older entries, only the latest per
    key is retained, unless it is a tombstone from before ``purge_before``.
    """
    is_recent = positions.at_or_after(keep_from)
    recent = to_actions(deduplicate_log(log.where(is_recent)), key)
    is_expired = col(DELETED) & ~positions.at_or_after(purge_before)
    compacted = get_latest_per_key(
        to_actions(deduplicate_log(log.where(~is_recent)), key, _expired=is_expired),
        key,
    )
    entries = compacted.where(~col("_expired")).drop("_expired").unionByName(recent)
    return entries.select(
        *key,
        *position_columns(entries),
        col(DELETED).alias("is_tombstone"),
        *values_unless_deleted(value_column_names(log, key)),
    )


def join_as_of(
    facts: DataFrame, changes: DataFrame, on: dict[str, str], commit_field: str
) -> DataFrame:
    """Join each fact to another table's row as of the fact's commit, returned as ``as_of``.

    ``on`` maps columns of ``facts`` to the key columns of the table whose ``changes`` are given.
    ``commit_field`` is both a column of ``facts`` and the leading field of the changes' position.
    Changes in the same commit are included. ``as_of`` is null if the key did not exist then.

    Facts and changes are unioned and scanned in one window, which avoids joining each fact to
    every version of its key.
    """
    key = list(on.values())

    def build_sort_key(commit: Column, is_fact: bool, *hash_columns: str) -> Column:
        # Order within a commit is irrelevant. The hash allows a very large commit to be split.
        parts = {
            "commit": commit,
            "is_fact": lit(is_fact),
            "hash": xxhash64(*hash_columns),
        }
        return struct(*(part.alias(name) for name, part in parts.items())).alias(
            "_place"
        )

    actions = to_actions(changes, key, _new=_new_state()).dropna(subset=key)
    versions = actions.select(
        *(col(name).alias(fact_name) for fact_name, name in on.items()),
        build_sort_key(col(ORDER)[commit_field], False, ORDER),
        struct(ORDER, "_new").alias("_version"),
    )
    fact_rows = facts.select(
        "*", build_sort_key(col(commit_field), True, *facts.columns)
    )
    merged = fact_rows.unionByName(versions, allowMissingColumns=True)
    scanned = SkewAwareWindow(merged, list(on), "_place").scan(
        merged, _version=earlier(F.max, col("_version"))
    )
    return scanned.where("_place.is_fact").select(
        *facts.columns, col("_version._new").alias("as_of")
    )
