"""Audit trails and checks for changelog completeness and ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    min_by,
    struct,
    try_element_at,
    when,
)

from changeflow.functions import json_values as js
from changeflow.functions.columns import fields, with_columns_evaluated_once
from changeflow.operators.changelog import (
    DELETED,
    ORDER,
    to_actions,
    deduplicate_log,
    deduplicate_deliveries,
    has_key,
    logged_before_image,
    is_key_update,
    affected_key,
    value_column_names,
)
from changeflow.operators.history import build_key_timeline, transitions
from changeflow.operators.skew import SkewAwareWindow, earlier, skew_left_join
from changeflow.session import materialized
from changeflow.sources.messages import payload_digest
from changeflow.sources.snapshots import Snapshot


def _creates_key(key: Sequence[str]) -> Column:
    """Return whether the change implies the action's key is new, for use with ``to_actions``."""
    return ~col(DELETED) & ((col("op") == "c") | is_key_update(key))


def find_log_inconsistencies(snapshot: Snapshot, log: DataFrame) -> DataFrame:
    """Find changes that conflict with the replayed table state, which suggests gaps in the log.

    Each change is reported with the first matching ``finding``:

    * ``no_before``: an update whose before image lacks the key;
    * ``missing_row``: an update or delete of a key that is not in the table;
    * ``key_exists``: an insert or primary key update whose new key already exists;
    * ``stale_before``: an update whose before image does not match the replayed row.
    """
    key = snapshot.table.key
    state_transitions = transitions(
        snapshot,
        log,
        build_key_timeline(snapshot, log),
        _op=col("op"),
        _logged=logged_before_image(key),
        _creates=_creates_key(key),
        _unlogged=(col("op") == "u") & ~has_key("before", key),
    )
    replayed, logged = col("_old"), col("_logged")
    checks = {
        "no_before": col("_unlogged"),
        "missing_row": logged.isNotNull() & replayed.isNull(),
        "key_exists": col("_creates") & replayed.isNotNull(),
        "stale_before": (col("_op") == "u")
        & logged.isNotNull()
        & ~logged.eqNullSafe(replayed),
    }
    rank = coalesce(
        *(when(failed, rank) for rank, failed in enumerate(checks.values()))
    )
    first_failures = (
        state_transitions.withColumn("_rank", rank)
        .where(col("_rank").isNotNull())
        .groupBy(col(ORDER)["delivery_id"].alias("delivery_id"), col("_op").alias("op"))
        .agg(F.min(struct("_rank", *key)).alias("_first"))
    )
    finding = get(lit(list(checks)), col("_first._rank"))
    return first_failures.select(
        "delivery_id", "op", *fields("_first", key), finding.alias("finding")
    )


def find_late_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find changes delivered after a newer change (the ``leader``) for the same key.

    A consumer applying changes in delivery order would end up with a stale value.
    ``revives_row`` flags late changes that would recreate a deleted row.
    """
    deliveries = changes.select(
        *affected_key(key),
        col("delivery_id").alias(ORDER),
        # Invert delivery_id so that max() breaks position ties by earliest delivery.
        struct("position", bitwise_not("delivery_id").alias("inverted"), "op").alias(
            "_own"
        ),
    )
    current, leader = col("_own"), col("_leader")
    scanned = SkewAwareWindow(deliveries, key).scan(
        deliveries, _leader=earlier(F.max, current)
    )
    return scanned.where(leader["position"] > current["position"]).select(
        col(ORDER).alias("delivery_id"),
        *key,
        current["op"].alias("op"),
        bitwise_not(leader["inverted"]).alias("leader_delivery_id"),
        leader["op"].alias("leader_op"),
        ((leader["op"] == "d") & (current["op"] != "d")).alias("revives_row"),
    )


def build_rollback_plan(
    changes: DataFrame, key: Sequence[str], in_run: Column
) -> DataFrame:
    """Build a per-key plan to roll back the changes matching ``in_run``.

    ``action`` is ``restore`` with the old values, ``delete`` for a key that the run created, or
    ``unknown`` if the before image was not logged. ``conflict`` flags keys modified outside the
    run after the run first changed them, as a rollback would also discard those modifications.
    """
    before_image = logged_before_image(key)
    action = when(before_image.isNotNull(), "restore").when(_creates_key(key), "delete")
    undo = struct(
        action.otherwise("unknown").alias("action"), before_image.alias("row")
    )
    actions = to_actions(
        deduplicate_log(changes, "changed_at"), key, _undo=undo, _in_run=in_run
    )

    is_in_run = col("_in_run")
    run_order = when(is_in_run, col(ORDER))
    per_key = actions.groupBy(*key).agg(
        min_by("_undo", run_order).alias("_undo"),
        count_if(is_in_run).alias("run_changes"),
        (F.max(when(~is_in_run, col(ORDER))) > F.min(run_order)).alias("conflict"),
    )
    return per_key.where(col("run_changes") > 0).select(
        *key,
        "_undo.action",
        *fields("_undo.row", value_column_names(changes, key)),
        "run_changes",
        coalesce("conflict", lit(False)).alias("conflict"),
    )


def extract_column_changes(changes: DataFrame, **labels: Column) -> DataFrame:
    """Return one row per changed field of each schemaless update, with old and new values as text.

    Fields present in only one image are skipped, and the comparison is sensitive to JSON type.
    ``labels`` are extra columns describing the update. Identical payloads are deduplicated by
    digest, keeping the first. This runs after the comparison, so only changed values are shuffled.
    """
    updates = with_columns_evaluated_once(
        changes.where(col("op") == "u"),
        _digest=payload_digest(),
        _old=js.members(col("before")),
        _labels=struct(*(column.alias(name) for name, column in labels.items())),
    )
    exploded = updates.select(
        "*", explode(js.members(col("after"))).alias("column_name", "_new")
    )
    old = try_element_at("_old", "column_name")
    new = col("_new")
    text_columns = (
        js.extract_field_text(
            value, col("payload"), lit(image), col("column_name")
        ).alias(name)
        for value, image, name in [
            (old, "before", "old_value"),
            (new, "after", "new_value"),
        ]
    )
    return (
        exploded.where(js.variants_differ(old, new))
        .groupBy("_digest", "_labels", "column_name", *text_columns)
        .agg(F.min("msg_id").alias("msg_id"))
        .select("msg_id", "_labels.*", "column_name", "old_value", "new_value")
    )


def extract_deleted_rows(changes: DataFrame) -> DataFrame:
    """Return the before images of schemaless deletes, with redeliveries removed.

    ``recreated`` indicates whether the message key was written again later in the log.
    """
    is_delete = col("op") == "d"
    row_key = ["db", "table_name", "msg_key"]
    projected = changes.where(~is_delete | col("before").isNotNull()).select(
        *row_key,
        "position",
        "delivery_id",
        when(is_delete, col("changed_at")).alias("deleted_at"),
        when(is_delete, js.variant_to_json(col("before"))).alias("row_json"),
    )
    projected = materialized(projected, "deletes-and-writes")
    deletes = projected.where(col("row_json").isNotNull())
    last_writes = (
        projected.where(col("row_json").isNull())
        .groupBy(*row_key)
        .agg(F.max("position").alias("_last_write"))
    )
    joined = skew_left_join(deletes, last_writes, row_key, spread_by=col("delivery_id"))
    return deduplicate_deliveries(joined, ["position", "db", "table_name"]).select(
        col("delivery_id").alias("msg_id"),
        *row_key,
        "deleted_at",
        coalesce(col("_last_write") > col("position"), lit(False)).alias("recreated"),
        "row_json",
    )
