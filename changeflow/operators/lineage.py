"""Lineage in captured data: primary key update chains and parent-child hierarchies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from changeflow.functions.columns import fields
from changeflow.operators.changelog import (
    DELETED,
    ORDER,
    to_actions,
    deduplicate_log,
    is_key_update,
)
from changeflow.operators.graphs import follow_chains
from changeflow.operators.selection import project_images
from changeflow.operators.skew import SkewAwareWindow, later


def trace_key_updates(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Trace each primary key update through subsequent updates to the row's final key.

    Each key column is returned with ``old_``, ``new_`` and ``final_`` prefixes. ``hops`` counts
    this and subsequent key updates, and ``deleted`` indicates whether the row was then deleted.
    Keys can be reused, so an update links only to the *next* delete or key update of its new key.
    """
    projected = project_images(changes, key, key)
    removes_key = (col("op") == "d") | is_key_update(key)
    actions = to_actions(
        deduplicate_log(projected).where(removes_key),
        key,
        _is_move=col("op") == "u",
        _from=col("before"),
    )
    key_removal = when(col(DELETED), struct(ORDER, "_is_move"))
    window = SkewAwareWindow(to_actions(projected.where(removes_key), key), key)
    upserts = window.scan(actions, _next=later(F.min, key_removal)).where(~col(DELETED))

    next_is_key_update = col("_next._is_move")
    links = upserts.select(
        col(ORDER)["delivery_id"].alias("node"),
        when(next_is_key_update, col("_next")[ORDER]["delivery_id"]).alias("next"),
        struct(
            col("_from").alias("old"),
            struct(*key).alias("new"),
            next_is_key_update.eqNullSafe(False).alias("deleted"),
        ).alias("label"),
    )
    return follow_chains(links).select(
        col("node").alias("delivery_id"),
        *fields("label.old", key, "old_"),
        *fields("label.new", key, "new_"),
        *fields("end.new", key, "final_"),
        (col("steps") + 1).alias("hops"),
        "end.deleted",
    )


def flatten_tree(df: DataFrame, key: str, parent: str) -> DataFrame:
    """Return each row's topmost ancestor (``top_id``) and the distance to it (``depth``).

    ``status`` is ``rooted`` if that ancestor has no parent, ``orphan`` if it references a missing
    parent, and ``loop`` if the parent chain contains a cycle.
    """
    links = df.select(
        col(key).alias("node"),
        col(parent).alias("next"),
        struct(key, parent).alias("label"),
    )
    outcome = col("outcome")
    status = when(outcome == "ended", "rooted").when(outcome == "dangling", "orphan")
    return follow_chains(links).select(
        "label.*",
        status.otherwise("loop").alias("status"),
        col("end")[key].alias("top_id"),
        col("steps").alias("depth"),
    )
