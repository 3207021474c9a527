"""Convert changes to messages and route them to topics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from changeflow.functions import json_values as js
from changeflow.functions.columns import field_names
from changeflow.operators.changelog import DELETED, to_actions, deduplicate_log
from changeflow.operators.rejects import is_valid, rejected
from changeflow.operators.skew import SkewAwareWindow, earlier


def is_new_row() -> Column:
    """Return whether a schemaless change has no before image.

    ``op`` is ignored, so snapshot reads and updates without a before image also match.
    """
    return js.count_fields(col("before")) == 0


def table_topic(prefix: str) -> Column:
    """Return an Oracle change's topic: ``prefix`` plus the table name as logged by the source."""
    return concat(lit(prefix), "logged_table")


def route_by_table(changes: DataFrame, prefix: str) -> DataFrame:
    """Route each change's after image to its table's topic, omitting null fields."""
    after_json = coalesce(
        js.variant_to_json(js.drop_null_fields(col("after"))), lit("null")
    )
    return changes.select(
        table_topic(prefix).alias("topic"), after_json.alias("value"), rejected()
    )


def route_inserts(changes: DataFrame, prefix: str) -> DataFrame:
    """Apply :func:`route_by_table` to new rows only, passing rejected rows through."""
    return route_by_table(changes.where(~is_valid() | is_new_row()), prefix)


def keyed_message_columns(
    topic: str, key: Sequence[str], columns: Sequence[str]
) -> list[Column]:
    """Return an action's ``topic``, ``key`` and ``value`` columns. Deletes have a null value."""
    return [
        lit(topic).alias("topic"),
        js.lossless_json(struct(*key)).alias("key"),
        when(~col(DELETED), js.lossless_json(struct(*columns))).alias("value"),
    ]


def build_keyed_messages(
    changes: DataFrame, key: Sequence[str], topic: str
) -> DataFrame:
    """Build messages for a log-compacted topic that converges to the table's state.

    Duplicate deliveries are dropped. A delete emits a tombstone (null ``value``), and a key update
    emits one for the old key. ``seq`` numbers each key's messages from 1 in log order. The result
    is sorted by key and ``seq``, so a hot key spans adjacent partitions instead of skewing one.
    """
    numbered = SkewAwareWindow(to_actions(changes, key), key).scan(
        to_actions(deduplicate_log(changes), key),
        _sent=earlier(F.sum, lit(1).cast("long")),
    )
    return numbered.orderBy(*key, "_sent").select(
        *keyed_message_columns(topic, key, field_names(changes, "after")),
        (coalesce("_sent", lit(0)) + 1).alias("seq"),
    )
