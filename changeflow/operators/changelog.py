"""Changelog replay: convert change rows to per-key actions, then reduce them to table rows.

An *action* is the effect of one change on one key. It has the table's columns, ``_deleted``, and
``_order``, its sort key in log order. Since a key's state is its latest action, replay is an
aggregation: it needs no sorted input, and each task pre-aggregates hot keys before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, max_by, min_by, struct, when
from pyspark.sql.types import StructType

from changeflow.functions.columns import all_of, any_of, field_names, fields
from changeflow.operators.rejects import is_valid, reject_unless, rejected, filter_valid

DELETED = "_deleted"
ORDER = "_order"


def null_if_absent(changes: DataFrame, image: str) -> Column:
    """Return the image column, replacing a struct of all-null fields with null."""
    if not isinstance(changes.schema[image].dataType, StructType):
        return col(image)
    values = fields(image, field_names(changes, image))
    return when(any_of(value.isNotNull() for value in values), col(image))


def has_key(image: str, key: Sequence[str]) -> Column:
    """Return whether all key columns are non-null in the image."""
    return all_of(col(image)[name].isNotNull() for name in key)


def is_retraction(key: Sequence[str]) -> Column:
    """Return whether a change is an update or delete whose before image has the key."""
    return col("op").isin("u", "d") & has_key("before", key)


def is_key_update(key: Sequence[str]) -> Column:
    """Return whether a change updates the primary key."""
    same_key = all_of(
        col("before")[name].eqNullSafe(col("after")[name]) for name in key
    )
    return (col("op") == "u") & has_key("before", key) & ~same_key


def affected_key(key: Sequence[str]) -> list[Column]:
    """Return the key columns from the before image for deletes, otherwise from the after image."""
    is_delete = col("op") == "d"
    return [
        when(is_delete, col("before")[name]).otherwise(col("after")[name]).alias(name)
        for name in key
    ]


def log_order() -> Column:
    """Return a struct that sorts changes by position, then by delivery ID."""
    return struct("position.*", "delivery_id")


def position_columns(actions: DataFrame) -> list[Column]:
    """Return an action's position fields as top-level columns."""
    return fields(ORDER, field_names(actions, ORDER)[:-1])


def value_column_names(changes: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the names of the table's non-key columns."""
    return [name for name in field_names(changes, "after") if name not in key]


def values_unless_deleted(names: Sequence[str]) -> list[Column]:
    """Return the named columns of an action, set to null for deletes."""
    return [when(~col(DELETED), col(name)).alias(name) for name in names]


def reject_missing_keys(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Reject changes that cannot be applied because the required image lacks the key."""
    key_present = when(col("op") == "d", has_key("before", key)).otherwise(
        has_key("after", key)
    )
    return reject_unless(changes, key_present, "no_key")


def filter_valid_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the valid changes that have a complete key."""
    return filter_valid(reject_missing_keys(changes, key))


def _deduplicate_by_group(
    df: DataFrame, group_by: Sequence[str], agg_fn, order_by: str
) -> DataFrame:
    other_columns = [
        name for name in df.columns if name not in group_by and name != order_by
    ]
    deduplicated = df.groupBy(*group_by).agg(
        agg_fn(struct(order_by, *other_columns)).alias("_picked")
    )
    return deduplicated.select(
        *(
            name if name in group_by else col("_picked")[name].alias(name)
            for name in df.columns
        )
    )


def get_latest_per_key(actions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest action for each key, by log order."""
    return _deduplicate_by_group(actions, key, lambda row: max_by(row, ORDER), ORDER)


def deduplicate_deliveries(
    changes: DataFrame, dedup_key: Sequence[str] = ("position",)
) -> DataFrame:
    """Deduplicate changes on ``dedup_key``, keeping the earliest delivery.

    Every column of ``changes`` is shuffled, so select only the required columns first.
    """
    return _deduplicate_by_group(
        changes, dedup_key, lambda row: min_by(row, "delivery_id"), "delivery_id"
    )


def deduplicate_log(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate by position, keeping the columns needed for replay plus ``extra_columns``."""
    return deduplicate_deliveries(
        changes.select(
            "position", "delivery_id", "op", "before", "after", *extra_columns
        )
    )


def _explode_images(
    changes: DataFrame, emit_before: Column, emit_after: Column
) -> DataFrame:
    """Emit one row per selected image of a change, with ``_deleted`` true for the before image."""
    exploded = changes.withColumn(DELETED, explode(lit([True, False])))
    return exploded.where(when(col(DELETED), emit_before).otherwise(emit_after))


def _image_columns(changes: DataFrame) -> list[Column]:
    """Select the before or after image by ``_deleted``, field by field to allow column pruning."""
    deleted = col(DELETED)
    before = col("before")
    after = col("after")
    return [
        when(deleted, before[name]).otherwise(after[name]).alias(name)
        for name in field_names(changes, "after")
    ]


def to_actions(
    changes: DataFrame, key: Sequence[str], **extra_columns: Column
) -> DataFrame:
    """Convert valid changes to per-key actions, adding ``extra_columns`` to each.

    A primary key update produces two actions, a delete and an upsert. A delete holds the values
    of the logged before image.
    """
    is_delete = col("op") == "d"
    return _explode_images(changes, is_delete | is_key_update(key), ~is_delete).select(
        *_image_columns(changes),
        DELETED,
        log_order().alias(ORDER),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def logged_before_image(key: Sequence[str]) -> Column:
    """Return the before image logged for the action's key, for use with :func:`to_actions`."""
    return when(
        is_retraction(key) & (col(DELETED) | ~is_key_update(key)), col("before")
    )


def to_actions_with_rejects(
    changes: DataFrame, key: Sequence[str], **extra_columns: Column
) -> DataFrame:
    """Like :func:`to_actions`, plus one row with a ``rejected`` value for each invalid record."""
    validated = reject_missing_keys(changes, key)
    normalized = validated.withColumn("op", when(is_valid(), col("op")).otherwise("c"))
    return to_actions(normalized, key, rejected=rejected(), **extra_columns)


def get_live_rows(state: DataFrame) -> DataFrame:
    """Return the non-deleted table rows from a DataFrame with one action per key."""
    return state.where(~col(DELETED)).drop(DELETED, ORDER)


def replay(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply ``changes`` to an empty table in log order and return the resulting rows."""
    return get_live_rows(get_latest_per_key(to_actions(changes, key), key))


def to_retract_stream(
    changes: DataFrame, key: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Convert valid changes to add and retract rows, with ``is_add`` and the image as ``row``.

    An update produces both, or only the add if its before image was not logged. A rejected change
    produces one row in which only ``extra_columns`` are meaningful.
    """
    emit_add = ~is_valid() | (col("op") != "d")
    return _explode_images(changes, is_valid() & is_retraction(key), emit_add).select(
        "delivery_id",
        "position",
        (~col(DELETED)).alias("is_add"),
        struct(*_image_columns(changes)).alias("row"),
        *extra_columns,
    )


def compact_buffers(
    changes: DataFrame, key: Sequence[str], buffer: Column
) -> DataFrame:
    """Keep the latest action per key and buffer, so a sink writes each key once per flush."""
    latest = get_latest_per_key(
        to_actions(changes, key, buffer_start=buffer), [*key, "buffer_start"]
    )
    return latest.select(
        "buffer_start",
        *key,
        col(DELETED).alias("is_delete"),
        *values_unless_deleted(value_column_names(changes, key)),
        *position_columns(latest),
    )
