"""Schema tracking and drift detection for captured MySQL tables.

A *catalog* lists a server's columns: ``column_id``, ``db_name``, ``table_name``, ``column_name``,
``type_name`` and ``is_key``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode_outer,
    regexp_substr,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from changeflow.functions import json_values as js
from changeflow.operators.changelog import ORDER, deduplicate_deliveries
from changeflow.operators.rejects import is_valid
from changeflow.operators.skew import SkewAwareWindow, earlier
from changeflow.session import materialized

TABLE_KEY = ["db", "table_name"]

_JSON_TYPES = ("array", "boolean", "number", "object", "string")


def is_schema_change() -> Column:
    """Check whether a decoded message is a DDL statement with a valid source position."""
    return (
        col("reject_reason").eqNullSafe("schema_change") & col("position").isNotNull()
    )


def accept_schema_changes(changes: DataFrame) -> DataFrame:
    """Mark DDL statements as valid by clearing ``reject_reason`` and setting ``op`` to ``ddl``."""
    return changes.withColumns(
        {
            "op": when(is_schema_change(), "ddl").otherwise(col("op")),
            "reject_reason": when(~is_schema_change(), col("reject_reason")),
        }
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog, keeping the entry with the lowest ``column_id`` for each column."""
    first_entry = F.min(struct("column_id", "type_name", "is_key")).alias("first")
    group_columns = ["db_name", "table_name", "column_name"]
    return (
        catalog.groupBy(*group_columns)
        .agg(first_entry)
        .select(*group_columns, "first.*")
    )


def get_catalog_keys(catalog: DataFrame) -> DataFrame:
    """Return ``key_columns``, in catalog order, for each table that has a primary key."""
    sorted_columns = sort_array(collect_list(struct("column_id", "column_name")))
    return (
        catalog.where("is_key")
        .groupBy(col("db_name").alias("db"), "table_name")
        .agg(sorted_columns["column_name"].alias("key_columns"))
    )


def integer_key(image: Column, key_columns: Column) -> Column:
    """Concatenate a schemaless image's key values with ``|``; null unless all are integers."""
    image_fields = js.members(image)
    key_values = transform(
        key_columns, lambda name: js.variant_to_long(try_element_at(image_fields, name))
    )
    key_string = array_join(key_values.cast("array<string>"), "|", null_replacement="?")
    return regexp_substr(key_string, lit(r"\A[^?]+\z"))


def _count_field_types(changes: DataFrame) -> DataFrame:
    """Count after-image values by table, field and JSON type, with first and last seen times."""
    image_fields = changes.where(col("after").isNotNull()).select(
        *TABLE_KEY,
        "changed_at",
        posexplode_outer(js.members(col("after"))).alias(
            "index", "column_name", "value"
        ),
    )
    return image_fields.groupBy(
        *TABLE_KEY, "column_name", js.kind(col("value")).alias("kind")
    ).agg(
        count("*").alias("values"),
        # Count each image once: at its first field, or at the null-index row of an empty image.
        count_if(coalesce("index", lit(0)) == 0).alias("images"),
        F.min("changed_at").alias("first_seen"),
        F.max("changed_at").alias("last_seen"),
    )


def build_drift_report(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report schema drift by comparing each table's after-image fields with the catalog.

    ``status`` is the first match among ``unlisted``, ``never_seen``, ``sometimes_missing``,
    ``mixed_types`` and ``ok``. Tables with no after images are excluded.
    """
    type_counts = materialized(_count_field_types(changes), "member-tallies")
    catalog_columns = catalog.select(
        col("db_name").alias("db"),
        "table_name",
        "column_name",
        lit(True).alias("listed"),
    )

    json_type = col("kind")
    value_count = coalesce("values", lit(0))
    seen_types = (F.max(when(json_type == name, json_type)) for name in _JSON_TYPES)
    column_stats = (
        type_counts.where(col("column_name").isNotNull())
        .unionByName(catalog_columns, allowMissingColumns=True)
        .groupBy(*TABLE_KEY, "column_name")
        .agg(
            F.sum(value_count).alias("present"),
            F.sum(when(json_type == "null", value_count).otherwise(0)).alias(
                "null_values"
            ),
            concat_ws(",", *seen_types).alias("json_types"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("listed").alias("listed"),
        )
    )
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("present") == 0, "never_seen")
        .when(col("present") < col("images"), "sometimes_missing")
        .when(col("json_types").contains(","), "mixed_types")
        .otherwise("ok")
    )
    image_counts = type_counts.groupBy(*TABLE_KEY).agg(F.sum("images").alias("images"))
    return column_stats.join(image_counts, TABLE_KEY).select(
        *TABLE_KEY,
        "column_name",
        "images",
        "present",
        "null_values",
        "json_types",
        "first_seen",
        "last_seen",
        status.alias("status"),
    )


def assign_schema_versions(messages: DataFrame) -> DataFrame:
    """Tag each row change with its schema version: the count of prior DDL statements on its table.

    Statements are counted in log order, and ``ddl_msg_id`` identifies the latest one. Redelivered
    statements are deduplicated, keeping the first delivery.
    """
    events = messages.where(
        (is_valid() | is_schema_change()) & col("table_name").isNotNull()
    )
    events = materialized(
        events.select(
            *TABLE_KEY, "position", (~is_valid()).alias("is_statement"), "delivery_id"
        ),
        "table-events",
    )
    is_ddl = col("is_statement")
    ddl_events = deduplicate_deliveries(events.where(is_ddl), [*TABLE_KEY, "position"])
    # At equal positions a row change sorts first, so only strictly earlier DDL statements count.
    sort_key = struct("position.*", "is_statement", "delivery_id")
    versioned_events = SkewAwareWindow(
        events.withColumn(ORDER, sort_key), TABLE_KEY
    ).scan(
        events.where(~is_ddl).unionByName(ddl_events).withColumn(ORDER, sort_key),
        _count=earlier(F.sum, is_ddl.cast("long")),
        _last=earlier(F.max, when(is_ddl, col(ORDER))),
    )
    return versioned_events.where(~is_ddl).select(
        col("delivery_id").alias("msg_id"),
        *TABLE_KEY,
        coalesce("_count", lit(0)).alias("schema_version"),
        col("_last.delivery_id").alias("ddl_msg_id"),
    )
