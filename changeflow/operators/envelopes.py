"""Serialization of changes to and from JSON messages.

The *compact* envelope is ``{db, tableName, before, after, op}``, for consumers that only need the
values. The *full* envelope adds the source position and timestamp, so that it can be replayed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    current_timestamp,
    explode,
    from_json,
    get,
    inline,
    lit,
    struct,
    try_variant_get,
    unix_millis,
)
from pyspark.sql.types import StructType

from changeflow.functions import json_values as js
from changeflow.functions.columns import (
    field_names,
    fields,
    with_columns_evaluated_once,
)
from changeflow.functions.names import split_topic
from changeflow.model import IMAGES
from changeflow.operators.changelog import null_if_absent
from changeflow.operators.rejects import reject_unless


def label_by_topic(changes: DataFrame) -> DataFrame:
    """Parse ``db`` and ``table_name`` from the ``server.db.table`` topic; reject shorter topics."""
    topic_parts = split_topic(col("topic"))
    labelled = changes.withColumns(
        {"db": get(topic_parts, 1), "table_name": get(topic_parts, 2)}
    )
    return reject_unless(labelled, col("table_name").isNotNull(), "bad_topic")


def compact_image(changes: DataFrame, image: str) -> Column:
    """Prepare an image so ``compact_json`` omits null fields and writes ``{}`` if it is absent."""
    if isinstance(changes.schema[image].dataType, StructType):
        return struct(*fields(image, field_names(changes, image)))
    empty_map = create_map().cast("map<string,variant>")
    return coalesce(js.drop_null_fields(col(image)), empty_map)


def compact_envelope(changes: DataFrame) -> Column:
    """Serialize a change as a compact envelope. Supports both typed and schemaless images."""
    return js.compact_json(
        struct(
            "db",
            col("table_name").alias("tableName"),
            compact_image(changes, "before").alias("before"),
            compact_image(changes, "after").alias("after"),
            "op",
        )
    )


def _source_struct(changes: DataFrame, log_name: str) -> Column:
    """Build the ``source`` struct in the server's format. Values a snapshot row lacks become 0."""
    position = {
        name: coalesce(col("position")[name], lit(0))
        for name in field_names(changes, "position")
    }
    if "scn" in position:
        source_fields = {
            "schema": col("schema_name"),
            "txId": col("tx_id"),
            "scn": position["scn"].cast("string"),
            "commit_scn": position["commit_scn"].cast("string"),
        }
    else:
        file_name = concat(lit(f"{log_name}."), position["log_file"].cast("string"))
        source_fields = {
            "file": file_name,
            "pos": position["log_pos"],
            "row": position["log_row"],
        }
    return struct(
        "db",
        col("table_name").alias("table"),
        *(value.alias(name) for name, value in source_fields.items()),
        coalesce("source_ts_ms", lit(0)).alias("ts_ms"),
    )


def full_envelope(
    changes: DataFrame, log_name: str = "mysql-bin", captured_at: Column | None = None
) -> Column:
    """Serialize a change as a full envelope that round-trips through the message sources.

    The top-level ``ts_ms`` is ``captured_at``, which defaults to the processing time.
    """
    captured_at = current_timestamp() if captured_at is None else captured_at
    return js.lossless_json(
        struct(
            *(null_if_absent(changes, image).alias(image) for image in IMAGES),
            _source_struct(changes, log_name).alias("source"),
            "op",
            unix_millis(captured_at).alias("ts_ms"),
        )
    )


def parse_envelopes(
    messages: DataFrame, row_type: str = "map<string,variant>"
) -> DataFrame:
    """Parse published compact or full envelopes into columns, renaming ``value`` to ``message``.

    Images are parsed as ``row_type``. Input is not validated; use a message source for raw feeds.
    """
    source_type = (
        "struct<db:string,table:string,file:string,pos:bigint,row:int,ts_ms:bigint>"
    )
    schema = f"db string, tableName string, op string, source {source_type}, "
    schema += f"before {row_type}, after {row_type}"
    parsed = messages.select("*", inline(array(from_json("value", schema))))
    return parsed.withColumnsRenamed({"value": "message", "tableName": "table_name"})


def parse_schemaless_envelopes(messages: DataFrame) -> DataFrame:
    """Like :func:`parse_envelopes`, for messages forwarded unchanged from their source.

    Images are variants, or null if they are not JSON objects. ``db`` and ``table_name`` come from
    compact envelopes; ``source_db`` and ``source_table_name`` come from full envelopes.
    """
    js.allow_duplicate_json_keys(messages.sparkSession)
    envelope = col("envelope")
    paths = {"db": "db", "table_name": "tableName", "op": "op"}
    paths |= {"source_db": "source.db", "source_table_name": "source.table"}
    columns = {image: js.object_at(envelope, f"$.{image}") for image in IMAGES}
    for name, path in paths.items():
        columns[name] = js.string(
            try_variant_get(envelope, f"$.{path}", js.STRICT_STRING)
        )
    parsed = with_columns_evaluated_once(
        messages, envelope=js.parse(col("value"))
    ).withColumns(columns)
    return parsed.withColumnRenamed("value", "message")


def explode_envelope_fields(messages: DataFrame) -> DataFrame:
    """Return one row per ``before``, ``after`` or ``source`` field of each unwrapped message.

    ``value_type`` is the JSON type, which distinguishes ``1`` from ``"1"``. ``value_text`` is the
    unquoted content for strings and minified JSON otherwise.
    """
    sections = (
        struct(lit(name).alias("section"), js.members(col(name)).alias("members"))
        for name in ("before", "after", "source")
    )
    section = col("section")
    field = col("field")
    value = col("value")
    return (
        messages.select("msg_id", "payload", inline(array(*sections)))
        .select("*", explode("members").alias("field", "value"))
        .select(
            "msg_id",
            section,
            field,
            js.kind(value).alias("value_type"),
            js.extract_field_text(value, col("payload"), section, field).alias(
                "value_text"
            ),
        )
    )
