"""Sources for raw JSON change messages from MySQL and Oracle.

A message is ``{"before": ..., "after": ..., "source": {...}, "op": ...}``. Each payload is parsed
once, without a row schema: row images remain variants until a job casts them to a table's schema.
In addition to the standard change columns, the output retains the original message columns, such
as ``payload``, and the full parsed message in the variant column ``envelope``.
"""

import re
from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    json_object_keys,
    lit,
    regexp_extract,
    sha2,
    struct,
    try_variant_get,
    unhex,
    upper,
    when,
)

from changeflow.functions import json_values as js
from changeflow.functions.columns import all_of, any_of, with_columns_evaluated_once
from changeflow.functions.temporal import timestamp_from_millis
from changeflow.model import IMAGES, OPERATIONS, TableSpec
from changeflow.operators.rejects import filter_in_scope
from changeflow.sources.base import BINLOG_POSITION, ChangeSource


def drop_empty(messages: DataFrame) -> DataFrame:
    """Drop messages with a null or empty payload. Whitespace-only payloads are kept."""
    return messages.where(col("payload") != "")


def payload_may_contain(word: str, ignore_case: bool = False) -> Column:
    """Build a prefilter on the raw payload to avoid parsing most messages without ``word``.

    It has no false negatives: a word in a field name or string matches however it is escaped.
    """
    if not re.fullmatch(r"\w+", word, re.ASCII):
        return lit(True)
    payload = col("payload")
    if ignore_case:
        return upper(payload).contains(word.upper()) | payload.contains(r"\u")
    return payload.contains(word) | payload.contains(r"\u00")


def payload_digest() -> Column:
    """Return the payload's SHA-256 digest, used in its place to match duplicate messages."""
    return unhex(sha2("payload", 256))


def with_typed_images(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Cast the before and after images to the schema of ``table``.

    ``mistyped`` flags failed casts, and ``logged_after`` preserves the original after image.
    """
    schema = table.schema
    extracted = {
        f"_{image}": js.extract_fields(col(image), schema.names) for image in IMAGES
    }
    typed_df = with_columns_evaluated_once(
        changes.withColumns({**extracted, "logged_after": col("after")}),
        **{image: js.cast_fields(col(f"_{image}"), schema) for image in IMAGES},
    )
    cast_failures = (
        js.has_value(col(f"_{image}")[name]) & col(image)[name].isNull()
        for image in IMAGES
        for name in schema.names
    )
    output_columns = (name for name in typed_df.columns if name not in extracted)
    return typed_df.select(*output_columns, any_of(cast_failures).alias("mistyped"))


def _all_not_null(*names: str) -> Column:
    return all_of(col(name).isNotNull() for name in names)


def _source_text(field: str) -> Column:
    return js.string(col(f"_head.source.{field}"))


def _source_integer(field: str) -> Column:
    return js.variant_to_long(col(f"_head.source.{field}"))


def _envelope_object(name: str) -> Column:
    return when(col("_complete"), js.object_at(col("_document"), f"$[0].{name}"))


@dataclass(frozen=True)
class JsonMessageSource(ChangeSource):
    """A source of JSON messages with ``msg_id``, ``payload`` and ``arrived_at`` columns.

    A message that is not a valid change event gets the first matching ``reject_reason``:
    ``null_payload``, ``empty``, ``malformed`` (not a single complete JSON object),
    ``schema_change``, ``heartbeat`` (only ``ts_ms``), ``bad_op`` or ``bad_source``.
    """

    @abstractmethod
    def is_table(self, table: TableSpec) -> Column:
        """Return whether a change belongs to ``table``, or null if the message does not specify."""

    def of_table(self, changes: DataFrame, table: TableSpec) -> DataFrame:
        return with_typed_images(self.where(changes, self.is_table(table)), table)

    def where(self, changes: DataFrame, condition: Column) -> DataFrame:
        return filter_in_scope(changes, condition)

    def _parse(
        self,
        messages: DataFrame,
        texts: list[str],
        integers: list[str],
        **source: Column,
    ) -> DataFrame:
        """Parse payloads and derive columns from the given fields of their ``source`` object."""
        js.allow_duplicate_json_keys(messages.sparkSession)
        payload = col("payload")
        document = col("_document")
        str_type = js.STRICT_STRING
        fields = [
            *(f"{name}:{str_type}" for name in texts),
            *(f"{name}:variant" for name in integers),
        ]
        header_schema = (
            f"struct<op:{str_type}, ddl:{str_type}, source:struct<{','.join(fields)}>>"
        )
        header = try_variant_get(document, "$[0]", header_schema)
        parsed_df = messages.withColumn("_document", js.parse_with_checksum(payload))
        return with_columns_evaluated_once(
            parsed_df.withColumn(
                "_head", when(js.is_complete_json(document, payload), header)
            ),
            _document=document,
            _complete=col("_head").isNotNull(),
            op=js.string(col("_head.op")),
            ddl=js.string(col("_head.ddl")),
            **source,
        )

    @staticmethod
    def _frame(
        parsed_df: DataFrame,
        message_columns: list[str],
        has_source: Column,
        **source: Column,
    ) -> DataFrame:
        """Classify parsed messages. ``source`` columns are null where source metadata is invalid."""
        is_valid_op = coalesce(col("op").isin(*OPERATIONS), lit(False))
        payload = col("payload")
        reason = (
            when(payload.isNull(), "null_payload")
            .when(payload == "", "empty")
            .when(~col("_complete"), "malformed")
            .when(col("ddl").isNotNull(), "schema_change")
            .when(is_valid_op, "bad_source")
            .when(
                array_distinct(json_object_keys(payload)) == lit(["ts_ms"]), "heartbeat"
            )
            .otherwise("bad_op")
        )
        classified_df = with_columns_evaluated_once(
            parsed_df,
            _has_source=has_source,
            reject_reason=when(~(is_valid_op & has_source), reason),
        )
        return classified_df.select(
            *message_columns,
            col("msg_id").alias("delivery_id"),
            *(
                when(col("_has_source"), value).alias(name)
                for name, value in source.items()
            ),
            "op",
            *(_envelope_object(image).alias(image) for image in IMAGES),
            when(col("_complete"), js.object_at(col("_document"), "$[0]")).alias(
                "envelope"
            ),
            "ddl",
            "reject_reason",
            struct(*message_columns).alias("raw"),
        )


@dataclass(frozen=True)
class GenericMessageSource(JsonMessageSource):
    """Messages from any database server, with ``source`` kept as an opaque variant.

    They have no log position and only their topic identifies the table, so they can be forwarded
    but not replayed.
    """

    def is_table(self, table: TableSpec) -> Column:
        return col("topic").endswith(f".{table.db}.{table.name}")

    def decode(self, df: DataFrame) -> DataFrame:
        parsed_df = self._parse(df, texts=[], integers=[])
        return self._frame(
            parsed_df,
            df.columns,
            has_source=lit(True),
            source=_envelope_object("source"),
        )


@dataclass(frozen=True)
class MySqlMessageSource(JsonMessageSource):
    """MySQL messages. The position is (binlog file number, offset, row); names keep their case.

    Schema changes are rejected with the reason ``schema_change``. Those with valid source metadata
    have a position and a database, plus a table unless the DDL applies to the whole database.
    """

    def is_table(self, table: TableSpec) -> Column:
        matches_table = (col("db") == table.db) & col("table_name").eqNullSafe(
            table.name
        )
        return when(col("db").isNotNull(), matches_table)

    def decode(self, df: DataFrame) -> DataFrame:
        raw_table = try_variant_get("_document", "$[0].source.table", "string")
        parsed_df = self._parse(
            df,
            texts=["db", "table", "file"],
            integers=["pos", "row", "ts_ms"],
            db=_source_text("db"),
            table_name=_source_text("table"),
            log_file=regexp_extract(
                _source_text("file"), r"\.([0-9]{1,9})\z", 1
            ).try_cast("int"),
            log_pos=_source_integer("pos"),
            log_row=_source_integer("row"),
            source_ts_ms=_source_integer("ts_ms"),
            _about_database=js.string(col("_head.ddl")).isNotNull()
            & raw_table.isNull(),
        )
        is_database_ddl = col("_about_database")
        return self._frame(
            parsed_df.withColumn("op", when(~is_database_ddl, col("op"))),
            df.columns,
            has_source=_all_not_null("db", "source_ts_ms", *BINLOG_POSITION)
            & (col("table_name").isNotNull() | is_database_ddl),
            db=col("db"),
            table_name=col("table_name"),
            position=struct(*BINLOG_POSITION),
            source_ts_ms=col("source_ts_ms"),
            changed_at=timestamp_from_millis(col("source_ts_ms")),
        )


@dataclass(frozen=True)
class OracleMessageSource(JsonMessageSource):
    """Oracle messages. The position is the numeric pair (commit SCN, SCN).

    Identifiers are uppercased for case-insensitive matching. ``full_name`` is ``db.schema.table``,
    ``logged_table`` is the table name in its original case, and ``tx_id`` is the transaction ID.
    """

    commit_fields = ("commit_scn",)

    def is_table(self, table: TableSpec) -> Column:
        if table.owner is None:
            raise ValueError(f"the Oracle table {table.name} needs an owner")
        return (
            (col("db") == table.db.upper())
            & (col("schema_name") == table.owner.upper())
            & (col("table_name") == table.name.upper())
        )

    @staticmethod
    def _scn(field: str) -> Column:
        return regexp_extract(_source_text(field), r"\A([0-9]{1,18})\z", 1).try_cast(
            "long"
        )

    def decode(self, df: DataFrame) -> DataFrame:
        parsed_df = self._parse(
            df,
            texts=["db", "schema", "table", "scn", "commit_scn"],
            integers=["ts_ms"],
            db=upper(_source_text("db")),
            schema_name=upper(_source_text("schema")),
            logged_table=_source_text("table"),
            scn=self._scn("scn"),
            commit_scn=self._scn("commit_scn"),
            source_ts_ms=_source_integer("ts_ms"),
        )
        return self._frame(
            parsed_df,
            df.columns,
            has_source=_all_not_null(
                "db", "schema_name", "logged_table", "scn", "source_ts_ms"
            )
            & col("op").isin(*OPERATIONS),
            db=col("db"),
            schema_name=col("schema_name"),
            table_name=upper("logged_table"),
            logged_table=col("logged_table"),
            full_name=concat_ws(".", "db", "schema_name", upper("logged_table")),
            position=struct(coalesce("commit_scn", "scn").alias("commit_scn"), "scn"),
            tx_id=js.string(
                try_variant_get("_document", "$[0].source.txId", "variant")
            ),
            source_ts_ms=col("source_ts_ms"),
            changed_at=timestamp_from_millis(col("source_ts_ms")),
        )
