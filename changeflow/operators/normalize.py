"""Convert temporal, decimal and unsigned columns to types that any consumer can read."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    timestamp_micros,
    to_variant_object,
    transform,
    transform_values,
    try_element_at,
    unix_date,
    upper,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from changeflow.functions import json_values as js
from changeflow.functions import temporal
from changeflow.functions.columns import with_columns_evaluated_once
from changeflow.functions.numeric import unsigned_to_long
from changeflow.model import IMAGES, TableSpec
from changeflow.operators.schemas import TABLE_KEY, deduplicate_catalog
from changeflow.operators.skew import broadcast_or_salted_join

# Maps each setting to the Conversions field it configures.
_SETTING_TO_FIELD = {
    "format.date": "date_format",
    "format.time": "time_format",
    "format.datetime": "datetime_format",
    "format.timestamp": "timestamp_format",
    "format.timestamp.zone": "zone",
}

# Maps each temporal SQL type to the part of a wall-clock value to format.
_TEMPORAL_KINDS = {
    "DATE": "date",
    "TIME": "time",
    "DATETIME": "datetime",
    "TIMESTAMP": "datetime",
}


def _parse_base_type(type_name: str) -> str:
    """Return the upper-case SQL type name without its length or precision."""
    return " ".join(re.sub(r"\(.*?\)", " ", type_name).upper().split())


@dataclass(frozen=True)
class Conversions:
    """Column conversion rules, selected by the column's type in the source database.

    ``DATE``, ``TIME``, ``DATETIME`` and ``TIMESTAMP`` are formatted with a Spark datetime pattern,
    or as ISO strings by default. Only ``TIMESTAMP``, which is an instant, is converted to ``zone``.

    Attributes:
        decimals_as_double: Cast ``DECIMAL`` to the nearest double.
        unsigned_as_long: Reinterpret the bits of ``BIGINT UNSIGNED`` as a signed long.
        strict_times: Fail on a ``TIME`` that is not a valid time of day instead of returning null.
        own_rules: Custom converters keyed by upper-case type name. These override built-in rules.
    """

    date_format: str | None = None
    time_format: str | None = None
    datetime_format: str | None = None
    timestamp_format: str | None = None
    zone: str = "UTC"
    decimals_as_double: bool = False
    unsigned_as_long: bool = False
    strict_times: bool = False
    own_rules: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    @classmethod
    def from_settings(
        cls, settings: Mapping[str, str | None], **flags: bool
    ) -> "Conversions":
        """Read ``format.*`` settings. Values are trimmed, and empty ones use the default."""
        if unknown := settings.keys() - _SETTING_TO_FIELD.keys():
            raise ValueError(f"unknown format settings {sorted(unknown)}")
        options = {
            name: (settings.get(setting) or "").strip()
            for setting, name in _SETTING_TO_FIELD.items()
        }
        return cls(**{name: value for name, value in options.items() if value}, **flags)

    def check(self, spark: SparkSession) -> None:
        """Raise ``ValueError`` for a bad pattern or zone, by trying them on a constant."""
        wall_clock = temporal.wall_clock_from_timestamp(
            timestamp_micros(lit(0)), self.zone
        )
        try:
            spark.sql("VALUES (0)").select(
                *(self.text(t, wall_clock) for t in _TEMPORAL_KINDS)
            ).first()
        except PySparkException as error:
            raise ValueError(f"bad pattern or zone in {self}: {error}") from error

    def text(self, sql_type: str, wall_clock: Column) -> Column:
        """Format a wall-clock value with the pattern configured for ``sql_type``."""
        pattern = getattr(self, f"{sql_type.lower()}_format")
        return temporal.format_wall_clock(
            wall_clock, _TEMPORAL_KINDS[sql_type], pattern
        )

    def convert(self, value: Column, data_type: DataType, type_name: str) -> Column:
        """Convert one column. A temporal column with an unexpected Spark type becomes null."""
        sql_type = _parse_base_type(type_name)
        if sql_type in self.own_rules:
            return self.own_rules[sql_type](value)
        match sql_type, data_type:
            case "DATE", DateType():
                wall_clock = temporal.wall_clock_from_days(unix_date(value))
            case "DATE", IntegralType():
                wall_clock = temporal.wall_clock_from_days(value)
            case "TIME", IntegralType():
                wall_clock = temporal.wall_clock_from_time(value, self.strict_times)
            case "DATETIME", TimestampNTZType():
                wall_clock = temporal.wall_clock_from_ntz(value)
            case "TIMESTAMP", TimestampType():
                wall_clock = temporal.wall_clock_from_timestamp(value, self.zone)
            case "DATE" | "TIME" | "DATETIME" | "TIMESTAMP", _:
                return lit(None).cast("string")
            case "DECIMAL", _ if self.decimals_as_double:
                return value.cast("double")
            case "BIGINT UNSIGNED", _ if self.unsigned_as_long:
                return unsigned_to_long(value)
            case _:
                return value
        return self.text(sql_type, wall_clock)

    def convert_encoded(
        self, sql_type: Column, number: Column, timestamp: Column
    ) -> Column:
        """Format a JSON-encoded temporal value whose SQL type varies by row.

        ``TIMESTAMP`` is read from ``timestamp``. The other types are read from ``number``: epoch
        days (``DATE``), microseconds since midnight (``TIME``) or epoch millis (``DATETIME``).
        """
        wall_clocks = {
            "DATE": temporal.wall_clock_from_days(number),
            "TIME": temporal.wall_clock_from_time(number, self.strict_times),
            "DATETIME": temporal.wall_clock_from_millis(number),
            "TIMESTAMP": temporal.wall_clock_from_timestamp(timestamp, self.zone),
        }
        return coalesce(
            *(
                when(sql_type == name, self.text(name, value))
                for name, value in wall_clocks.items()
            )
        )


def _convert_columns(
    row: Column, table: TableSpec, conversions: Conversions
) -> list[Column]:
    return [
        conversions.convert(
            row[column.name], column.dataType, table.source_types.get(column.name, "")
        ).alias(column.name)
        for column in table.schema
    ]


def normalize_rows(
    df: DataFrame, table: TableSpec, conversions: Conversions
) -> DataFrame:
    """Convert the rows of ``table``. Settings are validated before any data is read."""
    conversions.check(df.sparkSession)
    return df.select(*_convert_columns(struct(*table.schema.names), table, conversions))


def normalize_changes(
    changes: DataFrame, table: TableSpec, conversions: Conversions
) -> DataFrame:
    """Apply the same conversions to both row images of typed changes. Null images stay null."""
    conversions.check(changes.sparkSession)

    def convert_image(image: Column) -> Column:
        return when(
            image.isNotNull(), struct(*_convert_columns(image, table, conversions))
        )

    # Inlining the rules for each image would generate a method too large for the JVM to compile.
    converted = changes.withColumn("_both", transform(array(*IMAGES), convert_image))
    images = {image: col("_both")[index] for index, image in enumerate(IMAGES)}
    return with_columns_evaluated_once(converted, **images).drop("_both")


def times_out_of_range(row: Column, table: TableSpec) -> Column:
    """Return ``(column_name, micros)`` structs for a row's ``TIME`` values outside a single day."""
    violations = (
        when(
            temporal.is_time_out_of_range(row[name]), struct(lit(name), row[name])
        ).cast("struct<column_name:string,micros:bigint>")
        for name, type_name in table.source_types.items()
        if _parse_base_type(type_name) == "TIME"
    )
    null_struct = lit(None).cast("struct<column_name:string,micros:bigint>")
    return array_except(array(null_struct, *violations), array(null_struct))


def extract_temporal_fields(
    changes: DataFrame, catalog: DataFrame, conversions: Conversions
) -> DataFrame:
    """Extract non-null temporal fields of schemaless after images as text, using catalog types.

    If the catalog lists a column more than once, its first temporal entry is used.
    """
    conversions.check(changes.sparkSession)
    column_types = (
        catalog.where(upper("type_name").isin(*_TEMPORAL_KINDS))
        .groupBy(col("db_name").alias("db"), "table_name", "column_name")
        .agg(min_by(upper("type_name"), "column_id").alias("sql_type"))
    )
    joined = broadcast_or_salted_join(
        changes, column_types, TABLE_KEY, col("delivery_id")
    )
    joined = joined.where(col("sql_type").isNotNull()).select(
        "msg_id",
        *column_types.columns,
        try_element_at(js.members(col("after")), "column_name").alias("value"),
    )
    value = col("value")
    decoded = with_columns_evaluated_once(
        joined,
        value=js.has_value(value),
        number=js.variant_to_long(value),
        moment=temporal.parse_utc_timestamp(js.string(value)),
    )
    text = conversions.convert_encoded(col("sql_type"), col("number"), col("moment"))
    return (
        decoded.where(value)
        .withColumn("value_text", text)
        .drop("value", "number", "moment")
    )


def with_temporal_columns(
    changes: DataFrame, catalog: DataFrame, salt_by: Column
) -> DataFrame:
    """Add the ``temporal_columns`` of each change's table: ``name`` and ``sql_type``, in order."""
    sql_type = upper("type_name")
    column = struct(
        "column_id", col("column_name").alias("name"), sql_type.alias("sql_type")
    )
    columns_by_table = (
        deduplicate_catalog(catalog)
        .where(sql_type.isin(*_TEMPORAL_KINDS))
        .groupBy(col("db_name").alias("db"), "table_name")
        .agg(sort_array(collect_list(column)).alias("temporal_columns"))
    )
    return broadcast_or_salted_join(changes, columns_by_table, TABLE_KEY, salt_by)


def convert_messages(
    changes: DataFrame, catalog: DataFrame, conversions: Conversions
) -> DataFrame:
    """Add ``value``: the JSON message with the catalog's temporal columns formatted in each image.

    All other fields are unchanged. A value that cannot be converted becomes null and is listed in
    ``unconverted`` with its image and field name.
    """
    conversions.check(changes.sparkSession)

    def convert_temporal_fields(image: Column) -> Column:
        def convert_field(column: Column) -> Column:
            value = try_element_at(image["members"], column["name"])
            timestamp = temporal.parse_utc_timestamp(js.string(value))
            text = conversions.convert_encoded(
                column["sql_type"], js.variant_to_long(value), timestamp
            )
            exprs = {
                "image": image["name"],
                "name": column["name"],
                "value": value,
                "text": text,
            }
            return struct(*(expr.alias(name) for name, expr in exprs.items()))

        return F.filter(
            transform("temporal_columns", convert_field),
            lambda x: js.has_value(x["value"]),
        )

    def rewrite_envelope_field(name: Column, content: Column) -> Column:
        def rewrite_image_field(field_name: Column, value: Column) -> Column:
            matches = F.filter(
                "_times", lambda x: (x["image"] == name) & (x["name"] == field_name)
            )
            return when(
                size(matches) > 0, matches[0]["text"].cast("variant")
            ).otherwise(value)

        rewritten = to_variant_object(
            transform_values(js.members(content), rewrite_image_field)
        )
        return when(array_contains("_times.image", name), rewritten).otherwise(content)

    images = (
        struct(lit(i).alias("name"), js.members(col(i)).alias("members"))
        for i in IMAGES
    )
    temporal_fields = flatten(transform(array(*images), convert_temporal_fields))
    joined = with_temporal_columns(changes, catalog, col("delivery_id"))
    joined = with_columns_evaluated_once(
        joined, _times=when(col("temporal_columns").isNotNull(), temporal_fields)
    )
    rewritten = js.variant_to_json(
        transform_values(js.members(col("envelope")), rewrite_envelope_field)
    )
    return with_columns_evaluated_once(
        joined,
        value=when(size("_times") > 0, rewritten).otherwise(col("payload")),
        unconverted=F.filter("_times", lambda x: x["text"].isNull()),
    ).drop("_times", "temporal_columns")
