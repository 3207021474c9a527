"""Strict JSON parsing on top of Spark's variant type.

Spark's readers are permissive: they ignore text after the first value and coerce ``"7"`` or
``7.5`` to the integer 7. A mirror must not silently coerce data, so values are accepted only if
their JSON type matches the target type.

Variants also reformat or round some numbers, such as ``250.0``, ``1e400`` and those with over 38
digits. These are escaped as marker-prefixed strings, which this module treats as numbers. Always
use these functions instead of Spark's built-ins to read or serialize a variant.
"""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    concat,
    is_variant_null,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from changeflow.functions import temporal

# Random, so that no string in a message can be mistaken for an escaped number.
_NUMBER_MARKER = uuid.uuid4().hex

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_VARIANT_SAFE_NUMBER = r"-?(?:\d{1,38}+|[\d.]{1,38}+(?<!0))(?![\d.eE])"
# Cheap pre-check that rules out most messages. It looks for a number with over 38 characters, an
# exponent or trailing fractional zeros. It starts with a simple class of the characters that can
# precede a number, so most characters cost one lookup.
_MAY_NEED_ESCAPING = (
    r"[-:,\[ \t\r\n]\d(?:[\d.]{38}|[\d.]*+[eE]|\d*+\.\d++(?<=0)[\s,\]}])"
)
# Captures the text before the next number that needs escaping, then the number itself.
_NEXT_NUMBER_TO_ESCAPE = (
    rf'\G((?:{_STRING}|[^"\d-]++|{_VARIANT_SAFE_NUMBER})*+)({_NUMBER})(?=\s*[,\]}}])'
)

#: Any variant can be cast to string, but only a JSON string can be cast to this type.
STRICT_STRING = "binary"

# By default Spark writes timestamps at millisecond precision, and instants in the session time zone.
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _escape_numbers(text: Column) -> Column:
    escaped = regexp_replace(text, _NEXT_NUMBER_TO_ESCAPE, f'$1"{_NUMBER_MARKER}$2"')
    return when(text.rlike(_MAY_NEED_ESCAPING), escaped).otherwise(text)


def _unescape_numbers(text: Column) -> Column:
    return regexp_replace(text, f'"{_NUMBER_MARKER}([^"]*)"', "$1")


def parse(text: Column) -> Column:
    """Parse a JSON object or array, assumed complete, into a variant that preserves numbers."""
    return try_parse_json(_escape_numbers(text))


def variant_to_json(value: Column) -> Column:
    """Serialize a variant, or a map or array of variants, to JSON, preserving number formatting."""
    return _unescape_numbers(to_json(value))


def variants_differ(left: Column, right: Column) -> Column:
    """Check whether two variants differ in type or content, ignoring trailing fractional zeros."""
    trailing_zeros = rf'("{_NUMBER_MARKER}-?\d+\.\d+?)0+"'
    left, right = (
        _unescape_numbers(regexp_replace(to_json(v), trailing_zeros, '$1"'))
        for v in (left, right)
    )
    return left != right


def parse_with_checksum(text: Column) -> Column:
    """Parse ``text`` into a variant array of ``[value, checksum]``.

    The checksum is the second element only if ``text`` is exactly one JSON value, which
    :func:`is_complete_json` checks. This detects trailing garbage and concatenated messages
    without a second pass.
    """
    elements = concat(_escape_numbers(text), lit(","), xxhash64(text).cast("string"))
    return try_parse_json(concat(lit("["), elements, lit("]")))


def is_complete_json(parsed: Column, text: Column) -> Column:
    """Check whether ``text`` is one complete JSON value, given its :func:`parse_with_checksum` result."""
    checksum = to_json(try_variant_get(parsed, "$[1]", "variant"))
    return checksum == xxhash64(text).cast("string")


def object_at(value: Column, path: str) -> Column:
    """Return the variant at ``path`` if it is a JSON object, otherwise null."""
    is_object = try_variant_get(value, path, "struct<>").isNotNull()
    return when(is_object, try_variant_get(value, path, "variant"))


def has_value(value: Column) -> Column:
    """Check whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def kind(value: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    type_by_prefix = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "OBJ": "object",
        "ARR": "array",
    }
    type_map = map_from_arrays(
        lit(list(type_by_prefix)), lit(list(type_by_prefix.values()))
    )
    json_type = try_element_at(type_map, substring(schema_of_variant(value), 1, 3))
    is_escaped_number = (
        value.try_cast(STRICT_STRING).cast("string").startswith(_NUMBER_MARKER)
    )
    return when(is_escaped_number, "number").when(
        value.isNotNull(), coalesce(json_type, lit("number"))
    )


def variant_to_long(value: Column) -> Column:
    """Return a 64-bit JSON integer (no quotes, fraction or exponent) as a long, otherwise null."""
    # Casting via the JSON text is much faster than casting directly from variant.
    return when(schema_of_variant(value) == "BIGINT", to_json(value).cast("long"))


def string(value: Column) -> Column:
    """Return the content of a JSON string or ``STRICT_STRING``, or null for any other value."""
    content = value.try_cast(STRICT_STRING).cast("string")
    return when(~content.startswith(_NUMBER_MARKER), content)


def is_json_number(text: Column) -> Column:
    """Check whether ``text`` is a valid JSON number."""
    return text.rlike(rf"\A{_NUMBER}\z")


def variant_to_string(value: Column) -> Column:
    """Return a JSON string's content, or the JSON text of any other value. Nulls stay null."""
    return when(has_value(value), coalesce(string(value), variant_to_json(value)))


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a JSON type mismatch or overflow.

    Dates accept epoch days and timestamps accept epoch milliseconds. Both also accept ISO
    strings, which must be in UTC for ``TimestampType``.
    """
    converted = try_parse_json(variant_to_json(value)).try_cast(data_type)
    match data_type:
        case VariantType():
            return when(has_value(value), converted)
        case StringType():
            return string(value)
        case IntegralType():
            return variant_to_long(value).try_cast(data_type)
        case FractionalType():
            return when(kind(value) == "number", converted)
        case BooleanType():
            return when(kind(value) == "boolean", converted)
        case DateType():
            return coalesce(
                temporal.wall_clock_from_days(variant_to_long(value)).cast("date"),
                converted,
            )
        case TimestampNTZType():
            return coalesce(
                temporal.wall_clock_from_millis(variant_to_long(value)), converted
            )
        case TimestampType():
            parsed_timestamp = temporal.parse_utc_timestamp(string(value))
            return coalesce(
                temporal.timestamp_from_millis(variant_to_long(value)), parsed_timestamp
            )
    return converted


def extract_field_text(
    value: Column, document: Column, section: Column, name: Column
) -> Column:
    """Return the ``value`` at ``section.name`` as its string content, or otherwise as JSON text.

    Variants sort object keys, so objects and arrays are extracted from the raw document to
    preserve key order, unless the extracted content differs from ``value``.
    """
    text = variant_to_string(value)
    path = concat(lit("$."), section, lit("['"), name, lit("']"))
    raw_json = call_function("get_json_object", _escape_numbers(document), path)
    is_nested = substring(schema_of_variant(value), 1, 3).isin("OBJ", "ARR")
    verified_json = when(
        to_json(try_parse_json(raw_json)) == to_json(value), _unescape_numbers(raw_json)
    )
    # Nest the conditions: with AND, Spark would eagerly evaluate a common subexpression for every row.
    return coalesce(when(is_nested, verified_json), text)


def members(value: Column) -> Column:
    """Return a JSON object's fields as a map of name to variant, or null for non-objects."""
    return value.try_cast("map<string,variant>")


def extract_fields(value: Column, names: list[str]) -> Column:
    """Extract the given fields of a JSON object as a struct of variants. Names are case-sensitive."""
    escaped_names = (name.replace("`", "``") for name in names)
    return value.try_cast(
        f"struct<{','.join(f'`{name}`:variant' for name in escaped_names)}>"
    )


def member(value: Column, name: str) -> Column:
    """Return one field of a JSON object as a variant, or null if it is missing."""
    return extract_fields(value, [name])[name]


def cast_fields(variant_struct: Column, schema: StructType) -> Column:
    """Cast the result of :func:`extract_fields` to ``schema``, setting mistyped fields to null."""
    row = struct(
        *(
            cast_variant(variant_struct[f.name], f.dataType).alias(f.name)
            for f in schema
        )
    )
    return when(variant_struct.isNotNull(), row)


def drop_null_fields(value: Column) -> Column:
    """Return a JSON object's fields as a map, excluding JSON nulls."""
    return map_filter(members(value), lambda _, field_value: has_value(field_value))


def count_fields(value: Column) -> Column:
    """Return the number of fields in a JSON object, or 0 for non-objects."""
    return coalesce(array_size(map_keys(members(value))), lit(0))


def lossless_json(row: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return _unescape_numbers(
        to_json(row, {**_LOSSLESS_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"})
    )


def compact_json(row: Column) -> Column:
    """Serialize a struct to JSON, omitting null fields."""
    return _unescape_numbers(
        to_json(row, {**_LOSSLESS_TIMESTAMP_OPTIONS, "ignoreNullFields": "true"})
    )
