"""Date and time parsing, formatting and UTC calendar arithmetic.

All functions are independent of the session time zone. Wall-clock values are represented as
``TIMESTAMP_NTZ``. ``date_format`` is avoided because it first converts them to instants, shifting
any value in a daylight saving gap. The ``wall_clock_from_*`` functions return null for years
outside 1 to 9999.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    replace,
    struct,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    to_csv,
    to_utc_timestamp,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The first microsecond of the year 1 and the last of the year 9999.
_FIRST_MICRO = -719_162 * MICROS_PER_DAY
_LAST_MICRO = 2_932_897 * MICROS_PER_DAY - 1

# The largest epoch millisecond that fits in Spark's microsecond timestamps, with a one-day margin.
_MAX_MILLIS = (2**63 - MICROS_PER_DAY) // 1000


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Raises ``ValueError`` if ``timestamp`` is timezone-naive."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return lit(timestamp.isoformat()).cast("timestamp")


def timestamp_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), timestamp_millis(millis))


def period_number(timestamp: Column, period_micros: int) -> Column:
    """Return the number of periods from the epoch to ``timestamp``, rounded down."""
    micros = unix_micros(timestamp)
    period = lit(period_micros)
    return call_function("div", micros - pmod(micros, period), period)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_micros(period_number(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def _wall_clock_from_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to ``TIMESTAMP_NTZ``."""
    return timestamp_add(
        "MICROSECOND", micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def _wall_clock_from_units(units: Column, micros_per_unit: int) -> Column:
    in_range = units.between(
        _FIRST_MICRO // micros_per_unit, _LAST_MICRO // micros_per_unit
    )
    return when(in_range, _wall_clock_from_micros(units.cast("long") * micros_per_unit))


def wall_clock_from_days(days: Column) -> Column:
    """Convert epoch days to a ``TIMESTAMP_NTZ`` at midnight."""
    return _wall_clock_from_units(days, MICROS_PER_DAY)


def wall_clock_from_millis(millis: Column) -> Column:
    """Convert a wall-clock value encoded as epoch milliseconds to ``TIMESTAMP_NTZ``."""
    return _wall_clock_from_units(millis, 1000)


def wall_clock_from_ntz(wall_clock: Column) -> Column:
    """Return a ``TIMESTAMP_NTZ`` value unchanged, or null if out of range."""
    return when(
        wall_clock.between(
            _wall_clock_from_micros(lit(_FIRST_MICRO)),
            _wall_clock_from_micros(lit(_LAST_MICRO)),
        ),
        wall_clock,
    )


def is_time_out_of_range(micros: Column) -> Column:
    """Check whether microseconds since midnight fall outside a single day. False for null."""
    return coalesce(~micros.between(0, MICROS_PER_DAY - 1), lit(False))


def wall_clock_from_time(micros: Column, strict: bool = False) -> Column:
    """Convert microseconds since midnight to a wall-clock value.

    Out-of-range values never wrap: they become null, or raise an error if ``strict`` is set.
    """
    error_message = concat(
        lit("TIME is not within one day: "), micros.cast("string"), lit(" us")
    )
    fallback = raise_error(error_message) if strict else lit(None)
    return when(is_time_out_of_range(micros), fallback).otherwise(
        _wall_clock_from_micros(micros)
    )


def wall_clock_from_timestamp(timestamp: Column, time_zone: str) -> Column:
    """Convert a timestamp to wall-clock time in ``time_zone``."""
    bounds = (timestamp_micros(lit(bound)) for bound in (_FIRST_MICRO, _LAST_MICRO))
    in_range = timestamp.between(
        *(to_utc_timestamp(bound, time_zone) for bound in bounds)
    )
    return when(
        in_range,
        _wall_clock_from_micros(unix_micros(from_utc_timestamp(timestamp, time_zone))),
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp like ``2023-01-17T03:31:43Z`` (fractional seconds optional); null if invalid."""
    iso_text = regexp_extract(text, r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z\z", 0)
    return iso_text.try_cast("timestamp_ltz")


def format_wall_clock(
    wall_clock: Column, part: str, pattern: str | None = None
) -> Column:
    """Format a wall-clock value as a string.

    Without a ``pattern``, use the ISO format for ``part`` (``date``, ``time`` or ``datetime``).
    Times always include seconds, and fractional seconds have no trailing zeros.
    """
    if pattern:
        # The CSV writer is Spark's only formatter that does not convert TIMESTAMP_NTZ to an instant.
        no_quote_options = {"quote": "", "sep": "\x01", "escapeQuotes": "false"}
        formatted = to_csv(
            struct(wall_clock), {"timestampNTZFormat": pattern, **no_quote_options}
        )
        return when(wall_clock.isNotNull(), formatted)
    if part == "datetime":
        return replace(wall_clock.cast("string"), lit(" "), lit("T"))
    return substring_index(wall_clock.cast("string"), " ", 1 if part == "date" else -1)
