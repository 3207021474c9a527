"""Unsigned 64-bit integer conversion for consumers that only support signed integers."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def overflows_long(value: Column) -> Column:
    """Check whether an unsigned 64-bit value would wrap to a negative long. False for null."""
    return coalesce(value.between(Decimal(2**63), Decimal(2**64 - 1)), lit(False))


def unsigned_to_long(value: Column) -> Column:
    """Reinterpret an unsigned 64-bit value as a signed long; null outside the unsigned range."""
    signed = when(overflows_long(value), value - Decimal(2**64))
    return signed.when(value.between(0, 2**63 - 1), value).cast("long")
