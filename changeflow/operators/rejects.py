"""Flag and quarantine invalid change records.

An invalid record is never dropped immediately. It stays in the DataFrame with a
``reject_reason``, so that one pass over the input feeds both the output and the quarantine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from changeflow.functions.json_values import lossless_json

# Reject reasons for messages with a null or empty payload.
EMPTY_PAYLOAD_REASONS = ("null_payload", "empty")


def is_valid() -> Column:
    """Return whether a row has no reject reason."""
    return col("reject_reason").isNull()


def filter_valid(changes: DataFrame) -> DataFrame:
    """Return the rows that are not rejected."""
    return changes.where(is_valid())


def reject_unless(changes: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Reject valid rows with ``reason`` where ``condition`` is false or null."""
    new_reason = when(condition, None).otherwise(reason)
    return changes.withColumn("reject_reason", coalesce("reject_reason", new_reason))


def drop_rejects(changes: DataFrame, *reasons: str) -> DataFrame:
    """Drop the rows rejected for one of ``reasons`` instead of quarantining them."""
    return changes.where(is_valid() | ~col("reject_reason").isin(*reasons))


def fail_on_rejects(changes: DataFrame, *reasons: str) -> DataFrame:
    """Fail the query on the first row rejected for one of ``reasons``."""
    reason = col("reject_reason")
    error = raise_error(concat(reason, lit(": "), lossless_json(col("raw"))))
    checked_reason = when(reason.isin(*reasons), error).otherwise(reason)
    return changes.withColumn("reject_reason", checked_reason)


def filter_in_scope(changes: DataFrame, condition: Column) -> DataFrame:
    """Keep rows that meet ``condition``, and rejected rows for which it evaluates to null."""
    return changes.where(coalesce(condition, ~is_valid()))


def rejected() -> Column:
    """Build the ``rejected`` column for sinks: ``reason`` and raw JSON ``record``; null if valid."""
    record = lossless_json(col("raw"))
    details = struct(col("reject_reason").alias("reason"), record.alias("record"))
    return when(~is_valid(), details).alias("rejected")


def add_quarantine_reports(
    output: DataFrame, findings: Column, reason: str
) -> DataFrame:
    """Add a quarantine row for each valid row with ``findings``. The original is still published.

    The quarantine record contains the row's ``value`` and the ``findings`` array.
    """
    existing = col("rejected")
    record = lossless_json(struct("value", findings.alias("findings")))
    report = struct(lit(reason).alias("reason"), record.alias("record"))
    rejected_values = when(
        existing.isNull() & (size(findings) > 0), array(existing, report)
    )
    return output.withColumn(
        "rejected", explode(rejected_values.otherwise(array(existing)))
    )
