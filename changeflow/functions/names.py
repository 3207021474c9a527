"""Column expressions for topic, database and table names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    substring,
    trim,
    when,
    xxhash64,
)

from changeflow.functions.columns import any_of


def split_topic(topic: Column) -> Column:
    """Split a ``server.db.table`` topic on dots, dropping trailing empty segments."""
    return split(regexp_replace(topic, r"\.+\z", ""), r"\.")


def matches_any(name: Column, patterns: Sequence[str]) -> Column:
    """Check whether ``name`` fully matches any of the regex patterns (case-sensitive)."""
    return any_of(name.rlike(rf"\A(?:{pattern})\z") for pattern in patterns)


def parse_comma_list(comma_list: Column) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty entries."""
    return array_distinct(array_remove(split(trim(comma_list), " *, *"), ""))


def safe_directory_name(name: Column) -> Column:
    """Sanitize ``name`` into a portable directory name, leaving safe names unchanged."""
    stem = substring(regexp_replace(name, r"[^\w.-]", "_"), 1, 80)
    sanitized = concat(stem, lit("-"), F.hex(xxhash64(name)))
    return when(name.rlike(r"\A[\w.-]{1,100}\z"), name).otherwise(sanitized)
