"""Table filters, column projections and row filters for change feeds."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    nullif,
    struct,
    trim,
    upper,
    when,
)

from changeflow.functions.columns import all_of, fields
from changeflow.functions.names import parse_comma_list, matches_any
from changeflow.operators.changelog import has_key, value_column_names
from changeflow.operators.rejects import is_valid


def is_captured(databases: Sequence[str], tables: Sequence[str]) -> Column:
    """Check whether a MySQL change matches the database and table include lists.

    Both lists hold regular expressions that must match the full name; ``tables`` patterns match
    ``db.table``. A database-level statement only needs to match ``databases``.
    """
    full_name = concat_ws(".", "db", "table_name")
    table_matches = col("table_name").isNull() | matches_any(full_name, tables)
    return matches_any(col("db"), databases) & table_matches


@dataclass(frozen=True)
class MySqlTableFilter:
    """A MySQL table filter defined by regex include lists. See :func:`is_captured`."""

    databases: Sequence[str]
    tables: Sequence[str]

    def __post_init__(self):
        if isinstance(self.databases, str) or isinstance(self.tables, str):
            raise ValueError("databases and tables must be lists of patterns")

    @classmethod
    def named(cls, databases: Sequence[str], tables: Sequence[str]) -> Self:
        """Create a filter that matches the given database and ``db.table`` names literally."""
        return cls(list(map(re.escape, databases)), list(map(re.escape, tables)))

    def contains_change(self) -> Column:
        """Check whether a MySQL change belongs to an included table."""
        return is_captured(self.databases, self.tables)


@dataclass(frozen=True)
class OracleTableFilter:
    """A table filter for one Oracle schema. ``table_list`` is comma-separated, or ``None`` for all.

    Names match literally and case-insensitively. Surrounding spaces and empty entries are ignored.
    """

    service_name: str
    owner_name: str
    table_list: str | None = None

    @property
    def names(self) -> list[str]:
        """The distinct table names in ``table_list``, in upper case."""
        entries = (
            entry.strip(" ") for entry in (self.table_list or "").upper().split(",")
        )
        return list(dict.fromkeys(filter(None, entries)))

    def contains_change(self) -> Column:
        """Check whether an Oracle change belongs to an included table."""
        in_schema = (col("db") == self.service_name.strip(" ").upper()) & (
            col("schema_name") == self.owner_name.strip(" ").upper()
        )
        if self.table_list is None:
            return in_schema
        return in_schema & col("table_name").isin(self.names)


def resolve_configured_tables(
    settings: DataFrame, defaults: OracleTableFilter
) -> DataFrame:
    """Return ``db``, ``schema_name`` and ``table_name`` for each ``job_id`` and captured table.

    ``settings`` has a column for each field of :class:`OracleTableFilter`. Null or blank values
    fall back to ``defaults``.
    """

    def resolve_setting(name: str) -> Column:
        configured_value = nullif(trim(name), lit(""))
        return upper(coalesce(configured_value, lit(getattr(defaults, name))))

    return settings.select(
        "job_id",
        resolve_setting("service_name").alias("db"),
        resolve_setting("owner_name").alias("schema_name"),
        explode(parse_comma_list(resolve_setting("table_list"))).alias("table_name"),
    )


def project_images(
    changes: DataFrame, columns: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Project both row images to ``columns``, preserving ``op`` even if a change becomes a no-op.

    Raises ``ValueError`` if a key column is omitted, since the result could not be replayed.
    """
    missing = [name for name in key if name not in columns]
    if missing:
        raise ValueError(f"a projection must keep the key, but leaves out {missing}")
    return changes.withColumns(
        {
            image: when(col(image).isNotNull(), struct(*fields(image, columns)))
            for image in ("before", "after")
        }
    )


def filter_rows(
    changes: DataFrame,
    key: Sequence[str],
    condition: Callable[[Column], Column],
    *passthrough: Column,
) -> DataFrame:
    """Return the change feed of a view filtered by ``condition``.

    A row that starts matching becomes an insert, and one that stops matching becomes a delete. If
    the condition is null for the before image, the row is assumed to have matched: a redundant
    delete is harmless, while a missed one leaves a permanently stale row. The result has
    ``delivery_id``, ``position``, ``op``, ``row`` (key only for deletes) and the ``passthrough``
    columns. A rejected change yields one row, in which only the passthrough columns are meaningful.
    """
    before = col("before")
    after = col("after")
    op = col("op")
    old_image = when(has_key("before", key), before).otherwise(after)
    after_matches = (op != "d") & coalesce(condition(after), lit(False))
    before_matches = (op != "c") & coalesce(condition(before), lit(True))
    is_update = (
        after_matches
        & before_matches
        & all_of(old_image[name] == after[name] for name in key)
    )

    is_delete = col("_is_exit")
    candidates = changes.withColumn("_is_exit", explode(lit([True, False])))
    row = struct(
        *fields(when(is_delete, old_image).otherwise(after), key),
        *fields(when(~is_delete, after), value_column_names(changes, key)),
    )
    should_emit = (
        when(~is_valid(), is_delete)
        .when(is_delete, before_matches & ~is_update)
        .otherwise(after_matches)
    )
    return candidates.where(should_emit).select(
        "delivery_id",
        "position",
        when(is_delete, "d").when(is_update, "u").otherwise("c").alias("op"),
        row.alias("row"),
        *passthrough,
    )
