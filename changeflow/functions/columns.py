"""Helpers for building expressions over keys and row images."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def fields(
    struct: Column | str, names: Sequence[str], prefix: str = ""
) -> list[Column]:
    """Return the given struct fields as columns aliased to ``prefix + name``."""
    struct = col(struct) if isinstance(struct, str) else struct
    return [struct[name].alias(prefix + name) for name in names]


def field_names(df: DataFrame, struct: str) -> list[str]:
    """Return the field names of a struct column."""
    return df.schema[struct].dataType.names


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` that have a null-safe match in ``right_df`` on ``join_keys``."""
    right_keys_df = right_df.select(
        *(col(name).alias(f"_wanted_{name}") for name in join_keys)
    )
    join_condition = all_of(
        col(name).eqNullSafe(col(f"_wanted_{name}")) for name in join_keys
    )
    return left_df.join(right_keys_df, join_condition, "left_semi")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would
    parse a payload once per predicate. Wrapping the columns in a single-row generator blocks
    that predicate pushdown.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(computed)))
