"""Compare log positions against constant bounds.

A bound specifies the leading fields of a position in order, such as ``{"log_file": 17}``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from changeflow.functions.columns import field_names, fields

LogPosition = Mapping[str, int]


def validate_position(bound: LogPosition, changes: DataFrame) -> None:
    """Raise ``ValueError`` unless the keys of ``bound`` are a prefix of the position fields."""
    names = field_names(changes, "position")
    if list(bound) != names[: len(bound)]:
        raise ValueError(
            f"{dict(bound)} must give the first fields of {names}, in that order"
        )


def _compare_position(bound: LogPosition, on_tie: bool) -> Column:
    """Compare field by field so that Parquet scans can skip data through predicate pushdown."""
    predicate = lit(on_tie)
    for name, value in reversed(list(bound.items())):
        field = col("position")[name]
        predicate = (field >= value) & ((field > value) | predicate)
    return predicate


def at_or_after(bound: LogPosition) -> Column:
    """Return whether a change's position is at or after ``bound``."""
    return _compare_position(bound, on_tie=True)


def after(bound: LogPosition) -> Column:
    """Return whether a change's position is strictly after ``bound``."""
    return _compare_position(bound, on_tie=False)


def get_latest_position(
    changes: DataFrame, names: Sequence[str]
) -> dict[str, int] | None:
    """Return the named fields of the latest position, or ``None`` if no change has a position."""
    with_position = changes.where(col("position").isNotNull())
    latest = with_position.agg(F.max(struct(*fields("position", names)))).first()[0]
    return None if latest is None else latest.asDict()
