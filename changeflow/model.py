"""CDC table specifications and the change frame schema that every source produces.

A *change frame* is a batch or streaming DataFrame with one row per delivered record:

==================  ==========================================================================
``delivery_id``     Delivery sequence number. Redeliveries get a new one; null for snapshots.
``db``              Database of the source table.
``table_name``      Name of the source table. Oracle frames also have ``schema_name``.
``op``              ``r`` (snapshot read), ``c`` (insert), ``u`` (update) or ``d`` (delete).
``position``        Source log position, as a sortable struct.
``changed_at``      Source timestamp. Not monotonic, so used for filtering but never ordering.
``source_ts_ms``    Source timestamp in epoch milliseconds.
``before, after``   Row images: structs for one known table, variants for a multi-table feed.
                    An image is absent if it is null or a struct whose fields are all null.
``reject_reason``   Null for a valid change, otherwise the reason the record was rejected.
``raw``             The record as delivered, retained for quarantine.
==================  ==========================================================================

Ordering does not depend on arrival: *log order* is ``position``, then ``delivery_id``. This lets
every job run in parallel and still produce the same result with late or duplicate deliveries.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql.types import StructType

OPERATIONS = ("r", "c", "u", "d")
IMAGES = ("before", "after")

# Metadata columns that jobs store alongside a table's own columns.
_RESERVED_NAMES = (
    "rejected",
    "_batch",
    "_batches",
    "_bucket",
    "_deleted",
    "_order",
    "_weight",
)


@dataclass(frozen=True)
class TableSpec:
    """Specification of a CDC source table.

    Attributes:
        db: The database, or the service name on Oracle.
        name: The table name.
        columns: The row schema as DDL, such as ``"id bigint, name string"``.
        key: The primary key columns.
        owner: The Oracle schema that owns the table.
        source_types: The source SQL type name of each column that needs conversion.
    """

    db: str
    name: str
    columns: str
    key: tuple[str, ...] = ("id",)
    owner: str | None = None
    source_types: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def schema(self) -> StructType:
        """The parsed row schema. Raises ``ValueError`` for a missing key or invalid column name."""
        schema = StructType.fromDDL(self.columns)
        if not self.key or not set(self.key) <= set(schema.names):
            raise ValueError(
                f"key {self.key} of {self.name} is not among {schema.names}"
            )
        for name in schema.names:
            if name.lower() in _RESERVED_NAMES or "." in name or "`" in name:
                raise ValueError(
                    f"{self.name} cannot be captured with a column named {name}"
                )
        return schema
