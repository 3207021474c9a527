"""Sources for single-table MySQL change logs that a CDC tool has already decoded into columns."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, unix_millis, when

from changeflow.functions.columns import fields
from changeflow.model import OPERATIONS, TableSpec
from changeflow.sources.base import BINLOG_POSITION, ChangeSource
from changeflow.sources.feeds import FileFeed

_HEADER_SCHEMA = (
    "op string, log_file int, log_pos bigint, log_row int, changed_at timestamp"
)


@dataclass(frozen=True)
class _RecordSource(ChangeSource):
    table: TableSpec

    def _frame(self, df: DataFrame, **columns: Column) -> DataFrame:
        is_valid_op = F.col("op").isin(*OPERATIONS)
        return df.withColumns(
            {
                "db": lit(self.table.db),
                "table_name": lit(self.table.name),
                "position": struct(*BINLOG_POSITION),
                "source_ts_ms": unix_millis("changed_at"),
                "reject_reason": when(is_valid_op, None).otherwise("bad_op"),
                "raw": struct(*df.columns),
                **columns,
            }
        )

    def of_table(self, changes: DataFrame, table: TableSpec) -> DataFrame:
        if table != self.table:
            raise ValueError(
                f"this log holds {self.table.db}.{self.table.name} and nothing else"
            )
        return changes


@dataclass(frozen=True)
class FlatRecordSource(_RecordSource):
    """Records with a ``record_id`` and a ``before_x`` and ``after_x`` for each column ``x``.

    A missing row image is a struct of nulls. A null struct would defeat column pruning: accessing
    one field would require reading all of them from storage.
    """

    @classmethod
    def at(
        cls, path: str, table: TableSpec, options: Mapping[str, str] | None = None
    ) -> Self:
        """Create a source for Parquet records at ``path``, deriving the schema from ``table``."""
        images_ddl = ", ".join(
            f"`{image}_{column.name}` {column.dataType.simpleString()}"
            for image in ("before", "after")
            for column in table.schema
        )
        metadata_ddl = (
            "record_id bigint, topic string, tx_id bigint, arrived_at timestamp"
        )
        return cls(
            FileFeed(
                path,
                f"{metadata_ddl}, {_HEADER_SCHEMA}, {images_ddl}",
                options=options or {},
            ),
            table,
        )

    def _image(self, image: str) -> Column:
        names = self.table.schema.names
        return struct(*(F.col(f"`{image}_{name}`").alias(name) for name in names))

    def decode(self, df: DataFrame) -> DataFrame:
        return self._frame(
            df,
            delivery_id=F.col("record_id"),
            before=self._image("before"),
            after=self._image("after"),
        )


@dataclass(frozen=True)
class KeyedRecordSource(_RecordSource):
    """Records that store the key once, alongside ``before_row`` and ``after_row`` structs.

    ``key_columns`` lists the record columns that hold the table's primary key, in key order. With
    ``complete_deletes``, a delete without ``before_row`` gets a key-only before image so that it
    can be applied. Disable it to forward changes exactly as they were logged.
    """

    key_columns: tuple[str, ...]
    complete_deletes: bool = True

    @classmethod
    def at(
        cls,
        path: str,
        table: TableSpec,
        key_columns: tuple[str, ...],
        options: Mapping[str, str] | None = None,
    ) -> Self:
        """Create a source for Parquet records at ``path``, deriving the schema from ``table``."""
        types = {column.name: column.dataType.simpleString() for column in table.schema}
        key_ddl = ", ".join(
            f"`{col}` {types[key]}"
            for col, key in zip(key_columns, table.key, strict=True)
        )
        value_ddl = ", ".join(
            f"`{name}`: {types[name]}" for name in types if name not in table.key
        )
        schema = f"{key_ddl}, {_HEADER_SCHEMA}, before_row struct<{value_ddl}>, after_row struct<{value_ddl}>"
        return cls(FileFeed(path, schema, options=options or {}), table, key_columns)

    def record_key(self, table: TableSpec) -> Column:
        pairs = zip(self.key_columns, table.key, strict=True)
        return struct(*(F.col(column).alias(name) for column, name in pairs))

    def _image(self, struct_column: str) -> Column:
        key_mapping = dict(zip(self.table.key, self.key_columns, strict=True))
        names = self.table.schema.names
        return struct(
            *(
                F.col(key_mapping[name]).alias(name) if name in key_mapping else value
                for name, value in zip(names, fields(struct_column, names), strict=True)
            )
        )

    def decode(self, df: DataFrame) -> DataFrame:
        should_complete_delete = (F.col("op") == "d") & self.complete_deletes
        has_before = F.col("before_row").isNotNull() | should_complete_delete
        return self._frame(
            df,
            delivery_id=lit(0).cast("long"),
            before=when(has_before, self._image("before_row")),
            after=when(F.col("after_row").isNotNull(), self._image("after_row")),
        )
