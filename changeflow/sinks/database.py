"""Sinks that apply upserts and deletes by key to existing tables."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Protocol

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, monotonically_increasing_id, struct
from pyspark.sql.types import NumericType, StringType

from changeflow.operators.changelog import DELETED, ORDER, get_live_rows
from changeflow.operators.skew import skew_left_join
from changeflow.sinks.tables import BatchTable, KeyedTable

logger = logging.getLogger(__name__)

_CHUNK_COLUMN = "_batch"


class UpsertTarget(Protocol):
    """A target table that does not track log positions and need not enforce key uniqueness."""

    key: Sequence[str]

    @property
    def takes_deletes(self) -> bool:
        """Whether the target supports deletes."""
        return True

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Delete all rows for each changed key, then insert the upserts. Must be idempotent."""


def _quote_identifier(connection: JavaObject, name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString().strip()
    return quote + name.replace(quote, quote * 2) + quote


@contextmanager
def _staging_table_cleanup(connection: JavaObject, stage: str) -> Iterator[None]:
    """Drop the staging table on exit, whether or not the write succeeds."""
    try:
        yield
    finally:
        try:
            connection.rollback()
            connection.createStatement().executeUpdate(f"DROP TABLE {stage}")
            connection.commit()
        except Py4JJavaError:
            logger.warning("could not drop the staging table %s", stage)


@dataclass(frozen=True)
class JdbcTable(UpsertTarget):
    """A JDBC target table. The database must be reachable from every executor.

    Executors load changes into a staging table in parallel, in batches of ``batch_size`` rows
    over at most ``max_connections`` connections. The database then applies them with a set-based
    DELETE and INSERT per transaction, so readers never see the intermediate state. Transactions
    are limited to ``keys_per_transaction`` keys so that a backlog cannot exhaust the undo log.
    """

    spark: SparkSession
    url: str
    table: str
    key: Sequence[str]
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 100
    max_connections: int = 16
    keys_per_transaction: int = 100_000

    def read(self) -> DataFrame:
        """Read the table, using a partitioned JDBC read if the first key column is numeric."""
        table_df = self._open(self.table)
        key_field = next(
            f for f in table_df.schema if f.name.lower() == self.key[0].lower()
        )
        if not isinstance(key_field.dataType, NumericType):
            return table_df
        with self._connection() as connection:
            key = _quote_identifier(connection, key_field.name)
        bounds_sql = f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {self.table}) bounds"
        min_key, max_key = (int(bound or 0) for bound in self._open(bounds_sql).first())
        return self._open(
            self.table, key_field.name, min_key, max_key, self.max_connections
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        # Number the staging columns to avoid database-specific quoting and case rules.
        columns = [name for name in changes_df.columns if name not in (DELETED, ORDER)]
        aliases = {
            name: f"C{index}"
            for index, name in enumerate([DELETED, _CHUNK_COLUMN, *columns])
        }
        target_names = {name.lower(): name for name in self._open(self.table).columns}
        stage = f"changeflow_{uuid.uuid4().hex[:16]}"

        with self._connection() as connection, _staging_table_cleanup(
            connection, stage
        ):
            self._load(changes_df, aliases, stage)
            source = {
                name: _quote_identifier(connection, alias)
                for name, alias in aliases.items()
            }
            target = {
                name: _quote_identifier(connection, target_names[name.lower()])
                for name in columns
            }
            staging_key = ", ".join(source[name] for name in self.key)
            join_condition = " AND ".join(
                f"s.{source[k]} = {self.table}.{target[k]}" for k in self.key
            )

            statement = connection.createStatement()
            duplicates_sql = f"SELECT {staging_key} FROM {stage} GROUP BY {staging_key} HAVING COUNT(*) > 1"
            if statement.executeQuery(duplicates_sql).next():
                raise RuntimeError(
                    f"a repeated task loaded its rows into {stage} twice"
                )
            statement.executeUpdate(
                f"CREATE INDEX {stage}_i ON {stage} ({source[_CHUNK_COLUMN]})"
            )
            result_set = statement.executeQuery(
                f"SELECT DISTINCT {source[_CHUNK_COLUMN]} FROM {stage}"
            )
            for chunk_id in [
                result_set.getLong(1) for _ in iter(result_set.next, False)
            ]:
                from_clause = (
                    f"FROM {stage} s WHERE s.{source[_CHUNK_COLUMN]} = {chunk_id}"
                )
                statement.executeUpdate(
                    f"DELETE FROM {self.table} WHERE EXISTS (SELECT 1 {from_clause} AND {join_condition})"
                )
                statement.executeUpdate(
                    f"INSERT INTO {self.table} ({', '.join(target.values())}) "
                    f"SELECT {', '.join(source[name] for name in columns)} "
                    f"{from_clause} AND {source[DELETED]} = 0"
                )
                connection.commit()

    def _open(self, table: str, *partition_args: str | int) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table, *partition_args, properties=dict(self.properties)
        )

    def _load(
        self, changes_df: DataFrame, aliases: Mapping[str, str], stage: str
    ) -> None:
        chunk_id = floor(monotonically_increasing_id() / self.keys_per_transaction)
        df = changes_df.withColumns(
            {DELETED: col(DELETED).cast("int"), _CHUNK_COLUMN: chunk_id}
        )
        writer = df.select(
            *(col(name).alias(alias) for name, alias in aliases.items())
        ).write
        # Spark maps strings to LOB types by default, which some databases cannot compare.
        string_keys = [
            k for k in self.key if isinstance(changes_df.schema[k].dataType, StringType)
        ]
        if string_keys:
            column_types = ", ".join(
                f"{aliases[name]} VARCHAR(1024)" for name in string_keys
            )
            writer = writer.option("createTableColumnTypes", column_types)
        writer = writer.options(
            batchsize=self.batch_size, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, stage, properties=dict(self.properties))

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


class ParquetUpsertTable(UpsertTarget):
    """A Parquet table that behaves like a :class:`JdbcTable`, for running without a database."""

    def __init__(self, path: str, key: Sequence[str], initial_df: DataFrame):
        """Open the table at ``path``, initializing it from ``initial_df`` if it does not exist."""
        self.key = key
        self._original = BatchTable(initial_df.sparkSession, f"{path}/original")
        self._original.append(initial_df, 0)
        self._touched = KeyedTable(initial_df.sparkSession, f"{path}/touched", key)

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        self._touched.merge(changes_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current rows, with all upserts and deletes applied."""
        if self._touched.last_batch() is None:
            return self._original.stored()
        base_df = self._original.stored()
        changes_df = self._touched.state()
        # Key uniqueness is not enforced, so duplicate keys in the base table can skew the join.
        joined_df = skew_left_join(
            base_df, changes_df.select(*self.key, DELETED), self.key, struct("*")
        )
        return get_live_rows(changes_df).unionByName(
            joined_df.where(col(DELETED).isNull()).drop(DELETED)
        )
