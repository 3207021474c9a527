"""Table snapshots, exposed as ``r`` change events at the log position where they were taken."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct

from changeflow import storage
from changeflow.functions import json_values as js
from changeflow.functions.columns import field_names
from changeflow.model import TableSpec
from changeflow.operators.positions import LogPosition
from changeflow.sources.feeds import FileFeed

_POSITION_FILE = "_position.json"


@dataclass(frozen=True)
class Snapshot:
    """Parquet files that hold a table's state immediately before ``resume_at``.

    The files must not change once a job has read them. ``server`` is the prefix of the topic the
    rows are published to. A table without a known row schema may store each row as a JSON string
    in ``json_column``; such a snapshot is used with multi-table feeds.
    """

    path: str
    table: TableSpec
    resume_at: LogPosition
    server: str = "snapshot"
    json_column: str | None = None

    @classmethod
    def save(
        cls, rows: DataFrame, path: str, table: TableSpec, resume_at: LogPosition
    ) -> Self:
        """Write ``rows`` to a new directory and store the log position alongside them.

        Capture the position *before* reading the table. The partitions of a parallel read see
        different points in time, and replaying full row images from an earlier position restores
        consistency.
        """
        rows.to(table.schema).write.parquet(path)
        storage.publish_json(
            rows.sparkSession, f"{path}/{_POSITION_FILE}", dict(resume_at)
        )
        return cls(path, table, resume_at)

    @classmethod
    def load(cls, spark: SparkSession, path: str, table: TableSpec) -> Self:
        """Load a completed snapshot that :meth:`save` wrote to ``path``."""
        return cls(path, table, storage.read_json(spark, f"{path}/{_POSITION_FILE}"))

    def rows(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Read the snapshot's rows. A stream emits one micro-batch, so no change precedes them."""
        feed = FileFeed(self.path, self.table.columns)
        return feed.stream(spark, bounded=False) if streaming else feed.read(spark)

    def export(self, spark: SparkSession) -> DataFrame:
        """Return the rows as snapshot read events with a lossless JSON image.

        All tables share this format. The ``next_`` columns hold the position to resume from.
        """
        names = self.table.schema.names
        return self.rows(spark).select(
            lit(self.table.db).alias("db"),
            lit(self.table.name).alias("table_name"),
            lit("r").alias("op"),
            *self.table.key,
            *(
                lit(value).alias(f"next_{name}")
                for name, value in self.resume_at.items()
            ),
            js.lossless_json(struct(*names)).alias("after_json"),
            lit(len(names)).alias("field_count"),
            sum(col(name).isNull().cast("int") for name in names).alias("null_count"),
        )

    def changes_like(self, log_df: DataFrame, streaming: bool = False) -> DataFrame:
        """Convert the rows to change events with the schema of ``log_df``.

        Values a snapshot lacks are null, including ``delivery_id`` and position fields missing from
        ``resume_at``. Nulls sort first, so these events precede everything logged from that
        position onward.
        """
        position = (
            lit(self.resume_at.get(field.name)).cast(field.dataType).alias(field.name)
            for field in log_df.schema["position"].dataType
        )
        # Oracle change DataFrames use uppercase identifiers.
        names = [self.table.db, self.table.owner, self.table.name]
        db, owner, name = map(lit, map(str.upper, names) if self.table.owner else names)
        exprs = {
            "topic": lit(f"{self.server}.{self.table.db}.{self.table.name}"),
            "db": db,
            "schema_name": owner,
            "table_name": name,
            "logged_table": name,
            "full_name": concat_ws(".", db, owner, name),
            "op": lit("r"),
            "position": struct(*position),
            "after": self._image_like(log_df),
        }
        return self.rows(log_df.sparkSession, streaming).select(
            *(
                exprs.get(c.name, lit(None).cast(c.dataType)).alias(c.name)
                for c in log_df.schema
            )
        )

    def _image_like(self, log_df: DataFrame) -> Column:
        if dict(log_df.dtypes)["after"] != "variant":
            return struct(*field_names(log_df, "after"))
        row_json = js.lossless_json(struct(*self.table.schema.names))
        return js.parse(col(self.json_column) if self.json_column else row_json)

    def followed_by(self, log_df: DataFrame) -> DataFrame:
        """Union the snapshot's rows with the changes in ``log_df``, as a batch or a stream."""
        return log_df.union(self.changes_like(log_df, log_df.isStreaming))


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    boundaries: list[int],
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a database table in parallel over JDBC, with one query per range of an integer key.

    Each boundary starts a range, and the outer ranges are unbounded, so stale boundaries can cause
    skew but never data loss. ``operators.replicas.compute_key_ranges`` computes balanced ranges
    from an earlier snapshot.
    """
    starts = sorted({int(boundary) for boundary in boundaries})
    lower_bounds = ["1 = 1", *(f"{key} >= {start}" for start in starts)]
    upper_bounds = [*(f"{key} < {start}" for start in starts), "1 = 1"]
    predicates = [
        f"{low} AND {high}"
        for low, high in zip(lower_bounds, upper_bounds, strict=True)
    ]
    return spark.read.jdbc(
        url, table, predicates=predicates, properties=dict(properties or {})
    )
