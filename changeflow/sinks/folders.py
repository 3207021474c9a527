"""File sinks that write a job's output and rejected records in a single pass.

Both use one Spark file sink, partitioned into ``outlet=output`` and ``outlet=quarantine``. The
input is therefore decoded once, and Spark commits both partitions atomically: each row is written
exactly once, and readers never see a partial batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changeflow import storage
from changeflow.sinks.layout import (
    rebalance_for_write,
    prune_partitions,
    with_partition_columns,
)
from changeflow.streaming.job import Job


def is_rejected(rows: DataFrame) -> Column:
    """Return a predicate for rejected rows; always false if there is no ``rejected`` column."""
    return col("rejected").isNotNull() if "rejected" in rows.columns else lit(False)


class OutputFolder:
    """A Parquet sink, optionally partitioned by the ``partition_by`` columns."""

    file_format = "parquet"

    #: Whether to rebalance by the partition columns before writing, to reduce files per batch.
    gathers = True

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._layout_file = f"{path}/_layout.json"

    def start(self, job: Job, rows: DataFrame) -> StreamingQuery:
        """Start a streaming query that appends to the output directory."""
        output_df, partition_columns = self._lay_out(rows)
        if not storage.exists(self.spark, self._layout_file):
            self._describe(rows, output_df)
        writer = output_df.writeStream.format(self.file_format).partitionBy(
            partition_columns
        )
        return job.start(
            writer.option("path", self.path), [f"{self.path}/_spark_metadata"]
        )

    def write(self, rows: DataFrame) -> None:
        """Write a batch DataFrame. The output directory must not already exist."""
        output_df, partition_columns = self._lay_out(rows)
        output_df.write.save(self.path, self.file_format, partitionBy=partition_columns)
        self._describe(rows, output_df)

    def read(self, **partition_values: object) -> DataFrame:
        """Read the output, optionally filtered by partition column values."""
        df, columns = self._load("output")
        return prune_partitions(df, **partition_values).select(*columns)

    def rejects(self) -> DataFrame:
        """Read quarantined rows as ``reason`` and the raw JSON ``record``."""
        return self._load("quarantine")[0].select("rejected.*")

    def _lay_out(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        df, partition_columns = with_partition_columns(rows, self.partition_by)
        outlet = when(is_rejected(rows), "quarantine").otherwise("output")
        output_df = rebalance_for_write(df, partition_columns if self.gathers else ())
        return output_df.withColumn("outlet", outlet), ["outlet", *partition_columns]

    def _describe(self, rows: DataFrame, output_df: DataFrame) -> None:
        """Save the schema so the output can be read even when it has no data files."""
        columns = [name for name in rows.columns if name != "rejected"]
        layout = {"schema": output_df.schema.jsonValue(), "columns": columns}
        storage.publish_json(self.spark, self._layout_file, layout)

    def _load(self, outlet: str) -> tuple[DataFrame, list[str]]:
        layout = storage.read_json(self.spark, self._layout_file)
        schema = StructType.fromJson(layout["schema"])
        df = self.spark.read.load(self.path, self.file_format, schema)
        return df.where(col("outlet") == outlet), layout["columns"]
