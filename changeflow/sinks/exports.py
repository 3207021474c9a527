"""One-off exports: snapshots to bootstrap new consumers, and typed changes for SQL users."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from changeflow.functions.columns import fields
from changeflow.model import IMAGES, TableSpec
from changeflow.operators.changelog import reject_missing_keys
from changeflow.operators.rejects import rejected
from changeflow.sinks.folders import OutputFolder
from changeflow.sinks.tables import VersionedTable
from changeflow.sources.messages import JsonMessageSource
from changeflow.sources.snapshots import Snapshot


def export_snapshots(
    spark: SparkSession, snapshots: Sequence[Snapshot], path: str
) -> VersionedTable:
    """Export snapshots as read events with a common schema, partitioned by database and table.

    The version metadata maps each ``db.table`` to the log position consumers should resume from.
    """
    dfs = (snapshot.export(spark) for snapshot in snapshots)
    positions = {f"{s.table.db}.{s.table.name}": dict(s.resume_at) for s in snapshots}
    table = VersionedTable(spark, path, partition_by=["db", "table_name"])
    table.publish(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs), positions
    )
    return table


def export_typed_changes(
    source: JsonMessageSource, table: TableSpec, output: OutputFolder, view_name: str
) -> DataFrame:
    """Export one table's JSON changes as typed columns and register the temp view ``view_name``.

    Each source column ``x`` becomes ``before_x`` and ``after_x``. Malformed messages and changes
    without a valid key are quarantined.
    """
    changes_df = reject_missing_keys(source.read(output.spark, table), table.key)
    image_columns = (
        col
        for image in IMAGES
        for col in fields(image, table.schema.names, f"{image}_")
    )
    output.write(
        changes_df.select(
            "msg_id", "op", "position.*", *image_columns, "mistyped", rejected()
        )
    )
    typed_df = output.read()
    typed_df.createOrReplaceTempView(view_name)
    return typed_df
