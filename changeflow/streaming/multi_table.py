"""Jobs that replicate multiple MySQL tables in a single pass over the server's change feed.

The table name is part of the key, so the number of tables affects neither the query plan nor the
number of Spark jobs, and a large table is distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions import json_values as js
from changeflow.functions.columns import with_columns_evaluated_once
from changeflow.functions.names import matches_any
from changeflow.model import IMAGES, TableSpec
from changeflow.operators.changelog import DELETED, ORDER, to_actions_with_rejects
from changeflow.operators.schemas import TABLE_KEY, get_catalog_keys, integer_key
from changeflow.operators.skew import broadcast_or_salted_join
from changeflow.sinks.tables import CounterTable, KeyedTable
from changeflow.sources.messages import MySqlMessageSource, with_typed_images
from changeflow.streaming.job import Job
from changeflow.streaming.startup import EARLIEST, StartupMode


class ShardMirror:
    """Replicate all shards of a table into one target, keyed by shard and primary key.

    ``shards.db`` and ``shards.name`` are regular expressions matched against the full name, so a
    new shard is picked up on its first change.
    """

    def __init__(self, spark: SparkSession, path: str, shards: TableSpec):
        self.shards = shards
        self.target = KeyedTable(spark, path, [*TABLE_KEY, *shards.key])

    def start(
        self, job: Job, source: MySqlMessageSource, startup: StartupMode = EARLIEST
    ) -> StreamingQuery:
        """Start streaming from ``source``, or resume from the job's checkpoint."""
        is_shard = matches_any(col("db"), [self.shards.db]) & matches_any(
            col("table_name"), [self.shards.name]
        )
        changes = with_typed_images(
            source.where(startup.open(job, source), is_shard), self.shards
        )
        images_with_shard = {
            image: struct(*TABLE_KEY, f"{image}.*") for image in IMAGES
        }
        actions = to_actions_with_rejects(
            changes.withColumns(images_with_shard), self.target.key
        )
        return job.for_each_batch(actions, self.target.merge, [self.target])

    def read(self) -> DataFrame:
        """Return the rows of all shards, with their ``db`` and ``table_name``."""
        return self.target.read()


class DatabaseMirror:
    """Replicate every table that has an integer key in the catalog, partitioned by table.

    Rows are stored as JSON, so no row schema is needed. ``row_key`` holds the key values
    concatenated with ``|``.
    """

    # Sentinel row key for tables that have no key in the catalog.
    _UNKNOWN_KEY = "unknown"

    def __init__(self, spark: SparkSession, path: str):
        self.target = KeyedTable(
            spark, f"{path}/tables", ["row_key", *TABLE_KEY], partition_by=TABLE_KEY
        )
        self._skipped = CounterTable(spark, f"{path}/tables_without_key", TABLE_KEY)

    def start(
        self,
        job: Job,
        source: MySqlMessageSource,
        catalog: DataFrame,
        startup: StartupMode = EARLIEST,
    ) -> StreamingQuery:
        """Start streaming from ``source``, or resume from the job's checkpoint."""
        keys = get_catalog_keys(catalog)
        changes = broadcast_or_salted_join(
            startup.open(job, source), keys, TABLE_KEY, col("delivery_id")
        )

        def build_key_struct(image: str) -> Column:
            key_columns = col("key_columns")
            key = when(key_columns.isNull(), self._UNKNOWN_KEY)
            key = key.otherwise(integer_key(col(image), key_columns))
            return struct(*TABLE_KEY, key.alias("row_key"))

        changes = with_columns_evaluated_once(
            changes,
            before=build_key_struct("before"),
            after=build_key_struct("after"),
            row=col("after"),
        )
        actions = to_actions_with_rejects(changes, self.target.key, row=col("row"))
        return job.for_each_batch(actions, self._merge, [self.target, self._skipped])

    def read(self, **partition_filters: str) -> DataFrame:
        """Return the rows of all tables, optionally filtered by ``db`` and ``table_name``."""
        return (
            self.target.state(**partition_filters)
            .where(~col(DELETED))
            .select(
                *TABLE_KEY,
                "row_key",
                col(ORDER)["delivery_id"].alias("last_msg_id"),
                "field_count",
                "row_json",
            )
        )

    def tables_without_key(self) -> DataFrame:
        """Return the tables that could not be replicated, with their ``skipped_changes`` count."""
        return self._skipped.state()

    def _merge(self, actions: DataFrame, batch_id: int) -> None:
        is_unknown_key = col("row_key") == self._UNKNOWN_KEY
        # Deduplicate first, so only the latest row per key is serialized to JSON.
        row = col("row")
        json_columns = {
            "row_json": js.variant_to_json(row),
            "field_count": js.count_fields(row),
        }
        latest_actions = self.target.combine(actions.where(~is_unknown_key))
        self.target.append(
            latest_actions.withColumns(json_columns).drop("row"), batch_id
        )
        skipped = actions.where(is_unknown_key).select(
            *TABLE_KEY, lit(1).alias("skipped_changes")
        )
        self._skipped.merge(skipped, batch_id)
