"""Jobs that mirror source tables by primary key. Each reads back and returns its target."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from changeflow.model import TableSpec
from changeflow.plans.site import (
    EMPLOYEES,
    LATEST_AT_FIRST_START,
    PLAIN_TYPE_CONVERSIONS,
    TEACHERS,
    USERS,
    JobContext,
)
from changeflow.sinks.database import JdbcTable, ParquetUpsertTable
from changeflow.streaming.database_sync import start_database_sync
from changeflow.streaming.migrations import MigratingMirror
from changeflow.streaming.mirrors import (
    EvolvingMirror,
    Mirror,
    NormalizedMirror,
    PartialUpdateMirror,
    TruncateAwareMirror,
    WarehouseTable,
)
from changeflow.streaming.multi_table import DatabaseMirror, ShardMirror

ORDER_SHARDS = TableSpec(
    "shop_[0-9]+",
    "order_info_[0-9]+",
    "id bigint, user_id bigint, status string, amount_cents bigint, note string",
)
ASSETS = TableSpec(
    "ORCL",
    "DZ_ASSET",
    "ID bigint, LABEL string, HOLDER_ID bigint, STATUS string",
    key=("ID",),
    owner="ODS",
)


def mirror_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror ``user_info`` by loading its snapshot and applying all subsequent changes."""
    ctx = JobContext(spark, data_dir, work_dir)
    mirror = Mirror(spark, ctx.folder("user_info"), USERS)
    mirror.start(ctx.job, ctx.user_log, ctx.from_user_snapshot).awaitTermination()
    return mirror.read()


def jdbc_upsert_sink(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    target: JdbcTable | None = None,
) -> DataFrame:
    """Apply new ``user_info`` changes to an existing table, without an initial snapshot.

    Pass a ``JdbcTable`` as ``target`` to write to a database. The default is a Parquet table
    seeded from ``user_info2``.
    """
    ctx = JobContext(spark, data_dir, work_dir)
    target = target or ParquetUpsertTable(
        ctx.folder("user_info2"), USERS.key, ctx.user_copy()
    )
    start_database_sync(
        ctx.job, ctx.user_log, USERS, target, LATEST_AT_FIRST_START
    ).awaitTermination()
    return target.read()


def warehouse_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load ``user_info`` into a warehouse, ignoring deletes so that deleted users are retained."""
    ctx = JobContext(spark, data_dir, work_dir)
    table = WarehouseTable(spark, ctx.folder("user_info"), USERS, load_deletes=False)
    table.start(ctx.job, ctx.user_log, ctx.from_user_snapshot).awaitTermination()
    return table.read()


def warehouse_load_with_deletes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load ``user_info`` into a warehouse, recording soft deletes as ``delete_sign`` = 1."""
    ctx = JobContext(spark, data_dir, work_dir)
    table = WarehouseTable(spark, ctx.folder("user_info"), USERS, load_deletes=True)
    table.start(ctx.job, ctx.user_log, ctx.from_user_snapshot).awaitTermination()
    return table.with_delete_signs()


def normalized_mirror(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror ``teacher_info`` for a target limited to strings, doubles and signed integers."""
    ctx = JobContext(spark, data_dir, work_dir)
    mirror = NormalizedMirror(
        spark, ctx.folder("teacher_info"), TEACHERS, PLAIN_TYPE_CONVERSIONS
    )
    mirror.start(ctx.job, ctx.teacher_log, ctx.from_teacher_snapshot).awaitTermination()
    return mirror.read()


def json_feed_mirror(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror ``cdc_test.user_info`` straight from raw JSON messages."""
    ctx = JobContext(spark, data_dir, work_dir)
    mirror = Mirror(spark, ctx.folder("user_info"), USERS)
    mirror.start(ctx.job, ctx.mysql).awaitTermination()
    return mirror.read()


def oracle_employee_mirror(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror the Oracle employee table, applying its changes in commit order."""
    ctx = JobContext(spark, data_dir, work_dir)
    mirror = Mirror(spark, ctx.folder("employees"), EMPLOYEES)
    mirror.start(ctx.job, ctx.oracle).awaitTermination()
    return mirror.read().toDF("id", "name", "dept_id", "salary", "hired_at_ms", "note")


def partial_update_mirror(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror the Oracle asset table from partial updates that contain only changed columns."""
    ctx = JobContext(spark, data_dir, work_dir)
    mirror = PartialUpdateMirror(spark, ctx.folder("assets"), ASSETS)
    mirror.start(ctx.job, ctx.oracle).awaitTermination()
    return mirror.read().toDF("id", "label", "holder_id", "status")


def truncate_aware_mirror(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror ``user_info_bak``, handling truncates, which log no row-level deletes."""
    ctx = JobContext(spark, data_dir, work_dir)
    backup_spec = replace(USERS, name="user_info_bak")
    mirror = TruncateAwareMirror(spark, ctx.folder(backup_spec.name), backup_spec)
    mirror.start(ctx.job, ctx.mysql).awaitTermination()
    return mirror.read()


def schema_evolving_mirror(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror ``school_test.teacher_info`` while it gains and loses columns, given just its key."""
    ctx = JobContext(spark, data_dir, work_dir)
    key_only_spec = TableSpec("school_test", "teacher_info", "id bigint")
    mirror = EvolvingMirror(spark, ctx.folder("teacher_info"), key_only_spec)
    mirror.start(ctx.job, ctx.mysql).awaitTermination()
    return mirror.read("name string, room string, salary double, email string")


def sharded_table_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge all order shards into one mirror, avoiding ID collisions across shards."""
    ctx = JobContext(spark, data_dir, work_dir)
    mirror = ShardMirror(spark, ctx.folder("orders"), ORDER_SHARDS)
    mirror.start(ctx.job, ctx.mysql).awaitTermination()
    return mirror.read()


def whole_database_mirror(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror every table on the MySQL server in one job, using primary keys from its catalog."""
    ctx = JobContext(spark, data_dir, work_dir)
    mirror = DatabaseMirror(spark, ctx.folder("server"))
    mirror.start(ctx.job, ctx.mysql, ctx.catalog()).awaitTermination()
    return mirror.read()


def apply_ddl_to_targets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror the MySQL server's tables, applying all DDL statements in binlog order.

    Replicates creates, renames, type changes, truncates and drops of source tables and columns.
    Changes with no matching table or a missing key are included in the result with ``problem`` set.
    """
    ctx = JobContext(spark, data_dir, work_dir)
    mirror = MigratingMirror(spark, ctx.folder("server"))
    mirror.start(ctx.job, ctx.mysql, ctx.catalog()).awaitTermination()
    return mirror.read()


def migrating_server_mirror(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror both MySQL feeds as one log, handling table swaps and key renames or type changes."""
    ctx = JobContext(spark, data_dir, work_dir)
    mirror = MigratingMirror(spark, ctx.folder("server"))
    mirror.start(ctx.job, ctx.mysql_with_migrations, ctx.catalog()).awaitTermination()
    return mirror.read()
