"""Jobs that build table history, point-in-time snapshots and derived changelogs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.functions.columns import any_of
from changeflow.functions.temporal import hour_start
from changeflow.model import TableSpec
from changeflow.operators import history, lineage, transactions
from changeflow.operators.changelog import (
    filter_valid_changes,
    compact_buffers,
    has_key,
    replay,
)
from changeflow.plans.site import (
    DEPARTMENTS,
    EMPLOYEES,
    REPLAY_FROM_MILLIS,
    USERS,
    JobContext,
)
from changeflow.session import materialized
from changeflow.sinks.tables import DailyTable
from changeflow.sources.messages import payload_may_contain, with_typed_images


def row_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table with every version of each user and its validity interval."""
    ctx = JobContext(spark, data_dir, work_dir)
    history_df = history.build_scd2_history(
        ctx.user_snapshot, ctx.user_changes_since_snapshot()
    )
    return ctx.publish("user_history", history_df)


def table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``user_info`` as of the replay start time, as the baseline for replayed feeds."""
    ctx = JobContext(spark, data_dir)
    changes_df = ctx.user_changes_since_snapshot()
    return history.snapshot_before(ctx.user_snapshot, changes_df, REPLAY_FROM_MILLIS)


def daily_table_snapshots(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start_date: date = date(2023, 1, 6),
    end_date: date = date(2023, 1, 29),
) -> DataFrame:
    """Backfill daily snapshots of ``user_info``. A rerun overwrites only the requested dates."""
    ctx = JobContext(spark, data_dir, work_dir)
    changes_df = ctx.user_changes_since_snapshot()
    table = DailyTable(spark, ctx.folder("daily_user_info"), "snapshot_date")
    table.replace(
        history.build_daily_snapshots(
            ctx.user_snapshot, changes_df, start_date, end_date
        ),
        start_date,
        end_date,
    )
    return table.read()


def net_changes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes to ``user_info`` between binlog files 999900 and 1000100."""
    ctx = JobContext(spark, data_dir)
    return history.compute_net_changes(
        ctx.user_snapshot,
        ctx.user_changes_since_snapshot(),
        old_end={"log_file": 999900},
        new_end={"log_file": 1000100},
    )


def rebuild_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild missing or stale before images so that every retraction matches an add."""
    ctx = JobContext(spark, data_dir)
    changes_df = history.normalize_changelog(
        ctx.user_snapshot, ctx.user_changes_since_snapshot()
    )
    return changes_df.withColumnRenamed("delivery_id", "record_id")


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest upsert or delete per user and arrival hour to reduce sink writes."""
    changes_df = JobContext(spark, data_dir).user_changes()
    return compact_buffers(changes_df, USERS.key, hour_start(col("arrived_at")))


def log_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact older changelog entries and switch readers to the result once it is complete."""
    ctx = JobContext(spark, data_dir, work_dir)
    compacted_df = history.compact_log(
        ctx.user_changes(),
        USERS.key,
        keep_from={"log_file": 1000300},
        purge_before={"log_file": 1000000},
    )
    return ctx.publish("user_log", compacted_df)


def enrich_changes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each employee change with its department name as of the commit SCN."""
    ctx = JobContext(spark, data_dir)
    is_employee, is_department = map(ctx.oracle.is_table, (EMPLOYEES, DEPARTMENTS))
    # Merge the fields needed from both tables into one schema so the feed is parsed only once.
    merged_spec = TableSpec(
        EMPLOYEES.db, "either", "ID bigint, NAME string, DEPT_ID bigint", ("ID",)
    )
    prefilter = any_of(
        payload_may_contain(t.name, ignore_case=True) for t in (EMPLOYEES, DEPARTMENTS)
    )
    changes_df = ctx.oracle_changes().where(prefilter & (is_employee | is_department))
    changes_df = with_typed_images(changes_df, merged_spec)
    columns = ["delivery_id", "op", "position", "before", "after"]
    changes_df = materialized(
        changes_df.select(*columns, is_employee.alias("is_employee")), "changes"
    )

    is_upsert = (col("op") != "d") & has_key("after", merged_spec.key)
    employees_df = changes_df.where(col("is_employee") & is_upsert).select(
        col("delivery_id").alias("msg_id"),
        "position.commit_scn",
        col("after.ID").alias("employee_id"),
        col("after.DEPT_ID").alias("dept_id"),
    )
    departments_df = changes_df.where(~col("is_employee"))
    enriched_df = history.join_as_of(
        employees_df, departments_df, {"dept_id": "ID"}, "commit_scn"
    )
    return enriched_df.select(
        *employees_df.columns,
        col("as_of").isNotNull().alias("dept_found"),
        col("as_of.NAME").alias("dept_name"),
    )


def key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace primary key updates to each user's final ID so that stale IDs can be repaired."""
    key_updates_df = lineage.trace_key_updates(
        JobContext(spark, data_dir).user_changes(), USERS.key
    )
    return key_updates_df.withColumnRenamed("delivery_id", "record_id")


def department_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the department hierarchy to root and depth, identifying orphans and cycles."""
    changes_df = JobContext(spark, data_dir).oracle.read(spark, DEPARTMENTS)
    changes_df = changes_df.where(
        payload_may_contain(DEPARTMENTS.name, ignore_case=True)
    )
    departments_df = replay(
        filter_valid_changes(changes_df, DEPARTMENTS.key), DEPARTMENTS.key
    )
    edges_df = departments_df.select("ID", "PARENT_ID").toDF("id", "parent_id")
    return lineage.flatten_tree(edges_df, "id", "parent_id")


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Oracle transactions to identify large, long-running and multi-table ones."""
    return transactions.summarize_transactions(
        JobContext(spark, data_dir).oracle_changes()
    )


def transaction_apply_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each binlog file's transactions into groups that a target can apply in parallel."""
    return transactions.compute_apply_groups(
        JobContext(spark, data_dir).user_changes(), USERS.key
    )
