"""Change feed validation, replica reconciliation and audit trails."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from changeflow.functions import json_values as js
from changeflow.functions.temporal import hour_start, timestamp_literal, utc_date
from changeflow.operators import audits, replicas, schemas
from changeflow.operators.rejects import is_valid
from changeflow.plans.site import USERS, JobContext

#: Start of the hour in which a faulty bulk job ran.
BAD_RUN_HOUR = datetime(2023, 1, 12, 19, tzinfo=UTC)


def reject_triage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected messages by feed and reason, to separate benign from corrupt ones."""
    ctx = JobContext(spark, data_dir, work_dir)
    mysql_rejects, oracle_rejects = (
        source.read(spark)
        .where(~is_valid())
        .withColumns({"feed": lit(feed), "reason": col("reject_reason")})
        .select("feed", "msg_id", "reason", "payload")
        for feed, source in (("mysql", ctx.mysql), ("oracle", ctx.oracle))
    )
    partition_columns = ("feed", "reason")
    return ctx.publish(
        "quarantine", mysql_rejects.union(oracle_rejects), *partition_columns
    )


def change_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost ``user_info`` changes by finding records inconsistent with the prior state."""
    ctx = JobContext(spark, data_dir)
    inconsistencies = audits.find_log_inconsistencies(
        ctx.user_snapshot, ctx.user_changes_since_snapshot()
    )
    return inconsistencies.withColumnRenamed("delivery_id", "record_id")


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-order changes that would corrupt a consumer's state if applied on arrival."""
    late_changes = audits.find_late_changes(
        JobContext(spark, data_dir).user_changes(), USERS.key
    )
    return late_changes.withColumnsRenamed(
        {"delivery_id": "record_id", "leader_delivery_id": "leader_record_id"}
    )


def rollback_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rollback plan for the faulty bulk job's hour, flagging users modified since."""
    in_bad_run = hour_start(col("changed_at")) == timestamp_literal(BAD_RUN_HOUR)
    return audits.build_rollback_plan(
        JobContext(spark, data_dir).user_changes(), USERS.key, in_bad_run
    )


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a schema-agnostic, column-level audit trail of all Oracle updates."""
    return audits.extract_column_changes(
        JobContext(spark, data_dir).oracle_changes(),
        table_name=col("full_name"),
        row_id=js.variant_to_long(js.member(col("after"), "ID")),
        commit_scn=col("position.commit_scn"),
    )


def deleted_row_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive all deleted MySQL rows, partitioned by table and day, for audit and restore."""
    ctx = JobContext(spark, data_dir, work_dir)
    deleted_rows = audits.extract_deleted_rows(ctx.mysql_changes())
    partition_columns = (*schemas.TABLE_KEY, "deleted_on")
    with_date = deleted_rows.withColumn("deleted_on", utc_date(col("deleted_at")))
    # Range partitioning writes few files per directory, yet splits a mass delete across tasks.
    repartitioned = with_date.repartitionByRange(*partition_columns, "msg_id")
    return ctx.publish("archive", repartitioned, *partition_columns).drop("deleted_on")


def replica_repair_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inserts, updates and deletes that repair the drifted ``user_info`` replica."""
    ctx = JobContext(spark, data_dir)
    return replicas.compute_repair_changes(
        ctx.user_snapshot.rows(spark), ctx.user_copy(), USERS.key
    )


def replica_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ``user_info`` with its replica using checksums over ranges of 1,000 IDs."""
    ctx = JobContext(spark, data_dir)
    return replicas.compare_range_checksums(
        ctx.user_snapshot.rows(spark), ctx.user_copy(), "id", 1000
    )


def snapshot_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``user_info`` into 16 ID ranges of nearly equal size for a parallel reload."""
    return replicas.compute_key_ranges(
        JobContext(spark, data_dir).user_snapshot.rows(spark), "id", 16
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find added, dropped and mixed-type columns in the MySQL feed before they break a mirror."""
    ctx = JobContext(spark, data_dir)
    return schemas.build_drift_report(ctx.mysql_changes(), ctx.catalog())


def schema_version_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each MySQL row change with the version of its table's schema at its log position."""
    return schemas.assign_schema_versions(JobContext(spark, data_dir).mysql.read(spark))
