"""Jobs that decode, filter and transform change events."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.functions import json_values as js
from changeflow.functions.columns import fields
from changeflow.model import IMAGES
from changeflow.operators import envelopes, routing, selection
from changeflow.operators.rejects import filter_valid
from changeflow.plans.site import (
    DEFAULT_ORACLE_TABLES,
    LATEST_AT_FIRST_START,
    REPLAY_FROM_MILLIS,
    TOPIC_PREFIX,
    USERS,
    JobContext,
)
from changeflow.sinks.exports import export_snapshots, export_typed_changes
from changeflow.sources.base import BINLOG_POSITION
from changeflow.sources.messages import GenericMessageSource, drop_empty
from changeflow.streaming.feeds import start_decoded_feed
from changeflow.streaming.startup import FromTimestamp, StartupMode


def _delivery_id_as(name: str) -> Column:
    return col("delivery_id").alias(name)


def _flatten_images(columns: list[str]) -> list[Column]:
    return [*fields("before", columns, "before_"), *fields("after", columns, "after_")]


def _images_as_text() -> list[Column]:
    return [
        *(col(image).isNotNull().alias(f"has_{image}") for image in IMAGES),
        *(col(image).alias(f"{image}_json") for image in IMAGES),
    ]


def snapshot_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export two tables as snapshot reads in one schema, each with a binlog file to resume from."""
    ctx = JobContext(spark, data_dir, work_dir)
    snapshots = [ctx.user_snapshot, ctx.teacher_snapshot]
    return export_snapshots(spark, snapshots, ctx.folder("snapshots")).read()


def mysql_change_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the MySQL message stream into change events with numeric binlog positions."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ctx.output("changes")
    start_decoded_feed(ctx.job, ctx.mysql, sink).awaitTermination()
    columns = ["db", "table_name", "op", *BINLOG_POSITION, "changed_at"]
    return sink.read().select(_delivery_id_as("msg_id"), *columns, *_images_as_text())


def oracle_change_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the Oracle message stream into change events with transaction IDs and numeric SCNs."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ctx.output("changes")
    start_decoded_feed(ctx.job, ctx.oracle, sink).awaitTermination()
    columns = [
        "db",
        "schema_name",
        "table_name",
        "op",
        "commit_scn",
        "scn",
        "tx_id",
        "changed_at",
    ]
    return sink.read().select(_delivery_id_as("msg_id"), *columns, *_images_as_text())


def typed_cdc_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Expose one table's changes from the JSON feed as the typed SQL view ``user_info_changes``."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ctx.output(f"typed/{uuid.uuid4().hex}")
    return export_typed_changes(ctx.mysql, USERS, sink, view_name="user_info_changes")


def _capture_user_changes(ctx: JobContext, startup_mode: StartupMode) -> DataFrame:
    sink = ctx.output("changes")
    start_decoded_feed(ctx.job, ctx.user_log, sink, startup_mode).awaitTermination()
    image_cols = _flatten_images(USERS.schema.names)
    return sink.read().select(
        _delivery_id_as("record_id"), "op", *BINLOG_POSITION, *image_cols
    )


def start_initial(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream ``user_info`` from its snapshot. Snapshot row positions contain only a binlog file."""
    ctx = JobContext(spark, data_dir, work_dir)
    return _capture_user_changes(ctx, ctx.from_user_snapshot)


def start_latest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream ``user_info`` from the latest binlog position as of the job's first start."""
    return _capture_user_changes(
        JobContext(spark, data_dir, work_dir), LATEST_AT_FIRST_START
    )


def start_timestamp(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream ``user_info`` from a source timestamp, excluding snapshot reads."""
    return _capture_user_changes(
        JobContext(spark, data_dir, work_dir), FromTimestamp(REPLAY_FROM_MILLIS)
    )


def capture_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the MySQL feed by regex patterns on database and table names."""
    is_captured = selection.is_captured(
        databases=["cdc_test", "school_test", "shop_[0-9]+"],
        tables=[
            r"cdc_test\..*",
            r"school_test\.teacher_info",
            r".*\.order_info_[0-9]+",
            r"cdc_test2\.user_info",
        ],
    )
    changes_df = JobContext(spark, data_dir).mysql_changes()
    return changes_df.where(is_captured).select(
        "msg_id", "db", "table_name", "op", "payload"
    )


def owner_capture_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the Oracle feed to one schema owner's allowlisted tables, ignoring case."""
    changes_df = (
        JobContext(spark, data_dir)
        .oracle_changes()
        .where(DEFAULT_ORACLE_TABLES.contains_change())
    )
    return changes_df.select("msg_id", "schema_name", "table_name", "op", "payload")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project ``user_info`` changes to ``id`` and ``city`` while keeping them replayable."""
    columns = ["id", "city"]
    projected_df = selection.project_images(
        JobContext(spark, data_dir).user_changes(), columns, USERS.key
    )
    return projected_df.select(
        "record_id", "op", "position.*", *_flatten_images(columns)
    )


def drop_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the Oracle messages that have a null or zero-length payload."""
    return drop_empty(JobContext(spark, data_dir).oracle.feed.read(spark))


def parse_dynamic_envelope(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the Oracle feed into typed name-value pairs without a row schema."""
    ctx = JobContext(spark, data_dir, work_dir)
    messages_df = drop_empty(GenericMessageSource(ctx.oracle.feed).read(spark))
    malformed_df = messages_df.where(col("reject_reason") == "malformed")
    ctx.publish(
        "quarantine", malformed_df.select("msg_id", "payload").hint("rebalance")
    )
    return envelopes.explode_envelope_fields(messages_df)


def insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Oracle changes that have no before image, regardless of operation type."""
    inserts_df = (
        JobContext(spark, data_dir).oracle_changes().where(routing.is_new_row())
    )
    return inserts_df.select(
        "msg_id", col("full_name").alias("table_name"), "op", "payload"
    )


def route_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Oracle change's after image as JSON, along with its table's topic."""
    routed_df = routing.route_by_table(
        JobContext(spark, data_dir).oracle_changes(), TOPIC_PREFIX
    )
    return routed_df.select("topic", col("value").alias("message"))


def split_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the database and table names from each ``user_info`` record's topic."""
    parsed_df = envelopes.label_by_topic(
        JobContext(spark, data_dir).user_log.read(spark)
    )
    return filter_valid(parsed_df).select("record_id", "topic", "db", "table_name")


def row_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each ``user_info`` record's before and after images as JSON, ``{}`` if absent."""
    changes_df = filter_valid(JobContext(spark, data_dir).user_log.read(spark))
    image_cols = (
        js.compact_json(envelopes.compact_image(changes_df, image)) for image in IMAGES
    )
    return changes_df.select("record_id", *image_cols).toDF(
        "record_id", "before_json", "after_json"
    )


def op_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-letter op code of each MySQL message with a recognized operation."""
    return filter_valid(
        GenericMessageSource(JobContext(spark, data_dir).mysql.feed).read(spark)
    ).select("msg_id", "op")


def compact_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the ``user_info`` changelog as compact JSON envelopes."""
    changes_df = filter_valid(
        envelopes.label_by_topic(JobContext(spark, data_dir).user_log.read(spark))
    )
    return changes_df.select(
        "record_id", envelopes.compact_envelope(changes_df).alias("message")
    )


def full_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the ``user_info`` changelog as full JSON envelopes with arrival timestamps."""
    changes_df = filter_valid(JobContext(spark, data_dir).user_log.read(spark))
    message = envelopes.full_envelope(changes_df, captured_at=col("arrived_at"))
    return changes_df.select("record_id", message.alias("message"))
