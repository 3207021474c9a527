"""Jobs that publish change feeds to files and topics. Each reads back and returns its output."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    from_json,
    inline_outer,
    is_variant_null,
    map_keys,
    map_values,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from changeflow.functions import json_values as js
from changeflow.functions.columns import field_names, fields
from changeflow.model import IMAGES
from changeflow.operators.envelopes import parse_schemaless_envelopes, parse_envelopes
from changeflow.operators.normalize import with_temporal_columns
from changeflow.operators.routing import build_keyed_messages
from changeflow.operators.selection import MySqlTableFilter, OracleTableFilter
from changeflow.plans.site import (
    DEFAULT_ORACLE_TABLES,
    LATEST_AT_FIRST_START,
    PLAIN_TYPE_CONVERSIONS,
    REPLAY_FROM_MILLIS,
    TEACHERS,
    TOPIC_PREFIX,
    USERS,
    JobContext,
)
from changeflow.sinks.messages import JsonLinesSink, ParquetTopicSink
from changeflow.sources.messages import GenericMessageSource
from changeflow.streaming import feeds
from changeflow.streaming.deduplication import DeduplicatedFeed
from changeflow.streaming.fanout import Fanout
from changeflow.streaming.startup import EARLIEST, Capture, FromTimestamp

#: Allowlist of MySQL tables to publish. The last is excluded because its database is not listed.
PUBLISHED_TABLES = MySqlTableFilter.named(
    ["cdc_test", "school_test"],
    ["cdc_test.user_info", "school_test.teacher_info", "cdc_test2.user_info"],
)


def _image_field_counts() -> list[Column]:
    return [array_size(map_keys(image)).alias(f"{image}_fields") for image in IMAGES]


def _effective_image() -> Column:
    return when(col("op") == "d", col("before")).otherwise(col("after"))


def _read_routed_rows(sink: ParquetTopicSink) -> DataFrame:
    row = js.parse(col("value"))
    return sink.read().select(
        "topic",
        col("value").alias("message"),
        js.variant_to_long(js.member(row, "ID")).alias("row_id"),
        js.count_fields(row).alias("field_count"),
    )


def compact_feed_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the ``user_info`` snapshot and subsequent changes as compact JSON lines."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = JsonLinesSink(spark, ctx.folder("lines"))
    query = feeds.start_compact_feed(
        ctx.job, ctx.user_log, sink, ctx.from_user_snapshot, USERS
    )
    query.awaitTermination()
    image_cols = (
        col(image)[field.name].cast(field.dataType).alias(f"{image}_{field.name}")
        for image in IMAGES
        for field in USERS.schema
    )
    return parse_envelopes(sink.read(), "map<string,string>").select(
        "message", "db", "table_name", "op", *_image_field_counts(), *image_cols
    )


def full_feed_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the ``user_info`` snapshot and subsequent changes as replayable JSON envelopes."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = JsonLinesSink(spark, ctx.folder("lines"))
    query = feeds.start_full_feed(
        ctx.job, ctx.user_log, sink, ctx.from_user_snapshot, USERS
    )
    query.awaitTermination()
    return parse_envelopes(sink.read(), USERS.schema.simpleString()).select(
        "message",
        "op",
        *fields("source", ["file", "pos", "row", "ts_ms"], "source_"),
        *(col(image).isNotNull().alias(f"has_{image}") for image in IMAGES),
        *fields("before", USERS.schema.names, "before_"),
        *fields("after", USERS.schema.names, "after_"),
    )


def text_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all MySQL changes as full JSON envelopes, one per line, without row schemas."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = JsonLinesSink(spark, ctx.folder("lines"))
    feeds.start_full_feed(ctx.job, ctx.mysql, sink).awaitTermination()
    return parse_envelopes(sink.read()).select(
        "op",
        *fields("source", ["file", "pos", "row", "ts_ms"], "source_"),
        *_image_field_counts(),
    )


def fixed_topic_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish changes from all MySQL tables to the ``cdc_test`` topic as compact JSON."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ParquetTopicSink(spark, ctx.folder("topics"), few_topics=True)
    source = GenericMessageSource(ctx.mysql.feed)
    feeds.start_compact_feed(ctx.job, source, sink, topic="cdc_test").awaitTermination()
    id_cols = (
        js.variant_to_long(col(image)["id"]).alias(f"{image}_id") for image in IMAGES
    )
    return parse_envelopes(sink.read()).select(
        "topic", "message", "db", "table_name", "op", *_image_field_counts(), *id_cols
    )


def listed_tables_feed_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish allowlisted MySQL tables as compact and full messages, with one topic per format."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ParquetTopicSink(spark, ctx.folder("topics"), few_topics=True)
    formats = {"compact": "compact", "full": "full"}
    query = feeds.start_listed_feeds(
        ctx.job, ctx.mysql, sink, PUBLISHED_TABLES, formats
    )
    query.awaitTermination()
    is_full = col("topic") == "full"
    table_cols = (
        when(is_full, col(f"source_{name}")).otherwise(col(name)).alias(name)
        for name in ("db", "table_name")
    )
    return parse_schemaless_envelopes(sink.read()).select(
        col("topic").alias("format"),
        "message",
        *table_cols,
        "op",
        *(js.count_fields(col(image)).alias(f"{image}_fields") for image in IMAGES),
        js.variant_to_long(js.member(_effective_image(), "id")).alias("row_id"),
        js.string(js.member(_effective_image(), "name")).alias("name"),
    )


def converted_json_feed_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Republish the MySQL feed, formatting the temporal columns in the catalog as strings."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ctx.output("messages")
    query = feeds.start_converted_feed(
        ctx.job, ctx.mysql, sink, ctx.catalog(), PLAIN_TYPE_CONVERSIONS
    )
    query.awaitTermination()

    def concat_temporal_values(image: str) -> Column:
        values = transform(
            "temporal_columns",
            lambda column: js.string(try_element_at(image, column["name"])),
        )
        return concat_ws("|", values).alias(f"{image}_times")

    def count_nulls(image: str) -> Column:
        return zeroifnull(array_size(F.filter(map_values(image), is_variant_null)))

    parsed_df = parse_schemaless_envelopes(sink.read()).select(
        "message",
        *(col(f"source_{name}").alias(name) for name in ("db", "table_name")),
        "op",
        *(js.members(col(image)).alias(image) for image in IMAGES),
    )
    null_count = sum(map(count_nulls, IMAGES)).alias("null_fields")
    return with_temporal_columns(parsed_df, ctx.catalog(), col("message")).select(
        "message",
        "db",
        "table_name",
        "op",
        *map(concat_temporal_values, IMAGES),
        null_count,
    )


def multi_table_initial_feed_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish user and teacher snapshots and subsequent changes as one type-normalized feed."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = JsonLinesSink(spark, ctx.folder("lines"))
    raw_teacher_log = replace(ctx.teacher_log, complete_deletes=False)
    captures = [
        Capture(ctx.user_log, USERS, ctx.from_user_snapshot),
        Capture(raw_teacher_log, TEACHERS, ctx.from_teacher_snapshot),
    ]
    feeds.start_tables_feed(
        ctx.job, captures, sink, PLAIN_TYPE_CONVERSIONS
    ).awaitTermination()
    merged_schema = (
        "struct<id:bigint, name:string, age:int, city:string, born_on:string, contract_end:string, "
        "shift_start:string, hired_at:string, updated_at:string, salary:double, fund_units:double, "
        "card_no:bigint, grad_year:int>"
    )
    parsed_df = parse_envelopes(sink.read(), merged_schema)
    return parsed_df.select(
        "message",
        "source.db",
        col("source.table").alias("table_name"),
        "op",
        *fields("source", ["file", "pos", "row", "ts_ms"], "source_"),
        col("before").isNotNull().alias("has_before"),
        *fields(_effective_image(), field_names(parsed_df, "after")),
    )


def oracle_insert_routing_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route inserts from three Oracle tables to per-table topics."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ParquetTopicSink(spark, ctx.folder("topics"), few_topics=True)
    feeds.start_routing(
        ctx.job,
        ctx.oracle,
        sink,
        DEFAULT_ORACLE_TABLES,
        TOPIC_PREFIX,
        LATEST_AT_FIRST_START,
    ).awaitTermination()
    return _read_routed_rows(sink)


def routed_topic_sink(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route the after image of every change in an Oracle schema to its table's topic."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ParquetTopicSink(spark, ctx.folder("topics"))
    table_filter = OracleTableFilter("ORCL", "ODS")
    feeds.start_routing(
        ctx.job,
        ctx.oracle,
        sink,
        table_filter,
        TOPIC_PREFIX,
        EARLIEST,
        inserts_only=False,
    ).awaitTermination()
    return _read_routed_rows(sink)


def multi_db_replay_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay row and schema changes for two tables in two databases from a source timestamp."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ctx.output("replay")
    feeds.start_replay(
        ctx.job,
        ctx.mysql,
        sink,
        databases=["cdc_test", "school_test"],
        tables=[r"cdc_test\.user_info", r"school_test\.teacher_info"],
        startup=FromTimestamp(REPLAY_FROM_MILLIS),
    ).awaitTermination()
    return sink.read()


def oracle_table_feed_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deliver each new message from the Oracle department table exactly once."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ctx.output("departments")
    table_filter = OracleTableFilter("ORCL", "ODS", "DZ_DEPARTMENT")
    query = feeds.start_oracle_feed(
        ctx.job, ctx.oracle, sink, table_filter, LATEST_AT_FIRST_START
    )
    query.awaitTermination()
    return sink.read()


def oracle_configured_feeds_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the Oracle feeds defined in stored settings, partitioning the output by ``job_id``."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ctx.output("feeds", "job_id")
    feeds.start_configured_feeds(
        ctx.job,
        ctx.oracle,
        sink,
        ctx.feed_settings(),
        DEFAULT_ORACLE_TABLES,
        LATEST_AT_FIRST_START,
    ).awaitTermination()
    return sink.read()


def schema_change_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the MySQL server's DDL statements as a separate feed."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ctx.output("statements")
    feeds.start_schema_feed(ctx.job, ctx.mysql, sink).awaitTermination()
    return sink.read()


def resumable_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest the MySQL feed into a landing zone partitioned by table and date."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ctx.output("landing", *feeds.LANDING_PARTITION_COLUMNS)
    feeds.start_landing(ctx.job, ctx.mysql, sink).awaitTermination()
    return sink.read()


def retract_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish ``user_info`` as add and retract rows, so that consumers can undo old values."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ctx.output("rows")
    feeds.start_retract_feed(
        ctx.job, ctx.user_log, USERS, sink, ctx.from_user_snapshot
    ).awaitTermination()
    changelog_df = sink.read().select(
        col("delivery_id").alias("record_id"), "position.*", "is_add", "row.*"
    )
    return changelog_df.fillna(0, ["log_pos", "log_row"])


def filtered_change_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish changes for users aged 60 or over; crossing that age emits an insert or delete."""
    ctx = JobContext(spark, data_dir, work_dir)
    sink = ctx.output("seniors")
    feeds.start_filtered_feed(
        ctx.job, ctx.user_log, USERS, sink, lambda user: user["age"] >= 60
    ).awaitTermination()
    return sink.read().select(
        col("delivery_id").alias("record_id"), "position.*", "op", "row.*"
    )


def keyed_topic_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish ``user_info`` as keyed upserts and tombstones for a log-compacted topic."""
    ctx = JobContext(spark, data_dir, work_dir)
    messages_df = build_keyed_messages(ctx.user_changes(), USERS.key, topic=USERS.name)
    return ctx.publish(USERS.name, messages_df).select(
        from_json("key", USERS.schema)["id"].alias("id"),
        "seq",
        col("value").isNull().alias("is_tombstone"),
        inline_outer(array(from_json("value", "name string, age int, city string"))),
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once MySQL feed so that each change appears once."""
    ctx = JobContext(spark, data_dir, work_dir)
    feed = DeduplicatedFeed(spark, ctx.folder("clean"))
    feed.start(ctx.job, ctx.mysql).awaitTermination()
    return feed.read()


def stream_feed_fanout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fan out the Oracle feed to an archive, insert topics and a quarantine; return row counts."""
    ctx = JobContext(spark, data_dir, work_dir)
    fanout = Fanout(spark, *map(ctx.folder, ("archive", "topics", "quarantine")))
    fanout.start(
        ctx.job, ctx.oracle, OracleTableFilter("ORCL", "ODS"), TOPIC_PREFIX
    ).awaitTermination()
    return fanout.totals()
