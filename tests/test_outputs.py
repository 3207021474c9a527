"""Tests for the files and tables that jobs write, beyond the DataFrames they return."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get_json_object,
    inline,
    size,
    when,
)

from changeflow.model import TableSpec
from changeflow.plans.catalog import discover_jobs
from changeflow.plans.site import TEACHERS, USERS, JobContext
from changeflow.sinks.messages import (
    ConsoleSink,
    JsonLinesSink,
    KafkaSink,
    ParquetTopicSink,
)
from changeflow.sinks.tables import VersionedTable
from changeflow.sources.feeds import LineFeed
from changeflow.sources.messages import MySqlMessageSource
from changeflow.streaming.feeds import start_compact_feed
from changeflow.streaming.mirrors import (
    EvolvingMirror,
    TruncateAwareMirror,
    Mirror,
    WarehouseTable,
)
from changeflow.streaming.multi_table import DatabaseMirror
from changeflow.streaming.views import Capture, SqlView
from tests import samples
from tests.compare import assert_matches_sql, collect_sorted
from tests.samples import mysql_change, record

JOBS = discover_jobs()


def test_consumer_can_mirror_table_from_full_feed(spark, data_dir, tmp_path):
    messages_df = JOBS["full_feed_job"](spark, data_dir, tmp_path)
    read_event = json.loads(
        messages_df.where("op = 'r' AND after_age IS NULL").first().message
    )
    assert list(read_event) == ["before", "after", "source", "op", "ts_ms"]
    assert read_event["before"] is None and read_event["after"]["age"] is None

    consumer_ctx = JobContext(spark, data_dir, tmp_path / "consumer")
    mirror = Mirror(spark, consumer_ctx.folder("users"), USERS)
    mirror.start(
        consumer_ctx.job, MySqlMessageSource(LineFeed(f"{tmp_path}/lines"))
    ).awaitTermination()
    assert_matches_sql(mirror.read(), "mirror_table", data_dir)


def test_compact_feed_writes_json_lines_and_quarantines_invalid_records(
    spark, tmp_path
):
    records = [
        record(1, "u", 1, (1, "A\nda"), (1, None, 30)),
        record(2, "c", 2, after=(2,), topic="server.db.."),
        record(3, "C", 3, after=(3,)),
    ]
    data_dir = samples.write_tables(tmp_path, {"user_changes": records})
    JOBS["compact_feed_job"](spark, data_dir, tmp_path)
    (file,) = tmp_path.glob("lines/outlet=output/*.txt")
    assert file.read_text() == (
        '{"db":"cdc_test","tableName":"user_info",'
        '"before":{"id":1,"name":"A\\nda"},"after":{"id":1,"age":30},"op":"u"}\n'
    )
    rejects_df = JsonLinesSink(spark, f"{tmp_path}/lines").rejects()
    record_id = get_json_object("record", "$.record_id")
    assert collect_sorted(rejects_df, record_id, "reason") == [
        ("2", "bad_topic"),
        ("3", "bad_op"),
    ]


def test_strict_feed_fails_on_malformed_topic(spark, odd_dir, tmp_path):
    ctx = JobContext(spark, odd_dir, tmp_path)
    with pytest.raises(Exception, match="bad_topic: .*record_id"):
        start_compact_feed(
            ctx.job, ctx.user_log, ConsoleSink(1), strict=True
        ).awaitTermination()
    start_compact_feed(ctx.job, ctx.user_log, ConsoleSink(1)).awaitTermination()


def test_every_ingested_message_is_in_output_or_quarantine(spark, odd_dir, tmp_path):
    ctx = JobContext(spark, odd_dir, tmp_path)
    output_ids_df = JOBS["resumable_feed"](spark, odd_dir, tmp_path).select("msg_id")
    rejects_df = ctx.output("landing").rejects()
    rejected_ids_df = rejects_df.select(
        get_json_object("record", "$.msg_id").cast("long")
    )
    assert collect_sorted(output_ids_df.union(rejected_ids_df)) == collect_sorted(
        ctx.mysql.feed.read(spark), "msg_id"
    )

    partition_glob = "landing/outlet=output/db_folder=cdc_test/table_name_folder=user_info/change_date=*"
    file = next(tmp_path.glob(f"{partition_glob}/*.parquet"))
    file.with_name("part-of-an-unfinished-batch.parquet").write_bytes(file.read_bytes())
    assert ctx.output("landing").read().count() == output_ids_df.count()


def test_routing_drops_empty_messages_and_quarantines_invalid_ones(
    spark, odd_dir, tmp_path
):
    JOBS["oracle_insert_routing_job"](spark, odd_dir, tmp_path)
    sink = ParquetTopicSink(spark, f"{tmp_path}/topics")
    reasons = {reason for (reason,) in collect_sorted(sink.rejects(), "reason")}
    assert reasons == {"malformed", "heartbeat", "bad_op", "bad_source"}
    assert sink.read(topic="NH_DZ_EMPLOYEE").count() > 0


def test_kafka_sink_routes_rejects_to_dead_letter_topic(spark):
    messages_df = spark.createDataFrame(
        [("users", "{}", None), (None, None, ("empty", "{}"))],
        "topic string, value string, rejected struct<reason:string,record:string>",
    )
    assert collect_sorted(
        KafkaSink("broker.example.com:9092").records(messages_df)
    ) == [
        ("rejects", '{"reason":"empty","record":"{}"}'),
        ("users", "{}"),
    ]


def test_keyed_messages_are_sorted_by_key_and_sequence(
    spark, data_dir, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    JOBS["keyed_topic_feed"](spark, data_dir, tmp_path)
    files = sorted(tmp_path.glob("user_info/*/*.parquet"))
    messages = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    sort_keys = [(json.loads(row["key"])["id"], row["seq"]) for row in messages]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert any(row["value"] is None for row in messages)


def test_snapshot_export_is_lossless_and_records_log_positions(
    spark, odd_dir, tmp_path
):
    read_events_df = JOBS["snapshot_scan"](spark, odd_dir, tmp_path).where(
        "table_name = 'teacher_info'"
    )
    restored_df = read_events_df.select(
        inline(array(from_json("after_json", TEACHERS.schema)))
    )
    assert collect_sorted(restored_df) == collect_sorted(
        JobContext(spark, odd_dir).teacher_snapshot.rows(spark)
    )
    assert VersionedTable(spark, f"{tmp_path}/snapshots").notes() == {
        "cdc_test.user_info": {"log_file": 999700},
        "school_test.teacher_info": {"log_file": 999600},
    }


def test_typed_changes_can_be_queried_by_name(spark, odd_dir):
    typed_df = JOBS["typed_cdc_table"](spark, odd_dir)
    assert spark.sql(
        "SELECT count(after_id) FROM user_info_changes WHERE op = 'c'"
    ).first() == (typed_df.where("op = 'c'").count(),)


def test_warehouse_view_excludes_soft_deleted_rows(spark, odd_dir, tmp_path):
    JOBS["warehouse_load_with_deletes"](spark, odd_dir, tmp_path)
    table = WarehouseTable(spark, f"{tmp_path}/user_info", USERS, load_deletes=True)
    assert_matches_sql(table.read(), "mirror_table", odd_dir)


def test_truncate_applies_only_to_named_table(spark, tmp_path):
    events = [mysql_change("c", 1, after={"id": 1}, table="user_info_bak")]
    events += [
        samples.mysql_schema_change("TRUNCATE t", 2, table=table)
        for table in (None, "user_info")
    ]
    data_dir = samples.write_tables(tmp_path, {"mysql_feed": samples.messages(events)})
    assert collect_sorted(JOBS["truncate_aware_mirror"](spark, data_dir), "id") == [
        (1,)
    ]


@pytest.mark.parametrize(
    "name", ["resumable_feed", "mysql_change_scan", "deleted_row_archive"]
)
def test_extreme_source_timestamps_do_not_fail_job_or_drop_changes(
    spark, tmp_path, name
):
    timestamps = [-(2**63), -(2**63 // 1000), -1, 9 * 10**15, 2**63 - 1]
    events = [
        mysql_change("d", pos, {"id": 1}, ts_ms=ts_ms)
        for pos, ts_ms in enumerate(timestamps)
    ]
    data_dir = samples.write_tables(tmp_path, {"mysql_feed": samples.messages(events)})
    assert JOBS[name](spark, data_dir).count() == len(timestamps)


def test_tables_without_primary_key_are_reported(spark, tmp_path):
    events = [mysql_change("c", 1, after={"id": 1}, table=table) for table in "abbc"]
    tables = {
        "mysql_feed": samples.messages(
            [*events, mysql_change("c", 2, after={"id": "2"}, table="a")]
        ),
        "source_columns": samples.catalog(
            {"cdc_test.a": "*id INT", "cdc_test.b": "id INT"}
        ),
    }
    JOBS["whole_database_mirror"](
        spark, samples.write_tables(tmp_path, tables), tmp_path
    )
    mirror = DatabaseMirror(spark, f"{tmp_path}/server")
    assert collect_sorted(mirror.read(db="cdc_test", table_name="a"), "row_json") == [
        ('{"id":1}',)
    ]
    assert collect_sorted(mirror.tables_without_key()) == [
        ("cdc_test", "b", 2),
        ("cdc_test", "c", 1),
    ]
    assert collect_sorted(
        JobContext(spark, "", tmp_path).job.quarantine.stored(), "reason"
    ) == [("no_key",)]


def test_schema_evolution_adds_columns_without_rewriting_files(spark, tmp_path):
    ctx = JobContext(spark, tmp_path, tmp_path)
    mirror = EvolvingMirror(
        spark, ctx.folder("t"), TableSpec(USERS.db, USERS.name, "id bigint")
    )
    files_per_run = []
    for pos, row in enumerate(
        [{"id": 1, "room": "A"}, {"id": 2, "Room": 5, "e.mail": "x"}]
    ):
        batch = samples.messages([mysql_change("c", pos, after=row)], first_id=pos)
        samples.append_rows(tmp_path, "mysql_feed", batch)
        mirror.start(ctx.job, ctx.mysql).awaitTermination()
        files_per_run.append(set(mirror.read().inputFiles()))

    assert files_per_run[0] < files_per_run[1]
    added_cols = map(mirror.column_for, ["Room", "e.mail"])
    assert mirror.read().columns == ["id", "room", "_other_members", *added_cols]
    assert collect_sorted(mirror.read("room string, `e.mail` string, never int")) == [
        (1, "A", None, None),
        (2, None, "x", None),
    ]


def test_fields_beyond_column_limit_are_kept_in_overflow_column(spark, tmp_path):
    ctx = JobContext(spark, tmp_path, tmp_path)
    mirror = EvolvingMirror(
        spark, ctx.folder("t"), TableSpec(USERS.db, USERS.name, "id bigint")
    )
    mirror.max_columns = 20
    wide_row = {"id": 1, **{f"M{i}": i for i in range(5000)}}
    for pos, row in enumerate([wide_row, {"id": 2, "M0": -1, "late": "x"}]):
        batch = samples.messages([mysql_change("c", pos, after=row)], first_id=pos)
        samples.append_rows(tmp_path, "mysql_feed", batch)
        mirror.start(ctx.job, ctx.mysql).awaitTermination()
    assert collect_sorted(mirror.read(), "id", size("_other_members")) == [
        (1, 4980),
        (2, 1),
    ]
    assert collect_sorted(mirror.read("M0 int, M4999 int, late string")) == [
        (1, 0, 4999, None),
        (2, -1, None, "x"),
    ]


def test_purging_tombstones_does_not_restore_truncated_rows(spark, tmp_path):
    ctx = JobContext(spark, tmp_path, tmp_path)
    mirror = TruncateAwareMirror(spark, ctx.folder("t"), USERS)

    def apply_event(pos: int, event: dict) -> list[tuple]:
        samples.append_rows(
            tmp_path, "mysql_feed", samples.messages([event], first_id=pos)
        )
        mirror.start(ctx.job, ctx.mysql).awaitTermination()
        return collect_sorted(mirror.read(), "id")

    apply_event(1, mysql_change("c", 1, after={"id": 1}))
    apply_event(5, samples.mysql_schema_change("TRUNCATE user_info", 5))
    assert apply_event(6, mysql_change("c", 6, after={"id": 3})) == [(3,)]
    mirror.target.compact(keep=~col("_deleted"))
    assert collect_sorted(mirror.target.stored(), "id") == [(None,), (3,)]
    assert apply_event(2, mysql_change("c", 2, after={"id": 2})) == [(3,)]


def test_discovered_columns_preserve_json_value_types(spark, tmp_path):
    values = [7, 7.5, 8.25, 7.0]
    events = [
        mysql_change("c", i, after={"id": i, "size": value})
        for i, value in enumerate(values)
    ]
    samples.append_rows(tmp_path, "mysql_feed", samples.messages(events[:3]))
    ctx = JobContext(spark, tmp_path, tmp_path)
    mirror = EvolvingMirror(
        spark, ctx.folder("t"), TableSpec(USERS.db, USERS.name, "id bigint")
    )
    mirror.start(ctx.job, ctx.mysql).awaitTermination()
    samples.append_rows(
        tmp_path, "mysql_feed", samples.messages(events[3:], first_id=3)
    )
    mirror.start(ctx.job, ctx.mysql).awaitTermination()
    assert collect_sorted(mirror.read("size int")) == [
        (0, 7),
        (1, None),
        (2, None),
        (3, None),
    ]
    assert collect_sorted(mirror.read("size double")) == list(enumerate(values))


@pytest.mark.parametrize("independent_by", [(), ["city"]])
def test_sql_view_over_two_tables_publishes_only_deltas(
    spark, tmp_path, independent_by
):
    tables = samples.generate_edge_case_tables(seed=3)
    ctx = JobContext(
        spark, samples.write_tables(tmp_path, {**tables, "user_changes": []}), tmp_path
    )
    samples.append_rows(
        tmp_path,
        "mysql_feed",
        samples.messages([mysql_change("c", 1, after={"id": 50})], 9000),
    )
    query_template = "SELECT a.city, a.age, '{}' AS `fixed text` FROM {a} a JOIN {b} b ON a.city <=> b.city"
    captures = {
        "a": Capture(ctx.user_log, USERS, ctx.from_user_snapshot),
        "b": Capture(ctx.mysql, USERS),
    }
    view_query = query_template.format("{}", a="a", b="b")
    view = SqlView(spark, ctx.folder("view"), view_query, captures, independent_by)
    for batch in tables["user_changes"][:200], tables["user_changes"][200:]:
        samples.append_rows(tmp_path, "user_changes", batch)
        view.start(ctx.job).awaitTermination()

    left_df, right_df = (
        JOBS[name](spark, tmp_path) for name in ("mirror_table", "json_feed_mirror")
    )
    recomputed_df = spark.sql(
        query_template.replace("{}", "{{}}"), a=left_df, b=right_df
    )
    expected = collect_sorted(recomputed_df.groupBy(recomputed_df.columns).count())
    net_count = F.sum(when(col("is_add"), 1).otherwise(-1) * col("copies")).alias("net")
    net_counts_df = (
        view.changes().groupBy(recomputed_df.columns).agg(net_count).where("net <> 0")
    )
    assert (
        collect_sorted(view.read()) == collect_sorted(net_counts_df) == expected != []
    )
    assert view.changes(since_version=2).where("NOT is_add").count() > 0


def test_invalid_query_is_rejected_before_job_starts(spark, odd_dir):
    with pytest.raises(AnalysisException, match="shoe_size"):
        JOBS["continuous_sql_view"](
            spark, odd_dir, query="SELECT shoe_size FROM user_info"
        )
