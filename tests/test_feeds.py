"""Tests for feed filtering, type conversion, error reporting and startup from snapshots."""

import json
from datetime import timedelta

import pytest
from pyspark.sql.functions import isnotnull, unix_seconds

from changeflow.config import start_job
from changeflow.model import TableSpec
from changeflow.operators.normalize import Conversions
from changeflow.operators.selection import OracleTableFilter
from changeflow.plans.catalog import discover_jobs
from changeflow.plans.site import USERS, JobContext
from changeflow.sinks.folders import OutputFolder
from changeflow.sinks.messages import JsonLinesSink, ParquetTopicSink
from changeflow.sources.snapshots import Snapshot
from changeflow.streaming import feeds
from changeflow.streaming.startup import Initial
from tests import samples
from tests.compare import collect_sorted
from tests.samples import mysql_change, oracle_change

JOBS = discover_jobs()
USERS_ONLY = {"databases": ["cdc_test"], "tables": [r"cdc_test\.user_info"]}


def make_job_config(base_dir, kind: str, **sections) -> dict:
    return {
        "kind": kind,
        "state_dir": f"{base_dir}/state",
        "source": {"type": "mysql", "path": f"{base_dir}/mysql_feed.parquet"},
        "startup": {"mode": "earliest"},
        **sections,
    }


@pytest.mark.parametrize(
    ("kind", "target"),
    [
        ("compact_feed", {"via": "topic_folders"}),
        ("full_feed", {"via": "topic_folders"}),
        ("listed_feeds", {"via": "topic_folders", "topics": {"full": "all"}}),
        ("landing", {}),
    ],
)
def test_unlisted_table_is_excluded_from_all_outputs(spark, tmp_path, kind, target):
    unlisted = [
        mysql_change(op, 1, after={"id": 1}, db="other", table="hidden") for op in "cx"
    ]
    feed = samples.messages(
        [*unlisted, mysql_change("c", 2, after={"id": 2}), "cut off {"]
    )
    samples.append_rows(
        tmp_path,
        "mysql_feed",
        [row | {"topic": "s.cdc_test.user_info"} for row in feed],
    )
    target = {"path": f"{tmp_path}/out", **target}
    config = make_job_config(tmp_path, kind, capture=USERS_ONLY, target=target)
    start_job(spark, **config).awaitTermination()
    output = OutputFolder(spark, target["path"])
    (published,) = output.read().collect()
    assert "hidden" not in str(published)
    assert collect_sorted(output.rejects(), "reason") == [("malformed",)]


@pytest.mark.parametrize(
    ("kind", "sections", "error"),
    [
        ("mirror", ["table", "capture"], "uses no capture"),
        ("replay", ["table", "capture"], "uses no table"),
        ("listed_feeds", [], "needs a capture"),
    ],
)
def test_unused_or_missing_config_section_raises(
    spark, tmp_path, kind, sections, error
):
    config = {
        "table": {"db": "d", "name": "t", "columns": "id int"},
        "capture": USERS_ONLY,
    }
    with pytest.raises(ValueError, match=error):
        start_job(
            spark,
            **make_job_config(
                tmp_path, kind, target={}, **{s: config[s] for s in sections}
            ),
        )


def test_change_with_invalid_topic_is_published_in_full_format_and_quarantined(
    spark, tmp_path
):
    samples.append_rows(
        tmp_path,
        "mysql_feed",
        samples.messages([mysql_change("c", 1, after={"id": 1})]),
    )
    published = JOBS["listed_tables_feed_job"](spark, tmp_path, tmp_path)
    rejects = ParquetTopicSink(spark, f"{tmp_path}/topics").rejects()
    assert (collect_sorted(published, "format"), collect_sorted(rejects, "reason")) == (
        [("full",)],
        [("bad_topic",)],
    )


def test_converted_feed_modifies_only_temporal_columns_in_catalog(spark, tmp_path):
    before = {"day": "0000-00-00", "at": None, "code": 5}
    after = {
        "day": 19428,
        "at": "2023-01-17T20:31:43.9Z",
        "code": 5,
        "price": 250.0,
        "Day": 1,
    }
    change = mysql_change("u", 1, before, after) | {
        "extra": {"after": {"day": 1}},
        "ts_ms": None,
    }
    other_table_change = mysql_change("u", 2, before, after, table="other")
    catalog = samples.catalog(
        {"cdc_test.user_info": "at timestamp, day DATE, code INT, code DATE"}
    )
    tables = {
        "mysql_feed": samples.messages([change, other_table_change]),
        "source_columns": catalog,
    }
    published = JOBS["converted_json_feed_job"](
        spark, samples.write_tables(tmp_path, tables), tmp_path
    )

    change["before"] = before | {"day": None}
    change["after"] = after | {"day": "2023-03-12", "at": "2023-01-18 04:31:43"}
    rows = collect_sorted(published, "after_times", "null_fields", "message")
    assert [(*row[:2], json.loads(row[2])) for row in rows] == [
        ("", 1, other_table_change),
        ("2023-01-18 04:31:43|2023-03-12", 2, change),
    ]
    ((reason, record),) = collect_sorted(
        OutputFolder(spark, f"{tmp_path}/messages").rejects()
    )
    finding = {"image": "before", "name": "day", "value": "0000-00-00", "text": None}
    assert (reason, json.loads(record)["findings"]) == ("unconverted_value", [finding])


def test_invalid_time_zone_raises_before_job_starts(spark, odd_dir, tmp_path):
    ctx = JobContext(spark, odd_dir, tmp_path)
    with pytest.raises(ValueError, match="bad pattern or zone"):
        feeds.start_converted_feed(
            ctx.job,
            ctx.mysql,
            ctx.output("out"),
            ctx.catalog(),
            Conversions(zone="Nowhere"),
        )


def test_multi_table_feed_reports_invalid_operations_and_times(
    spark, odd_dir, tmp_path
):
    JOBS["multi_table_initial_feed_job"](spark, odd_dir, tmp_path)
    reasons = (
        JsonLinesSink(spark, f"{tmp_path}/lines").rejects().select("reason").distinct()
    )
    assert collect_sorted(reasons) == [("bad_op",), ("time_out_of_range",)]


@pytest.mark.parametrize("names", ["a", "ab"])
def test_routing_publishes_snapshots_once_and_resumes_from_log(spark, tmp_path, names):
    ctx = JobContext(spark, tmp_path, tmp_path)
    sink = ParquetTopicSink(spark, f"{tmp_path}/topics")
    table_filter = OracleTableFilter("orcl", "ods", ",".join(names))
    rows = spark.sql("SELECT 1 ID, null NAME")
    specs = (
        TableSpec("orcl", name, "ID bigint, NAME string", ("ID",), "ods")
        for name in names
    )
    snapshots = [
        Snapshot.save(rows, ctx.folder(t.name), t, {"commit_scn": 11}) for t in specs
    ]
    for scn in 10, 11:
        log = [oracle_change("c", scn, table, {"ID": scn}) for table in "ABC"]
        samples.append_rows(tmp_path, "oracle_feed", samples.messages(log, 10 * scn))
        routing_args = ctx.job, ctx.oracle, sink, table_filter, "T_"
        if len(snapshots) == 1:
            feeds.start_routing(*routing_args, Initial(*snapshots)).awaitTermination()
        else:
            feeds.start_initial_routing(*routing_args, snapshots).awaitTermination()
    expected = [
        (f"T_{name}", f'{{"ID":{key}}}') for name in names.upper() for key in (11, 1)
    ]
    assert collect_sorted(sink.read()) == expected
    with pytest.raises(ValueError, match="no snapshot of A"):
        feeds.start_initial_routing(*routing_args, snapshots[1:])


@pytest.mark.parametrize(
    ("start", "more"),
    [(feeds.start_retract_feed, ()), (feeds.start_filtered_feed, (isnotnull,))],
)
def test_log_is_read_once_for_output_and_quarantine(
    spark, odd_dir, tmp_path, start, more
):
    ctx = JobContext(spark, odd_dir, tmp_path)
    query = start(ctx.job, ctx.user_log, USERS, ctx.output("out"), *more)
    query.awaitTermination()
    record_count = ctx.user_log.read(spark).count()
    assert sum(batch.numInputRows for batch in query.recentProgress) == record_count
    assert (
        ctx.output("out").rejects().count() == record_count - ctx.user_changes().count()
    )


def test_each_resolved_or_ongoing_table_or_feed_outage_raises_one_alert(
    spark, tmp_path
):
    outage_hours = {
        "steady": (),
        "short": range(100, 172),
        "long": range(200, 440),
        "dead": range(300, 672),
    }

    def make_hourly_messages(payload, hours) -> list[dict]:
        rows = []
        for hour in hours:
            event_time = samples.START + timedelta(hours=hour)
            payload["source"]["ts_ms"] = int(event_time.timestamp() * 1000)
            rows += [
                {
                    "msg_id": hour,
                    "payload": json.dumps(payload),
                    "arrived_at": event_time,
                }
            ] * 12
        return rows

    tables = {
        "oracle_feed": make_hourly_messages(oracle_change("u", 1, "T", {}), range(500)),
        "mysql_feed": [],
    }
    for name, hours in outage_hours.items():
        tables["mysql_feed"] += make_hourly_messages(
            mysql_change("u", 1, table=name), set(range(672)) - set(hours)
        )
    alerts = JOBS["feed_anomaly_alerts"](spark, samples.write_tables(tmp_path, tables))
    hour = (unix_seconds("hour_start") - int(samples.START.timestamp())) / 3600
    assert collect_sorted(
        alerts, "feed", "table_name", "alert", hour, "hours", "expected"
    ) == [
        ("mysql", "cdc_test.dead", "no_deliveries", 300, 371, 371 * 12),
        ("mysql", "cdc_test.long", "no_deliveries", 200, 240, 240 * 12),
        ("mysql", "cdc_test.short", "no_deliveries", 100, 72, 72 * 12),
        ("oracle", "*", "no_deliveries", 500, 171, 171 * 12),
        ("oracle", "ORCL.ODS.T", "no_deliveries", 500, 171, 171 * 12),
    ]
