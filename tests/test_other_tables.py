"""Tests against a table with a composite key (string and int) and awkward column names."""

from datetime import date

import pytest
from pyspark.sql.functions import col, day

from changeflow.model import TableSpec
from changeflow.operators import (
    audits,
    history,
    lineage,
    routing,
    selection,
    transactions,
)
from changeflow.operators.changelog import filter_valid_changes
from changeflow.sources.feeds import FileFeed
from changeflow.sources.messages import MySqlMessageSource
from changeflow.sources.snapshots import Snapshot
from changeflow.streaming.job import Job
from changeflow.streaming.mirrors import (
    Mirror,
    PartialUpdateMirror,
    TruncateAwareMirror,
)
from changeflow.streaming.startup import Initial
from changeflow.streaming.views import GroupedSummary
from tests import samples
from tests.compare import collect_sorted

KEY = ("play list", "position")
TRACK_SCHEMA = "`play list` string, position int, op string, value double"
TRACKS = TableSpec("music", "tracks", TRACK_SCHEMA, KEY)


def change(op: str, pos: int, before=None, after=None) -> dict:
    images = (
        image and dict(zip(TRACKS.schema.names, image)) for image in (before, after)
    )
    return samples.mysql_change(op, pos, *images, db="music", table="tracks")


@pytest.fixture
def snapshot(spark, tmp_path) -> Snapshot:
    df = spark.createDataFrame([("a", 1, "x", 1.0), ("b", 1, "x", 2.0)], TRACKS.schema)
    return Snapshot.save(
        df, f"{tmp_path}/snapshot", TRACKS, {"log_file": 1, "log_pos": 10}
    )


@pytest.fixture
def source(spark, tmp_path) -> MySqlMessageSource:
    changes = [
        change("u", 30, ("a", 2, "y", 1.0), ("b", 2, "y", 1.0)),
        change("c", 9, after=("gone before the snapshot", 1)),
        change("u", 10, ("a", 1, "x", 1.0), ("a", 1, "y", 1.0)),
        change("u", 20, ("a", 1, "y", 1.0), ("a", 2, "y", 1.0)),
        change("u", 40, ("b", 1, "stale", 2.0), ("b", 1, "z")),
    ]
    samples.append_rows(tmp_path, "mysql_feed", samples.messages(changes))
    return MySqlMessageSource(FileFeed(f"{tmp_path}/mysql_feed.parquet"))


@pytest.fixture
def log(spark, source):
    return filter_valid_changes(source.read(spark, TRACKS), KEY).where(
        "position.log_pos >= 10"
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (Mirror, [("b", 1, "z", None), ("b", 2, "y", 1.0)]),
        (TruncateAwareMirror, [("b", 1, "z", None)]),
        (
            PartialUpdateMirror,
            [
                ("a", 1, "y", 1.0),
                ("a", 2, "y", 1.0),
                ("b", 1, "z", 2.0),
                ("b", 2, "y", 1.0),
            ],
        ),
    ],
)
def test_mirrors_apply_json_feed_to_snapshot(
    spark, tmp_path, snapshot, source, kind, expected
):
    truncate_event = samples.mysql_schema_change(
        "TRUNCATE tracks", 35, db="music", table="tracks"
    )
    samples.append_rows(
        tmp_path, "mysql_feed", samples.messages([truncate_event], first_id=99)
    )
    mirror = kind(spark, f"{tmp_path}/mirror", TRACKS)
    mirror.start(
        Job(spark, f"{tmp_path}/state"), source, Initial(snapshot)
    ).awaitTermination()
    assert collect_sorted(mirror.read()) == expected


def test_summary_groups_by_part_of_composite_key(spark, tmp_path, snapshot, source):
    summary = GroupedSummary(
        spark, f"{tmp_path}/summary", TRACKS, ["play list"], "value"
    )
    summary.start(
        Job(spark, f"{tmp_path}/state"), source, Initial(snapshot)
    ).awaitTermination()
    assert collect_sorted(summary.read()) == [("b", 2, 1.0, 1.0, 1.0, 1.0)]


def test_scd2_history_and_daily_snapshots(snapshot, log):
    assert collect_sorted(
        history.build_scd2_history(snapshot, log),
        *KEY,
        "version_no",
        "op",
        "is_current",
    ) == [
        ("a", 1, 1, "x", False),
        ("a", 1, 2, "y", False),
        ("a", 2, 1, "y", False),
        ("b", 1, 1, "x", False),
        ("b", 1, 2, "z", True),
        ("b", 2, 1, "y", True),
    ]
    daily_df = history.build_daily_snapshots(
        snapshot, log, date(2023, 1, 1), date(2023, 1, 2)
    )
    assert collect_sorted(daily_df, day("snapshot_date"), "op") == [
        (1, "x"),
        (1, "x"),
        (2, "y"),
        (2, "z"),
    ]


def test_key_lineage_and_apply_groups(log):
    assert collect_sorted(lineage.trace_key_updates(log, KEY).drop("delivery_id")) == [
        ("a", 1, "a", 2, "b", 2, 2, False),
        ("a", 2, "b", 2, "b", 2, 1, False),
    ]
    groups_df = transactions.compute_apply_groups(
        log.withColumn("tx_id", col("position.log_pos")), KEY
    )
    assert collect_sorted(groups_df, "tx_id", "group_id") == [
        (10, 10),
        (20, 10),
        (30, 10),
        (40, 40),
    ]


def test_log_inconsistencies_and_rollback_plan(snapshot, log):
    findings_df = audits.find_log_inconsistencies(snapshot, log)
    assert collect_sorted(findings_df, *KEY, "finding") == [("b", 1, "stale_before")]
    rollback_df = audits.build_rollback_plan(log, KEY, col("position.log_pos") == 20)
    assert collect_sorted(rollback_df, *KEY, "action", "op", "conflict") == [
        ("a", 1, "restore", "y", False),
        ("a", 2, "delete", None, True),
    ]


def test_row_filter_and_tombstone_messages(log):
    playlist_b_df = selection.filter_rows(log, KEY, lambda row: row["play list"] == "b")
    assert collect_sorted(playlist_b_df, "op", "row.position") == [("c", 2), ("u", 1)]
    tombstones_df = routing.build_keyed_messages(log, KEY, "tracks").where(
        "value IS NULL"
    )
    assert collect_sorted(tombstones_df, "key", "seq") == [
        ('{"play list":"a","position":1}', 2),
        ('{"play list":"a","position":2}', 2),
    ]
