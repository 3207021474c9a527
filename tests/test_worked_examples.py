"""Edge-case tests that run jobs on small inputs and check against hand-computed results."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import unix_seconds

from changeflow.plans.catalog import discover_jobs
from tests import samples
from tests.compare import collect_sorted
from tests.samples import (
    messages,
    mysql_change,
    oracle_change,
    record,
    mysql_schema_change,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_jobs()[name](
        spark, samples.write_tables(tmp_path, tables)
    )


def test_capture_filter_requires_full_match_on_database_and_table(run):
    included = [
        "cdc_test.anything",
        "school_test.teacher_info",
        "shop_12.order_info_03",
    ]
    excluded = [
        "cdc_test2.user_info",
        "shop_1.order_info_00_tmp",
        "CDC_TEST.a",
        "shop_.order_info_1",
    ]
    db_table_pairs = (name.split(".") for name in included + excluded)
    feed = messages(
        [mysql_change("c", 1, db=db, table=table) for db, table in db_table_pairs]
    )
    assert collect_sorted(run("capture_filter", mysql_feed=feed), "msg_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_transaction_summary_deduplicates_payloads_and_compares_scns_numerically(run):
    events = [
        ("c", 9, "a", "t"),
        ("c", 9, "a", "t"),
        ("u", 10, "A", "t"),
        ("d", 11, "b", "T"),
    ]
    feed = []
    for op, scn, table, tx_id in [*events, ("r", 1, "c", "t"), ("c", 2, "c", 5)]:
        feed.append(oracle_change(op, scn, table, {}))
        feed[-1]["source"]["txId"] = tx_id
    summary_df = run("transaction_summary", oracle_feed=messages(feed)).drop(
        "started_at"
    )
    assert collect_sorted(summary_df) == [
        ("T", 0, 0, 1, 1, 11, 11),
        ("t", 1, 1, 0, 1, 9, 10),
    ]


def test_resume_position_is_max_binlog_position_regardless_of_arrival_or_event_time(
    run,
):
    feed = [
        mysql_change("c", 4, file="b.1000000", ts_ms=1000),
        mysql_change("c", 900, file="b.999999", ts_ms=3000),
        mysql_change("c", 7, table="other", ts_ms=8000),
    ]
    positions_df = run("feed_resume_positions", mysql_feed=messages(feed))
    assert collect_sorted(
        positions_df, "table_name", "log_file", "log_pos", "messages", "behind_ms"
    ) == [
        ("other", 1, 7, 1, 0),
        ("user_info", 1_000_000, 4, 2, 5000),
    ]


def test_schema_drift_report_assigns_first_matching_status(run):
    images = [
        {"id": 1, "age": 1, "room": 1, "new": 1},
        {"id": None, "age": "1", "room": "1"},
    ]
    images.append({"id": 3.0, "age": None})
    report_df = run(
        "schema_drift_report",
        mysql_feed=messages([mysql_change("c", 1, after=image) for image in images]),
        source_columns=samples.catalog(
            {"cdc_test.user_info": "id INT, age INT, room INT, ID INT"}
        ),
    )
    assert collect_sorted(
        report_df, "column_name", "present", "null_values", "json_types", "status"
    ) == [
        ("ID", 0, 0, "", "never_seen"),
        ("age", 3, 1, "number,string", "mixed_types"),
        ("id", 3, 1, "number", "ok"),
        ("new", 1, 0, "number", "unlisted"),
        ("room", 2, 0, "number,string", "sometimes_missing"),
    ]


def test_schema_version_counts_distinct_prior_ddl_including_late_arrivals(run):
    changes = [mysql_change("c", pos) for pos in (5, 6, 9)]
    ddl_events = [
        mysql_schema_change("x", 5),
        mysql_schema_change("x", 5),
        mysql_schema_change("y", 8),
    ]
    ddl_events += [
        mysql_schema_change("z", 1, table=table) for table in (None, "other")
    ]
    tagged_df = run("schema_version_tagging", mysql_feed=messages(changes + ddl_events))
    assert collect_sorted(tagged_df, "schema_version", "ddl_msg_id") == [
        (0, None),
        (1, 3),
        (2, 5),
    ]


def test_as_of_join_uses_latest_department_at_or_before_commit_scn(run):
    employee_changes = [
        oracle_change("u", scn, "dz_employee", {"ID": 1, "DEPT_ID": 7})
        for scn in range(1, 6)
    ]
    dept_versions = [("d", 5, None), ("u", 4, 250.0), ("c", 2, "Sales")]
    dept_changes = [
        oracle_change(*v[:2], "DZ_DEPARTMENT", {"ID": 7, "NAME": v[2]})
        for v in dept_versions
    ]
    enriched_df = run(
        "enrich_changes_as_of", oracle_feed=messages(employee_changes + dept_changes)
    )
    assert collect_sorted(enriched_df, "commit_scn", "dept_found", "dept_name") == [
        (1, False, None),
        (2, True, "Sales"),
        (3, True, "Sales"),
        (4, True, None),
        (5, False, None),
    ]


def test_temporal_values_are_truncated_to_seconds_and_null_when_out_of_range(run):
    images = [
        {"d": -1, "t": 86_399_999_999, "dt": -1, "ts": "1969-12-31T16:00:00.999Z"},
        {
            "d": 2_932_897,
            "t": 86_400_000_000,
            "dt": "0000-00-00",
            "ts": "9999-12-31T16:00:00Z",
        },
    ]
    catalog = samples.catalog(
        {"cdc_test.user_info": "d date, t TIME, dt DateTime, ts TIMESTAMP"}
    )
    feed = messages([mysql_change("c", 1, after=image) for image in images])
    normalized_df = run(
        "normalize_feed_by_catalog", mysql_feed=feed, source_columns=catalog
    )
    assert collect_sorted(normalized_df, "msg_id", "column_name", "value_text") == [
        (0, "d", "1969-12-31"),
        (0, "dt", "1969-12-31 23:59:59"),
        (0, "t", "23:59:59"),
        (0, "ts", "1970-01-01 00:00:00"),
        *((1, name, None) for name in ("d", "dt", "t", "ts")),
    ]


def test_hot_keys_counts_deletes_by_old_id_and_key_updates_by_new_id(run):
    cold_key_changes = [record(n, "u", n, (-3,), (n,)) for n in range(1990)]
    hot_key_changes = [
        record(0, "d", 0, (-1,), (-3,)),
        record(0, "u", 0, (5,), (-2,)),
    ] * 5
    hot_keys_df = run(
        "approx_hot_keys",
        user_changes=[
            *cold_key_changes,
            *hot_key_changes,
            *[record(0, "x", 0, (), (9,))] * 9,
        ],
    )
    assert collect_sorted(hot_keys_df) == [(-2, 5, 2000), (-1, 5, 2000)]


def test_gap_of_exactly_thirty_minutes_does_not_end_activity_span(run):
    feed = messages([oracle_change("c", 1, table, {}) for table in "tTt"])
    for row, offset_micros in zip(feed, (3_600_000_001, 0, 1_800_000_000)):
        row["arrived_at"] += timedelta(microseconds=offset_micros)
    spans_df = run("stream_feed_activity_spans", oracle_feed=feed)
    duration_seconds = unix_seconds("span_end") - unix_seconds("span_start")
    assert collect_sorted(spans_df, "messages", duration_seconds) == [(1, 0), (2, 1800)]


def test_key_ranges_have_equal_row_counts_for_skewed_ids(run):
    ids = sorted([-(2**62), *range(150), *(10**power for power in range(9, 18))])
    ranges = collect_sorted(
        run("snapshot_key_ranges", user_info=[{"id": key} for key in ids])
    )
    assert ranges == [(n + 1, ids[10 * n], ids[10 * n + 9], 10) for n in range(16)]
