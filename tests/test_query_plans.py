"""Tests for the query plan properties that jobs rely on for performance at scale."""

import re

import pytest

from changeflow.plans.catalog import discover_jobs
from changeflow.plans.site import JobContext
from tests.compare import get_physical_plan

JOBS = discover_jobs()


@pytest.fixture(autouse=True)
def whole_scan_details(setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        *(
            (name, 0)
            for name in ("capture_filter", "project_columns", "route_by_table")
        ),
        *((name, 0) for name in ("compact_envelope", "normalize_timestamps")),
        *(
            (name, 1)
            for name in ("table_as_of", "compact_changes", "net_changes_between")
        ),
        *((name, 1) for name in ("replica_repair_changes", "replica_range_check")),
        *((name, 1) for name in ("column_change_audit", "approx_capture_lag")),
    ],
)
def test_jobs_minimize_shuffles_and_avoid_python_udfs(spark, odd_dir, name, shuffles):
    plan = get_physical_plan(JOBS[name](spark, odd_dir))
    assert plan.count("Exchange") == shuffles
    assert ("partial_" in plan) == (shuffles > 0)
    assert not re.search("Python|Arrow|Pandas|Window|SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "nested_copies"),
    [
        ("capture_filter", 0),
        ("insert_only", 0),
        ("route_by_table", 0),
        ("column_change_audit", 2),
    ],
)
def test_payload_is_parsed_once_regardless_of_downstream_filters(
    spark, odd_dir, name, nested_copies
):
    """The audit job re-parses the payload only to copy nested old or new values."""
    plan = get_physical_plan(JOBS[name](spark, odd_dir))
    assert plan.count("parseJson(concat(") == 1
    assert plan.count("parseJson") == 1 + nested_copies


def test_position_and_time_filters_are_pushed_down(spark, odd_dir):
    plan = get_physical_plan(JOBS["table_as_of"](spark, odd_dir))
    assert (
        "GreaterThanOrEqual(log_file,999700)" in plan and "LessThan(changed_at" in plan
    )


def test_arrival_filters_are_pushed_down_to_raw_message_scan(spark, odd_dir):
    filtered_df = (
        JobContext(spark, odd_dir).oracle_changes().where("arrived_at < '2023-01-12'")
    )
    assert "LessThan(arrived_at" in get_physical_plan(filtered_df)


def test_unused_columns_are_pruned(spark, odd_dir):
    plan = get_physical_plan(JOBS["project_columns"](spark, odd_dir))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert not re.search("name|age|topic|arrived_at", read_schema)
