"""Tests that a small incremental batch scans only a fraction of a job's stored state."""

import json

import pytest
from pyspark.sql.functions import col, expr, format_string

from changeflow.plans.catalog import discover_jobs
from tests import samples
from tests.compare import collect_sorted, measure_rows_scanned

JOBS = discover_jobs()


def write_messages(spark, path, count: int, template: dict) -> None:
    """Write templated messages, replacing ``<n>`` with the ID and ``<k>`` with ``id DIV 1000``."""
    payload = json.dumps(template).replace('"<n>"', "%1$d").replace('"<k>"', "%2$d")
    payload = format_string(payload.replace("<k>", "%2$d"), "id", expr("id DIV 1000"))
    messages_df = spark.range(count).select(
        col("id").alias("msg_id"), payload.alias("payload")
    )
    messages_df.write.parquet(str(path))


@pytest.mark.parametrize("name", ["stream_city_totals", "continuous_sql_view"])
def test_small_user_update_avoids_full_scan(spark, tmp_path, name):
    users_df = spark.range(1_000_000).selectExpr(
        "id", "'' name", "30 age", "string(id % 5) city"
    )
    users_df.write.parquet(f"{tmp_path}/user_info.parquet")
    samples.append_rows(tmp_path, "user_changes", [])
    JOBS[name](spark, tmp_path, tmp_path)

    city_updates = [
        samples.record(n, "u", n, (5 * n,), (5 * n, "", 30, "new")) for n in range(10)
    ]
    samples.append_rows(tmp_path, "user_changes", city_updates)
    assert (
        0
        < measure_rows_scanned(spark, lambda: JOBS[name](spark, tmp_path, tmp_path))
        < 250_000
    )
    city_totals = collect_sorted(JOBS[name](spark, tmp_path, tmp_path), "city", "users")
    assert {("0", 199_990), ("1", 200_000), ("new", 10)} <= set(city_totals)


def test_department_rename_avoids_full_employee_scan(spark, tmp_path):
    job = JOBS["stream_employee_department_view"]
    employee_insert = samples.oracle_change(
        "c", 1, "DZ_EMPLOYEE", {"ID": "<n>", "DEPT_ID": "<n>"}
    )
    write_messages(spark, tmp_path / "oracle_feed.parquet", 400_000, employee_insert)
    job(spark, tmp_path, tmp_path)

    dept_update = samples.oracle_change(
        "u", 2, "DZ_DEPARTMENT", {"ID": 7, "NAME": "New"}
    )
    samples.append_rows(
        tmp_path, "oracle_feed", samples.messages([dept_update], first_id=10**6)
    )
    assert (
        0
        < measure_rows_scanned(spark, lambda: job(spark, tmp_path, tmp_path))
        < 100_000
    )
    assert collect_sorted(
        job(spark, tmp_path, tmp_path).where("dept_found"), "employee_id"
    ) == [(7,)]


def test_deduplicating_old_redelivery_with_new_change_avoids_full_scan(spark, tmp_path):
    job = JOBS["stream_drop_redeliveries"]
    change = samples.mysql_change("c", "<n>", file="b.<k>")
    write_messages(spark, tmp_path / "mysql_feed.parquet", 200_000, change)
    job(spark, tmp_path, tmp_path)

    duplicate_and_new = [
        samples.mysql_change("c", 0, file=f"b.{log_file}") for log_file in (0, 200)
    ]
    samples.append_rows(
        tmp_path, "mysql_feed", samples.messages(duplicate_and_new, first_id=10**6)
    )
    assert (
        0 < measure_rows_scanned(spark, lambda: job(spark, tmp_path, tmp_path)) < 40_000
    )
    assert job(spark, tmp_path, tmp_path).count() == 200_001
