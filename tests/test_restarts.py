"""Test that streaming results are independent of batching, input order and restarts."""

import os
import random
import time
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from changeflow.plans.catalog import discover_jobs
from changeflow.plans.site import USERS, JobContext
from changeflow.plans.views.jobs import ADULTS_BY_DECADE
from changeflow.sinks.tables import BatchTable
from changeflow.sources import feeds
from changeflow.streaming.job import Job
from changeflow.streaming.mirrors import Mirror
from changeflow.streaming.startup import Latest
from tests import samples
from tests.compare import assert_matches_sql, collect_sorted
from tests.samples import record

JOBS = discover_jobs()
FIRST_START = datetime(2023, 1, 12, 20, tzinfo=UTC)
STREAMED_TABLES = {
    "user_changes": [
        *(
            "mirror_table",
            "jdbc_upsert_sink",
            "warehouse_load",
            "warehouse_load_with_deletes",
        ),
        *(
            "compact_feed_job",
            "full_feed_job",
            "retract_stream",
            "filtered_change_feed",
        ),
        *("stream_city_totals", "start_latest"),
    ],
    "teacher_changes": [
        "normalized_mirror",
        "normalized_change_feed",
        "multi_table_initial_feed_job",
    ],
    "mysql_feed": [
        *("json_feed_mirror", "truncate_aware_mirror", "schema_evolving_mirror"),
        *("sharded_table_merge", "whole_database_mirror", "multi_db_replay_job"),
        *(
            "fixed_topic_sink",
            "resumable_feed",
            "schema_change_feed",
            "mysql_change_scan",
        ),
        *("stream_drop_redeliveries", "stream_hourly_change_counts"),
        *("listed_tables_feed_job", "converted_json_feed_job"),
    ],
    "oracle_feed": [
        *("oracle_employee_mirror", "partial_update_mirror", "oracle_table_feed_job"),
        *(
            "oracle_configured_feeds_job",
            "oracle_insert_routing_job",
            "stream_feed_fanout",
        ),
        *("stream_employee_department_view", "stream_feed_activity_spans"),
    ],
}


def delete_last_commit(work_dir: Path) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits_dir = work_dir / "state" / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("query", "kind"),
    [
        (None, {}),
        ("SELECT upper(city) AS city FROM user_info WHERE age > 0", {"row_wise": True}),
        (
            "SELECT count(*) n, nvl(sum(age), 0) years FROM user_info",
            {"totals": ["n", "years"]},
        ),
    ],
)
def test_sql_view_handles_out_of_order_records_and_replayed_batches(
    spark, tmp_path, query, kind
):
    tables = samples.generate_edge_case_tables(seed=2)
    records = random.Random(0).sample(
        tables["user_changes"], len(tables["user_changes"])
    )
    data_dir = samples.write_tables(tmp_path, {**tables, "user_changes": []})
    work_dir = tmp_path / "work"
    for batch in records[:100], records[100:-25], records[-25:]:
        samples.append_rows(data_dir, "user_changes", batch)
        changes_df = JOBS["continuous_sql_view"](
            spark, data_dir, work_dir, query, **kind
        )
        delete_last_commit(work_dir)

    users_df = JOBS["mirror_table"](spark, data_dir)
    expected = spark.sql(
        (query or ADULTS_BY_DECADE).replace("user_info", "{users}"), users=users_df
    )
    net_count = F.sum(when(col("is_add"), 1).otherwise(-1) * col("copies")).alias("net")
    actual = changes_df.groupBy(expected.columns).agg(net_count).where("net <> 0")
    assert (
        collect_sorted(actual)
        == collect_sorted(expected.groupBy(expected.columns).count())
        != []
    )


@pytest.mark.parametrize(
    "name", ["resumable_feed", "stream_drop_redeliveries", "mirror_table"]
)
def test_reads_file_with_year_old_modification_time(spark, tmp_path, name):
    data_dir = samples.write_tables(tmp_path, {})
    one_year_ago = time.time() - 365 * 86_400
    for row_id in 1, 2:
        message = samples.mysql_change("c", row_id, after={"id": row_id})
        samples.append_rows(
            data_dir, "mysql_feed", samples.messages([message], first_id=row_id)
        )
        samples.append_rows(
            data_dir, "user_changes", [record(row_id, "c", row_id, after=(row_id,))]
        )
        for backfill_file in tmp_path.glob("*.parquet/part-0002.parquet"):
            os.utime(backfill_file, (one_year_ago, one_year_ago))
        assert JOBS[name](spark, data_dir, tmp_path / "work").count() == row_id


def test_fanout_is_exactly_once_after_failure_between_sinks(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_append = BatchTable.append

    def fail_on_topics_sink(table, rows, batch_id):
        if table.path.endswith("topics"):
            raise OSError("the topics are unreachable")
        original_append(table, rows, batch_id)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="unreachable"):
        patch.setattr(BatchTable, "append", fail_on_topics_sink)
        JOBS["stream_feed_fanout"](spark, odd_dir, tmp_path)
    assert BatchTable(spark, f"{tmp_path}/archive").last_batch() == 0

    totals_df = JOBS["stream_feed_fanout"](spark, odd_dir, tmp_path)
    assert_matches_sql(totals_df, "stream_feed_fanout", odd_dir)


def test_restart_does_not_reprocess_snapshot_or_old_records(spark, tmp_path):
    tables = {
        "user_info": [samples.user((1, "Ada"))],
        "user_changes": [record(1, None, 1)],
    }
    ctx = JobContext(spark, samples.write_tables(tmp_path, tables), tmp_path / "work")
    mirror = Mirror(spark, ctx.folder("users"), USERS)
    mirror.start(ctx.job, ctx.user_log, ctx.from_user_snapshot).awaitTermination()
    new_records = [record(2, "c", 2, after=(2, "Bo")), record(3, "d", 3)]
    samples.append_rows(tmp_path, "user_changes", new_records)
    for _ in range(2):
        mirror.start(ctx.job, ctx.user_log, ctx.from_user_snapshot).awaitTermination()

    assert mirror.target.last_batch() == 2
    assert collect_sorted(mirror.target.batches(), "_batch", "id") == [(0, 1), (2, 2)]
    assert collect_sorted(mirror.read(), "id", "name") == [(1, "Ada"), (2, "Bo")]
    assert collect_sorted(ctx.job.quarantine.stored(), "reason") == [
        ("bad_op",),
        ("no_key",),
    ]


def test_restart_preserves_initial_start_position(spark, tmp_path):
    tables = {"user_changes": [record(1, "c", 10, after=(1,))]}
    ctx = JobContext(spark, samples.write_tables(tmp_path, tables), tmp_path / "work")
    mirror = Mirror(spark, ctx.folder("users"), USERS)
    mirror.start(ctx.job, ctx.user_log, Latest()).awaitTermination()
    late_and_new_records = [
        record(2, "c", 9, after=(2,)),
        record(3, "c", 11, after=(3,)),
    ]
    samples.append_rows(tmp_path, "user_changes", late_and_new_records)
    mirror.start(ctx.job, ctx.user_log, Latest()).awaitTermination()
    assert collect_sorted(mirror.read(), "id") == [(3,)]


def test_deduplicates_late_redeliveries_without_message_key(spark, tmp_path):
    old, new = (
        samples.mysql_change("c", 4, after={"id": 1}, file=f"b.{n}") for n in (1, 5000)
    )
    unseen_change = samples.mysql_change("c", 5, after={"id": 2}, file="b.1")
    for index, batch in enumerate([[old, old], [new], [old, unseen_change]]):
        samples.append_rows(
            tmp_path, "mysql_feed", samples.messages(batch, first_id=10 * index)
        )
        feed_df = JOBS["stream_drop_redeliveries"](spark, tmp_path, tmp_path / "work")
    assert collect_sorted(feed_df, "msg_id", "msg_key") == [
        (0, None),
        (10, None),
        (21, None),
    ]


def test_department_changes_propagate_to_unchanged_employees(spark, tmp_path):
    def run(*changes):
        batch = [samples.oracle_change(*change) for change in changes]
        samples.append_rows(
            tmp_path, "oracle_feed", samples.messages(batch, first_id=changes[0][1])
        )
        view_df = JOBS["stream_employee_department_view"](
            spark, tmp_path, tmp_path / "work"
        )
        return [name for _, name in collect_sorted(view_df, "employee_id", "dept_name")]

    def dept_change(op, scn, key, name=None):
        return op, scn, "DZ_DEPARTMENT", {"ID": key, "NAME": name}

    employees = [
        ("c", key, "DZ_EMPLOYEE", {"ID": key, "DEPT_ID": key}) for key in (1, 2, 3)
    ]
    assert run(
        *employees, dept_change("c", 4, 1, "A"), dept_change("c", 5, 2, "B")
    ) == ["A", "B", None]
    assert run(dept_change("u", 20, 1, "Z"), dept_change("d", 21, 2)) == [
        "Z",
        None,
        None,
    ]
    assert run(dept_change("u", 10, 2, "Late"), dept_change("c", 11, 3, "C")) == [
        "Z",
        None,
        "C",
    ]


def test_partial_updates_merge_across_batches_and_delete_clears_older_values(
    spark, tmp_path
):
    def run(op, scn, **fields):
        change = samples.oracle_change(op, scn, "DZ_ASSET", {"ID": 1, **fields})
        samples.append_rows(
            tmp_path, "oracle_feed", samples.messages([change], first_id=scn)
        )
        return collect_sorted(
            JOBS["partial_update_mirror"](spark, tmp_path, tmp_path / "work")
        )

    assert run("u", 2, STATUS=None, HOLDER_ID=9) == [(1, None, 9, None)]
    assert run("c", 1, LABEL="desk", HOLDER_ID=7, STATUS="new") == [
        (1, "desk", 9, None)
    ]
    assert run("u", 4, STATUS="found") == [(1, "desk", 9, "found")]
    assert run("d", 3, LABEL="desk", HOLDER_ID=9) == [(1, None, None, "found")]


def test_processes_backlog_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "_BATCH_BYTES_PER_PARTITION", 1)
    tables = samples.generate_edge_case_tables(seed=4)
    data_dir = samples.write_tables(tmp_path, {**tables, "user_changes": []})
    for start in range(9):
        samples.append_rows(data_dir, "user_changes", tables["user_changes"][start::9])
    totals_df = JOBS["stream_city_totals"](spark, data_dir, tmp_path)
    assert_matches_sql(totals_df, "stream_city_totals", data_dir)
    assert BatchTable(spark, f"{tmp_path}/city_totals/summary").last_batch() == 10


def test_running_job_picks_up_new_files(spark, tmp_path):
    ctx = JobContext(spark, samples.write_tables(tmp_path, {}), tmp_path / "work")
    mirror = Mirror(spark, ctx.folder("users"), USERS)
    query = mirror.start(
        Job(spark, ctx.folder("state"), "100 milliseconds"), ctx.user_log
    )
    try:
        for row_id in 1, 2:
            samples.append_rows(
                tmp_path, "user_changes", [record(row_id, "c", row_id, (), (row_id,))]
            )
            query.processAllAvailable()
            assert mirror.read().count() == row_id
    finally:
        query.stop()


def test_rejects_mismatched_checkpoint_and_target(spark, odd_dir, tmp_path):
    ctx = JobContext(spark, odd_dir, tmp_path)
    mirror = Mirror(spark, ctx.folder("users"), USERS)
    mirror.start(ctx.job, ctx.user_log).awaitTermination()
    with pytest.raises(ValueError, match="was not written by"):
        mirror.start(Job(spark, ctx.folder("other_state")), ctx.user_log)
    with pytest.raises(ValueError, match="was not written by"):
        Mirror(spark, ctx.folder("other_users"), USERS).start(ctx.job, ctx.user_log)
