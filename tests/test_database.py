"""Tests for JDBC reads and writes, using the embedded Derby database bundled with Spark."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter

from changeflow.config import start_job
from changeflow.model import TableSpec
from changeflow.plans.mirrors import jobs
from changeflow.plans.site import LATEST_AT_FIRST_START, USERS, JobContext
from changeflow.sinks.database import JdbcTable, ParquetUpsertTable, UpsertTarget
from changeflow.sources.snapshots import Snapshot, read_database_table
from changeflow.streaming.database_sync import start_database_sync
from changeflow.streaming.mirrors import Mirror
from changeflow.streaming.startup import EARLIEST
from tests import samples
from tests.compare import assert_matches_sql, collect_sorted
from tests.samples import record


@pytest.fixture
def url() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def list_table_names(spark, url):
    return collect_sorted(
        spark.read.jdbc(url, "SYS.SYSTABLES").where("TABLETYPE = 'T'"), "TABLENAME"
    )


class FlakyTarget(UpsertTarget):
    """An upsert target that applies each write, then raises on the first ``failures`` calls."""

    def __init__(self, target, failures: int):
        self.target = target
        self.key = target.key
        self.failures = failures

    def apply(self, actions_df, batch_id):
        self.target.apply(actions_df, batch_id)
        self.failures -= 1
        if self.failures >= 0:
            raise ConnectionError("the reply was lost")


def test_jdbc_upsert_matches_reference_sql(spark, odd_dir, url):
    JobContext(spark, odd_dir).user_copy().write.jdbc(url, "user_info2")
    target = JdbcTable(spark, url, "user_info2", USERS.key)
    synced_df = jobs.jdbc_upsert_sink(spark, odd_dir, target=target)
    assert_matches_sql(synced_df, "jdbc_upsert_sink", odd_dir)
    assert list_table_names(spark, url) == [("USER_INFO2",)]


def test_sync_skips_stale_change_in_later_batch(spark, tmp_path, url):
    initial_df = spark.createDataFrame(
        [(1, "Ada", 1, ""), (1, "Ada", 2, "")], USERS.schema
    )
    initial_df.write.jdbc(url, "copy")
    ctx = JobContext(spark, tmp_path, tmp_path / "work")
    target = JdbcTable(spark, url, "copy", USERS.key)
    stale_and_new = [
        record(2, "u", 10, (1,), (1, "Old")),
        record(3, "c", 5, after=(2, "Bo")),
    ]
    for batch in [record(1, "d", 20, before=(1,))], stale_and_new:
        samples.append_rows(tmp_path, "user_changes", batch)
        start_database_sync(
            ctx.job, ctx.user_log, USERS, target, EARLIEST
        ).awaitTermination()
    assert collect_sorted(target.read()) == [(2, "Bo", None, None)]


@pytest.mark.parametrize("in_database", [True, False])
def test_write_is_attempted_three_times_and_retries_are_idempotent(
    spark, odd_dir, tmp_path, url, in_database
):
    ctx = JobContext(spark, odd_dir, tmp_path)
    if in_database:
        ctx.user_copy().write.jdbc(url, "copy")
        target = JdbcTable(spark, url, "copy", USERS.key)
    else:
        target = ParquetUpsertTable(ctx.folder("copy"), USERS.key, ctx.user_copy())

    def run_sync(failures: int) -> None:
        flaky_target = FlakyTarget(target, failures)
        start_database_sync(
            ctx.job,
            ctx.user_log,
            USERS,
            flaky_target,
            LATEST_AT_FIRST_START,
            retry_pause_seconds=0,
        ).awaitTermination()

    with pytest.raises(Exception, match="the reply was lost"):
        run_sync(failures=3)
    run_sync(failures=2)
    assert_matches_sql(target.read(), "jdbc_upsert_sink", odd_dir)


def test_duplicate_staged_rows_fail_write_and_leave_table_unchanged(spark, url):
    spark.sql("SELECT 'a' AS CODE, 1 AS N").write.option(
        "createTableColumnTypes", "CODE VARCHAR(8)"
    ).jdbc(url, "codes")
    target = JdbcTable(spark, url, "codes", ["code"])
    update_df = spark.sql("SELECT 'a' AS code, 2 AS n, false AS _deleted")
    with pytest.raises(RuntimeError, match="twice"):
        target.apply(update_df.union(update_df), 0)
    assert (collect_sorted(target.read()), list_table_names(spark, url)) == (
        [("a", 1)],
        [("CODES",)],
    )
    target.apply(update_df, 0)
    assert collect_sorted(target.read()) == [("a", 2)]


def test_jdbc_write_limits_batch_and_transaction_sizes(spark, url, monkeypatch):
    spark.range(150).selectExpr("id AS ID", "0 AS N").write.jdbc(url, "counts")
    original_options = DataFrameWriter.options
    original_jdbc = DataFrameWriter.jdbc
    captured = {}

    def spy_options(writer, **kwargs):
        captured.update(kwargs)
        return original_options(writer, **kwargs)

    def spy_jdbc(writer, jdbc_url, staging_table, **kwargs):
        original_jdbc(writer, jdbc_url, staging_table, **kwargs)
        captured["transactions"] = collect_sorted(
            spark.read.jdbc(jdbc_url, staging_table).groupBy("C1").count(), "count"
        )

    monkeypatch.setattr(DataFrameWriter, "options", spy_options)
    monkeypatch.setattr(DataFrameWriter, "jdbc", spy_jdbc)
    target = JdbcTable(spark, url, "counts", ["id"], keys_per_transaction=120)
    target.apply(
        spark.range(0, 250, 1, 1).selectExpr("id", "1 AS n", "id < 10 AS _deleted"), 0
    )
    assert (captured["batchsize"], captured["transactions"]) == (
        100,
        [(10,), (120,), (120,)],
    )
    assert collect_sorted(target.read()) == [(row_id, 1) for row_id in range(10, 250)]


def test_snapshot_reads_table_in_range_partitions(spark, tmp_path, url):
    spark.range(-50, 50).toDF("ID").write.jdbc(url, "numbers")
    source_df = read_database_table(
        spark, url, "numbers", "ID", boundaries=[10, -10, 10, 500]
    )
    assert source_df.rdd.glom().map(len).collect() == [40, 20, 40, 0]

    table = TableSpec("test", "numbers", "id bigint")
    Snapshot.save(
        source_df, f"{tmp_path}/numbers", table, {"log_file": 3, "log_pos": 120}
    )
    snapshot = Snapshot.load(spark, f"{tmp_path}/numbers", table)
    assert list(snapshot.resume_at.items()) == [("log_file", 3), ("log_pos", 120)]
    assert collect_sorted(snapshot.rows(spark)) == [
        (row_id,) for row_id in range(-50, 50)
    ]


def test_job_snapshots_once_and_converges_as_feed_catches_up(spark, tmp_path, url):
    source_df = spark.createDataFrame(
        [(1, "Newest", 1, ""), (2, "Bo", 2, "")], USERS.schema
    )
    source_df.write.jdbc(url, "user_info")
    batches = [
        [
            record(1, "c", 10, after=(3, "Deleted long ago")),
            record(2, "u", 20, (1,), (1, "Old")),
        ],
        [record(3, "u", 30, (1,), (1, "Newest")), record(4, "c", 40, after=(4, "Di"))],
    ]
    for batch in batches:
        samples.append_rows(tmp_path, "user_changes", batch)
        start_job(
            spark,
            kind="mirror",
            state_dir=f"{tmp_path}/state",
            source={"type": "records", "path": f"{tmp_path}/user_changes.parquet"},
            table={"db": USERS.db, "name": USERS.name, "columns": USERS.columns},
            startup={"mode": "initial", "snapshot": {"url": url, "table": "user_info"}},
            target={"path": f"{tmp_path}/copy"},
        ).awaitTermination()
        source_df.limit(0).write.jdbc(url, "user_info", mode="overwrite")

    mirror_df = Mirror(spark, f"{tmp_path}/copy", USERS).read()
    assert collect_sorted(mirror_df, "id", "name") == [
        (1, "Newest"),
        (2, "Bo"),
        (4, "Di"),
    ]
