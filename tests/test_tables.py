"""Tests for table sinks that are written batch by batch."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, lit, nullif

from changeflow import cli, storage
from changeflow.plans.history import jobs
from changeflow.sinks.tables import BatchTable, DailyTable, KeyedTable, VersionedTable
from tests.compare import get_physical_plan, collect_sorted


def create_changes_df(spark, *rows):
    values = ", ".join(f"({key}, {order}, {deleted})" for key, order, deleted in rows)
    return spark.sql(
        f"SELECT *, _order AS value FROM VALUES {values} AS t(id, _order, _deleted)"
    )


def create_failing_df(spark):
    return spark.range(9, numPartitions=3).where(assert_true(col("id") < 8).isNull())


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(spark.range(2), 0)
    table.append(spark.range(5), 0)
    with pytest.raises(Exception, match="is not true"):
        table.append(create_failing_df(spark), 1)
    assert collect_sorted(table.stored()) == [(0,), (1,)]
    table.append(spark.range(1), 1)
    assert collect_sorted(table.batches()) == [(0, 0), (0, 1), (1, 0)]
    assert collect_sorted(table.batches(since=2)) == []


def test_readers_see_old_version_until_new_version_commits(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    first_version_df = table.publish(spark.range(1), notes="first")
    with pytest.raises(Exception, match="is not true"):
        table.publish(create_failing_df(spark), notes="failed")
    assert (table.read().count(), table.notes()) == (1, "first")
    table.publish(spark.range(2))
    assert (first_version_df.count(), table.read().count()) == (1, 2)


def test_partition_values_can_be_arbitrary_strings(spark, tmp_path):
    names = [None, "", "007", "a", "A", "../a=b", "表" * 200]
    table = BatchTable(spark, str(tmp_path), partition_by=["name"])
    table.append(spark.createDataFrame(names, "string").toDF("name"), 0)
    assert sorted(map(str, names)) == sorted(
        str(name) for (name,) in collect_sorted(table.stored())
    )
    assert collect_sorted(table.stored(name="../a=b")) == [("../a=b",)]


def test_batches_are_compacted_as_they_accumulate(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), ["id"], fan_in=2)
    expected = {}
    for batch_id in range(11):
        table.merge(
            create_changes_df(
                spark, (batch_id % 3, batch_id, False), (9, 20 - batch_id, False)
            ),
            batch_id,
        )
        assert (
            batch_id == 0 or dict(table.read(upto=batch_id - 1).collect()) == expected
        )
        expected |= {batch_id % 3: batch_id, 9: 20}

    cli.main(["superseded", str(tmp_path)])
    for path in map(Path, capsys.readouterr().out.splitlines()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    commits = {file.name for file in tmp_path.glob("_commits/[0-9]*")}
    assert commits == {"0-0", "1-7", "8-9", "10-10"}
    table.merge(create_changes_df(spark, (1, 10, False)), 10)
    assert dict(table.read().collect()) == expected


def test_reading_uncompacted_table_opens_few_commit_files(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), fan_in=2)
    read_calls = []
    for batch_id in range(17):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    for path in table.superseded():
        Path(path).unlink()
    original_read_json = storage.read_json
    monkeypatch.setattr(
        storage,
        "read_json",
        lambda *args: read_calls.append(args) or original_read_json(*args),
    )
    assert collect_sorted(table.batches()) == [
        (batch_id, batch_id) for batch_id in range(17)
    ]
    assert len(read_calls) == 3


def test_batch_writes_one_file_per_table_partition(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = BatchTable(spark, str(tmp_path), partition_by=["part"])
    table.append(
        spark.range(960, numPartitions=16).withColumn("part", col("id") % 12), 0
    )
    assert len(table.stored().inputFiles()) == 12


@pytest.mark.parametrize("wanted", [0, 3, 5000])
def test_lookup_returns_all_matching_rows(spark, tmp_path, wanted):
    name_col = nullif(col("id") % 9000, lit(1)).cast("string").alias("name")
    table = BatchTable(spark, str(tmp_path), lookup_by=["name"])
    table.append(spark.range(18_000).select("id", name_col), 0)
    candidates_df = table.stored(near=spark.range(wanted).select(name_col))
    assert candidates_df.where(col("id") % 9000 < wanted).count() == 2 * wanted
    assert candidates_df.count() <= 4 * wanted


def test_snapshot_is_not_shuffled_or_rewritten_when_few_keys_change(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], fan_in=2)
    table.load(create_changes_df(spark, (1, 0, False), (2, 0, False), (3, 0, False)))
    table.merge(create_changes_df(spark, (1, 5, True), (2, 6, False)), 1)
    assert "Exchange hashpartitioning" not in get_physical_plan(table.read())
    for batch_id in range(2, 5):
        table.merge(create_changes_df(spark, (1, batch_id, False)), batch_id)
    assert set(table.batch(0).inputFiles()) < set(table.read().inputFiles())

    rows_before_compaction = collect_sorted(table.read())
    table.compact()
    assert collect_sorted(table.read()) == rows_before_compaction == [(2, 6), (3, 0)]
    assert "Exchange" not in get_physical_plan(table.read())


def test_tombstone_suppresses_stale_updates_until_purged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.merge(create_changes_df(spark, (1, 5, True), (2, 50, True), (3, 1, False)), 0)
    table.merge(create_changes_df(spark, (1, 4, False), (3, 2, False)), 1)
    assert collect_sorted(table.effect_of(1)) == [(3, 1, -1), (3, 2, 1)]

    table.compact(keep=~col("_deleted") | (col("_order") >= 10))
    assert collect_sorted(table.stored(), "id") == [(2,), (3,)]
    table.merge(create_changes_df(spark, (2, 40, False)), 2)
    assert collect_sorted(table.read()) == [(3, 2)]


def test_rerun_overwrites_only_requested_dates(spark, odd_dir, data_dir, tmp_path):
    def count_by_day(df):
        return {
            day.day: count
            for day, count in df.groupBy("snapshot_date").count().collect()
        }

    days = [date(2023, 1, day) for day in (10, 11, 12)]
    counts_before = count_by_day(
        jobs.daily_table_snapshots(spark, odd_dir, tmp_path, days[0], days[2])
    )
    counts_after = count_by_day(
        jobs.daily_table_snapshots(spark, data_dir, tmp_path, days[1], days[1])
    )
    assert counts_after[11] > 1000 and counts_after == {
        **counts_before,
        11: counts_after[11],
    }

    table = DailyTable(spark, f"{tmp_path}/daily_user_info", "snapshot_date")
    table.replace(table.read().limit(0), days[1], days[2])
    assert count_by_day(table.read()) == {10: counts_before[10]}
