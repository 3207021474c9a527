"""Tests for Spark connector sinks, using the Parquet writer in place of a real connector."""

import pytest

from changeflow.config import start_job
from changeflow.plans.site import USERS
from tests import samples
from tests.compare import collect_sorted
from tests.samples import record

INPUT_BATCHES = [
    [
        record(1, "c", 10, after=(1, "Ada")),
        record(2, "u", 30, (1, "Ada"), (1, "Adah")),
        record(3, "c", 40, after=(2, "Bo")),
        record(4, "d", 50, before=(2, "Bo")),
    ],
    [record(5, "u", 20, (1, "Ada"), (1, "Late")), record(6, "c", 60, after=(3, "Cy"))],
]


@pytest.fixture
def sent(spark, tmp_path):
    """Return a function that runs a job kind after each input batch and collects all its output."""

    def run_job(kind: str, **target_config):
        for batch in INPUT_BATCHES:
            samples.append_rows(tmp_path, "user_changes", batch)
            start_job(
                spark,
                kind=kind,
                state_dir=f"{tmp_path}/state",
                source={"type": "records", "path": f"{tmp_path}/user_changes.parquet"},
                table={
                    "db": USERS.db,
                    "name": USERS.name,
                    "columns": "id bigint, name string",
                },
                startup={"mode": "earliest"},
                target={
                    "format": "parquet",
                    "options": {"path": f"{tmp_path}/sent"},
                    **target_config,
                },
            ).awaitTermination()
        return collect_sorted(spark.read.parquet(f"{tmp_path}/sent"))

    return run_job


def test_warehouse_sync_flags_deletes_in_delete_column(sent):
    rows = sent("warehouse_sync", delete_column="delete_sign")
    assert rows == [(1, "Adah", 0), (2, "Bo", 1), (3, "Cy", 0)]


def test_warehouse_sync_without_delete_column_writes_last_values_of_deleted_rows(sent):
    assert sent("warehouse_sync") == [(1, "Adah"), (2, "Bo"), (3, "Cy")]


def test_compacted_topic_receives_keyed_upserts_and_tombstones(sent):
    assert sent("compacted_topic", topic="users") == [
        ("users", '{"id":1}', '{"id":1,"name":"Adah"}'),
        ("users", '{"id":2}', None),
        ("users", '{"id":3}', '{"id":3,"name":"Cy"}'),
    ]
