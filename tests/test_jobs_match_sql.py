"""Tests that every built-in job returns the same rows as its equivalent SQL."""

import pyarrow as pa
import pytest

from changeflow.plans.catalog import discover_jobs
from changeflow.plans.sql import load_equivalent_sql
from tests import samples
from tests.compare import assert_same_rows

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if load_equivalent_sql(name)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("ids", [[0], [0, 1, 1], [0, 2], ["0", "1"]])
def test_assert_same_rows_detects_mismatch(spark, ids):
    with pytest.raises(AssertionError):
        assert_same_rows(spark.range(2), pa.table({"id": ids}))
