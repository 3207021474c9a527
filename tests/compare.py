"""Helpers for comparing Spark results with DuckDB and inspecting query plans and metrics."""

from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from changeflow.plans.sql import load_equivalent_sql


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _normalize_arrow_table(table: pa.Table) -> pa.Table:
    """Cast timezone-aware timestamps to UTC and make every column nullable."""
    fields = (
        (f.name, pa.timestamp("us", "UTC") if getattr(f.type, "tz", None) else f.type)
        for f in table.schema
    )
    return table.cast(pa.schema(fields))


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that types and rows match for the columns in ``expected``, ignoring row order."""
    actual, expected = _normalize_arrow_table(
        result.select(*expected.column_names).toArrow()
    ), _normalize_arrow_table(expected)
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    actual_counts, expected_counts = (
        Counter(zip(*t.to_pydict().values())) for t in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {extra[:2]}; "
        f"{len(missing)} missing, such as {missing[:2]}"
    )


def assert_matches_sql(
    result: DataFrame, job_name: str, data_dir: str, ignore=()
) -> None:
    """Assert that a job's result matches its reference SQL, which must return at least one row."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_equivalent_sql(job_name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(result, expected.drop_columns(list(ignore)))


def collect_sorted(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (tuple(row) for row in df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's task metrics for each of its stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages may already have been evicted from the status store.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]


def measure_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes written."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )
