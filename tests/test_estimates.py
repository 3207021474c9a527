"""Tests that compare approximations and model predictions with exact results and simple baselines."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr, unix_seconds

from changeflow.operators import anomalies, forecasting, replicas
from changeflow.plans.monitoring import jobs
from changeflow.plans.site import USERS, JobContext
from changeflow.plans.sql import with_shared_ctes
from tests.compare import connect_duckdb, collect_sorted
from tests.samples import START

CUTOFF = START + timedelta(weeks=3)


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_duckdb(data_dir: str, result_df, sql: str) -> list[tuple]:
    """Run DuckDB SQL over the input tables, with ``result_df`` registered as ``result``."""
    with connect_duckdb(data_dir) as connection:
        connection.register("result", result_df.toArrow())
        return connection.sql(with_shared_ctes(sql)).fetchall()


def test_approx_changed_key_counts_are_within_five_percent(spark, any_dir):
    rows = query_duckdb(
        any_dir,
        jobs.approx_changed_keys(spark, any_dir),
        """
        SELECT messages, changed_keys, n, exact FROM result FULL JOIN (
            SELECT db, table_name, period, count(*) AS n, count(DISTINCT msg_key) AS exact
            FROM mysql_changes, unnest(['all', changed_at::DATE::VARCHAR]) AS t(period)
            WHERE op <> 'r' AND msg_key IS NOT NULL GROUP BY ALL
        ) USING (db, table_name, period)
        """,
    )
    assert rows
    for message_count, estimate, expected_count, exact in rows:
        assert message_count == expected_count and abs(estimate - exact) <= max(
            2, 0.05 * exact
        )


def test_approx_lag_percentiles_are_within_rank_tolerance(spark, any_dir):
    rows = query_duckdb(
        any_dir,
        jobs.approx_capture_lag(spark, any_dir),
        """
        SELECT lags, messages, max_ms, p50_ms, p95_ms, p99_ms FROM result FULL JOIN (
            SELECT db, table_name, arrived_at::DATE AS arrival_date,
                list_sort(list(epoch_ms(arrived_at) - source_ts_ms)) AS lags
            FROM mysql_changes WHERE op <> 'r' GROUP BY ALL
        ) USING (db, table_name, arrival_date)
        """,
    )
    assert rows
    for lags, count, max_lag, *estimates in rows:
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = (rank for rank, lag in enumerate(lags, 1) if lag == estimate)
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


@pytest.mark.parametrize("size", [1, 2, 15, 16, 17, 31, 100, 50_000])
def test_key_ranges_are_balanced_and_cover_all_keys(spark, size):
    ids_df = spark.range(size, numPartitions=7).select(
        expr("id * id * id - (1L << 62) AS id")
    )
    range_ids, min_keys, max_keys, counts = zip(
        *collect_sorted(replicas.compute_key_ranges(ids_df, "id", 16))
    )
    assert range_ids == tuple(range(1, min(size, 16) + 1)) and sum(counts) == size
    assert all(
        max_key < next_min_key for max_key, next_min_key in zip(max_keys, min_keys[1:])
    )
    assert all(abs(count - size / 16) <= 0.02 * size / 16 + 1 for count in counts)


def test_forecast_outperforms_hourly_mean_baseline(spark, data_dir):
    (
        (
            row_count,
            table_count,
            mismatched_actuals,
            min_forecast,
            error,
            baseline_error,
            total,
            baseline_total,
        ),
    ) = query_duckdb(
        data_dir,
        jobs.change_volume_forecast(spark, data_dir),
        """
        SELECT count(*), count(DISTINCT (db, table_name)), count(*) FILTER (actual <> counted),
            min(forecast), sum(abs(forecast - actual)), sum(abs(usual - actual)),
            sum(forecast), sum(usual)
        FROM (
            SELECT r.*, count(*) FILTER (date_trunc('hour', changed_at) = hour_start) AS counted,
                count(*) FILTER (changed_at >= '2023-01-02' AND changed_at < '2023-01-23') / 21
                    AS usual
            FROM result r LEFT JOIN mysql_changes c ON c.db = r.db AND c.table_name = r.table_name
                AND op <> 'r' AND hour(changed_at) = hour(hour_start)
            GROUP BY ALL
        )
        """,
    )
    assert (
        row_count == 168 * table_count and mismatched_actuals == 0 and min_forecast >= 0
    )
    assert error < baseline_error
    assert total == pytest.approx(baseline_total, rel=0.16)


def area_under_curve(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [score for score, label in scores_and_labels if label is target]
        for target in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def test_key_change_auc_is_comparable_to_past_activity_baseline(spark, data_dir):
    rows = query_duckdb(
        data_dir,
        jobs.key_change_likelihood(spark, data_dir),
        """
        SELECT score, baseline, changed, (past_changes, changed) = (past, later) FROM result
        FULL JOIN (
            SELECT subject_id AS id, count(*) FILTER (known) AS past,
                bool_or(NOT known AND changed_at < '2023-01-30') AS later,
                if(arg_max(op, place) FILTER (known) = 'd', 0, past) AS baseline
            FROM (SELECT *, changed_at < '2023-01-23' AS known FROM distinct_user_records)
            GROUP BY id HAVING past > 0
        ) USING (id)
        """,
    )
    scores, baseline_scores, labels, counts_match = zip(*rows)
    assert all(counts_match) and 0 <= min(scores) < max(scores) <= 1
    model_auc, baseline_auc = (
        area_under_curve(list(zip(s, labels))) for s in (scores, baseline_scores)
    )
    assert model_auc > baseline_auc - 0.03


def test_predictions_are_independent_of_holdout_data_and_partitioning(spark, data_dir):
    def collect_predictions(transform):
        ctx = JobContext(spark, data_dir)
        forecast_df = forecasting.forecast_volume(
            transform(ctx.mysql_changes()), START, 3
        )
        key_scores_df = forecasting.predict_change_probability(
            transform(ctx.user_changes()), USERS.key, CUTOFF, timedelta(weeks=1)
        )
        return collect_sorted(forecast_df.drop("actual")), collect_sorted(
            key_scores_df.drop("changed")
        )

    before_cutoff = col("changed_at") < CUTOFF
    assert collect_predictions(lambda df: df) == collect_predictions(
        lambda df: df.where(before_cutoff).repartition(5)
    )


def test_only_injected_anomalies_raise_alerts(spark):
    rng, changes = random.Random(0), []
    for hour in range(14 * 24):
        ops = rng.choices("cuuud", k=rng.randint(30, 50) if 8 <= hour % 24 < 20 else 3)
        ops += {50: "d" * 80, 123: "u" * 200}.get(hour, "")
        lag = 1500 if hour == 202 else rng.randint(1, 3)
        epoch_seconds = int(START.timestamp()) + hour * 3600
        changes += [
            (op, epoch_seconds, epoch_seconds + lag) for op in ops if hour != 300
        ]
    feed_df = spark.createDataFrame(
        changes, "op string, made long, arrived long"
    ).selectExpr(
        *(
            "'mysql' AS feed",
            "'shop.orders' AS table_name",
            "op",
            "made * 1000 AS source_ts_ms",
        ),
        *(
            "timestamp_seconds(made) AS changed_at",
            "timestamp_seconds(arrived) AS arrived_at",
        ),
    )
    alerts_df = anomalies.detect_hourly_anomalies(feed_df).where(
        col("table_name") != anomalies.ALL_TABLES
    )
    hour = (unix_seconds("hour_start") - int(START.timestamp())) / 3600
    assert collect_sorted(alerts_df, hour, "alert") == [
        (50, "mass_delete"),
        (123, "runaway_updates"),
        (202, "high_lag"),
        (300, "no_deliveries"),
    ]
