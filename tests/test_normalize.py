"""Tests for converting temporal, decimal and unsigned columns."""

import pytest
from pyspark.sql.functions import col, inline, unix_millis

from changeflow.functions import temporal
from changeflow.operators.normalize import Conversions
from changeflow.plans.conversions import jobs
from changeflow.plans.site import PLAIN_TYPE_CONVERSIONS, TEACHERS, JobContext
from changeflow.sinks.tables import VersionedTable
from changeflow.streaming.feeds import start_normalized_feed
from tests.compare import collect_sorted

ISO_CONVERSIONS = Conversions()
NEW_YORK_CONVERSIONS = Conversions(zone="America/New_York")


def convert_literal(spark, conversions, type_name, literal):
    df = spark.sql(f"SELECT * FROM VALUES ({literal}) AS t(value)")
    converted = conversions.convert(col("value"), df.schema[0].dataType, type_name)
    return df.select(converted).first()[0]


@pytest.mark.parametrize(
    ("conversions", "type_name", "literal", "expected"),
    [
        (ISO_CONVERSIONS, "date", "19374", "2023-01-17"),
        (ISO_CONVERSIONS, "DATE", "-1", "1969-12-31"),
        (ISO_CONVERSIONS, "DATE", "DATE '0001-01-01'", "0001-01-01"),
        (PLAIN_TYPE_CONVERSIONS, "DATE", "DATE '0001-01-01'", "0001-01-01"),
        (PLAIN_TYPE_CONVERSIONS, "DATE", "DATE '1582-10-10'", "1582-10-10"),
        (ISO_CONVERSIONS, "DATE", "-719163", None),
        (PLAIN_TYPE_CONVERSIONS, "DATE", "2932897", None),
        (ISO_CONVERSIONS, "DATE", "2147483647", None),
        (ISO_CONVERSIONS, "DATE", "'2023-01-17'", None),
        (ISO_CONVERSIONS, "Time(6)", "3723000000", "01:02:03"),
        (ISO_CONVERSIONS, "TIME", "3723120000", "01:02:03.12"),
        (ISO_CONVERSIONS, "TIME", "0", "00:00:00"),
        (PLAIN_TYPE_CONVERSIONS, "TIME", "86399999999", "23:59:59"),
        (ISO_CONVERSIONS, "TIME", "86400000000", None),
        (ISO_CONVERSIONS, "TIME", "-9223372036854775807", None),
        (
            ISO_CONVERSIONS,
            "DATETIME",
            "TIMESTAMP_NTZ '2023-01-17 10:00:00.120'",
            "2023-01-17T10:00:00.12",
        ),
        (
            PLAIN_TYPE_CONVERSIONS,
            "DATETIME",
            "TIMESTAMP_NTZ '2023-03-12 02:30:00.9'",
            "2023-03-12 02:30:00",
        ),
        (ISO_CONVERSIONS, "DATETIME", "TIMESTAMP_NTZ '10000-01-01 00:00:00'", None),
        (
            PLAIN_TYPE_CONVERSIONS,
            "TIMESTAMP",
            "timestamp_millis(1673926303000)",
            "2023-01-17 11:31:43",
        ),
        (
            ISO_CONVERSIONS,
            "TIMESTAMP",
            "timestamp_micros(-1)",
            "1969-12-31T23:59:59.999999",
        ),
        (
            NEW_YORK_CONVERSIONS,
            "TIMESTAMP",
            "TIMESTAMP '2023-11-05 05:30:00Z'",
            "2023-11-05T01:30:00",
        ),
        (
            NEW_YORK_CONVERSIONS,
            "TIMESTAMP",
            "TIMESTAMP '2023-11-05 06:30:00Z'",
            "2023-11-05T01:30:00",
        ),
        (
            NEW_YORK_CONVERSIONS,
            "TIMESTAMP",
            "TIMESTAMP '10000-01-01 04:59:59Z'",
            "9999-12-31T23:59:59",
        ),
        (PLAIN_TYPE_CONVERSIONS, "TIMESTAMP", "TIMESTAMP '9999-12-31 16:00:00Z'", None),
        (ISO_CONVERSIONS, "TIMESTAMP", "timestamp_micros(9223372036854775807)", None),
        (Conversions(date_format='d MMM, "yy"'), "DATE", "0", '1 Jan, "70"'),
        (PLAIN_TYPE_CONVERSIONS, "decimal(12, 2)", "1.50", 1.5),
        (PLAIN_TYPE_CONVERSIONS, "bigint(20) unsigned", "18446744073709551615", -1),
        (PLAIN_TYPE_CONVERSIONS, "BIGINT UNSIGNED", "9223372036854775808", -(2**63)),
        (PLAIN_TYPE_CONVERSIONS, "BIGINT UNSIGNED", "18446744073709551616", None),
        (ISO_CONVERSIONS, "BIGINT UNSIGNED", "18446744073709551615", 2**64 - 1),
        (PLAIN_TYPE_CONVERSIONS, "YEAR", "1999", 1999),
        (
            Conversions(own_rules={"YEAR": lambda year: year % 100}),
            "year(4)",
            "1999",
            99,
        ),
    ],
)
def test_value_is_converted_by_source_type(
    spark, conversions, type_name, literal, expected
):
    assert convert_literal(spark, conversions, type_name, literal) == expected


def test_parse_utc_timestamp_accepts_only_valid_utc_strings(spark):
    valid = {"1970-01-01T00:00:01Z": 1000, "1970-01-01T00:00:01.9999999999Z": 1999}
    invalid = ["0000-00-00 00:00:00", "2023-02-30T00:00:00Z", "2023-01-01T24:00:00Z"]
    invalid += ["2023-01-01T00:00:60Z", "2023-01-01T00:00:00", "2023-01-01T00:00:00Z\n"]
    df = spark.createDataFrame([*valid, *invalid], "string")
    parsed = df.select("value", unix_millis(temporal.parse_utc_timestamp(col("value"))))
    assert dict(parsed.collect()) == {**valid, **dict.fromkeys(invalid)}


def test_settings_are_trimmed_and_empty_values_use_defaults():
    settings = {
        "format.date": " yyyy ",
        "format.time": "  ",
        "format.timestamp.zone": None,
    }
    assert Conversions.from_settings(settings) == Conversions(date_format="yyyy")


@pytest.mark.parametrize(
    "bad",
    [{"zone": "Mars/Olympus"}, {"date_format": "yyyy-bb"}, {"time_format": "HH 'mm"}],
)
def test_invalid_settings_raise_without_reading_data(spark, bad):
    with pytest.raises(ValueError, match="bad pattern or zone"):
        Conversions(**bad).check(spark)


def test_strict_mode_fails_on_time_out_of_range(spark, odd_dir):
    with pytest.raises(Exception, match="TIME is not within one day"):
        jobs.normalize_times(spark, odd_dir, strict=True).collect()


def test_table_job_reports_times_out_of_range(spark, odd_dir, tmp_path):
    jobs.normalize_table(spark, odd_dir, tmp_path)
    report = VersionedTable(spark, f"{tmp_path}/times_out_of_range").read()
    teachers = JobContext(spark, odd_dir).teacher_snapshot.rows(spark)
    expected = collect_sorted(
        teachers.where("shift_start IN (-1, 86400000000)"), "id", "shift_start"
    )
    assert collect_sorted(report, "id", "micros") == expected != []


def test_feed_job_reports_times_out_of_range(spark, odd_dir, tmp_path):
    ctx = JobContext(spark, odd_dir, tmp_path)
    output = ctx.output("changes")
    query = start_normalized_feed(
        ctx.job, ctx.teacher_log, TEACHERS, output, PLAIN_TYPE_CONVERSIONS
    )
    query.awaitTermination()
    reported = output.read().select(inline("times_out_of_range"))
    assert collect_sorted(reported.distinct()) == [
        ("shift_start", -1),
        ("shift_start", 86_400_000_000),
    ]
    assert (
        query.recentProgress[0].observedMetrics["normalization"][0] == reported.count()
    )
