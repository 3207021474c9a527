"""Convert temporal, decimal and unsigned columns to types that any consumer can read."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, struct

from changeflow.functions.columns import fields
from changeflow.functions.numeric import overflows_long
from changeflow.functions.temporal import is_time_out_of_range
from changeflow.operators import normalize
from changeflow.operators.normalize import Conversions
from changeflow.plans.site import (
    FORMAT_SETTINGS,
    PLAIN_TYPE_CONVERSIONS,
    TEACHERS,
    JobContext,
)
from changeflow.streaming.feeds import start_normalized_feed

ISO_CONVERSIONS = Conversions()


def _read_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    return JobContext(spark, data_dir).teacher_snapshot.rows(spark)


def _convert_column(name: str, conversions: Conversions = ISO_CONVERSIONS) -> Column:
    data_type = TEACHERS.schema[name].dataType
    type_name = TEACHERS.source_types[name]
    return conversions.convert(col(name), data_type, type_name).alias(name)


def normalize_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Format the temporal columns of ``teacher_info`` as strings and report out-of-range times."""
    ctx = JobContext(spark, data_dir, work_dir)
    teachers = ctx.teacher_snapshot.rows(spark)
    conversions = Conversions.from_settings(FORMAT_SETTINGS)
    converted = normalize.normalize_rows(teachers, TEACHERS, conversions)
    invalid_times = normalize.times_out_of_range(struct(*teachers.columns), TEACHERS)
    ctx.publish(
        "times_out_of_range", teachers.select(*TEACHERS.key, inline(invalid_times))
    )
    return ctx.publish(TEACHERS.name, converted)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format ``DATE`` columns as ISO strings, whether they arrive as dates or as epoch days."""
    dates = _convert_column("born_on"), _convert_column("contract_end")
    return _read_teachers(spark, data_dir).select("id", *dates)


def normalize_times(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Format a ``TIME`` column as ISO strings. Flag out-of-range values, or fail if ``strict``."""
    return _read_teachers(spark, data_dir).select(
        "id",
        _convert_column("shift_start", Conversions(strict_times=strict)),
        is_time_out_of_range(col("shift_start")).alias("out_of_range"),
    )


def normalize_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a wall-clock ``DATETIME`` column as ISO strings, without time zone conversion."""
    return _read_teachers(spark, data_dir).select("id", _convert_column("hired_at"))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a ``TIMESTAMP`` column as local ISO strings in UTC, UTC+8 and New York time."""
    conversions_by_column = {
        "at_utc": ISO_CONVERSIONS,
        "at_utc8": Conversions(zone="UTC+8"),
        "at_new_york": Conversions(zone="America/New_York"),
    }
    for conversions in conversions_by_column.values():
        conversions.check(spark)
    local_times = (
        _convert_column("updated_at", config).alias(name)
        for name, config in conversions_by_column.items()
    )
    return _read_teachers(spark, data_dir).select("id", *local_times)


def decimals_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``DECIMAL`` columns to the nearest doubles, for consumers without exact decimals."""
    doubles = (
        _convert_column(name, PLAIN_TYPE_CONVERSIONS)
        for name in ("salary", "fund_units")
    )
    return _read_teachers(spark, data_dir).select("id", *doubles)


def unsigned_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reinterpret an unsigned column's bits as signed longs, flagging values that overflow."""
    return _read_teachers(spark, data_dir).select(
        "id",
        _convert_column("card_no", PLAIN_TYPE_CONVERSIONS),
        overflows_long(col("card_no")).alias("wrapped"),
    )


def normalized_change_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Normalize both images of the ``teacher_info`` stream; return one row per written image."""
    ctx = JobContext(spark, data_dir, work_dir)
    output = ctx.output("changes")
    raw_log = replace(ctx.teacher_log, complete_deletes=False)
    start_normalized_feed(
        ctx.job, raw_log, TEACHERS, output, PLAIN_TYPE_CONVERSIONS
    ).awaitTermination()
    id_columns = [
        col("key.id").alias("teacher_id"),
        "op",
        "log_file",
        "log_pos",
        "log_row",
    ]
    images = output.read().unpivot(id_columns, ["before", "after"], "image", "row")
    value_columns = fields("row", TEACHERS.schema.names[1:])
    return images.where(col("row").isNotNull()).select("*", *value_columns).drop("row")


def normalize_feed_by_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the temporal fields of every table in the JSON feed using their catalog types."""
    ctx = JobContext(spark, data_dir)
    return normalize.extract_temporal_fields(
        ctx.mysql_changes(), ctx.catalog(), PLAIN_TYPE_CONVERSIONS
    )
