"""Jobs that maintain materialized views as their source tables change."""

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.plans.site import DEPARTMENTS, EMPLOYEES, USERS, JobContext
from changeflow.streaming.startup import Capture
from changeflow.streaming.views import GroupedSummary, JoinedView, SqlView

#: Sample query for the SQL view: adult user counts by city and ten-year age group.
ADULTS_BY_DECADE = """
    SELECT city, age DIV 10 * 10 AS decade, count(*) AS users
    FROM user_info
    WHERE age >= 18
    GROUP BY city, decade
"""


def stream_city_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain user counts and age statistics per city as users are updated or change city."""
    ctx = JobContext(spark, data_dir, work_dir)
    summary = GroupedSummary(spark, ctx.folder("city_totals"), USERS, ["city"], "age")
    summary.start(ctx.job, ctx.user_log, ctx.from_user_snapshot).awaitTermination()
    return summary.read().withColumnRenamed("rows", "users")


def stream_employee_department_view(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a view joining employees to department names as either table changes."""
    ctx = JobContext(spark, data_dir, work_dir)
    employees = replace(
        EMPLOYEES, columns="ID bigint, NAME string, SALARY bigint, DEPT_ID bigint"
    )
    departments = replace(DEPARTMENTS, columns="ID bigint, NAME string")
    view = JoinedView(
        spark, ctx.folder("employees"), employees, departments, ["DEPT_ID"]
    )
    view.start(ctx.job, ctx.oracle).awaitTermination()
    return view.read().select(
        col("ID").alias("employee_id"),
        col("NAME").alias("employee_name"),
        col("SALARY").alias("salary"),
        col("DEPT_ID").alias("dept_id"),
        col("parent").isNotNull().alias("dept_found"),
        col("parent.NAME").alias("dept_name"),
    )


def continuous_sql_view(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    query: str | None = None,
    **view_options: Any,
) -> DataFrame:
    """Run a continuous SQL ``query`` over ``user_info`` and publish add and retract rows.

    ``view_options`` describe the query to :class:`SqlView` so it can avoid a full recomputation.
    """
    ctx = JobContext(spark, data_dir, work_dir)
    view = SqlView(
        spark,
        ctx.folder("view"),
        query or ADULTS_BY_DECADE,
        {"user_info": Capture(ctx.user_log, USERS, ctx.from_user_snapshot)},
        **(
            view_options
            if query
            else {"independent_by": ["city", "decade"], "totals": ["users"]}
        ),
    )
    view.start(ctx.job).awaitTermination()
    return view.changes()
