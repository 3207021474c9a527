"""Table definitions, sources and configuration for this deployment."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from changeflow.model import TableSpec
from changeflow.operators import positions
from changeflow.operators.changelog import filter_valid_changes
from changeflow.operators.normalize import Conversions
from changeflow.operators.rejects import filter_valid
from changeflow.operators.selection import OracleTableFilter
from changeflow.session import new_scratch_path
from changeflow.sinks.folders import OutputFolder
from changeflow.sinks.tables import VersionedTable
from changeflow.sources.feeds import CombinedFeed, FileFeed
from changeflow.sources.messages import MySqlMessageSource, OracleMessageSource
from changeflow.sources.records import FlatRecordSource, KeyedRecordSource
from changeflow.sources.snapshots import Snapshot
from changeflow.streaming.job import Job
from changeflow.streaming.startup import Initial, Latest

USERS = TableSpec(
    "cdc_test", "user_info", "id bigint, name string, age int, city string"
)
TEACHERS = TableSpec(
    "school_test",
    "teacher_info",
    "id bigint, name string, born_on date, contract_end int, shift_start bigint, "
    "hired_at timestamp_ntz, updated_at timestamp, salary decimal(12,2), "
    "fund_units decimal(30,10), card_no decimal(20,0), grad_year int",
    source_types={
        "born_on": "DATE",
        "contract_end": "DATE",
        "shift_start": "TIME",
        "hired_at": "DATETIME",
        "updated_at": "TIMESTAMP",
        "salary": "DECIMAL",
        "fund_units": "DECIMAL",
        "card_no": "BIGINT UNSIGNED",
        "grad_year": "YEAR",
    },
)
EMPLOYEES = TableSpec(
    "ORCL",
    "DZ_EMPLOYEE",
    "ID bigint, NAME string, DEPT_ID bigint, SALARY bigint, HIRED_AT bigint, NOTE string",
    key=("ID",),
    owner="ODS",
)
DEPARTMENTS = TableSpec(
    "ORCL",
    "DZ_DEPARTMENT",
    "ID bigint, NAME string, PARENT_ID bigint",
    key=("ID",),
    owner="ODS",
)

#: Oracle tables captured by default. A feed's settings can override this.
DEFAULT_ORACLE_TABLES = OracleTableFilter(
    "ORCL", "ods", "OTHERTOODS_MAPPING,DZ_DEPARTMENT,DZ_EMPLOYEE"
)

#: Prefix added to a table name to form its topic name.
TOPIC_PREFIX = "NH_"

#: Startup mode for jobs that consume only new changes, pinned to their first start time.
LATEST_AT_FIRST_START = Latest(started_at=datetime(2023, 1, 12, 20, tzinfo=UTC))

#: Source timestamp from which feeds are replayed: 2023-01-17 03:31:43 UTC.
REPLAY_FROM_MILLIS = 1673926303000

#: Date and time formats expected by downstream consumers.
FORMAT_SETTINGS = {
    "format.date": "yyyy-MM-dd",
    "format.time": "HH:mm:ss",
    "format.datetime": "yyyy-MM-dd HH:mm:ss",
    "format.timestamp": "yyyy-MM-dd HH:mm:ss",
    "format.timestamp.zone": "UTC+8",
}
PLAIN_TYPE_CONVERSIONS = Conversions.from_settings(
    FORMAT_SETTINGS, decimals_as_double=True, unsigned_as_long=True
)

_ORACLE_MESSAGE_SCHEMA = "msg_id bigint, payload string, arrived_at timestamp"
_CATALOG_SCHEMA = (
    "column_id bigint, db_name string, table_name string, column_name string, "
    "type_name string, is_key boolean"
)
_FEED_SETTINGS_SCHEMA = (
    "job_id bigint, service_name string, owner_name string, table_list string"
)


@dataclass(frozen=True)
class JobContext:
    """Access to a job's inputs in ``data_dir`` and its outputs and state in ``work_dir``.

    Each input is a Parquet file or directory named ``<table>.parquet``. ``work_dir`` defaults to
    a new directory under the session's checkpoint directory.
    """

    spark: SparkSession
    data_dir: str
    work_dir: str | None = None

    def _input(self, name: str) -> str:
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    @property
    def user_snapshot(self) -> Snapshot:
        """Snapshot of ``user_info`` taken just before log file 999700."""
        return Snapshot(
            self._input("user_info"), USERS, {"log_file": 999700}, server="src1"
        )

    @property
    def from_user_snapshot(self) -> Initial:
        """Startup mode that loads the ``user_info`` snapshot first."""
        return Initial(self.user_snapshot)

    @property
    def user_log(self) -> FlatRecordSource:
        """Decoded ``user_info`` changelog, including changes before and after the snapshot."""
        return FlatRecordSource.at(self._input("user_changes"), USERS)

    @property
    def teacher_snapshot(self) -> Snapshot:
        """Snapshot of ``teacher_info`` taken just before log file 999600."""
        return Snapshot(
            self._input("teacher_info"), TEACHERS, {"log_file": 999600}, server="src1"
        )

    @property
    def from_teacher_snapshot(self) -> Initial:
        """Startup mode that loads the teacher snapshot first. The log has no earlier changes."""
        return Initial(self.teacher_snapshot, whole_log=True)

    @property
    def teacher_log(self) -> KeyedRecordSource:
        """Decoded ``teacher_info`` changelog since the snapshot."""
        return KeyedRecordSource.at(
            self._input("teacher_changes"), TEACHERS, ("teacher_id",)
        )

    @property
    def mysql(self) -> MySqlMessageSource:
        """Raw message source for the second MySQL server."""
        return MySqlMessageSource(FileFeed(self._input("mysql_feed")))

    @property
    def mysql_with_migrations(self) -> MySqlMessageSource:
        """Full log of the second MySQL server, including databases with table migrations."""
        migration_feed = FileFeed(self._input("migration_feed"))
        return MySqlMessageSource(CombinedFeed([self.mysql.feed, migration_feed]))

    @property
    def oracle(self) -> OracleMessageSource:
        """Raw message source for the Oracle server."""
        return OracleMessageSource(
            FileFeed(self._input("oracle_feed"), _ORACLE_MESSAGE_SCHEMA)
        )

    def user_changes(self) -> DataFrame:
        """Return all valid ``user_info`` changes."""
        return filter_valid_changes(self.user_log.read(self.spark), USERS.key)

    def user_changes_since_snapshot(self) -> DataFrame:
        """Return valid ``user_info`` changes at or after the snapshot's resume position."""
        return self.user_changes().where(
            positions.at_or_after(self.user_snapshot.resume_at)
        )

    def mysql_changes(self) -> DataFrame:
        """Return the valid row changes from the MySQL feed."""
        return filter_valid(self.mysql.read(self.spark))

    def oracle_changes(self) -> DataFrame:
        """Return the valid row changes from the Oracle feed."""
        return filter_valid(self.oracle.read(self.spark))

    def user_copy(self) -> DataFrame:
        """Read an existing replica of ``user_info`` that does not enforce key uniqueness."""
        return FileFeed(self._input("user_info2"), USERS.columns).read(self.spark)

    def catalog(self) -> DataFrame:
        """Read the second MySQL server's column metadata as of the start of its feed."""
        return FileFeed(self._input("source_columns"), _CATALOG_SCHEMA).read(self.spark)

    def feed_settings(self) -> DataFrame:
        """Read the stored settings for the Oracle feeds."""
        return FileFeed(self._input("capture_jobs"), _FEED_SETTINGS_SCHEMA).read(
            self.spark
        )

    @cached_property
    def _work(self) -> str:
        return str(self.work_dir or new_scratch_path(self.spark, "job")).rstrip("/")

    @property
    def job(self) -> Job:
        """A job that processes all available input and then stops."""
        return Job(self.spark, self.folder("state"))

    def folder(self, name: str) -> str:
        """Return a path under the work directory."""
        return f"{self._work}/{name}"

    def output(self, name: str, *partition_by: str) -> OutputFolder:
        """Return a file sink for a feed's output and quarantined records."""
        return OutputFolder(self.spark, self.folder(name), partition_by)

    def publish(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as the next version of a table in the work directory and read it back."""
        return VersionedTable(self.spark, self.folder(name), partition_by).publish(df)
