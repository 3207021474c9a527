"""Start a streaming job from a config, such as the TOML files in ``examples/``.

A config contains the job's ``kind``, its ``state_dir``, an optional ``interval``, and whichever
of the ``source``, ``table``, ``startup``, ``capture`` and ``target`` sections that kind requires.
Unused settings or sections raise an error, so a misconfiguration cannot silently change what is
captured.
"""

import os
import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from changeflow.model import TableSpec
from changeflow.operators.normalize import Conversions
from changeflow.operators.selection import MySqlTableFilter, OracleTableFilter
from changeflow.sinks.connectors import CompactedTopic, WarehouseConnector
from changeflow.sinks.database import JdbcTable, UpsertTarget
from changeflow.sinks.folders import OutputFolder
from changeflow.sinks.messages import (
    ConsoleSink,
    JsonLinesSink,
    KafkaSink,
    MessageSink,
    ParquetTopicSink,
)
from changeflow.sources.base import ChangeSource
from changeflow.sources.feeds import Feed, FileFeed, KafkaFeed, LineFeed
from changeflow.sources.messages import MySqlMessageSource, OracleMessageSource
from changeflow.sources.records import FlatRecordSource
from changeflow.sources.snapshots import Snapshot
from changeflow.streaming import feeds, mirrors
from changeflow.streaming.database_sync import start_database_sync
from changeflow.streaming.job import Job
from changeflow.streaming.multi_table import ShardMirror
from changeflow.streaming.startup import (
    Earliest,
    FromTimestamp,
    Initial,
    Latest,
    StartupMode,
    TakeSnapshot,
)

ConfigSection = Mapping[str, Any]


def _resolve_choice(setting: str, value: str, choices: Mapping[str, Any]) -> Any:
    if value not in choices:
        raise ValueError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )
    return choices[value]


def _expand_env_vars(settings: ConfigSection | None) -> dict[str, str]:
    """Expand ``${NAME}`` environment variables, so secrets can stay out of config files."""
    templates = {
        name: string.Template(str(value)) for name, value in (settings or {}).items()
    }
    return {
        name: template.substitute(os.environ) for name, template in templates.items()
    }


def _build_table_spec(key: Sequence[str] = ("id",), **settings: Any) -> TableSpec:
    return TableSpec(key=tuple(key), **settings)


def _build_feed(via: str = "parquet", **settings: Any) -> Feed:
    transports = {"parquet": FileFeed, "lines": LineFeed, "kafka": KafkaFeed}
    return _resolve_choice("source.via", via, transports)(**settings)


def _source(table: TableSpec | None, type: str, **feed: Any) -> ChangeSource:
    source_types = {
        "mysql": MySqlMessageSource,
        "oracle": OracleMessageSource,
        "records": FlatRecordSource,
    }
    source_cls = _resolve_choice("source.type", type, source_types)
    return (
        FlatRecordSource.at(table=table, **feed)
        if source_cls is FlatRecordSource
        else source_cls(_build_feed(**feed))
    )


def _build_table_selector(
    source: ChangeSource, capture: ConfigSection
) -> feeds.TableFilter:
    return (
        OracleTableFilter
        if isinstance(source, OracleMessageSource)
        else MySqlTableFilter
    )(**capture)


def _build_conversions(
    formats: ConfigSection | None = None, **flags: bool
) -> Conversions:
    return Conversions.from_settings(formats or {}, **flags)


def _build_jdbc_table(
    spark: SparkSession,
    table_spec: TableSpec,
    properties: ConfigSection | None = None,
    **settings: Any,
) -> JdbcTable:
    return JdbcTable(
        spark, key=table_spec.key, properties=_expand_env_vars(properties), **settings
    )


def _build_startup(
    spark: SparkSession, table: TableSpec | None, mode: str, **settings: Any
) -> StartupMode:
    def build_initial_mode(
        snapshot: str | ConfigSection, resume_at: ConfigSection | None = None
    ) -> StartupMode:
        if not isinstance(snapshot, str):
            return TakeSnapshot(_build_jdbc_table(spark, table, **snapshot).read)
        if resume_at is None:
            return Initial(Snapshot.load(spark, snapshot, table))
        return Initial(Snapshot(snapshot, table, resume_at))

    modes = {
        "earliest": Earliest,
        "initial": build_initial_mode,
        "latest": Latest,
        "timestamp": FromTimestamp,
    }
    return _resolve_choice("startup.mode", mode, modes)(**settings)


def _build_message_sink(spark: SparkSession, via: str, **settings: Any) -> MessageSink:
    sink_factories = {
        "lines": lambda path: JsonLinesSink(spark, path),
        "topic_folders": lambda path: ParquetTopicSink(spark, path),
        "kafka": KafkaSink,
        "console": ConsoleSink,
    }
    return _resolve_choice("target.via", via, sink_factories)(**settings)


@dataclass(frozen=True)
class _JobBuilder:
    """Holds the components shared by all job kinds and provides the methods that start them."""

    job: Job
    source: ChangeSource
    table: TableSpec | None
    startup: StartupMode
    tables: feeds.TableFilter | None

    def mirror(
        self, kind: Callable[..., Any], path: str, **settings: Any
    ) -> StreamingQuery:
        mirror = kind(self.job.spark, path, self.table, **settings)
        return mirror.start(self.job, self.source, self.startup)

    def normalized_mirror(
        self, path: str, **conversion_settings: Any
    ) -> StreamingQuery:
        return self.mirror(
            mirrors.NormalizedMirror,
            path,
            conversions=_build_conversions(**conversion_settings),
        )

    def database_sync(self, **settings: Any) -> StreamingQuery:
        target = _build_jdbc_table(self.job.spark, self.table, **settings)
        return start_database_sync(
            self.job, self.source, self.table, target, self.startup
        )

    def connector_sync(
        self, kind: Callable[..., UpsertTarget], options: ConfigSection, **settings: Any
    ) -> StreamingQuery:
        target = kind(self.table.key, options=_expand_env_vars(options), **settings)
        return start_database_sync(
            self.job, self.source, self.table, target, self.startup
        )

    def feed(
        self,
        start_fn: Callable,
        topic: str | None = None,
        convert: ConfigSection | None = None,
        **sink_settings: Any,
    ) -> StreamingQuery:
        return start_fn(
            self.job,
            self.source,
            _build_message_sink(self.job.spark, **sink_settings),
            self.startup,
            self.table,
            topic,
            tables=self.tables,
            conversions=None if convert is None else _build_conversions(**convert),
        )

    def listed_feeds(
        self, topics: ConfigSection, **sink_settings: Any
    ) -> StreamingQuery:
        sink = _build_message_sink(self.job.spark, **sink_settings)
        return feeds.start_listed_feeds(
            self.job, self.source, sink, self.tables, topics, self.startup
        )

    def converted_feed(
        self,
        catalog: str,
        convert: ConfigSection,
        topic: str | None = None,
        **sink_settings: Any,
    ) -> StreamingQuery:
        return feeds.start_converted_feed(
            self.job,
            self.source,
            _build_message_sink(self.job.spark, **sink_settings),
            self.job.spark.read.parquet(catalog),
            _build_conversions(**convert),
            self.startup,
            self.tables,
            topic,
        )

    def route_inserts(self, topic_prefix: str, **sink_settings: Any) -> StreamingQuery:
        sink = _build_message_sink(self.job.spark, **sink_settings)
        if self.table and self.tables.names != [self.table.name.upper()]:
            raise ValueError(
                "a job that starts from one snapshot can capture only that table"
            )
        return feeds.start_routing(
            self.job, self.source, sink, self.tables, topic_prefix, self.startup
        )

    def oracle_feed(self, path: str) -> StreamingQuery:
        output = OutputFolder(self.job.spark, path)
        return feeds.start_oracle_feed(
            self.job, self.source, output, self.tables, self.startup
        )

    def replay(self, path: str) -> StreamingQuery:
        output = OutputFolder(self.job.spark, path)
        table_filter = self.tables
        return feeds.start_replay(
            self.job,
            self.source,
            output,
            table_filter.databases,
            table_filter.tables,
            self.startup,
        )

    def retract_feed(self, path: str) -> StreamingQuery:
        output = OutputFolder(self.job.spark, path)
        return feeds.start_retract_feed(
            self.job, self.source, self.table, output, self.startup
        )

    def landing(self, path: str) -> StreamingQuery:
        output = OutputFolder(self.job.spark, path, feeds.LANDING_PARTITION_COLUMNS)
        return feeds.start_landing(
            self.job, self.source, output, self.startup, self.table, self.tables
        )


# Maps each job kind to its builder method and that method's leading positional arguments.
_JOB_KINDS = {
    "mirror": (_JobBuilder.mirror, mirrors.Mirror),
    "warehouse": (_JobBuilder.mirror, mirrors.WarehouseTable),
    "truncate_aware_mirror": (_JobBuilder.mirror, mirrors.TruncateAwareMirror),
    "partial_update_mirror": (_JobBuilder.mirror, mirrors.PartialUpdateMirror),
    "evolving_mirror": (_JobBuilder.mirror, mirrors.EvolvingMirror),
    "shard_mirror": (_JobBuilder.mirror, ShardMirror),
    "normalized_mirror": (_JobBuilder.normalized_mirror,),
    "database_sync": (_JobBuilder.database_sync,),
    "warehouse_sync": (_JobBuilder.connector_sync, WarehouseConnector),
    "compacted_topic": (_JobBuilder.connector_sync, CompactedTopic),
    "compact_feed": (_JobBuilder.feed, feeds.start_compact_feed),
    "full_feed": (_JobBuilder.feed, feeds.start_full_feed),
    "listed_feeds": (_JobBuilder.listed_feeds,),
    "converted_feed": (_JobBuilder.converted_feed,),
    "route_inserts": (_JobBuilder.route_inserts,),
    "oracle_feed": (_JobBuilder.oracle_feed,),
    "replay": (_JobBuilder.replay,),
    "retract_feed": (_JobBuilder.retract_feed,),
    "landing": (_JobBuilder.landing,),
}

# Whether the (table, capture) sections are required (True), optional (None) or disallowed (False).
# Unlisted job kinds are single-table jobs.
_SECTION_REQUIREMENTS = {
    **dict.fromkeys(["compact_feed", "full_feed", "landing"], (None, None)),
    **dict.fromkeys(["listed_feeds", "oracle_feed", "replay"], (False, True)),
    "converted_feed": (False, None),
    "route_inserts": (False, True),
}


def _validate_sections(
    kind: str, startup: ConfigSection, **sections: ConfigSection | None
) -> None:
    requires_table, requires_capture = _SECTION_REQUIREMENTS.get(kind, (True, False))
    if kind == "route_inserts" and startup.get("mode") == "initial":
        requires_table = True
    for (name, section), required in zip(
        sections.items(), (requires_table, requires_capture)
    ):
        if required is not None and required != (section is not None):
            raise ValueError(
                f"a {kind} job {'needs a' if required else 'uses no'} {name} section"
            )


def start_job(
    spark: SparkSession,
    *,
    kind: str,
    state_dir: str,
    source: ConfigSection,
    startup: ConfigSection,
    target: ConfigSection,
    table: ConfigSection | None = None,
    capture: ConfigSection | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the streaming job configured by the keyword arguments."""
    start_fn, *start_args = _resolve_choice("kind", kind, _JOB_KINDS)
    _validate_sections(kind, startup, table=table, capture=capture)
    table_spec = _build_table_spec(**table) if table else None
    change_source = _source(table_spec, **source)
    builder = _JobBuilder(
        Job(spark, state_dir, interval),
        change_source,
        table_spec,
        _build_startup(spark, table_spec, **startup),
        None if capture is None else _build_table_selector(change_source, capture),
    )
    return start_fn(builder, *start_args, **target)
