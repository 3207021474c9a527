"""Stateless streaming jobs that forward change events.

These jobs persist only their source offsets. Rejected records are carried in the output stream and
written to the sink's quarantine.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from changeflow.functions import json_values as js
from changeflow.functions.temporal import utc_date
from changeflow.model import IMAGES, TableSpec
from changeflow.operators import envelopes, routing, selection
from changeflow.operators.changelog import (
    null_if_absent,
    reject_missing_keys,
    to_retract_stream,
)
from changeflow.operators.normalize import (
    Conversions,
    convert_messages,
    normalize_changes,
    times_out_of_range,
)
from changeflow.operators.rejects import (
    EMPTY_PAYLOAD_REASONS,
    fail_on_rejects,
    is_valid,
    rejected,
    add_quarantine_reports,
    drop_rejects,
)
from changeflow.operators.schemas import accept_schema_changes, is_schema_change
from changeflow.operators.selection import MySqlTableFilter, OracleTableFilter
from changeflow.operators.skew import broadcast_or_salted_join
from changeflow.sinks.folders import OutputFolder
from changeflow.sinks.messages import MessageSink
from changeflow.sources.base import ChangeSource
from changeflow.sources.messages import (
    MySqlMessageSource,
    OracleMessageSource,
    payload_may_contain,
)
from changeflow.sources.snapshots import Snapshot
from changeflow.streaming.job import Job
from changeflow.streaming.startup import (
    EARLIEST,
    LATEST,
    Capture,
    InitialTables,
    StartupMode,
)

TableFilter = MySqlTableFilter | OracleTableFilter

#: Partition columns of the landing zone.
LANDING_PARTITION_COLUMNS = ("db", "table_name", "change_date")


def _read_captured_changes(
    job: Job,
    source: ChangeSource,
    startup: StartupMode,
    table: TableSpec | None = None,
    tables: TableFilter | None = None,
    conversions: Conversions | None = None,
) -> DataFrame:
    changes = startup.open(job, source, table)
    if tables:
        changes = source.where(changes, tables.contains_change())
    if conversions and table is None:
        raise ValueError(
            "conversions need a table with source types, or else a catalog"
        )
    return normalize_changes(changes, table, conversions) if conversions else changes


def start_compact_feed(
    job: Job,
    source: ChangeSource,
    sink: MessageSink,
    startup: StartupMode = EARLIEST,
    table: TableSpec | None = None,
    topic: str | None = None,
    strict: bool = False,
    tables: TableFilter | None = None,
    conversions: Conversions | None = None,
) -> StreamingQuery:
    """Publish changes as compact messages, with the table name derived from the source topic.

    If ``table`` is given, it is published using its schema, after any ``conversions``. Otherwise
    the selected ``tables`` (all by default) are published without row schemas. All messages go to
    ``topic`` if one is given. Tombstones (null payloads) are skipped. With ``strict``, a topic that
    does not identify a table fails the job instead of quarantining the record.
    """
    changes = _read_captured_changes(job, source, startup, table, tables, conversions)
    changes = envelopes.label_by_topic(drop_rejects(changes, "null_payload"))
    if strict:
        changes = fail_on_rejects(changes, "bad_topic")
    return sink.start(
        job, _messages(changes, envelopes.compact_envelope(changes), topic)
    )


def start_full_feed(
    job: Job,
    source: ChangeSource,
    sink: MessageSink,
    startup: StartupMode = EARLIEST,
    table: TableSpec | None = None,
    topic: str | None = None,
    tables: TableFilter | None = None,
    conversions: Conversions | None = None,
) -> StreamingQuery:
    """Like :func:`start_compact_feed`, but publish full messages that consumers can replay."""
    changes = _read_captured_changes(job, source, startup, table, tables, conversions)
    changes = drop_rejects(changes, "null_payload")
    return sink.start(job, _messages(changes, envelopes.full_envelope(changes), topic))


def _messages(
    changes: DataFrame, value: Column, topic: str | None, *extra_columns: str
) -> DataFrame:
    destination = lit(topic) if topic else concat_ws(".", "db", "table_name")
    return changes.select(
        destination.alias("topic"), value.alias("value"), rejected(), *extra_columns
    )


def start_listed_feeds(
    job: Job,
    source: MySqlMessageSource,
    sink: MessageSink,
    tables: MySqlTableFilter,
    topics: Mapping[str, str],
    startup: StartupMode = EARLIEST,
) -> StreamingQuery:
    """Publish only the listed tables in one pass, in each format that ``topics`` maps to a topic.

    A ``full`` message is the original payload. If a change's source topic does not identify a
    table, a quarantine record is written instead of its ``compact`` message.
    """
    changes = drop_rejects(
        _read_captured_changes(job, source, startup, tables=tables), "null_payload"
    )
    # Snapshot rows have no payload, so build an envelope for them.
    full_payload = coalesce("payload", envelopes.full_envelope(changes))
    changes = envelopes.label_by_topic(
        changes.withColumn("_full", when(is_valid(), full_payload))
    )
    values = {
        "full": col("_full"),
        "compact": when(is_valid(), envelopes.compact_envelope(changes)),
    }
    if not topics or not topics.keys() <= values.keys():
        raise ValueError(
            f"topics must be given for some of {list(values)}, not {list(topics)}"
        )

    def build_record(topic: Column, value: Column, reject: Column) -> Column:
        return struct(
            topic.alias("topic"), value.alias("value"), reject.alias("rejected")
        )

    null = lit(None)
    reject = (
        rejected() if "compact" in topics else when(col("_full").isNull(), rejected())
    )
    records = [
        build_record(lit(topic), values[name], null) for name, topic in topics.items()
    ]
    exploded = changes.select(inline(array(*records, build_record(null, null, reject))))
    return sink.start(
        job, exploded.where(col("value").isNotNull() | col("rejected").isNotNull())
    )


def start_converted_feed(
    job: Job,
    source: MySqlMessageSource,
    sink: MessageSink,
    catalog: DataFrame,
    conversions: Conversions,
    startup: StartupMode = EARLIEST,
    tables: MySqlTableFilter | None = None,
    topic: str | None = None,
) -> StreamingQuery:
    """Republish full messages with the date and time columns in ``catalog`` formatted as strings.

    A value that cannot be converted is published as null, and its message is also reported in the
    quarantine as ``unconverted_value``.
    """
    changes = drop_rejects(
        _read_captured_changes(job, source, startup, tables=tables), "null_payload"
    )
    changes = convert_messages(changes, catalog, conversions)
    messages = _messages(changes, col("value"), topic, "unconverted")
    messages = add_quarantine_reports(messages, col("unconverted"), "unconverted_value")
    return sink.start(job, messages.drop("unconverted"))


def start_tables_feed(
    job: Job,
    captures: Sequence[Capture],
    sink: MessageSink,
    conversions: Conversions,
    topic: str | None = None,
) -> StreamingQuery:
    """Publish multiple tables as one feed of full messages.

    Each table has its own source and startup mode. Row images are normalized to plain types. A
    ``TIME`` value that is not a valid time of day is published as null, and its message is also
    reported in the quarantine as ``time_out_of_range``.
    """

    def build_messages(capture: Capture) -> DataFrame:
        changes = capture.startup.open(job, capture.source, capture.table)
        changes = _normalize_with_time_checks(
            drop_rejects(changes, "null_payload"), capture.table, conversions
        )
        return _messages(
            changes, envelopes.full_envelope(changes), topic, "times_out_of_range"
        )

    messages = reduce(DataFrame.union, map(build_messages, captures))
    messages = add_quarantine_reports(
        messages, col("times_out_of_range"), "time_out_of_range"
    )
    return sink.start(job, messages.drop("times_out_of_range"))


def _normalize_with_time_checks(
    changes: DataFrame, table: TableSpec, conversions: Conversions
) -> DataFrame:
    invalid_times = concat(*(times_out_of_range(col(image), table) for image in IMAGES))
    return normalize_changes(
        changes.withColumn("times_out_of_range", invalid_times), table, conversions
    )


def start_routing(
    job: Job,
    source: OracleMessageSource,
    sink: MessageSink,
    tables: OracleTableFilter,
    topic_prefix: str,
    startup: StartupMode = LATEST,
    inserts_only: bool = True,
) -> StreamingQuery:
    """Route new rows from Oracle tables to per-table topics, without a message key."""
    changes = source.where(startup.open(job, source), tables.contains_change())
    route = routing.route_inserts if inserts_only else routing.route_by_table
    return sink.start(
        job, route(drop_rejects(changes, *EMPTY_PAYLOAD_REASONS), topic_prefix)
    )


def start_initial_routing(
    job: Job,
    source: OracleMessageSource,
    sink: MessageSink,
    tables: OracleTableFilter,
    topic_prefix: str,
    snapshots: Sequence[Snapshot],
) -> StreamingQuery:
    """Backfill Oracle table topics from ``snapshots``, then continue as :func:`start_routing`.

    For a snapshot taken as of an SCN, streaming resumes at the next ``commit_scn``. Every listed
    table must have a snapshot.
    """
    if missing := set(tables.names) - {
        snapshot.table.name.upper() for snapshot in snapshots
    }:
        raise ValueError(f"there is no snapshot of {', '.join(sorted(missing))}")
    return start_routing(
        job, source, sink, tables, topic_prefix, InitialTables(snapshots)
    )


def start_decoded_feed(
    job: Job,
    source: ChangeSource,
    output: OutputFolder,
    startup: StartupMode = EARLIEST,
    table: TableSpec | None = None,
) -> StreamingQuery:
    """Write decoded changes so that downstream jobs can filter and prune them without parsing.

    Row images are structs if the source or ``table`` provides a schema, and JSON strings otherwise.
    """
    changes = startup.open(job, source, table)
    is_typed = dict(changes.dtypes)["after"] != "variant"
    for name in IMAGES:
        image = (
            null_if_absent(changes, name) if is_typed else js.variant_to_json(col(name))
        )
        changes = changes.withColumn(name, image)
    metadata_columns = [
        "delivery_id",
        "db",
        "schema_name",
        "table_name",
        "op",
        "tx_id",
        "changed_at",
    ]
    columns = [name for name in metadata_columns if name in changes.columns]
    return output.start(
        job, changes.select(*columns, "position.*", "before", "after", rejected())
    )


def start_replay(
    job: Job,
    source: MySqlMessageSource,
    output: OutputFolder,
    databases: Sequence[str],
    tables: Sequence[str],
    startup: StartupMode,
) -> StreamingQuery:
    """Replay the row and schema changes of selected tables unmodified, usually from a timestamp.

    ``databases`` and ``tables`` are patterns; see ``selection.is_captured``. DDL statements have
    ``op`` set to ``ddl``.
    """
    changes = accept_schema_changes(startup.open(job, source))
    captured_changes = source.where(changes, selection.is_captured(databases, tables))
    columns = ["msg_id", "db", "table_name", "op", "source_ts_ms", "payload"]
    return output.start(job, captured_changes.select(*columns, rejected()))


def start_schema_feed(
    job: Job, source: MySqlMessageSource, output: OutputFolder
) -> StreamingQuery:
    """Write unparsed DDL statements to a dedicated output."""
    statements = source.stream(job.spark).where(
        payload_may_contain("ddl") & is_schema_change()
    )
    columns = [
        "msg_id",
        "db",
        "table_name",
        "position.log_file",
        "position.log_pos",
        "changed_at",
    ]
    return output.start(job, statements.select(*columns, "ddl"))


def start_oracle_feed(
    job: Job,
    source: OracleMessageSource,
    output: OutputFolder,
    tables: OracleTableFilter,
    startup: StartupMode = LATEST,
) -> StreamingQuery:
    """Write each message from the selected Oracle tables exactly once, unmodified."""
    changes = source.where(startup.open(job, source), tables.contains_change())
    return output.start(
        job, changes.select("msg_id", "op", "position.*", "payload", rejected())
    )


def start_configured_feeds(
    job: Job,
    source: OracleMessageSource,
    output: OutputFolder,
    settings: DataFrame,
    defaults: OracleTableFilter,
    startup: StartupMode = LATEST,
) -> StreamingQuery:
    """Write one feed per row of ``settings`` in a single pass over an Oracle feed.

    See ``selection.resolve_configured_tables`` for the settings. ``output`` should be partitioned
    by ``job_id``.
    """
    routes = selection.resolve_configured_tables(settings, defaults)
    routed = broadcast_or_salted_join(
        startup.open(job, source),
        routes,
        ["db", "schema_name", "table_name"],
        col("delivery_id"),
    )
    matched_or_rejected = routed.where(col("job_id").isNotNull() | ~is_valid())
    columns = ["job_id", "msg_id", "table_name", "op", "payload"]
    return output.start(job, matched_or_rejected.select(*columns, rejected()))


def start_landing(
    job: Job,
    source: MySqlMessageSource,
    output: OutputFolder,
    startup: StartupMode = EARLIEST,
    table: TableSpec | None = None,
    tables: MySqlTableFilter | None = None,
) -> StreamingQuery:
    """Write a raw feed to a landing zone by table and UTC change date.

    ``output`` should be partitioned by ``LANDING_PARTITION_COLUMNS``. If ``table`` or ``tables`` is
    given, all other tables are filtered out.
    """
    records = _read_captured_changes(job, source, startup, table, tables).select(
        "msg_id",
        "db",
        "table_name",
        utc_date(col("changed_at")).alias("change_date"),
        "op",
        "payload",
        rejected(),
    )
    return output.start(job, records)


def start_retract_feed(
    job: Job,
    source: ChangeSource,
    table: TableSpec,
    output: OutputFolder,
    startup: StartupMode = EARLIEST,
) -> StreamingQuery:
    """Publish a table as a retract stream, so that consumers can undo previous values."""
    changes = reject_missing_keys(startup.open(job, source, table), table.key)
    return output.start(job, to_retract_stream(changes, table.key, rejected()))


def start_filtered_feed(
    job: Job,
    source: ChangeSource,
    table: TableSpec,
    output: OutputFolder,
    condition: Callable[[Column], Column],
    startup: StartupMode = EARLIEST,
) -> StreamingQuery:
    """Publish changes only for the rows of a table that satisfy ``condition``."""
    changes = reject_missing_keys(startup.open(job, source, table), table.key)
    return output.start(
        job, selection.filter_rows(changes, table.key, condition, rejected())
    )


def start_normalized_feed(
    job: Job,
    source: ChangeSource,
    table: TableSpec,
    output: OutputFolder,
    conversions: Conversions,
    startup: StartupMode = EARLIEST,
) -> StreamingQuery:
    """Publish one record per change, with its ``key`` and both images normalized to plain types.

    ``times_out_of_range`` holds the values that were not a valid time of day. Their per-batch count
    is reported in the query progress as the observed metric ``normalization``.
    """
    records = _normalize_with_time_checks(
        startup.open(job, source, table), table, conversions
    ).select(
        source.record_key(table).alias("key"),
        "op",
        "position.*",
        "before",
        "after",
        "times_out_of_range",
        rejected(),
    )
    invalid_time_count = when(
        col("rejected").isNull(), array_size("times_out_of_range")
    )
    metric = F.sum(invalid_time_count).alias("times_out_of_range")
    return output.start(job, records.observe("normalization", metric))
