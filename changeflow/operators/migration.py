"""Apply MySQL DDL statements to the mirrored tables.

To avoid a full table rewrite per statement, the schema history is resolved first, from the DDL
alone. Each row change is then mapped directly from the schema it was logged under to its table's
final name and columns, and the log is replayed once.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    inline,
    lead,
    lit,
    posexplode,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.functions import json_values as js
from changeflow.functions.columns import with_columns_evaluated_once
from changeflow.functions.ddl import parse_schema_change, split_statement
from changeflow.operators import table_eras
from changeflow.operators.changelog import (
    DELETED,
    ORDER,
    to_actions,
    deduplicate_deliveries,
    get_latest_per_key,
    get_live_rows,
    position_columns,
)
from changeflow.operators.graphs import merge_stars
from changeflow.operators.schemas import (
    TABLE_KEY,
    get_catalog_keys,
    deduplicate_catalog,
)
from changeflow.operators.skew import broadcast_or_salted_join
from changeflow.session import materialized

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(table_eras)

#: Key of a stored row: its row key, plus its table and schema epoch (``era``) when it was logged.
ENTRY_KEY = ["row_key", *TABLE_KEY, "era"]

_LOG_FILES_PER_RANGE = 1024
_POSITION_TYPE = "struct<log_file:int, log_pos:bigint, log_row:bigint>"
_COLUMN_TYPE = (
    "struct<name:string, type_name:string, default:string, member:string, retyped:boolean, "
    "made_integer:boolean>"
)
_TABLE_VERSIONS_SCHEMA = (
    f"db string, table_name string, since {_POSITION_TYPE}, until {_POSITION_TYPE}, fate string, "
    f"target_db string, target_table string, key_members array<string>, columns array<{_COLUMN_TYPE}>"
)

# MySQL types that are serialized as JSON numbers and JSON strings, respectively.
_NUMBER_TYPES = (
    *table_eras.INTEGER_TYPES,
    "DECIMAL",
    "NUMERIC",
    "FLOAT",
    "DOUBLE",
    "REAL",
)
_TEXT_TYPES = (
    "CHAR",
    "VARCHAR",
    "TINYTEXT",
    "TEXT",
    "MEDIUMTEXT",
    "LONGTEXT",
    "ENUM",
    "SET",
)


def schema_edits(statements: DataFrame) -> DataFrame:
    """Parse DDL statements into one row per ``part``, with its ``text`` and schema edit.

    See ``functions.ddl`` for an edit's fields. A part not recognized as a schema change has a null
    ``action``. Statements are deduplicated by position, keeping the first delivery.
    """
    parts = deduplicate_deliveries(
        statements.select("db", "position", "delivery_id", "ddl")
    ).select(
        "position",
        posexplode(split_statement(col("ddl"), col("db"))).alias("part", "_part"),
    )
    edit = inline(array(parse_schema_change(col("_part"))))
    return parts.select("position", "part", "_part.text", edit)


def _catalog_to_edits(catalog: DataFrame) -> DataFrame:
    """Convert the catalog to edits that precede the log: create tables, add columns, set keys."""
    catalog = deduplicate_catalog(catalog)
    column_edits = catalog.select(
        col("db_name").alias("db"),
        "table_name",
        lit("add_column").alias("action"),
        col("column_id").alias("part"),
        col("column_name").alias("column"),
        upper("type_name").alias("type_name"),
    )
    tables = (
        column_edits.select(*TABLE_KEY)
        .distinct()
        .join(get_catalog_keys(catalog), TABLE_KEY, "left")
    )
    table_edits = tables.withColumn("action", explode(lit(["create_table", "set_key"])))
    return column_edits.unionByName(table_edits, allowMissingColumns=True)


def _deduplicate_truncations(edits: DataFrame) -> DataFrame:
    """Keep only the last of a table's consecutive truncations within each range of log files.

    Truncation is the only edit that recurs routinely. After deduplication, a table's edit count
    scales with its migrations and is nearly independent of the length of the log.
    """
    is_truncate = col("action") == "truncate"
    log_bucket = floor(col("position.log_file") / _LOG_FILES_PER_RANGE)
    window = Window.partitionBy(*TABLE_KEY, log_bucket).orderBy("position", "part")
    is_repeated = is_truncate & lead(is_truncate, default=False).over(window)
    return (
        edits.withColumn("_repeated", is_repeated)
        .where(~col("_repeated"))
        .drop("_repeated")
    )


def build_schema_epochs(edits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the schema epochs of all tables by applying ``edits`` to the initial ``catalog``.

    Tables are processed independently unless a rename or copy statement links them.
    """
    edits = _deduplicate_truncations(
        edits.where(col("action").isNotNull()).drop("text")
    )
    edits = edits.unionByName(_catalog_to_edits(catalog), allowMissingColumns=True)
    edits = materialized(edits, "schema-edits")
    table = struct(*TABLE_KEY)
    other_table = struct(
        col("other_db").alias("db"), col("other_table").alias("table_name")
    )
    root_table = F.min(table).over(Window.partitionBy("position"))
    edges = edits.where(col("other_table").isNotNull()).withColumn("root", root_table)
    edges = edges.select(explode(array(table, other_table)).alias("node"), "root")
    components = merge_stars(edges, partial(materialized, purpose="table-families"))

    is_drop_database = col("action") == "drop_database"
    tables = (
        edits.where(~is_drop_database)
        .select(*TABLE_KEY)
        .union(edges.select("node.*"))
        .distinct()
    )
    dropped_tables = edits.where(is_drop_database).drop("table_name").join(tables, "db")
    table_edits = edits.where(~is_drop_database).unionByName(
        dropped_tables.withColumn("action", lit("drop_table"))
    )

    arrow_schema = to_arrow_schema(StructType.fromDDL(_TABLE_VERSIONS_SCHEMA))
    return (
        table_edits.join(components, table == col("node"), "left")
        .withColumn("family", to_json(coalesce("root", table)))
        .groupBy("family")
        .applyInArrow(
            lambda group: table_eras.find_eras(group, arrow_schema),
            _TABLE_VERSIONS_SCHEMA,
        )
    )


def get_latest_catalog(epochs: DataFrame) -> DataFrame:
    """Return the column catalog of every table as of the end of the log."""
    columns = epochs.where(col("until").isNull()).select("*", posexplode("columns"))
    return columns.select(
        col("db").alias("db_name"),
        "table_name",
        (col("pos") + 1).cast("long").alias("column_id"),
        col("col.name").alias("column_name"),
        "col.type_name",
        array_contains("key_members", col("col.member")).alias("is_key"),
    )


def _epoch_id() -> Column:
    """Hash the fields that determine how an epoch's changes are stored; scoped to a table name."""
    return xxhash64(to_json(struct("since", "until", "fate", "key_members")))


def _in_log_range(stretch: Column) -> Column:
    position = col("position")
    return (stretch["since"].isNull() | (position > stretch["since"])) & (
        stretch["until"].isNull() | (position <= stretch["until"])
    )


def _with_log_range(
    changes: DataFrame, log_ranges: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Add ``stretch``: the table's log range that contains each change, or null if none does."""
    ranges_agg = collect_list(struct("since", "until", *extra_cols)).alias("stretch")
    joined = broadcast_or_salted_join(
        changes,
        log_ranges.groupBy(*TABLE_KEY).agg(ranges_agg),
        TABLE_KEY,
        col("position"),
    )
    return with_columns_evaluated_once(
        joined, stretch=get(F.filter("stretch", _in_log_range), 0)
    )


def with_schema_epoch(changes: DataFrame, epochs: DataFrame) -> DataFrame:
    """Add the ID (``era``), status (``fate``), key and target table of each change's epoch."""
    epoch_cols = (
        _epoch_id().alias("era"),
        "fate",
        "key_members",
        "target_db",
        "target_table",
    )
    # Changes logged while a table does not exist are stored as if it had never existed.
    joined = _with_log_range(
        changes, epochs.where(col("fate") != "unknown_table"), *epoch_cols
    )
    joined = joined.select("*", "stretch.*").drop("stretch", "since", "until")
    return joined.fillna({"era": 0, "fate": "unknown_table"})


def find_changed_log_ranges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each table's log ranges stored differently under the ``old`` and ``new`` epochs."""
    old, new = (epochs.withColumn("era", _epoch_id()) for epochs in (old, new))
    changed = new.where(col("fate") != "superseded").join(
        old, [*TABLE_KEY, "era"], "anti"
    )
    return changed.unionByName(old.join(new, TABLE_KEY, "anti")).select(
        *TABLE_KEY, "since", "until"
    )


def filter_by_log_ranges(changes: DataFrame, log_ranges: DataFrame) -> DataFrame:
    """Return the changes that fall within one of ``log_ranges``."""
    return (
        _with_log_range(changes, log_ranges)
        .where(col("stretch").isNotNull())
        .drop("stretch")
    )


def _serialize_key(image: str) -> Column:
    """Join a JSON row image's key values with ``|``; return null if any is missing.

    Values are serialized as text so that a row's key is stable when a key column changes type.
    """

    def build_key(row_fields: Column) -> Column:
        parts = transform(
            "key_members",
            lambda name: js.variant_to_string(try_element_at(row_fields, name)),
        )
        escaped = transform(parts, lambda part: regexp_replace(part, r"[\\|]", r"\\$0"))
        joined = aggregate(
            escaped, lit(""), lambda acc, part: concat(acc, lit("|"), part)
        )
        return substr(joined, lit(2))

    return transform(array(js.members(js.parse(col(image)))), build_key)[0]


def build_entries(changes: DataFrame) -> DataFrame:
    """Convert changes from :func:`with_schema_epoch` to actions keyed by ``ENTRY_KEY``.

    Row images must be JSON strings. A change that cannot be applied gets a separate entry, with the
    reason in ``problem``.
    """
    status = col("fate")
    is_delete = col("op") == "d"
    keyed = with_columns_evaluated_once(
        changes.where(status != "superseded"),
        _old=_serialize_key("before"),
        _new=_serialize_key("after"),
    )
    has_key = when(is_delete, col("_old")).otherwise(col("_new")).isNotNull()
    error = when(status != "mirrored", status).when(~has_key, "no_key")
    synthetic_key = concat_ws("\\", lit(""), "position.*", "delivery_id")

    def build_entry_key(key: Column) -> Column:
        return struct(key.alias("row_key"), *TABLE_KEY, "era")

    entry_changes = keyed.withColumns(
        {
            "problem": error,
            "row": when(is_delete, col("before")).otherwise(col("after")),
            "op": when(error.isNull(), col("op")).otherwise("c"),
            "before": build_entry_key(col("_old")),
            "after": build_entry_key(
                when(error.isNull(), col("_new")).otherwise(synthetic_key)
            ),
        }
    )
    row = when(~col(DELETED), col("row"))
    return to_actions(entry_changes, ENTRY_KEY, row=row, problem=col("problem"))


def _migrate_field(row_fields: Column, column: Column) -> Column:
    """Serialize a current column as a JSON field: its logged value, or its default if added later.

    After a type change, a value keeps its text and takes the new JSON type if the text is valid for
    it. The only exception is a digit string converted to an integer, which loses its leading zeros.
    """

    def to_json_string(text: Column) -> Column:
        return to_json(text.cast("variant"))

    logged_value = try_element_at(row_fields, column["member"])
    value = when(
        column["member"].isNull(), column["default"].cast("variant")
    ).otherwise(logged_value)
    text, new_type = js.variant_to_string(value), when(
        column["retyped"], column["type_name"]
    )
    integer_text = regexp_replace(text, r"\A0+(?=[0-9]+\z)", "")
    text = when(column["made_integer"], integer_text).otherwise(text)
    json_value = (
        when(new_type.isin(*_NUMBER_TYPES) & js.is_json_number(text), text)
        .when(new_type.isin(*_TEXT_TYPES), to_json_string(text))
        .otherwise(js.variant_to_json(value))
    )
    return concat(
        to_json_string(column["name"]), lit(":"), coalesce(json_value, lit("null"))
    )


def migrate_rows(entries: DataFrame, epochs: DataFrame) -> DataFrame:
    """Return live rows from stored :func:`build_entries` output as current-schema ``row_json``.

    Changes that could not be applied are also returned, with the original image, a null ``row_key``
    and a ``problem``: ``unknown_table``, ``no_primary_key``, or ``no_key`` if the image has no key.
    """
    entries = entries.withColumn("position", struct(*position_columns(entries)))
    with_epoch = with_schema_epoch(
        entries.withColumnRenamed("era", "stored_era"), epochs
    )
    current = with_epoch.where(col("era") == col("stored_era")).select(
        *ENTRY_KEY,
        *(
            coalesce(dst, src).alias(dst)
            for dst, src in zip(["target_db", "target_table"], TABLE_KEY)
        ),
        *("row", "problem", DELETED, ORDER),
    )
    live_rows = get_live_rows(
        get_latest_per_key(current, ["row_key", "target_db", "target_table"])
    )

    schemas = epochs.select(*TABLE_KEY, _epoch_id().alias("era"), "columns")
    joined = broadcast_or_salted_join(
        live_rows, schemas, [*TABLE_KEY, "era"], col("row_key")
    )
    joined = with_columns_evaluated_once(
        joined, members=js.members(js.parse(col("row")))
    )
    json_fields = transform(
        "columns", lambda column: _migrate_field(col("members"), column)
    )
    migrated_json = concat(lit("{"), array_join(json_fields, ","), lit("}"))
    is_applied = col("problem").isNull()
    return joined.select(
        col("target_db").alias("db"),
        col("target_table").alias("table_name"),
        when(is_applied, col("row_key")).alias("row_key"),
        when(is_applied, migrated_json).otherwise(col("row")).alias("row_json"),
        "problem",
    )
