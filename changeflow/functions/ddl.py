"""Regex-based parsing of MySQL DDL statements.

A statement produces a list of *schema changes*. Each has ``db``, ``table_name`` and one of these
actions:

====================  =========================================================================
``create_table``      Creates an empty table, with the schema of ``other_db.other_table`` if set.
``rename_table``      Renames the table to ``other_db.other_table``.
``truncate``          Truncates the table.
``drop_table``        Drops the table.
``drop_database``     Drops all tables in ``db``.
``add_column``        Adds ``column`` of ``type_name``, backfilled with its constant ``default``.
``change_column``     Gives ``column`` a ``new_name``, a new ``type_name`` or both.
``drop_column``       Drops ``column``.
``set_key``           Makes ``key_columns`` the primary key. A column change may also set them.
====================  =========================================================================

Indexes, comments, character sets and other options are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    btrim,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    upper,
    when,
)

_IDENTIFIER = r"(?:`[^`]+`|[\w$]+)"
_QUOTED = r"(?:'(?:[^'\\]++|\\.|'')*+'|\"(?:[^\"\\]++|\\.)*+\"|`[^`]*+`)"
_COMMENT = r"/\*.*?\*/|(?:--\s|#)[^\n]*"
_LIST_TOKEN = rf"(?s)(?:[^,()'\"`]++|{_QUOTED})++|."

_TABLE = rf"(?:(?<db>{_IDENTIFIER})\s*\.\s*)?(?<table>{_IDENTIFIER})"
_OTHER_TABLE = rf"(?:(?<otherDb>{_IDENTIFIER})\s*\.\s*)?(?<other>{_IDENTIFIER})"
_CREATE = rf"CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?{_TABLE}\s*"

# Keywords that introduce a non-column clause in a table definition.
_NON_COLUMN_KEYWORDS = (
    "PRIMARY|UNIQUE|KEY|INDEX|CONSTRAINT|FOREIGN|FULLTEXT|SPATIAL|CHECK|PARTITION"
)
_COLUMN = rf"(?:COLUMN\s+)?+(?!(?:{_NON_COLUMN_KEYWORDS})\b)(?<column>{_IDENTIFIER})"
_TYPE = r"\s+(?<type>[a-z]+)(?<options>.*)"

# Maps patterns to actions. Each pattern matches a clause's kind followed by its text.
_ACTION_BY_PATTERN = {
    rf"whole\s+{_CREATE}(?:\(?\s*LIKE\s+{_OTHER_TABLE}\s*\)?|\(.*)": "create_table",
    rf"whole\s+TRUNCATE\s+(?:TABLE\s+)?{_TABLE}": "truncate",
    rf"whole\s+DROP\s+(?:DATABASE|SCHEMA)\s+(?:IF\s+EXISTS\s+)?(?<db>{_IDENTIFIER})": "drop_database",
    rf"drop\s+{_TABLE}(?:\s+(?:CASCADE|RESTRICT))?": "drop_table",
    rf"rename\s+{_TABLE}\s+TO\s+{_OTHER_TABLE}": "rename_table",
    rf"alter\s+RENAME\s+(?:(?:TO|AS)\s+)?{_OTHER_TABLE}": "rename_table",
    rf"alter\s+ADD\s+(?:CONSTRAINT\s+(?:{_IDENTIFIER}\s+)?)?PRIMARY\s+KEY\s*\((?<key>.*)\).*": "set_key",
    rf"alter\s+ADD\s+{_COLUMN}{_TYPE}": "add_column",
    rf"alter\s+DROP\s+{_COLUMN}": "drop_column",
    rf"alter\s+MODIFY\s+{_COLUMN}{_TYPE}": "change_column",
    rf"alter\s+CHANGE\s+{_COLUMN}\s+(?<to>{_IDENTIFIER}){_TYPE}": "change_column",
    rf"alter\s+RENAME\s+(?=COLUMN\s){_COLUMN}\s+TO\s+(?<to>{_IDENTIFIER})": "change_column",
}


class _RegexMatch:
    """A case-insensitive full match of a regex against a string column."""

    def __init__(self, text: Column, pattern: str):
        self._text = text
        self._pattern = rf"(?is)\A\s*{pattern}[\s;]*\z"
        self.found = text.rlike(self._pattern)

    def __contains__(self, group: str) -> bool:
        return f"(?<{group}>" in self._pattern

    def __getitem__(self, group: str) -> Column:
        """Return a named capture group, or null if it is empty, unmatched or not in the pattern."""
        if group not in self:
            return lit(None).cast("string")
        return nullif(
            regexp_replace(self._text, self._pattern, f"${{{group}}}"), lit("")
        )

    def name(self, group: str) -> Column:
        """Return a captured identifier without its backticks."""
        return btrim(self[group], lit("`"))

    def items(self, group: str) -> Column:
        """Split a group on top-level commas, stopping at the first unmatched closing parenthesis."""

        def consume_token(state: Column, token: Column) -> Column:
            depth = (
                state["depth"] + (token == "(").cast("int") - (token == ")").cast("int")
            )
            items = state["items"]
            extended_last_item = array(concat(element_at(items, -1), token))
            items = (
                when(depth < 0, items)
                .when((depth == 0) & (token == ","), array_append(items, ""))
                .otherwise(
                    concat(F.slice(items, 1, size(items) - 1), extended_last_item)
                )
            )
            next_state = struct(depth.alias("depth"), items.alias("items"))
            return when(state["depth"] < 0, state).otherwise(next_state)

        tokens = regexp_extract_all(self[group], lit(_LIST_TOKEN), 0)
        initial_state = struct(lit(0).alias("depth"), lit([""]).alias("items"))
        return aggregate(tokens, initial_state, consume_token)["items"]


def _expand_alter_clause(clause: Column) -> Column:
    """Return an ``ALTER TABLE`` clause as an array, splitting ``ADD (a ..., b ...)`` per column."""
    multi_add = _RegexMatch(clause, r"ADD\s*(?:COLUMN\s*)?\((?<list>.*)\)")
    add_clauses = transform(
        multi_add.items("list"), lambda item: concat(lit("ADD "), item)
    )
    return when(multi_add.found, add_clauses).otherwise(array(clause))


def split_statement(ddl: Column, default_db: Column) -> Column:
    """Split a DDL statement into ordered clauses, each producing at most one schema change.

    Unqualified table names resolve to ``default_db``.
    """
    text = regexp_replace(ddl, rf"(?s)({_QUOTED})|{_COMMENT}", "$1 ")

    def build_clauses(
        kind: str, clause_texts: Column, statement_match: _RegexMatch
    ) -> Column:
        common_fields = (
            lit(kind).alias("kind"),
            coalesce(statement_match.name("db"), default_db).alias("db"),
            statement_match.name("table").alias("table_name"),
        )
        return transform(
            clause_texts, lambda clause: struct(*common_fields, clause.alias("text"))
        )

    alter = _RegexMatch(text, rf"ALTER\s+TABLE\s+{_TABLE}\s+(?<list>.*?)")
    create = _RegexMatch(text, rf"{_CREATE}\((?!\s*LIKE\b)(?<list>.*)")
    rename = _RegexMatch(text, r"RENAME\s+TABLES?\s+(?<list>.*?)")
    drop = _RegexMatch(text, r"DROP\s+TABLES?\s+(?:IF\s+EXISTS\s+)?(?<list>.*?)")
    whole_statement = build_clauses("whole", array(text), _RegexMatch(text, ".*"))
    alter_clauses = flatten(transform(alter.items("list"), _expand_alter_clause))
    return (
        when(alter.found, build_clauses("alter", alter_clauses, alter))
        # Each definition in CREATE TABLE is equivalent to an ALTER TABLE ADD clause.
        .when(
            create.found,
            concat(
                whole_statement,
                build_clauses("alter ADD", create.items("list"), create),
            ),
        )
        .when(rename.found, build_clauses("rename", rename.items("list"), rename))
        .when(drop.found, build_clauses("drop", drop.items("list"), drop))
        .otherwise(whole_statement)
    )


def _extract_column_option(
    match: _RegexMatch, keyword: str, value_pattern: str
) -> Column:
    """Extract the value after an unquoted ``keyword`` in a column's options, or null if absent."""
    keyword_pattern = rf"\b{keyword}\s+"
    pattern = rf"(?is)\A(?:{_QUOTED}|(?!{keyword_pattern})[^'\"`])*+{keyword_pattern}({value_pattern})"
    return nullif(regexp_extract(match["options"], pattern, 1), lit(""))


def _extract_default(match: _RegexMatch) -> Column:
    literal = _extract_column_option(match, "DEFAULT", rf"{_QUOTED}|-?[\d.]+")
    unquoted = regexp_replace(literal, r"(?s)\A['\"](.*)['\"]\z", "$1")
    return regexp_replace(unquoted, r"'(')|\\(.)", "$1$2")


def _extract_key_columns(match: _RegexMatch) -> Column:
    if "key" in match:
        identifier_pattern = r"\A\s*`?((?<=`)[^`]+|[\w$]+)"
        return transform(
            match.items("key"), lambda item: regexp_extract(item, identifier_pattern, 1)
        )
    column_name = coalesce(match.name("to"), match.name("column"))
    return when(
        _extract_column_option(match, "PRIMARY", "KEY").isNotNull(), array(column_name)
    )


def _build_schema_change(action: str, match: _RegexMatch, clause: Column) -> Column:
    other_table = match.name("other")
    return struct(
        lit(action).alias("action"),
        coalesce(match.name("db"), clause["db"]).alias("db"),
        coalesce(match.name("table"), clause["table_name"]).alias("table_name"),
        when(
            other_table.isNotNull(), coalesce(match.name("otherDb"), clause["db"])
        ).alias("other_db"),
        other_table.alias("other_table"),
        match.name("column").alias("column"),
        match.name("to").alias("new_name"),
        upper(match["type"]).alias("type_name"),
        _extract_default(match).alias("default"),
        _extract_key_columns(match).alias("key_columns"),
    )


def parse_schema_change(clause: Column) -> Column:
    """Parse a clause from :func:`split_statement` into a schema change, or null if it has none."""
    text = concat_ws(" ", clause["kind"], clause["text"])
    matches = (
        (action, _RegexMatch(text, pattern))
        for pattern, action in _ACTION_BY_PATTERN.items()
    )
    return coalesce(
        *(
            when(m.found, _build_schema_change(action, m, clause))
            for action, m in matches
        )
    )
