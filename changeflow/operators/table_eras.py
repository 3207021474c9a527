"""Replay a table's schema edits in order. Runs on executors, over DDL statements and never rows.

A *schema epoch* is a log range in which a name referred to one table with a fixed schema, or to no
table. For each epoch whose rows still exist, the result gives the table that now holds them and
maps each of its current columns to the field name it was logged under.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import groupby

import pyarrow as pa

INTEGER_TYPES = ("TINYINT", "SMALLINT", "MEDIUMINT", "INT", "INTEGER", "BIGINT", "YEAR")

TableName = tuple[str, str]


class _InvalidEditError(Exception):
    """An edit references a missing table or column, or conflicts with an existing name."""


@dataclass(frozen=True)
class _Column:
    """A column definition. ``types`` is its type history; ``identity`` is stable across renames."""

    name: str
    types: tuple[str, ...]
    default: str | None
    identity: object = field(default_factory=object)


@dataclass(frozen=True)
class _Table:
    """A table definition. ``contents`` identifies its data and is reset on create or truncate."""

    columns: tuple[_Column, ...] = ()
    key: tuple[object, ...] = ()
    contents: object = field(default_factory=object)

    def column(self, name: str) -> _Column:
        for column in self.columns:
            if column.name == name:
                return column
        raise _InvalidEditError

    def edited(self, edit: dict) -> "_Table":
        columns, types = self.columns, (edit["type_name"],) if edit["type_name"] else ()
        if edit["action"] == "add_column":
            columns += (_Column(edit["column"], types, edit["default"]),)
        elif edit["action"] == "drop_column":
            dropped = self.column(edit["column"])
            columns = tuple(column for column in columns if column is not dropped)
        elif edit["action"] == "change_column":
            old = self.column(edit["column"])
            new = replace(
                old, name=edit["new_name"] or old.name, types=old.types + types
            )
            columns = tuple(new if column is old else column for column in columns)
        if len({column.name for column in columns}) < len(columns):
            raise _InvalidEditError
        table = replace(self, columns=columns)
        key_ids = [
            table.column(name).identity for name in edit["key_columns"] or ()
        ] or self.key
        column_ids = [column.identity for column in columns]
        return replace(
            table, key=tuple(key_id for key_id in key_ids if key_id in column_ids)
        )


def _apply_statement(
    tables: dict[TableName, _Table], statement: list[dict]
) -> dict[TableName, _Table]:
    """Apply a statement's edits atomically. If any edit is invalid, return ``tables`` unchanged."""
    updated = dict(tables)
    try:
        for edit in statement:
            name, other_name = (edit["db"], edit["table_name"]), (
                edit["other_db"],
                edit["other_table"],
            )
            match edit["action"]:
                case "drop_table":
                    updated.pop(name, None)
                case "create_table" if name not in updated and (
                    other_name in updated or other_name[1] is None
                ):
                    updated[name] = replace(
                        updated.get(other_name, _Table()), contents=object()
                    )
                case "rename_table" if name in updated and other_name not in updated:
                    updated[other_name] = updated.pop(name)
                case "truncate" if name in updated:
                    updated[name] = replace(updated[name], contents=object())
                case "add_column" | "drop_column" | "change_column" | "set_key" if (
                    name in updated
                ):
                    updated[name] = updated[name].edited(edit)
                case _:
                    raise _InvalidEditError
    except _InvalidEditError:
        return tables
    return updated


def _statements(edits: list[dict]) -> Iterator[list[dict]]:
    """Group edits by statement, in log order. Catalog edits have no position and are not grouped.

    A statement's clauses apply from left to right, but they all use the table's original name,
    and the primary key may be declared before its columns.
    """
    action_order = {"create_table": -1, "set_key": 1, "rename_table": 2}

    def get_position(edit: dict) -> list[int]:
        return list((edit["position"] or {}).values())

    edits = sorted(
        edits,
        key=lambda e: (
            get_position(e),
            action_order.get(e["action"], 0),
            e["part"] or 0,
        ),
    )
    for position, group in groupby(edits, get_position):
        yield from [list(group)] if position else ([edit] for edit in group)


def _build_epoch_mapping(
    epoch_table: _Table | None, current_tables: dict[object, tuple[TableName, _Table]]
) -> dict:
    """Map rows logged under ``epoch_table`` to their current status, target table and columns."""
    if epoch_table is None or epoch_table.contents not in current_tables:
        return {"fate": "superseded" if epoch_table else "unknown_table"}
    (db, name), target = current_tables[epoch_table.contents]
    epoch_columns = {column.identity: column for column in epoch_table.columns}

    def build_column_mapping(column: _Column) -> dict:
        source_column = epoch_columns.get(column.identity)
        later_types = column.types[len(source_column.types) if source_column else 0 :]
        is_key = column.identity in target.key
        return {
            "name": column.name,
            "type_name": column.types[-1],
            "default": column.default,
            "member": source_column and source_column.name,
            "retyped": bool(later_types),
            "made_integer": not is_key
            and any(name in INTEGER_TYPES for name in later_types),
        }

    return {
        "fate": "mirrored" if target.key else "no_primary_key",
        "target_db": db,
        "target_table": name,
        "key_members": [
            epoch_columns[key_id].name if key_id in epoch_columns else None
            for key_id in target.key
        ],
        "columns": list(map(build_column_mapping, target.columns)),
    }


def find_eras(edits: pa.Table, schema: pa.Schema) -> pa.Table:
    """Compute schema epochs from all edits to a table and to the tables linked to it by renames."""
    tables: dict[TableName, _Table] = {}
    epoch_starts, epochs = {}, []
    for statement in _statements(edits.to_pylist()):
        updated = _apply_statement(tables, statement)
        position = statement[0]["position"]
        for name in tables.keys() | updated.keys():
            if tables.get(name) != updated.get(name):
                if position:
                    epochs.append(
                        (name, epoch_starts.get(name), position, tables.get(name))
                    )
                epoch_starts[name] = position
        tables = updated
    epochs += (
        (name, start, None, tables.get(name)) for name, start in epoch_starts.items()
    )

    current_tables = {table.contents: (name, table) for name, table in tables.items()}
    rows = [
        {
            "db": db,
            "table_name": name,
            "since": start,
            "until": end,
            **_build_epoch_mapping(table, current_tables),
        }
        for (db, name), start, end, table in epochs
    ]
    return pa.Table.from_pylist(rows, schema)
