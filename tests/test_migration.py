"""Tests for applying DDL statements to mirrored tables."""

import copy
import json
import math
import random
import re
from collections import Counter
from contextlib import suppress

import pytest
from pyspark.sql.functions import col, lit, posexplode

from changeflow.functions.ddl import parse_schema_change, split_statement
from changeflow.plans.mirrors import jobs
from changeflow.sinks.tables import BatchTable
from changeflow.streaming.migrations import MigratingMirror
from tests import samples
from tests.compare import collect_sorted

EXPECTED_EDITS = {
    "  truncate t;": ["truncate d t"],
    "TRUNCATE TABLE `other db`.`a b`": ["truncate other db a b"],
    "DROP TABLE IF EXISTS `a`, e.b /* generated by server */": [
        "drop_table d a",
        "drop_table e b",
    ],
    "drop schema if exists e": ["drop_database e"],
    "RENAME TABLE a TO b, c TO e.a": ["rename_table d a d b", "rename_table d c e a"],
    "ALTER TABLE t RENAME TO u": ["rename_table d t d u"],
    "CREATE TABLE u LIKE t": ["create_table d u d t"],
    "CREATE TABLE IF NOT EXISTS t (id INT PRIMARY KEY)": [
        "create_table d t",
        "add_column d t id INT ['id']",
    ],
    f"CREATE TABLE t (a INT CHECK {'(' * 40}a, 1{')' * 40}, b INT) PARTITION BY HASH (a, b)": [
        "create_table d t",
        "add_column d t a INT",
        "add_column d t b INT",
    ],
    "CREATE TABLE t (\n a INT, -- first, of two\n `key` ENUM('x,', ')') DEFAULT 'x,',\n"
    " KEY by_a (a), CONSTRAINT pk PRIMARY KEY (a DESC, `key`(4))\n) ENGINE=InnoDB COMMENT='(c)'": [
        "create_table d t",
        "add_column d t a INT",
        "add_column d t key ENUM x,",
        "set_key d t ['a', 'key']",
    ],
    "alter table t add n decimal(9,2) not null default -1.5, drop column o, ADD INDEX i (n, o)": [
        "add_column d t n DECIMAL -1.5",
        "drop_column d t o",
    ],
    "ALTER TABLE t ADD COLUMN (a INT, b CHAR(2) DEFAULT 'it''s')": [
        "add_column d t a INT",
        "add_column d t b CHAR it's",
    ],
    "ALTER TABLE t ADD c TEXT COMMENT 'no DEFAULT 1 or PRIMARY KEY'": [
        "add_column d t c TEXT"
    ],
    "ALTER TABLE t MODIFY `city` VARCHAR(120)": ["change_column d t city VARCHAR"],
    "ALTER TABLE t CHANGE COLUMN a b BIGINT UNSIGNED": ["change_column d t a b BIGINT"],
    "ALTER TABLE t RENAME COLUMN a TO b, RENAME INDEX i TO j": [
        "change_column d t a b"
    ],
    "ALTER TABLE t COMMENT = 'TRUNCATE when full, DROP a'": [],
    "ALTER TABLE t DROP PRIMARY KEY, DROP INDEX i": [],
    "CREATE INDEX i ON t (a)": [],
    "ALTER DATABASE d CHARACTER SET utf8mb4": [],
    "": [],
}


def test_ddl_statements_are_parsed_into_edits(spark):
    statements = spark.createDataFrame(list(EXPECTED_EDITS), "string")
    parts = statements.select(
        "value", posexplode(split_statement(col("value"), lit("d")))
    )
    actual = {statement: [] for statement in EXPECTED_EDITS}
    for statement, _, edit in sorted(
        parts.select("value", "pos", parse_schema_change(col("col"))).collect()
    ):
        if edit:
            actual[statement].append(" ".join(str(value) for value in edit if value))
    assert actual == EXPECTED_EDITS


def build_payloads(log: list, start_pos: int = 0) -> list[dict]:
    """Build message payloads from DDL statements and ``(table, new row)`` pairs."""
    return [
        (
            samples.mysql_schema_change(entry, pos, db="d", table=None)
            if isinstance(entry, str)
            else samples.mysql_change(
                "c", pos, after=entry[1], db=entry[0][0], table=entry[0][2:]
            )
        )
        for pos, entry in enumerate(log, start_pos)
    ]


def run_migration(spark, tmp_path, catalog, log, runs=1):
    """Run the job on a duplicated, shuffled log split across ``runs`` incremental runs.

    Return ``(table, row)`` for each row and ``(table, problem)`` for each distinct problem.
    """
    payloads = build_payloads(log) * 2
    random.Random(0).shuffle(payloads)
    samples.write_tables(tmp_path, {"source_columns": samples.catalog(catalog)})
    for run in range(runs):
        samples.append_rows(
            tmp_path, "mysql_feed", samples.messages(payloads)[run::runs]
        )
        result = jobs.apply_ddl_to_targets(spark, tmp_path, tmp_path / "work")
    rows = result.where("problem IS NULL").union(
        result.where("problem IS NOT NULL").distinct()
    )
    return [
        (f"{db}.{name}", problem or json.loads(row))
        for db, name, _, row, problem in collect_sorted(rows)
    ]


def test_column_changes_apply_to_existing_rows(spark, tmp_path):
    log = [
        ("d.t", {"id": 1, "name": "Ada", "age": 30, "note": "old"}),
        "ALTER TABLE t RENAME COLUMN name TO alias, ADD rank_no INT DEFAULT 5, DROP note",
        ("d.t", {"id": 2, "alias": "Bo", "age": None, "rank_no": None}),
        ("d.t", {"id": 3, "alias": "Cy", "age": 1, "rank_no": 1}),
        "ALTER TABLE t CHANGE id user_id BIGINT, MODIFY age VARCHAR(9), ADD note TEXT",
        "CREATE TABLE IF NOT EXISTS t (other INT PRIMARY KEY)",
        (
            "d.t",
            {"user_id": 3, "alias": "Cy", "age": "n/a", "rank_no": 2, "note": "new"},
        ),
    ]
    catalog = {"d.t": "*id INT, name TEXT, age int, note TEXT"}
    assert [row for _, row in run_migration(spark, tmp_path, catalog, log)] == [
        {"user_id": 1, "alias": "Ada", "age": "30", "rank_no": 5, "note": None},
        {"user_id": 2, "alias": "Bo", "age": None, "rank_no": None, "note": None},
        {"user_id": 3, "alias": "Cy", "age": "n/a", "rank_no": 2, "note": "new"},
    ]
    columns = (
        MigratingMirror(spark, f"{tmp_path}/work/server")
        .catalog()
        .where("column_id <= 3")
    )
    assert collect_sorted(
        columns, "column_id", "column_name", "type_name", "is_key"
    ) == [
        (1, "user_id", "BIGINT", True),
        (2, "alias", "TEXT", False),
        (3, "age", "VARCHAR", False),
    ]


def test_type_changes_preserve_value_text_except_integer_leading_zeros(spark, tmp_path):
    log = [
        (
            "d.t",
            {
                "id": 1,
                "big": 10**45,
                "price": 2.5,
                "code": "12.5",
                "word": "true",
                "n": "007",
            },
        ),
        "ALTER TABLE t MODIFY big NUMERIC, MODIFY price INT, MODIFY code REAL, MODIFY word REAL",
        "ALTER TABLE t MODIFY n INT",
        "ALTER TABLE t MODIFY n CHAR(5)",
    ]
    catalog = {
        "d.t": "*id INT, big BIGINT, price DECIMAL, code TEXT, word TEXT, n TEXT"
    }
    ((_, row),) = run_migration(spark, tmp_path, catalog, log)
    assert row == {
        "id": 1,
        "big": 10**45,
        "price": 2.5,
        "code": 12.5,
        "word": "true",
        "n": "7",
    }


def test_statement_applies_left_to_right_and_atomically(spark, tmp_path):
    log = [
        ("d.t", {"id": 1, "a": "A", "b": "B"}),
        "ALTER TABLE t RENAME TO u, RENAME COLUMN a TO c, RENAME COLUMN b TO a, CHANGE c b TEXT",
        "ALTER TABLE u DROP a, DROP missing",
        "ALTER TABLE u ADD c INT, RENAME COLUMN a TO b",
        "RENAME TABLE u TO v, missing TO w",
        "CREATE TABLE u (other INT PRIMARY KEY)",
    ]
    migrated = run_migration(spark, tmp_path, {"d.t": "*id INT, a TEXT, b TEXT"}, log)
    assert migrated == [("d.u", {"id": 1, "b": "A", "a": "B"})]


def test_every_change_is_applied_superseded_or_reported(spark, tmp_path):
    log = [
        "CREATE TABLE p (a VARCHAR(9), b VARCHAR(9), PRIMARY KEY (a, b))",
        *(
            ("d.p", {"a": a, "b": b})
            for a, b in [("x|", "y"), ("x", "|y"), ("x", None)]
        ),
        ("d.e", {"id": 1, "v": "stale"}),
        "ALTER TABLE e MODIFY id VARCHAR(20)",
        *(("d.e", {"id": key, "v": "new"}) for key in ("1", "k")),
        "CREATE TABLE keyless (v INT)",
        ("d.keyless", {"v": 1}),
    ]
    assert run_migration(spark, tmp_path, {"d.e": "*id INT, v TEXT"}, log) == [
        ("d.e", {"id": "1", "v": "new"}),
        ("d.e", {"id": "k", "v": "new"}),
        ("d.keyless", "no_primary_key"),
        ("d.p", "no_key"),
        ("d.p", {"a": "x|", "b": "y"}),
        ("d.p", {"a": "x", "b": "|y"}),
    ]


def test_incremental_run_merges_only_new_changes_and_altered_tables(spark, tmp_path):
    catalog = samples.catalog({"d.a": "*id INT", "d.b": "*id INT"})
    samples.write_tables(tmp_path, {"source_columns": catalog})
    run_logs = [
        [("d.a", {"id": 1}), ("d.b", {"id": 2})],
        [("d.a", {"id": 3})],
        ["ALTER TABLE b ADD n INT"],
    ]
    for run, log in enumerate(run_logs):
        feed = samples.messages(build_payloads(log, 10 * run), 10 * run)
        samples.append_rows(tmp_path, "mysql_feed", feed)
        result = jobs.apply_ddl_to_targets(spark, tmp_path, tmp_path)
    merged = BatchTable(spark, f"{tmp_path}/server/rows").batches(since=1)
    assert collect_sorted(merged, "_batch", "row_key") == [(1, "3"), (2, "2")]
    assert collect_sorted(result, "row_json") == [
        ('{"id":1}',),
        ('{"id":2,"n":null}',),
        ('{"id":3}',),
    ]


def test_tables_are_created_swapped_truncated_and_dropped(spark, tmp_path):
    log = [
        *(
            (table, {"id": 1})
            for table in ("d.t", "d.emptied", "d.again", "e.t", "d.unlisted")
        ),
        "CREATE TABLE ghost LIKE t",
        ("d.ghost", {"id": 2}),
        "RENAME TABLE t TO f.t_old, ghost TO t",
        ("d.t", {"id": 3}),
        "TRUNCATE emptied",
        ("d.emptied", {"id": 4}),
        "DROP TABLE again",
        "CREATE TABLE again (a INT, b INT, PRIMARY KEY (a, b))",
        ("d.again", {"a": 1, "b": 2}),
        "DROP DATABASE e",
    ]
    catalog = dict.fromkeys(["d.t", "d.emptied", "d.again", "e.t"], "*id INT")
    assert run_migration(spark, tmp_path, catalog, log) == [
        ("d.again", {"a": 1, "b": 2}),
        ("d.emptied", {"id": 4}),
        ("d.t", {"id": 2}),
        ("d.t", {"id": 3}),
        ("d.unlisted", "unknown_table"),
        ("f.t_old", {"id": 1}),
    ]


def generate_random_history(seed: int, steps: int) -> tuple[list, dict]:
    """Return a random log and the tables produced by eagerly applying each step to all rows."""
    rng, log, tables = random.Random(seed), [], {}
    for step in range(steps):
        name, new_name = rng.sample("abcdefgh", 2)
        column, new_column = rng.sample("vwxyz", 2)
        if name not in tables:
            tables[name] = {"columns": set(), "rows": {}}
            log.append(f"CREATE TABLE {name} (id INT PRIMARY KEY)")
        columns, rows = tables[name]["columns"], tables[name]["rows"]
        (action,) = rng.choices(
            ["write", "column", "truncate", "rename"], [20, 8, 1, 1]
        )
        if action == "write":
            key = rng.randrange(20)
            rows[key] = {"id": key, **{column: f"{column}{step}" for column in columns}}
            log.append((f"d.{name}", dict(rows[key])))
        elif action == "truncate":
            rows.clear()
            log += [f"TRUNCATE {name}", (f"d.{name}", {"id": 99}), f"TRUNCATE {name}"]
        elif action == "rename":
            tables[new_name] = tables.pop(name)
            log += [
                f"DROP TABLE IF EXISTS {new_name}",
                f"RENAME TABLE {name} TO {new_name}",
            ]
        elif column not in columns:
            columns.add(column)
            log.append(f"ALTER TABLE {name} ADD {column} TEXT DEFAULT '{step}'")
            for row in rows.values():
                row[column] = str(step)
        elif new_column in columns:
            columns.remove(column)
            log.append(f"ALTER TABLE {name} DROP {column}")
            for row in rows.values():
                del row[column]
        else:
            columns ^= {column, new_column}
            log.append(f"ALTER TABLE {name} RENAME COLUMN {column} TO {new_column}")
            for row in rows.values():
                row[new_column] = row.pop(column)
    return log, tables


@pytest.mark.parametrize("runs", [1, 2, 3])
def test_random_history_migration_matches_reference_model(spark, tmp_path, runs):
    log, tables = generate_random_history(seed=runs - 1, steps=600)
    expected = {
        (f"d.{name}", key): row
        for name in tables
        for key, row in tables[name]["rows"].items()
    }
    migrated = run_migration(spark, tmp_path, {}, log, runs)
    assert {(table, row["id"]): row for table, row in migrated} == expected
    assert len(migrated) == len(expected) > 20


def test_sample_feed_migration_matches_mirror_jobs(spark, data_dir):
    def collect_rows_by_key(df, db, name):
        rows = df.where((col("db") == db) & (col("table_name") == name)).collect()
        return {row.row_key: json.loads(row.row_json) for row in rows}

    migrated = jobs.apply_ddl_to_targets(spark, data_dir)
    mirrored = jobs.whole_database_mirror(spark, data_dir)
    seats = collect_rows_by_key(mirrored, "school_test", "class_seat")
    for row in seats.values():
        row["booked_on"] = None
    assert collect_rows_by_key(migrated, "school_test", "class_seat") == seats

    teachers = collect_rows_by_key(mirrored, "school_test", "teacher_info")
    for row in teachers.values():
        row.pop("room", None)
        row.setdefault("email", None)
    assert collect_rows_by_key(migrated, "school_test", "teacher_info") == teachers

    expected_keys = {
        str(row.id) for row in jobs.truncate_aware_mirror(spark, data_dir).collect()
    }
    assert (
        set(collect_rows_by_key(migrated, "cdc_test", "user_info_bak")) == expected_keys
    )
    unknown = (
        migrated.where("problem = 'unknown_table'")
        .select("db", "table_name")
        .distinct()
    )
    assert collect_sorted(unknown) == [("shop_0", "order_info_00_tmp")]


def apply_edit(tables: dict, edit) -> None:
    """Eagerly apply a schema edit to all rows. Raise if a name is missing or already exists."""
    name = (edit.db, edit.table_name)
    action = edit.action
    column = edit.column
    if action == "drop_table":
        tables.pop(name, None)
        return
    if action in ("create_table", "rename_table"):
        target = (edit.other_db, edit.other_table) if edit.other_table else name
        assert target not in tables
        empty_table = {"columns": [], "key": [], "rows": {}}
        tables[target] = tables.pop(name) if edit.other_table else empty_table
        return
    table = tables[name]
    new_name = edit.new_name or column
    if action == "truncate":
        table["rows"] = {}
    if action in ("drop_column", "change_column"):
        table["columns"].remove(column)
    table["key"] = edit.key_columns or [
        new_name if c == column else c for c in table["key"]
    ]
    values = [row.pop(column, edit.default) for row in table["rows"].values()]
    if action in ("add_column", "change_column"):
        assert new_name not in table["columns"]
        table["columns"].append(new_name)
        cast_to_int = (
            edit.type_name in ("INT", "BIGINT") and new_name not in table["key"]
        )
        for row, value in zip(table["rows"].values(), values):
            should_cast = cast_to_int and re.fullmatch("[0-9]+", str(value))
            row[new_name] = str(int(value)) if should_cast else value


def apply_change(table: dict, op: str, before: dict, after: dict) -> None:
    old_key, new_key = (
        tuple(image.get(column) for column in table["key"]) for image in (before, after)
    )
    if table["key"] and None not in (old_key if op == "d" else new_key):
        table["rows"].pop(old_key if op in "ud" else new_key, None)
        if op != "d":
            table["rows"][new_key] = {
                column: after.get(column) for column in table["columns"]
            }


def with_numbers_as_text(image: str | None) -> dict:
    return json.loads(image or "{}", parse_int=str, parse_float=str)


def test_migrating_mirror_matches_sequential_replay_of_migration_feed(
    spark, data_dir, tmp_path
):
    mirrored = jobs.migrating_server_mirror(spark, data_dir, tmp_path)
    edits = MigratingMirror(spark, f"{tmp_path}/server").edits().sort("part").collect()
    skipped_ddl = [edit.text for edit in edits if edit.action is None]
    assert [
        t for t in skipped_ddl if not re.search("(?i)index|comment|database|=", t)
    ] == []

    changes = (
        BatchTable(spark, f"{tmp_path}/server/changes")
        .stored()
        .where("db LIKE 'club%'")
    )
    log = [
        (change.position, change.delivery_id, change) for change in changes.collect()
    ]
    log += [
        (position, math.inf, None) for position in {edit.position for edit in edits}
    ]
    tables = {}
    for position, _, change in sorted(log):
        if change is None:
            staged_tables = copy.deepcopy(tables)
            with suppress(AssertionError, KeyError, ValueError):
                for edit in (
                    edit for edit in edits if edit.action and edit.position == position
                ):
                    apply_edit(staged_tables, edit)
                tables = staged_tables
        elif table := tables.get((change.db, change.table_name)):
            images = map(with_numbers_as_text, (change.before, change.after))
            apply_change(table, change.op, *images)

    rows = mirrored.where("db LIKE 'club%' AND problem IS NULL").collect()
    actual = Counter(
        (r[:2], frozenset(with_numbers_as_text(r.row_json).items())) for r in rows
    )
    expected = [
        (name, frozenset(r.items()))
        for name in tables
        for r in tables[name]["rows"].values()
    ]
    assert actual == Counter(expected) and len(expected) > 100
