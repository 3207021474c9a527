"""Builders for small test datasets. All names, rows and malformed messages are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2023, 1, 2, tzinfo=UTC)

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_USER_FIELDS = {"id": _LONG, "name": _TEXT, "age": _INT, "city": _TEXT}
_HEADER_FIELDS = {
    "op": _TEXT,
    "log_file": _INT,
    "log_pos": _LONG,
    "log_row": _INT,
    "changed_at": _INSTANT,
}
_TEACHER_FIELDS = {
    "name": _TEXT,
    "born_on": pa.date32(),
    "contract_end": _INT,
    "shift_start": _LONG,
    "hired_at": pa.timestamp("us"),
    "updated_at": _INSTANT,
    "salary": pa.decimal128(12, 2),
    "fund_units": pa.decimal128(30, 10),
    "card_no": pa.decimal128(20, 0),
    "grad_year": _INT,
}
_MESSAGE_FIELDS = {
    **{"msg_id": _LONG, "topic": _TEXT, "msg_key": _TEXT},
    **{"payload": _TEXT, "arrived_at": _INSTANT},
}
SCHEMAS = {
    "user_info": _USER_FIELDS,
    "user_info2": _USER_FIELDS,
    "user_changes": {
        **{"record_id": _LONG, "topic": _TEXT, "tx_id": _LONG, "arrived_at": _INSTANT},
        **_HEADER_FIELDS,
        **{
            f"{image}_{name}": _USER_FIELDS[name]
            for image in ("before", "after")
            for name in _USER_FIELDS
        },
    },
    "teacher_info": {"id": _LONG, **_TEACHER_FIELDS},
    "teacher_changes": {
        "teacher_id": _LONG,
        **_HEADER_FIELDS,
        "before_row": pa.struct(_TEACHER_FIELDS),
        "after_row": pa.struct(_TEACHER_FIELDS),
    },
    "mysql_feed": _MESSAGE_FIELDS,
    "migration_feed": _MESSAGE_FIELDS,
    "oracle_feed": {"msg_id": _LONG, "payload": _TEXT, "arrived_at": _INSTANT},
    "source_columns": {
        **{"column_id": _LONG, "db_name": _TEXT, "table_name": _TEXT},
        **{"column_name": _TEXT, "type_name": _TEXT, "is_key": pa.bool_()},
    },
    "capture_jobs": {
        "job_id": _LONG,
        **dict.fromkeys(["service_name", "owner_name", "table_list"], _TEXT),
    },
}


def append_rows(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append ``rows`` to a table atomically, so a running job never reads a partial file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(table_dir.iterdir())):04}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])),
        table_dir / f".{filename}",
    )
    (table_dir / f".{filename}").rename(table_dir / filename)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table; those missing from ``tables`` are written empty."""
    for table in SCHEMAS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def user(values: tuple) -> dict:
    """Build a ``user_info`` row from values in column order; trailing columns may be omitted."""
    return dict(zip(_USER_FIELDS, values))


def record(
    number: int, op: str | None, pos: int, before=(), after=(), **overrides
) -> dict:
    """Build a decoded ``user_info`` change record positioned after the snapshot."""
    return {
        **{"record_id": number, "op": op, "topic": "src1.cdc_test.user_info"},
        **{"log_file": 999700, "log_pos": pos, "log_row": 0},
        **{"changed_at": START, "arrived_at": START},
        **{f"before_{name}": value for name, value in user(before).items()},
        **{f"after_{name}": value for name, value in user(after).items()},
        **overrides,
    }


def mysql_source(
    pos: int, table: str | None = "user_info", db: str = "cdc_test", **overrides
) -> dict:
    """Build the ``source`` field of a MySQL message."""
    binlog_position = {"file": "mysql-bin.000001", "pos": pos, "row": 0}
    return {
        "db": db,
        "table": table,
        **binlog_position,
        "ts_ms": int(START.timestamp() * 1000),
        **overrides,
    }


def mysql_change(op: str, pos: int, before=None, after=None, **source) -> dict:
    """Build the payload of a MySQL change event."""
    return {
        "op": op,
        "before": before,
        "after": after,
        "source": mysql_source(pos, **source),
    }


def oracle_change(op: str, scn: int, table: str, row: dict) -> dict:
    """Build an Oracle change payload with only a before image (deletes) or an after image."""
    source = {
        "db": "ORCL",
        "schema": "ODS",
        "table": table,
        "scn": str(scn),
        "ts_ms": 0,
    }
    return {"op": op, "before" if op == "d" else "after": row, "source": source}


def mysql_schema_change(ddl: str, pos: int, **source) -> dict:
    """Build the payload of a MySQL schema change event."""
    return {"ddl": ddl, "source": mysql_source(pos, **source)}


def messages(payloads: list[dict | str | None], first_id: int = 0) -> list[dict]:
    """Build feed rows from payloads, serializing dicts as JSON."""
    serialized = (
        json.dumps(item) if isinstance(item, dict) else item for item in payloads
    )
    return [
        {"msg_id": msg_id, "payload": payload, "arrived_at": START}
        for msg_id, payload in enumerate(serialized, first_id)
    ]


def catalog(tables: dict[str, str]) -> list[dict]:
    """Build catalog rows from ``{"db.table": "*id BIGINT, name VARCHAR"}``; ``*`` marks key columns."""
    columns = [
        (*table.split("."), *column.lstrip("* ").split(), "*" in column)
        for table, definition in tables.items()
        for column in definition.split(",")
    ]
    return [
        dict(zip(SCHEMAS["source_columns"], (n, *c))) for n, c in enumerate(columns, 1)
    ]


class _EdgeCaseRowGenerator:
    """Generates low-cardinality random rows so keys, log positions and timestamps often collide."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def rarely(self, *choices, usually):
        return self.pick(*choices) if self.random.random() < 0.12 else usually

    def key(self) -> int:
        return self.pick(7, 7, 7, -1001, 0, 2**40, *range(1, 7))

    def moment(self) -> datetime:
        boundaries = datetime(2023, 1, 12, 19, tzinfo=UTC), datetime(
            2023, 1, 17, 3, 31, 43, tzinfo=UTC
        )
        day = START + timedelta(days=self.random.randrange(30))
        return self.pick(*boundaries, day, day) + timedelta(
            seconds=self.pick(-1, 0, 1800, 1801, 3600)
        )

    def user(self, key: int | None) -> tuple:
        name = self.pick("Ada", 'B"o\n', "", "null", "李", None)
        return (
            key,
            name,
            self.pick(59, 60, 2**31 - 1, None),
            self.pick("Oslo", "oslo ", None),
        )

    def with_redeliveries(self, rows: list[dict], number: str) -> list[dict]:
        """Simulate duplicate and out-of-order delivery; ``number`` names the sequence ID column."""
        delay_scale = len(rows) / 4
        arrivals = [
            (n + self.random.expovariate(4 / delay_scale), row)
            for n, row in enumerate(rows)
        ]
        arrivals += [
            (n + delay_scale, row)
            for n, row in self.random.sample(arrivals, len(rows) // 8)
        ]
        arrivals.sort(key=lambda pair: pair[0])
        arrived_at, result = START + timedelta(days=9), []
        for n, (_, row) in enumerate(arrivals):
            arrived_at += timedelta(seconds=self.pick(0, 60, 1800, 1801, 7200))
            result.append({**row, number: 3 * n - 20, "arrived_at": arrived_at})
        return result

    def user_changes(self) -> list[dict]:
        rows = []
        for _ in range(300):
            old_key = self.key()
            op = self.rarely(None, "U", usually=self.pick(*"rcuuud"))
            before = self.user(self.rarely(None, usually=old_key))
            after = self.user(
                self.rarely(None, usually=self.pick(old_key, old_key, self.key()))
            )
            row = record(
                0,
                op,
                self.pick(0, 9, 10, 2**33, *range(100, 110)),
                before if op in ("u", "d") else self.rarely(before, usually=()),
                after if op != "d" else self.rarely(after, usually=()),
                log_file=999700 + self.pick(-1, 0, 199, 200, 299, 300, 400, 600),
                log_row=self.pick(0, 1, 2),
                tx_id=self.rarely(None, usually=self.random.randrange(200)),
                topic=self.rarely(
                    None, "", "a.b", "a.b..", "a..c", "a.b.c.d", usually="s.d.t"
                ),
                changed_at=self.moment(),
            )
            rows.append(row)
        rows.sort(key=lambda row: (row["log_file"], row["log_pos"], row["log_row"]))
        return self.with_redeliveries(rows, "record_id")

    def teacher(self) -> dict:
        return {
            "name": self.pick("Ada", None),
            "born_on": self.pick(
                date(1582, 10, 10), date(1969, 12, 31), date(9999, 12, 31), None
            ),
            "contract_end": self.pick(-1, 19374, 2932896, None),
            "shift_start": self.pick(
                -1, 0, 3_723_120_000, 86_399_999_999, 86_400_000_000, None
            ),
            "hired_at": self.pick(
                datetime(2023, 3, 12, 2, 30), datetime(1969, 1, 1, 0, 0, 9, 10), None
            ),
            "updated_at": self.pick(
                datetime(2023, 11, 5, 5, 30, 0, 500, UTC), self.moment(), None
            ),
            "salary": self.pick(Decimal("1.50"), Decimal("-9999999999.99"), None),
            "fund_units": self.pick(Decimal("123775215019316287.2787270894"), None),
            "card_no": self.pick(0, 2**63 - 1, 2**63, 2**64 - 1, 2**64, -1, None),
            "grad_year": self.pick(1999, None),
        }

    def teacher_changes(self) -> list[dict]:
        rows = [
            {
                **{
                    "teacher_id": self.key(),
                    "op": self.rarely(None, usually=self.pick(*"rcuud")),
                },
                **{
                    "log_file": 999600,
                    "log_pos": n,
                    "log_row": 0,
                    "changed_at": self.moment(),
                },
                "before_row": self.pick(self.teacher(), None),
                "after_row": self.rarely(None, usually=self.teacher()),
            }
            for n in range(60)
        ]
        return rows + rows[::7]

    def image(self, key_column: str, key: int, field_choices: dict[str, tuple]):
        image = {
            name: self.pick(*values)
            for name, values in field_choices.items()
            if self.pick(1, 1, 0)
        }
        image[key_column] = self.rarely(None, str(key), key + 0.5, usually=key)
        return (
            self.rarely(None, {}, "text", usually=image) if self.pick(0, 1) else image
        )

    def change(
        self, source: dict, key_column: str, field_choices: dict[str, tuple]
    ) -> dict:
        old_key = self.key()
        op = self.rarely(None, "U", 1, usually=self.pick(*"rcuuud"))
        before = self.image(key_column, old_key, field_choices)
        after = self.image(
            key_column, self.pick(old_key, old_key, self.key()), field_choices
        )
        malformed_source = {**source, self.pick(*source): self.pick(None, 1.5, [])}
        return {
            "op": op,
            "before": before if op in ("u", "d") else self.rarely(before, usually=None),
            "after": after if op != "d" else self.rarely(after, usually=None),
            "source": self.rarely(
                None, "text", malformed_source, malformed_source, usually=source
            ),
        }

    def payload(self, event: dict) -> str | None:
        text = json.dumps(
            event, ensure_ascii=self.pick(True, False), indent=self.pick(None, 1)
        )
        malformed = (
            None,
            "",
            " ",
            "[]",
            "42",
            '{"ts_ms": 1}',
            text[:-1],
            text + "}",
            text + text,
        )
        return self.rarely(*malformed, usually=text)

    def mysql_feed(self) -> list[dict]:
        tables = (
            *("cdc_test.user_info", "cdc_test.user_info_bak", "cdc_test2.user_info"),
            *(
                "school_test.teacher_info",
                "school_test.class_seat",
                "CDC_TEST.user_info",
            ),
            *(
                "shop_1.order_info_00",
                "shop_10.order_info_00",
                "shop_1_old.order_info_00",
            ),
            ".表/=%",
        )
        field_choices = {
            "name": ("Ada", 'B"o\n1.0}', "李", 5, None),
            "age": (30, "30", 2**31, None),
            "salary": (10.5, 250.0, 7, "7", None),
            "born_on": (-1, 19374, "0000-00-00", None),
            "updated_at": ("2023-01-17T23:31:43.5Z", "2023-02-30T00:00:00Z", 5),
            "seat_no": (1, 1, 2, None),
            "note": ('{"ddl": "x"}', True, [1, None]),
        }
        rows = []
        for n in range(700):
            db, table = self.pick(*tables).split(".")
            ts_ms = int(self.moment().timestamp() * 1000)
            binlog_file = f"b.{999999 + n // 350}"
            source = mysql_source(
                n % 350 // 20, table, db, file=binlog_file, ts_ms=ts_ms
            )
            ddl = self.pick(
                "ALTER TABLE t COMMENT 'truncate'", " \ttruncate t" if n < 450 else ""
            )
            ddl_source = {**source, "table": self.pick(table, table, None, 5)}
            change = self.change(source, "id", field_choices)
            event = self.rarely({"ddl": ddl, "source": ddl_source}, usually=change)
            rows.append(
                {
                    "payload": self.payload(event),
                    "topic": self.rarely(
                        None, "a.b", "a..c.", usually=f"s.{db}.{table}"
                    ),
                    "msg_key": self.rarely(None, "", usually=f'{{"id":{self.key()}}}'),
                }
            )
        return self.with_redeliveries(rows, "msg_id")

    def oracle_feed(self) -> list[dict]:
        tables = (
            *("ORCL.ODS.DZ_EMPLOYEE", "orcl.ods.dz_employee", "ORCL.HR.DZ_EMPLOYEE"),
            *("ORCL.ODS.DZ_DEPARTMENT", "ORCL.ods.Dz_Department", "ORCL.ODS.DZ_ASSET"),
            "STAGE.ODS.DZ_EMPLOYEE",
        )
        field_choices = {
            "NAME": ("Ada", "1", 1, None),
            "DEPT_ID": (7, 7, 1, 2, 99, "7", None),
            "PARENT_ID": (7, 1, 2, 3, 4, 5, 99, None),
            "LABEL": ("desk", False, None),
            "HOLDER_ID": (1, 1.5, None),
            "NOTE": ("é\\", {"a": [1, None]}),
        }
        rows = []
        for n in range(500):
            source = dict(zip(("db", "schema", "table"), self.pick(*tables).split(".")))
            source["scn"] = str(95 + n // 10 - self.pick(0, 0, 3))
            source["commit_scn"] = self.rarely(None, "x", 5, usually=str(95 + n // 10))
            source["txId"] = self.rarely(
                None, 5, usually=self.pick("a", "A", "") + str(n // 20)
            )
            source["ts_ms"] = int(self.moment().timestamp() * 1000)
            rows.append(
                {"payload": self.payload(self.change(source, "ID", field_choices))}
            )
        return self.with_redeliveries(rows, "msg_id")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small input tables full of edge cases."""
    generator = _EdgeCaseRowGenerator(seed)
    users = [
        user(generator.user(key))
        for key in (-1001, -1, 0, 1, 2, 7, 999, 1000, 2000, 3000)
    ]
    capture_jobs = [
        (1, None, " ", ""),
        (2, "orcl ", "Hr", ",dz_employee , DZ_EMPLOYEE"),
        (3, "", "", ","),
    ]
    return {
        "user_info": users,
        "user_info2": [
            *users[1:],
            users[-1],
            *(user(generator.user(key)) for key in (2, 5000, 5000)),
        ],
        "user_changes": generator.user_changes(),
        "teacher_info": [{"id": key, **generator.teacher()} for key in range(40)],
        "teacher_changes": generator.teacher_changes(),
        "mysql_feed": generator.mysql_feed(),
        "oracle_feed": generator.oracle_feed(),
        "source_columns": catalog(
            {
                "cdc_test.user_info": "*id BIGINT, name VARCHAR, age TIME, gone INT",
                "school_test.teacher_info": "*id int, born_on date, updated_at Timestamp",
                "school_test.class_seat": "*seat_no INT, *id INT, age DATETIME",
                "shop_1.order_info_00": "note TEXT",
                "other.unseen": "*id INT",
            }
        ),
        "capture_jobs": [
            dict(zip(SCHEMAS["capture_jobs"], row)) for row in capture_jobs
        ],
    }
