"""Tests for decoding raw JSON messages. The malformed payloads are synthetic."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json

from changeflow.functions import json_values as js
from changeflow.operators import envelopes, routing
from changeflow.operators.rejects import rejected, filter_valid
from changeflow.plans.site import USERS, JobContext
from changeflow.sources.feeds import MESSAGE_SCHEMA, FileFeed, KafkaFeed
from changeflow.sources.messages import (
    GenericMessageSource,
    MySqlMessageSource,
    OracleMessageSource,
    payload_may_contain,
)
from tests import samples
from tests.compare import collect_sorted
from tests.samples import mysql_change, mysql_schema_change

CHANGE_JSON = json.dumps(mysql_change("c", 4, after={"id": 1}))
SOURCE_JSON = json.dumps(samples.mysql_source(4))


@pytest.fixture
def decode(spark, tmp_path):
    def decode_payloads(payloads, source_cls=MySqlMessageSource, table=None):
        samples.append_rows(tmp_path, "mysql_feed", samples.messages(list(payloads)))
        return (
            source_cls(FileFeed(f"{tmp_path}/mysql_feed.parquet"))
            .read(spark, table)
            .sort("msg_id")
        )

    return decode_payloads


def with_after(image: str) -> str:
    return f'{{"op": "c", "source": {SOURCE_JSON}, "after": {image}}}'


def column(df, col):
    return [value for (value,) in df.select(col).collect()]


def test_each_message_gets_first_matching_reject_reason(decode):
    cases = [
        (f" {CHANGE_JSON}\n", None),
        (CHANGE_JSON.replace('"op"', r'"\u006fp"'), None),
        ('{"op": "x", ' + CHANGE_JSON[1:], None),
        ('{"ddl": "DROP TABLE t", ' + CHANGE_JSON[1:], None),
        (mysql_change("c", 4, ts_ms=2**63 - 1), None),
        (None, "null_payload"),
        ("", "empty"),
        *(
            (text, "malformed")
            for text in (
                " ",
                "null",
                "[]",
                '"ok"',
                f"[{CHANGE_JSON}]",
                CHANGE_JSON[:-1],
            )
        ),
        *(
            (CHANGE_JSON + suffix, "malformed")
            for suffix in (" x", "}", "]", ",1]", ",", CHANGE_JSON)
        ),
        *(
            (text, "malformed")
            for text in ("{'op': 'c'}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}')
        ),
        (mysql_schema_change("DROP TABLE t", 4), "schema_change"),
        ({"ddl": ""}, "schema_change"),
        ('{"ts_ms": 1, "ts_ms": null}', "heartbeat"),
        *(
            (payload, "bad_op")
            for payload in ({}, {"ddl": 1}, {"ts_ms": 1, "x": 1}, {"OP": "c"})
        ),
        (CHANGE_JSON[:-1] + ', "op": "C"}', "bad_op"),
        ({"op": "c", "source": "text"}, "bad_source"),
        *(
            (mysql_change("c", pos), "bad_source")
            for pos in ("4", 4.0, 1e3, 2**63, None)
        ),
        *(
            (mysql_change("c", 4, file=name), "bad_source")
            for name in ("7", "b.", "b.1\n", 1.5)
        ),
        (mysql_change("c", 4, file="b.1234567890"), "bad_source"),
        *(
            (mysql_change("c", 4, db=number), "bad_source")
            for number in (5, 5.0, 10**40)
        ),
        *(
            (text, "malformed")
            for text in ("{1.0 : 1}", '{"a":01.0}', '{"a":1.0.0}', '{"a":1e}')
        ),
        ({"ddl": 1.0}, "bad_op"),
    ]
    reasons = column(decode(payload for payload, _ in cases), "reject_reason")
    assert list(zip((payload for payload, _ in cases), reasons, strict=True)) == cases


def test_mistyped_values_become_null_and_are_flagged(decode):
    cases = {
        '{"id": 1, "age": -0, "name": "7", "other": []}': ((1, "7", 0, None), False),
        '{"id": 1, "ID": 2, "age": null, "id": 3}': ((3, None, None, None), False),
        '{"id": "1"}': ((None, None, None, None), True),
        '{"id": 1, "age": 30.0}': ((1, None, None, None), True),
        '{"id": 1, "age": 2147483648}': ((1, None, None, None), True),
        '{"id": 1234567890123456789.0}': ((None, None, None, None), True),
        '{"id": 1, "name": 7, "city": {"a": 1}}': ((1, None, None, None), True),
        "[1]": (None, False),
    }
    decoded = decode(map(with_after, cases), table=USERS).select("after", "mistyped")
    assert [tuple(row) for row in decoded.collect()] == list(cases.values())


def test_row_images_preserve_values_and_types(decode):
    image = (
        r'{"a": 250.0, "b": [-3.00 , 1.50, 1e2], "c": "1.0, \"2.0]", "d": {"e": null},'
        r' "f": 123775215019316287.2787270894, "g": 18446744073709551615, "h": "\ud83d\ude00"}'
    )
    (text,) = column(decode([with_after(image)]), js.variant_to_json(F.col("after")))

    def parse_lossless(document: str):
        return json.loads(
            document, parse_float=lambda digits: ("fraction", Decimal(digits))
        )

    assert parse_lossless(text) == parse_lossless(image)


def test_long_string_with_many_escapes_round_trips(decode):
    image = {"note": '{"a": 1.0, "b": "\\"} ' * 100_000, "salary": 250.0}
    (text,) = column(
        decode([with_after(json.dumps(image))]), js.variant_to_json(F.col("after"))
    )
    assert text == json.dumps(image, separators=(",", ":"))


def test_oracle_positions_are_numeric_and_names_are_case_insensitive(decode):
    def make_change(**source):
        names = {"db": "orcl", "schema": "Ods", "table": "t"}
        return {"op": "c", "source": {**names, "ts_ms": 0, **source}}

    changes = decode(
        [
            make_change(scn="9"),
            make_change(scn="08", commit_scn="10"),
            make_change(scn=9),
            make_change(scn="9" * 19),
        ],
        OracleMessageSource,
    )
    assert collect_sorted(
        filter_valid(changes), "position", "full_name", "logged_table"
    ) == [
        ((9, 9), "ORCL.ODS.T", "t"),
        ((10, 8), "ORCL.ODS.T", "t"),
    ]


def test_envelope_fields_are_exploded_with_json_types(decode):
    after = '{"a": 1, "A": "1", "b": null, "c": [ 1, "x" ], "d": 0, "d": true}'
    payload = f'{{"after": {after}, "source": 5}}'
    fields = envelopes.explode_envelope_fields(
        decode([payload, payload + "x"], GenericMessageSource)
    )
    assert collect_sorted(fields, "field", "value_type", "value_text") == [
        ("A", "string", "1"),
        ("a", "number", "1"),
        ("b", "null", None),
        ("c", "array", '[1,"x"]'),
        ("d", "boolean", "true"),
    ]


def test_value_text_preserves_key_order_and_numeric_precision(decode):
    texts = [
        '{"z":1.0,"a":[{"y":2,"x":null}]}',
        "1234567890" * 5,
        "[0.12345678901234567890123]",
    ]
    payloads = [
        with_after(f'{{"value": {text.replace(",", " , ")}}}') for text in texts
    ]
    payloads += [
        with_after('{"it\'s": [1]}'),
        with_after('{"twice": [1], "twice": [2]}'),
    ]
    fields = envelopes.explode_envelope_fields(
        decode(payloads, GenericMessageSource)
    ).where("section = 'after'")
    assert column(fields.sort("msg_id"), "value_text") == [*texts, "[1]", "[2]"]


def test_dates_and_timestamps_are_parsed_from_numbers_or_strings(decode):
    table = replace(
        USERS, columns="id int, day date, clock timestamp_ntz, moment timestamp"
    )
    images = [
        {"day": 19428, "clock": 1678588200000, "moment": 1678588200000},
        {
            "day": "2023-03-12",
            "clock": "2023-03-12T02:30:00",
            "moment": "2023-03-12T02:30:00Z",
        },
        {"day": "0000-00-00", "clock": 1.5, "moment": "2023-03-12 02:30:00"},
    ]
    rows = decode((mysql_change("c", 4, after=image) for image in images), table=table)
    actual = rows.selectExpr(
        "string(after.day)", "string(after.clock)", "unix_millis(after.moment)"
    )
    expected = ("2023-03-12", "2023-03-12 02:30:00", 1678588200000)
    assert collect_sorted(actual) == [(None, None, None), expected, expected]


def test_is_new_row_depends_on_before_image_not_operation(decode):
    cases = [("r", None), ("c", None), ("u", {}), ("u", {"id": None}), ("d", {"id": 1})]
    changes = decode(mysql_change(op, 4, before) for op, before in cases)
    assert column(changes, routing.is_new_row()) == [True, True, True, False, False]


@pytest.mark.parametrize("ignore_case", [False, True])
def test_payload_prefilter_handles_unicode_escapes_and_case(decode, ignore_case):
    changes = decode(['{"ddl": 1}', r'{"dd\u006c": 1}', '{"DDL": 1}', '{"other": 1}'])
    assert column(changes, payload_may_contain("ddl", ignore_case)) == [
        True,
        True,
        ignore_case,
        False,
    ]


def test_quarantined_record_can_be_restored(decode):
    changes = decode(['{"cut": "é\n'])
    restored = changes.select(from_json(rejected()["record"], MESSAGE_SCHEMA))
    assert restored.first()[0] == changes.select("raw").first()[0]


@pytest.mark.parametrize("server", ["mysql", "oracle"])
def test_full_envelopes_round_trip(spark, odd_dir, server):
    source = getattr(JobContext(spark, odd_dir), server)
    changes = filter_valid(source.read(spark))
    published = changes.select(
        "msg_id", envelopes.full_envelope(changes).alias("payload")
    )
    decoded = source.decode(published)
    columns = [
        "msg_id",
        "db",
        "table_name",
        "op",
        "position",
        "source_ts_ms",
        "reject_reason",
    ]
    columns += [js.variant_to_json(F.col("before")), js.variant_to_json(F.col("after"))]
    assert collect_sorted(decoded, *columns) == collect_sorted(changes, *columns)


def test_kafka_records_are_converted_to_messages(spark):
    records = spark.createDataFrame(
        [(None, CHANGE_JSON.encode(), "s.cdc_test.user_info", 41, samples.START)],
        "key binary, value binary, topic string, offset bigint, timestamp timestamp",
    )
    feed = KafkaFeed("broker.example.com:9092", "s[.].*")
    changes = MySqlMessageSource(feed).decode(feed.messages(records))
    assert collect_sorted(changes, "delivery_id", "op", "position") == [
        (41, "c", (1, 4, 0))
    ]


@pytest.mark.parametrize(
    ("columns", "error"),
    [
        ("code int", "is not among"),
        ("id int, _order int", "named"),
        ("id int, `a.b` int", "named"),
    ],
)
def test_table_schema_requires_key_columns_and_valid_column_names(
    spark, columns, error
):
    with pytest.raises(ValueError, match=error):
        assert replace(USERS, columns=columns).schema
