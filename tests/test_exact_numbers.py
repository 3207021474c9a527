"""Tests that JSON jobs preserve numeric literals a double or decimal cannot represent exactly."""

import json

import pytest

from changeflow.plans.catalog import discover_jobs
from tests import samples
from tests.compare import collect_sorted

JOBS = discover_jobs()
NUMBERS = {
    "a": "1234567890123456.0",
    "b": "1234567890" * 4,
    "c": "1e400",
    "d": "12345678.0",
    "e": '[-0.0,{"z":1.50,"y":2E-7}]',
    "f": '"1.0, 1e400]"',
}
JSON_FIELDS = ", ".join(f'"{name}": {text}' for name, text in NUMBERS.items())


def with_numbers(change: dict) -> str:
    return json.dumps(change).replace('"numbers": null', JSON_FIELDS)


def parse_preserving_numbers(json_text: str):
    def tag_number(literal: str) -> tuple:
        return "number", literal

    return json.loads(json_text, parse_float=tag_number, parse_int=tag_number)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    mysql_changes = [
        samples.mysql_change("c", 1, after={"id": 1, "numbers": None}),
        samples.mysql_change(
            "d", 2, before={"id": 1234567890123456.0, "numbers": None}
        ),
    ]
    insert = samples.oracle_change("c", 1, "DZ_EMPLOYEE", {"ID": 1, "numbers": None})
    before_image = {"b": int(NUMBERS["b"]) + 1, "d": 12345678, "a": 1234567890123456.0}
    oracle_changes = [insert, {**insert, "op": "u", "before": before_image}]
    metadata = {
        "topic": "s.cdc_test.user_info",
        "arrived_at": samples.START.replace(day=20),
    }
    feeds = {
        name: [
            row | metadata for row in samples.messages(list(map(with_numbers, changes)))
        ]
        for name, changes in [
            ("mysql_feed", mysql_changes),
            ("oracle_feed", oracle_changes),
        ]
    }
    catalog = samples.catalog({"cdc_test.user_info": "*id BIGINT, gone DATE"})
    return samples.write_tables(
        tmp_path_factory.mktemp("numbers"), feeds | {"source_columns": catalog}
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        *((name, "after_json") for name in ("mysql_change_scan", "oracle_change_scan")),
        *(
            (name, "row_json")
            for name in ("whole_database_mirror", "deleted_row_archive")
        ),
        *(
            (name, "message")
            for name in ("fixed_topic_sink", "oracle_insert_routing_job")
        ),
    ],
)
def test_row_images_preserve_numeric_literals(spark, tables, name, column):
    (json_text,) = collect_sorted(JOBS[name](spark, tables), column)[-1]
    image = parse_preserving_numbers(json_text).get(
        "after"
    ) or parse_preserving_numbers(json_text)
    assert {field: image[field] for field in NUMBERS} == parse_preserving_numbers(
        f"{{{JSON_FIELDS}}}"
    )


def test_float_literal_is_not_parsed_as_integer_id(spark, tables):
    messages_df = JOBS["fixed_topic_sink"](spark, tables)
    assert collect_sorted(messages_df, "op", "before_id", "after_id") == [
        ("c", None, 1),
        ("d", None, None),
    ]


def test_dynamic_envelope_preserves_field_literals(spark, tables):
    fields_df = JOBS["parse_dynamic_envelope"](spark, tables)
    fields_df = fields_df.where("msg_id = 0 AND length(field) = 1")
    assert collect_sorted(fields_df, "field", "value_type", "value_text") == [
        *((name, "number", NUMBERS[name]) for name in "abcd"),
        ("e", "array", NUMBERS["e"]),
        ("f", "string", "1.0, 1e400]"),
    ]


def test_audit_detects_high_precision_and_scale_only_changes(spark, tables):
    audit_df = JOBS["column_change_audit"](spark, tables)
    assert collect_sorted(audit_df, "column_name", "old_value", "new_value") == [
        ("b", NUMBERS["b"][:-1] + "1", NUMBERS["b"]),
        ("d", "12345678", "12345678.0"),
    ]
