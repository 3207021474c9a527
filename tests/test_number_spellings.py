"""Tests that JSON parsing preserves numeric literals in any format and at any position."""

from itertools import product

from pyspark.sql.functions import col

from changeflow.functions import json_values as js

INTEGER_PARTS = ["7", "-250", *("1" * digits for digits in (19, 36, 37, 38, 39, 60))]
FRACTIONAL_PARTS = ["", ".0", ".5", ".50", ".05", "." + "3" * 36, "." + "3" * 37]
EXPONENTS = ["", "e5", "E+400", "e-7"]
JSON_TEMPLATES = [
    "[#]",
    "[1,#,2]",
    '{"a":#}',
    '{"a": # }',
    "[\t#\t]",
    "[\n#\n]",
    "[\r#\r]",
]


def test_numeric_literals_round_trip_with_any_delimiter(spark):
    numbers = map("".join, product(INTEGER_PARTS, FRACTIONAL_PARTS, EXPONENTS))
    documents = [
        template.replace("#", number)
        for number, template in product(numbers, JSON_TEMPLATES)
    ]
    df = spark.createDataFrame(documents, "string")
    parsed = df.select(js.variant_to_json(js.parse(col("value")))).collect()
    assert [text for (text,) in parsed] == [
        "".join(document.split()) for document in documents
    ]
