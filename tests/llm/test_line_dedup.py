"""Test line deduplication and edit distance against an all-pairs Levenshtein reference."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, concat, lit

from changeflow.llm import edit_distance
from changeflow.llm.line_dedup import remove_repeated_lines
from tests.compare import get_physical_plan
from tests.llm.corpus import edited, make_df, has_extra_columns

ALPHABET = "abc é表😀"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force(texts: list[str], max_edits: int, min_length: int) -> list[str]:
    def is_duplicate(a: str, b: str) -> bool:
        comparable = (
            min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= max_edits
        )
        return a == b or comparable and distance(a, b) <= max_edits

    seen, results = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_duplicate(line, seen_line) for seen_line in seen
            ):
                retained_lines.append(line)
            seen.update([line] if line.strip() else [])
        results.append("\n".join(retained_lines))
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_edit_distance_is_exact_and_filters_have_no_false_negatives(spark, max_edits):
    rng = Random(max_edits)
    originals = [
        "".join(rng.choices(ALPHABET, k=rng.randrange(30))) for _ in range(1500)
    ]
    pairs = [
        (a, "".join(edited(rng, a, rng.randrange(8), ALPHABET))) for a in originals
    ]
    a, b = col("a"), col("b")
    segment_keys = edit_distance.segment_keys
    shifted_keys = edit_distance.shifted_keys
    probe_keys = concat(
        segment_keys(a, F.length(a), max_edits), shifted_keys(a, F.length(a), max_edits)
    )
    strands = [edit_distance.strands(text, max_edits) for text in (a, b)]
    df = make_df(spark, pairs, "a string, b string").withColumns(
        dict(zip("xy", strands))
    )
    df = df.select(
        a,
        b,
        edit_distance.within_edits(a, b, max_edits),
        arrays_overlap(probe_keys, segment_keys(b, F.length(b), max_edits)),
        arrays_overlap("x.hash", "y.hash"),
        edit_distance.passes_char_class_filter(col("x"), col("y"), max_edits),
    )
    for (
        left,
        right,
        within_edits,
        keys_overlap,
        hashes_overlap,
        passes_filter,
    ) in df.collect():
        assert within_edits == (distance(left, right) <= max_edits), (left, right)
        if within_edits:
            assert hashes_overlap and passes_filter
            assert keys_overlap or not len(left) >= len(right) > 2 * max_edits


@pytest.mark.parametrize(
    ("max_edits", "min_length", "block"), [(2, 20, 4096), (3, 7, 3)]
)
def test_line_dedup_matches_brute_force(spark, max_edits, min_length, block):
    rng = Random(1)
    templates = [
        "".join(rng.choices(ALPHABET, k=length)) for length in (0, 3, 8, 19, 21, 34, 45)
    ]

    def generate_line() -> str:
        return "".join(edited(rng, rng.choice(templates), rng.randrange(7), ALPHABET))

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 6))) for _ in range(110)
    ]
    result_df = remove_repeated_lines(
        make_df(spark, enumerate(texts)), max_edits, min_length, block
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    expected = brute_force(texts, max_edits, min_length)
    assert [row.text for row in result_df.sort("doc_id").collect()] == expected
    assert expected != brute_force(texts, 0, min_length)


def test_handles_edge_case_rows(spark):
    long_line = "".join(Random(0).choices(ALPHABET, k=200_000))
    cases = [
        ((None, "tie\nunnamed"), ("unnamed", 2, 1)),
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 0, 0)),
        *[((3, "twice\n\n \ntwice\n"), ("twice\n\n \n", 5, 1))] * 2,
        ((4, "tie"), ("tie", 1, 0)),
        ((4, "twice"), ("", 1, 1)),
        ((5, long_line), (long_line, 1, 0)),
        ((6, f"x{long_line[:-1]}\nend"), ("end", 2, 1)),
        ((7, "many\n" * 50_000), ("many\n", 50_001, 49_999)),
    ]
    docs_df = make_df(spark, (row for row, _ in cases)).withColumn(
        "N_LINES", lit("stale")
    )
    rows = remove_repeated_lines(docs_df).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed_lines) for row in rows
    )
    assert actual == Counter((row[0], *expected) for row, expected in cases)
    assert has_extra_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_df(spark, [])).collect() == []
