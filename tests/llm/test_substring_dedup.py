"""Test substring deduplication against a brute-force index of all sliding windows."""

from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest

from changeflow.llm import jobs
from changeflow.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import edited, make_df, has_extra_columns, words


def brute_force(docs: list[tuple], window: int) -> list[tuple]:
    """Return the ID, word count, removed word count and retained words of each document."""
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in docs
    ]
    min_id_by_window = {}
    for doc_id, tokens in sorted(doc for doc in tokenized if doc[0] is not None):
        for start in range(len(tokens) - window + 1):
            min_id_by_window.setdefault(tokens[start : start + window], doc_id)
    results = []
    for doc_id, tokens in tokenized:
        removed = set()
        for start in range(len(tokens) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[tokens[start : start + window]] < doc_id
            ):
                removed.update(range(start, start + window))
        retained = tuple(word for i, word in enumerate(tokens) if i not in removed)
        results.append((doc_id, len(tokens), len(removed), retained))
    return results


@pytest.mark.parametrize(("window", "max_subtree_leaves"), [(50, 200_000), (7, 3)])
def test_substring_dedup_matches_brute_force(spark, window, max_subtree_leaves):
    rng = Random(window)
    passages = [
        words(rng, 3 * window),
        rng.choices("ab", k=4 * window),
        ["a"] * 2 * window,
    ]

    def generate_text() -> str:
        shared = rng.choice(passages)[rng.randrange(window) :]
        tokens = words(rng, rng.randrange(9))
        tokens += edited(rng, shared, 2, ["a", "A", "a\xa0b"])
        return "".join(word + rng.choice([" ", "\n", "\t\x0b "]) for word in tokens)

    docs = [(rng.randrange(-20, 60), generate_text()) for _ in range(90)]
    long_text = " ".join(words(rng, 30_000))
    docs += [
        docs[0],
        (None, docs[1][1]),
        (70, None),
        (71, ""),
        (72, long_text),
        (73, long_text),
    ]
    rows = remove_repeated_passages(
        make_df(spark, docs), window, max_subtree_leaves
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tuple((r.text or "").encode().split()))
        for r in rows
    ]
    assert Counter(actual) == Counter(brute_force(docs, window))
    assert has_extra_columns(rows)


def test_removed_spans_are_maximal_and_whitespace_is_preserved(spark):
    docs = [
        (1, "a b c d a b c"),
        (2, " x\ty\na b  c d\nz a b c "),
        (3, None),
        (4, "a b"),
    ]
    rows = (
        remove_repeated_passages(make_df(spark, docs), window=3)
        .sort("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_spans) for row in rows] == [
        ("a b c d a b c", []),
        (" x\ty\nz", [(2, 6), (7, 10)]),
        (None, []),
        ("a b", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_corpus(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = brute_force(list(zip(*table.to_pydict().values())), 50)
    digests = [
        (*counts, sha256(b" ".join(retained)).hexdigest())
        for *counts, retained in expected
    ]
    assert sorted(jobs.substring_dedup(spark, data_dir).collect()) == sorted(digests)
