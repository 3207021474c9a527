"""Test the Jaccard similarity join and its helpers against a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from changeflow.llm import divide_skip, jobs
from changeflow.llm.components import local_connected_components
from changeflow.llm.jaccard_join import (
    drop_near_duplicates,
    similar_groups,
    similar_pairs,
)
from changeflow.llm.shingles import Similarity
from changeflow.operators.graphs import merge_stars
from changeflow.session import scratch_tables
from tests.compare import measure_shuffle_bytes, collect_stage_metrics
from tests.llm.corpus import (
    edited,
    make_df,
    has_extra_columns,
    reference_connected_components,
    words,
)


def shingles(text: str | None, length: int = 5) -> frozenset:
    tokens = tuple((text or "").encode().lower().split())
    starts = range(max(len(tokens) - length + 1, 1)) if tokens else ()
    return frozenset(tokens[start : start + length] for start in starts)


def find_similar_pairs(sets: dict, threshold_percent: int) -> dict:
    pairs = {}
    for a, b in combinations(sorted(sets), 2):
        min_size, max_size = sorted((len(sets[a]), len(sets[b])))
        if min_size and 100 * min_size >= threshold_percent * max_size:
            overlap = len(sets[a] & sets[b])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                pairs[a, b] = overlap / (min_size + max_size - overlap)
    return pairs


def brute_force(docs: dict, similarity: Similarity = Similarity()) -> list[tuple]:
    sets = {doc_id: shingles(text, similarity.words) for doc_id, text in docs.items()}
    component_ids = reference_connected_components(
        sets, find_similar_pairs(sets, similarity.percent)
    )
    return [
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sorted(docs)
    ]


def generate_near_duplicates(seed: int) -> dict:
    """Generate near-duplicates by repeatedly editing copies, so many pairs lie near any threshold."""
    rng = Random(seed)
    shared_words = words(rng, 25)
    texts = [
        words(rng, size) + shared_words * (size % 2)
        for size in (2, 5, 12, 40, 41, 90, 121)
    ]
    while len(texts) < 260:
        texts.append(edited(rng, rng.choice(texts), rng.randrange(5), shared_words))
    rng.shuffle(texts)
    return {i - 9: " ".join(text) for i, text in enumerate(texts)}


@pytest.mark.parametrize("probe_cost", [0.001, 0.3, 100])
def test_divide_skip_matches_brute_force_counts(monkeypatch, probe_cost):
    monkeypatch.setattr(divide_skip, "_PROBE_COST", probe_cost)
    monkeypatch.setattr(divide_skip, "_PROBES_AT_ONCE", 16)
    rng = np.random.default_rng(0)
    incidence = rng.random((60, 80)) < rng.random((60, 1)) ** 2
    index = divide_skip.InvertedIndex(*np.nonzero(incidence), *incidence.shape)
    for _ in range(200):
        query = rng.permutation(60)[: rng.integers(1, 40)]
        counts, eligible = incidence[query].sum(axis=0), rng.random(80) < 0.7
        min_overlap = rng.integers(1, len(query) // 2 + 2) + rng.integers(3, size=80)
        expected = [
            (r, counts[r]) for r in np.flatnonzero(eligible & (counts >= min_overlap))
        ]
        assert (
            list(index.search(query, min_overlap, bytearray(eligible.tobytes())))
            == expected
        )


def test_connected_components_on_long_chains_and_stars(spark):
    nodes = Random(0).sample(range(90), 90)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((node, nodes[50]) for node in nodes[50:80]),
    ]
    expected = reference_connected_components(range(90), edges)
    assert (
        dict(enumerate(local_connected_components(90, *np.array(edges).T))) == expected
    )
    with scratch_tables(spark, "test") as materialize:
        stars = dict(
            merge_stars(
                make_df(spark, edges, "node long, root long"), materialize
            ).collect()
        )
    assert stars == {node: root for node, root in expected.items() if node != root}


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(Similarity(), 1500), (Similarity(60, 2), 400_000)],
)
def test_groups_match_brute_force_across_block_sizes(spark, similarity, block_shingles):
    docs = generate_near_duplicates(seed=1)
    groups_df = similar_groups(make_df(spark, docs.items()), similarity, block_shingles)
    assert sorted(groups_df.collect()) == brute_force(docs, similarity)


def test_similar_pairs_of_distinct_sets_are_returned_once(spark):
    docs = generate_near_duplicates(seed=2)
    canonical_ids = {shingles(text): doc_id for doc_id, text in reversed(docs.items())}
    pairs_df, sets_df = similar_pairs(make_df(spark, docs.items()), block_shingles=2500)
    expected = find_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()}, 80
    )
    assert sorted(pairs_df.collect()) == [
        (*pair, jaccard) for pair, jaccard in sorted(expected.items())
    ]
    assert dict(sets_df.collect()) == {
        n: canonical_ids[shingles(t)] if t else None for n, t in docs.items()
    }


EDGE_CASE_ROWS = [
    ((1, None), (0, 1)),
    ((2, " \n"), (0, 2)),
    *[((3, "Few WORDS é"), (1, 3))] * 2,
    ((4, "few\twords  é"), (1, 3)),
    ((4, "few words É"), (1, 4)),
    ((None, "few words É"), (1, 4)),
    ((None, "alone"), (1, None)),
    ((5, "a b c d e f g h i"), (5, 5)),
    ((6, "a b c d e f g h"), (4, 5)),
    ((7, "a b c d e f g"), (3, 7)),
    ((8, " ".join(map(str, range(60_004)))), (60_000, 8)),
    ((9, " ".join(map(str, range(48_004)))), (48_000, 8)),
]


def test_handles_edge_case_rows_and_exact_threshold(spark):
    groups = similar_groups(
        make_df(spark, (row for row, _ in EDGE_CASE_ROWS))
    ).collect()
    assert Counter(groups) == Counter(
        (row[0], *expected) for row, expected in EDGE_CASE_ROWS
    )


def test_finds_all_matches_with_duplicate_rows_and_duplicate_or_null_ids(spark):
    rng = Random(3)
    texts = [None, "", *generate_near_duplicates(seed=3).values()]
    rows = [(rng.choice([None, rng.randrange(60)]), text) for text in texts]
    rows = [row for row in rows for _ in range(rng.randint(1, 3))]
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    groups_by_row = brute_force({i: text for i, (_, text) in enumerate(rows)})
    expected = Counter(
        (rows[i][0], size, rows[root][0]) for i, size, root in groups_by_row
    )
    docs_df = make_df(spark, rng.sample(rows, len(rows))).repartition(5)
    assert Counter(similar_groups(docs_df).collect()) == expected


def shuffle_bytes_per_word(spark, texts: list[list[str]]) -> float:
    docs_df = make_df(spark, enumerate(map(" ".join, texts)))
    return measure_shuffle_bytes(spark, lambda: similar_groups(docs_df)) / sum(
        map(len, texts)
    )


def test_sampled_shingles_of_unrelated_documents_are_shuffled_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(4)
    texts = [words(rng, 1000) for _ in range(150)]
    assert shuffle_bytes_per_word(spark, texts + texts[:50]) < 11


def test_near_duplicates_are_shuffled_as_compact_postings(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(5)
    originals = [words(rng, 1000) for _ in range(40)]
    texts = [edited(rng, text, 5, text) for text in originals * 4]
    assert shuffle_bytes_per_word(spark, texts) < 60


def test_scan_task_shuffles_at_most_half_of_sampled_shingles(spark):
    """The bound assumes 251 sampled shingles per set of 1,000."""
    rng = Random(6)
    docs_df = make_df(
        spark, ((n, " ".join(words(rng, 1004))) for n in range(100))
    ).coalesce(1)
    scan_stages = [
        s
        for s in collect_stage_metrics(spark, lambda: similar_groups(docs_df))
        if s.inputRecords()
    ]
    assert (
        max(s.shuffleWriteRecords() / s.numTasks() for s in scan_stages)
        <= 100 * 251 / 2
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = make_df(spark, (row for row, _ in EDGE_CASE_ROWS[:-2]))
    deduped_df = drop_near_duplicates(docs_df)
    rows = deduped_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter([1, 2, 3, 4, None, 5, 7])
    assert deduped_df.columns == docs_df.columns and has_extra_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert similar_groups(make_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_corpus(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = brute_force(dict(zip(*table.to_pydict().values())))
    assert sorted(jobs.jaccard_join(spark, data_dir).collect()) == expected
