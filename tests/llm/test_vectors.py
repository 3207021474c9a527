"""Test nearest-neighbour search and embedding deduplication against brute-force references."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from changeflow.llm import jobs
from changeflow.llm.embedding_dedup import CollisionPlan, find_near_duplicate_vectors
from changeflow.llm.neighbours import ForestPlan, nearest_neighbours
from changeflow.llm.projection_forest import build_forest
from tests.llm.corpus import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    make_df,
    reference_connected_components,
)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(rows: list, vectors: np.ndarray, query_ids: range) -> float:
    """Validate the query IDs, ranks and distances in the search results and return recall@10."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(query_ids)
    for query_id, neighbours in rows_by_query.items():
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        distances[query_id] = np.inf
        assert [row.rank for row in neighbours] == list(range(1, 11))
        ranking = [(row.score, row.vec_id) for row in neighbours]
        assert ranking == sorted(
            {(distances[row.vec_id], row.vec_id) for row in neighbours}
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / 10 / len(query_ids)


def test_traversal_starts_at_query_leaves_and_visits_each_leaf_once():
    vectors = np.random.default_rng(0).normal(size=(400, 8))
    forest = build_forest(vectors, trees=3, min_leaf=11, seed=0)
    leaves = forest.leaves_of(vectors)
    visited = list(forest.nearest_leaves(vectors[7]))
    assert min(Counter(leaves.ravel()).values()) >= 11
    assert set(visited[:3]) == set(leaves[7]) and sorted(visited) == list(
        np.unique(leaves)
    )


def test_recall_holds_for_queries_and_rows_outside_training_sample(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(size=(334, 24)) / 1000
    df = make_df(
        spark, ((n, vector, 0) for n, vector in enumerate(vectors)), EMBEDDING_SCHEMA
    )
    plan = ForestPlan(leaf_size=32, fit_rows=800, calibration_queries=40, block_size=25)
    neighbours = nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), plan=plan
    ).collect()
    assert compute_recall(neighbours, vectors, range(0, 3000, 20)) >= 0.9


def test_search_job_schema_and_recall_on_sample_embeddings(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result_df = jobs.run_neighbour_search(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        compute_recall(result_df.collect(), vectors, range(0, len(vectors), 100)) >= 0.9
    )


def test_search_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1, 0]), (2, [1, 3]), (1, [4, 0]), (1, [4, 0]), (3, [1, 0])]
    invalid_rows = [(None, [1, 0]), (4, [1, 0, 0]), *enumerate(INVALID_VECTORS, 10)]
    df = make_df(
        spark, ((*row, None) for row in valid_rows + invalid_rows), EMBEDDING_SCHEMA
    )
    result_df = nearest_neighbours(df, df.where("vec_id = 0 OR vec_id > 3"))
    assert sorted(result_df.collect()) == [
        (0, 1, 3, 0.0),
        (0, 2, 1, 3.0),
        (0, 3, 2, 3.0),
    ]
    assert nearest_neighbours(df, df.limit(0)).collect() == []


def test_lsh_meets_target_recall_at_similarity_threshold():
    rng = np.random.default_rng(2)
    plan = CollisionPlan(recall=0.98)
    vectors = l2_normalize(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    near_duplicates = 0.98 * vectors + np.sqrt(1 - 0.98**2) * orthogonal
    passes_filter = plan.collisions(vectors, near_duplicates) >= plan.min_collisions
    shares_bucket = (plan.cells(vectors, 10) == plan.cells(near_duplicates, 10)).any(
        axis=1
    )
    assert (np.diag(passes_filter) & shares_bucket).mean() >= 0.97
    assert passes_filter.sum() < 1.05 * len(vectors)


@pytest.mark.parametrize(
    "plan", [CollisionPlan(), CollisionPlan(cell_size=40, tile_size=60)]
)
def test_embedding_dedup_matches_brute_force_across_bucket_sizes(spark, plan):
    rng = np.random.default_rng(3)
    centres = l2_normalize(rng.normal(size=(150, 32)))[
        np.minimum(rng.integers(220, size=900), 149)
    ]
    vectors = (centres + rng.normal(size=(900, 32)) * 0.027) * rng.uniform(
        1, 9, (900, 1)
    )
    vectors[:60] = vectors[60]
    labels = rng.integers(2, size=900)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        range(900), np.argwhere(adjacency).tolist()
    )
    df = make_df(spark, zip(range(900), vectors, labels), EMBEDDING_SCHEMA)
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(900)
    ]
    assert sorted(find_near_duplicate_vectors(df, plan).collect()) == expected


def test_embedding_dedup_handles_edge_case_rows(spark):
    cases = [
        *[((1, [1.0, 2.0], 0), (3, 1, True))] * 2,
        ((2, [1e300, 2e300], 0), (3, 1, False)),
        ((None, [1e-300, 2e-300], 0), (3, 1, False)),
        ((3, [1.0, 2.0], 1), (0, 3, True)),
        ((4, [1.0, 2.0, 0.0], 0), (0, 4, True)),
        *(((n, [1.0, 2.0], None), (0, n, True)) for n in (5, 6)),
        *(
            ((n, vector, 0), (0, n, True))
            for n, vector in enumerate(INVALID_VECTORS * 2, 10)
        ),
    ]
    actual = find_near_duplicate_vectors(
        make_df(spark, (row for row, _ in cases), EMBEDDING_SCHEMA)
    ).collect()
    assert Counter(actual) == Counter((row[0], *expected) for row, expected in cases)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], EMBEDDING_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).collect() == []
    assert find_near_duplicate_vectors(empty_df).collect() == []
