"""Approximate nearest neighbour search using a random-projection forest with exact reranking.

The forest is fitted on a bounded sample and stores only the space partitioning. Spark partitions
vectors by leaf and routes each query to the leaves it probes, so no task holds the full index.
The probe count depends on the data and is calibrated against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from changeflow.llm.batches import apply_in_slices
from changeflow.llm.projection_forest import Forest, build_forest
from changeflow.llm.ragged import parent_indices, run_offsets, to_arrow
from changeflow.llm.sampling import bounded_sample
from changeflow.llm.vectors import is_valid_vector, to_matrix
from changeflow.session import materialized, scratch_tables

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_DISTANCES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class ForestPlan:
    """Index build and search parameters.

    Trees are fitted on at most ``fit_rows`` vectors, targeting ``leaf_size`` vectors per leaf. The
    probe count is calibrated to reach ``recall`` on at most ``calibration_queries`` queries.
    Leaves with more than ``block_size`` vectors are split into blocks, all of which are searched.
    """

    trees: int = 4
    leaf_size: int = 128
    recall: float = 0.96
    fit_rows: int = 32_768
    calibration_queries: int = 128
    block_size: int = 4096
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, plan: ForestPlan = ForestPlan()
) -> DataFrame:
    """Find each query's ``k`` nearest ``vectors``, excluding those with the query's id.

    Both DataFrames need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``, the exact Euclidean distance. Ties are broken by the smaller id.

    Rows are dropped if the id is null, or if the vector is null or zero, has a null or non-finite
    component, or does not have the most common dimension. Identical rows are deduplicated. Distinct
    vectors with the same id are separate candidates; as queries, they share one result list.
    """
    spark = vectors.sparkSession
    vectors = _select_valid_vectors(vectors)
    queries = _select_valid_vectors(queries)
    dim_counts = vectors.groupBy(size("vector").alias("length")).count()
    most_common_dim = dim_counts.sort(desc("count"), "length").first()
    if most_common_dim is None:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    has_expected_dim = size("vector") == most_common_dim.length
    with scratch_tables(spark, "neighbours") as materialize:
        # Ties are broken by id, so only the first k + 1 duplicates of a vector can be in a result.
        duplicate_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
        corpus = (
            vectors.where(has_expected_dim)
            .distinct()
            .withColumn("copy", duplicate_rank)
        )
        corpus = materialize(corpus.where(col("copy") <= k + 1).drop("copy"))
        queries = materialize(queries.where(has_expected_dim).distinct())
        forest = _fit_forest(corpus, k, plan)
        index = materialize(corpus.withColumn("leaves", _assign_leaves(forest)))
        n_probes = _estimate_probe_count(forest, index, queries, k, plan)
        candidates = _search_index(
            index,
            queries.withColumn("leaves", _select_probe_leaves(forest, n_probes)),
            k,
            plan,
        )
        return materialized(_rank_candidates(candidates, k), "neighbours")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.where(col("vec_id").isNotNull() & is_valid_vector(col("embedding")))
    return df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )


def _fit_forest(corpus: DataFrame, k: int, plan: ForestPlan) -> Forest:
    n_rows = corpus.count()
    sample = bounded_sample(corpus, struct("id", "vector"), plan.fit_rows, n_rows)
    sample = to_matrix(sample.toArrow()["vector"])
    # Each leaf must be able to supply k results after excluding the query's own row.
    min_leaf_size = max(
        k + 1, round(plan.leaf_size * len(sample) / n_rows / math.sqrt(2))
    )
    return build_forest(sample, plan.trees, min_leaf_size, plan.seed)


def _assign_leaves(forest: Forest) -> Column:
    def assign_batch(vectors: pa.Array) -> pa.Array:
        leaves = forest.leaves_of(to_matrix(vectors))
        return to_arrow(leaves.ravel(), np.arange(len(leaves) + 1) * leaves.shape[1])

    return apply_in_slices(assign_batch, col("vector"), "array<long>")


def _select_probe_leaves(forest: Forest, n_probes: int) -> Column:
    def select_leaves(vectors: pa.Array) -> pa.Array:
        probe_leaves = [
            list(islice(forest.nearest_leaves(query), n_probes))
            for query in to_matrix(vectors)
        ]
        return pa.array(probe_leaves, pa.list_(pa.int64()))

    return apply_in_slices(select_leaves, col("vector"), "array<long>", size=1 << 16)


def _estimate_probe_count(
    forest: Forest, index: DataFrame, queries: DataFrame, k: int, plan: ForestPlan
) -> int:
    """Estimate how many leaves to probe to reach the target recall on a sample of queries."""
    sample = bounded_sample(
        queries, col("id"), plan.calibration_queries, queries.count()
    )
    sample = sample.toArrow()
    if not len(sample):
        return 1

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_exact_knn(sample, batch, k) for batch in batches)

    ground_truth = _rank_candidates(
        index.select("id", "vector").mapInArrow(brute_force_search, _CANDIDATE_SCHEMA),
        k,
    )
    ground_truth = ground_truth.join(index, col("vec_id") == col("id")).select(
        "query_id", "leaves"
    )
    leaf_ranks = {
        query_id: np.argsort([~leaf for leaf in forest.nearest_leaves(query)]) + 1
        for query_id, query in zip(
            sample["id"].to_pylist(), to_matrix(sample["vector"])
        )
    }
    required_probes = [
        leaf_ranks[query_id][np.invert(leaves)].min()
        for query_id, leaves in ground_truth.sort("query_id", "leaves").take(
            len(sample) * k
        )
    ]
    return int(np.quantile(required_probes or [1], plan.recall, method="higher"))


def _search_index(
    index: DataFrame, queries: DataFrame, k: int, plan: ForestPlan
) -> DataFrame:
    """Find each query's nearest candidates in every block of the leaves it probes.

    Only one block of index vectors is buffered at a time; queries are streamed.
    """
    index_rows, query_rows = (
        df.select("id", "vector", explode("leaves").alias("leaf"))
        for df in (index, queries)
    )
    block_counts = ceil(count("*") / plan.block_size).alias("blocks")
    # Safe to broadcast: one row per leaf, which is fewer than trees * fit_rows.
    block_counts = broadcast(index_rows.groupBy("leaf").agg(block_counts))
    index_rows = index_rows.join(block_counts, "leaf").withColumns(
        {"block": pmod(xxhash64("id", "vector"), col("blocks")), "visits": lit(0)}
    )
    query_rows = query_rows.join(block_counts, "leaf").withColumn("visits", lit(1))
    query_rows = query_rows.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_key = (shiftleft("leaf", 32) + col("block")).alias("tile")
    combined = index_rows.unionByName(query_rows).select(
        tile_key, "visits", "id", "vector"
    )

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, index_buffer = None, []
        for batch in batches:
            tiles = np.asarray(batch["tile"])
            is_query = np.asarray(batch["visits"])
            results = []
            for start, stop in pairwise(run_offsets(2 * tiles + is_query).tolist()):
                if tiles[start] != current_tile:
                    current_tile, index_buffer = tiles[start], []
                if not is_query[start]:
                    index_buffer.append(batch[start:stop])
                elif index_buffer:
                    results.append(
                        _exact_knn(
                            batch[start:stop], pa.concat_batches(index_buffer), k
                        )
                    )
            if results:
                yield _top_k_per_query(
                    *map(np.asarray, pa.concat_batches(results).columns), k
                )

    partitioned = combined.repartition("tile").sortWithinPartitions("tile", "visits")
    return partitioned.mapInArrow(rerank, _CANDIDATE_SCHEMA)


def _exact_knn(
    queries: pa.RecordBatch | pa.Table, corpus: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each query's exact ``k`` nearest neighbours in ``corpus``.

    Distances from a matrix product are fast but have rounding error, so they are only used to prune.
    """
    query_ids = np.asarray(queries["id"])
    query_vectors = to_matrix(queries["vector"])
    ids = np.asarray(corpus["id"])
    vectors = to_matrix(corpus["vector"])
    sq_norms = np.square(vectors).sum(axis=1)
    batch_size = max(1, _DISTANCES_PER_BATCH // len(ids))
    candidates = []
    for start in range(0, len(query_vectors), batch_size):
        batch = query_vectors[start : start + batch_size]
        batch_ids = query_ids[start : start + batch_size]
        sq_norm_sums = np.square(batch).sum(axis=1)[:, None] + sq_norms
        is_self_match = batch_ids[:, None] == ids
        approx_sq_dists = np.where(
            is_self_match, np.inf, sq_norm_sums - 2 * batch @ vectors.T
        )
        tolerance = 1e-10 * sq_norm_sums
        kth = min(k, len(ids)) - 1
        upper_bound = np.partition(approx_sq_dists + tolerance, kth, axis=1)[
            :, kth, None
        ]
        query_idx, vec_idx = np.nonzero(
            ~(is_self_match | (approx_sq_dists - tolerance > upper_bound))
        )
        distances = np.sqrt(np.square(batch[query_idx] - vectors[vec_idx]).sum(axis=1))
        candidates.append((batch_ids[query_idx], ids[vec_idx], distances))
    return _top_k_per_query(*map(np.concatenate, zip(*candidates)), k)


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Deduplicate candidates and return the ``k`` nearest for each query."""
    candidates = np.rec.fromarrays(
        [query_ids, ids, scores], names="query_id,vec_id,score"
    )
    candidates = candidates[np.lexsort((ids, scores, query_ids))]
    candidates = candidates[run_offsets(candidates)[:-1]]
    offsets = run_offsets(candidates["query_id"])
    candidates = candidates[
        np.arange(len(candidates)) - offsets[parent_indices(offsets)] < k
    ]
    return pa.record_batch({name: candidates[name] for name in candidates.dtype.names})


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k).distinct()
