"""Near-duplicate embedding detection using LSH collision counting on one-dimensional projections.

Similar unit vectors have similar projections on almost every random direction. Each projection is
sorted, a window is centred on every vector, and cosine similarity is computed only for pairs that
collide in enough windows (QALSH; Huang, Feng, Zhang, Fang and Ng, 2015).

A window contains a fixed fraction of all vectors, so counting over a whole label would be
quadratic. Vectors are therefore hashed into cells (LSH buckets) of a few hundred by the signs of
additional projections, using as many independent hash tables as the target recall requires.
Collisions are then counted within each cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from changeflow.llm.components import local_connected_components, with_component
from changeflow.llm.documents import KEY_TYPE, digest, row_key
from changeflow.llm.ragged import to_arrow
from changeflow.llm.vectors import is_valid_vector, to_matrix
from changeflow.operators.graphs import merge_stars
from changeflow.session import Materializer, materialized, scratch_tables

_CELL_KEY = ["space", "table", "cell"]
# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
_HALF_WINDOW = 1.5


@dataclass(frozen=True)
class CollisionPlan:
    """LSH parameters that find a pair at ``min_cosine`` with probability ``recall``.

    Recall is higher for closer pairs. The false-negative budget is split evenly between cell
    assignment and collision counting. Cells average at most ``cell_size`` vectors, and those with
    more than ``tile_size`` are split into tiles. Each hash table shuffles a copy of the vectors,
    and larger inputs need more tables, so only ``tables_per_pass`` are searched at a time. This
    bounds disk usage without affecting the result.
    """

    min_cosine: float = 0.98
    recall: float = 0.9999
    projections: int = 32
    cell_size: int = 512
    tile_size: int = 1024
    tables_per_pass: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.min_cosine < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "min_cosine and recall must be inside 0 to 1, and projections 1 to 255"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that meets the recall target, from the binomial CDF."""
        n = self.projections
        p = math.erf(_HALF_WINDOW / math.sqrt(2))
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= (1 - self.recall) / 2 for prob in cdf)

    def tables(self, n_bits: int) -> int:
        """Return the number of tables needed to meet the recall target with ``n_bits`` per hash."""
        same_cell_prob = (1 - math.acos(self.min_cosine) / math.pi) ** n_bits
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-same_cell_prob))
            if n_bits
            else 1
        )

    def cells(self, vectors: np.ndarray, n_bits: int) -> np.ndarray:
        """Return each vector's cell id in each hash table."""
        shape = (vectors.shape[1], self.tables(n_bits), n_bits)
        hyperplanes = np.random.default_rng([self.seed, 1]).standard_normal(shape)
        return (np.tensordot(vectors, hyperplanes, 1) > 0) @ (1 << np.arange(n_bits))

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """For each pair, count the projections where the target falls in the query's window."""
        shape = (self.projections, queries.shape[1])
        directions = np.random.default_rng([self.seed, 0]).standard_normal(shape)
        half_width = _HALF_WINDOW * math.sqrt(2 - 2 * self.min_cosine)
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        rank = np.empty(len(targets), np.min_scalar_type(len(targets)))
        for centres, values in zip(directions @ queries.T, directions @ targets.T):
            order = np.argsort(values)
            rank[order] = np.arange(len(targets))
            window = np.searchsorted(
                values[order], [centres - half_width, centres + half_width]
            )
            start, end = window.astype(rank.dtype)[:, :, None]
            counts += (start <= rank) & (rank < end)
        return counts


def find_near_duplicate_vectors(
    vectors: DataFrame, plan: CollisionPlan = CollisionPlan()
) -> DataFrame:
    """Link ``embedding`` vectors that share a ``label`` and meet the cosine similarity threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    Rows with a null label are never linked, nor are vectors that are null, empty or zero or contain
    a null or non-finite element. Vectors of different dimensions are not compared. Duplicate rows
    are linked to each other. Rows with a null id are included, but ``component_id`` is null only if
    the component has no other id.
    """
    vector = col("embedding")
    is_eligible = col("label").isNotNull() & is_valid_vector(vector)
    rows = vectors.select(
        row_key("vec_id", "label", "embedding").alias("row"),
        when(is_eligible, digest("label", vector)).alias("value"),
        struct("label", size(vector).alias("length")).alias("space"),
        vector.alias("vector"),
    )
    with scratch_tables(vectors.sparkSession, "embedding-dedup") as materialize:
        distinct = rows.where(col("value").isNotNull()).groupBy(
            "value", "space", "vector"
        )
        distinct = materialize(
            distinct.agg(F.min("row").alias("node"), count("*").alias("copies"))
        )
        links = _find_links(distinct, plan, materialize)

        stars = merge_stars(links.select("node", "root"), materialize)
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = distinct.select("value", "node", "copies").join(degrees, "node", "left")
        joined = rows.join(with_component(nodes, "node", stars), "value", "left")
        component = coalesce("component", "row")["id"]
        n_links = zeroifnull("n_links") + zeroifnull(col("copies") - 1)
        result = joined.select(
            col("row.id").alias("vec_id"),
            n_links.alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("row.id")).alias("kept"),
        )
        return materialized(result, "vector-groups")


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    matrix = to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _find_links(
    vectors: DataFrame, plan: CollisionPlan, materialize: Materializer
) -> DataFrame:
    """Run :func:`_find_tile_links` on every tile, freeing shuffle files between passes."""
    n_bits = greatest(ceil(log2(count("*") / plan.cell_size)), lit(0))
    spaces = materialize(vectors.groupBy("space").agg(n_bits.alias("bits")))
    n_tables = plan.tables(spaces.agg(F.max("bits")).first()[0] or 0)
    bucketed = _assign_cells(
        vectors.drop("value").join(spaces, "space"), plan, materialize
    )
    n_blocks = ceil(count("*") / plan.tile_size).alias("blocks")
    oversized_cells = materialize(
        bucketed.groupBy(*_CELL_KEY).agg(n_blocks).where("blocks > 1")
    )

    def run_pass(first_table: int) -> DataFrame:
        in_pass = col("table").between(
            first_table, first_table + plan.tables_per_pass - 1
        )
        tiles = _assign_tiles(bucketed.where(in_pass), oversized_cells).groupBy(
            *_CELL_KEY, "tile"
        )
        schema = f"node {KEY_TYPE}, root {KEY_TYPE}, n_links long"
        return materialize(
            tiles.applyInArrow(lambda tile: _find_tile_links(tile, plan), schema)
        )

    return reduce(
        DataFrame.unionByName, map(run_pass, range(0, n_tables, plan.tables_per_pass))
    )


def _assign_cells(
    vectors: DataFrame, plan: CollisionPlan, materialize: Materializer
) -> DataFrame:
    """Return one row per vector and ``table``, with its ``cell`` and cells in ``earlier`` tables."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack([batch["bits"], batch["vector"].value_lengths()])
            for shape in np.unique(shapes, axis=0):
                sub_batch = batch.filter((shapes == shape).all(axis=1))
                cells = plan.cells(
                    _rescale_vectors(sub_batch["vector"])[0], int(shape[0])
                )
                offsets = np.arange(len(cells) + 1) * cells.shape[1]
                yield sub_batch.append_column("cells", to_arrow(cells.ravel(), offsets))

    bucketed = materialize(
        vectors.mapInArrow(hash_batches, f"{vectors.schema.toDDL()}, cells array<long>")
    )
    bucketed = bucketed.select("*", posexplode("cells").alias("table", "cell"))
    return bucketed.withColumn("earlier", F.slice("cells", 1, col("table"))).drop(
        "cells", "bits"
    )


def _assign_tiles(bucketed: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Split oversized cells into blocks and assign a ``tile`` to each pair of blocks in a cell."""
    bucketed = bucketed.join(oversized_cells, _CELL_KEY, "left").fillna({"blocks": 1})
    bucketed = bucketed.withColumn("block", pmod(xxhash64("node"), col("blocks")))

    def build_tile_key(other_block: Column) -> Column:
        return sort_array(array("block", other_block))

    tiles = transform(sequence(lit(0), col("blocks") - 1), build_tile_key)
    return bucketed.withColumn("tile", explode(tiles)).drop("blocks")


def _find_tile_links(tile: pa.Table, plan: CollisionPlan) -> pa.Table:
    """Return each linked vector in a tile with its local link count and component ``root``."""
    query_block, target_block = tile["tile"][0].as_py()
    block_ids = np.asarray(tile["block"])
    copies = np.asarray(tile["copies"])
    queries = np.flatnonzero(block_ids == query_block)
    targets = np.flatnonzero(block_ids == target_block)

    # Count each pair once: in one direction, and only in the first table where it shares a cell.
    candidates = (queries[:, None] < targets) | (query_block != target_block)
    for cells in to_matrix(tile["earlier"]).T:
        candidates &= cells[queries, None] != cells[targets]
    queries, targets, candidates = _prune_candidate_matrix(queries, targets, candidates)

    matrix, norms = _rescale_vectors(tile["vector"])
    normalized = matrix / norms[:, None]
    candidates &= (
        plan.collisions(normalized[queries], normalized[targets]) >= plan.min_collisions
    )
    queries, targets, candidates = _prune_candidate_matrix(queries, targets, candidates)

    cosines = (
        matrix[queries] @ matrix[targets].T / np.outer(norms[queries], norms[targets])
    )
    query_idx, target_idx = np.nonzero(candidates & (cosines >= plan.min_cosine))
    left = queries[query_idx]
    right = targets[target_idx]
    n_links = np.bincount(left, copies[right], len(tile))
    n_links += np.bincount(right, copies[left], len(tile))
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "node": tile["node"].take(linked),
            "root": tile["node"].take(
                local_connected_components(len(tile), left, right)[linked]
            ),
            "n_links": n_links[linked].astype(np.int64),
        }
    )


def _prune_candidate_matrix(
    queries: np.ndarray, targets: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the queries (rows) and targets (columns) that are not in any candidate pair."""
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    return queries[row_mask], targets[column_mask], candidates[row_mask][:, column_mask]
