"""Similarity search within one tile of the Jaccard join. A task holds one tile at a time.

Each row of a tile is a shingle set: its ``doc``, its known ``component``, its full ``size`` and the
``shingles`` it shares with other sets. Two flags mark whether the row is added to the index
(``indexed``), probes it (``searches``) or both.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from changeflow.llm.divide_skip import InvertedIndex
from changeflow.llm.ragged import from_arrow, parent_indices
from changeflow.llm.shingles import Similarity


def find_spanning_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return an edge from each component to the lowest-keyed one connected to it in the tile."""
    tile = _sort_for_search(tile)
    components, keys = _factorize_keys(tile["component"])
    roots = np.arange(len(keys))
    for row, matched_row, _ in _iter_similar_pairs(tile, components, similarity):
        new_root, old_root = sorted(components[[row, matched_row]])
        components[components == old_root] = new_root
        roots[roots == old_root] = new_root
    merged = np.flatnonzero(roots != np.arange(len(keys)))
    return pa.table({"node": keys.take(merged), "root": keys.take(roots[merged])})


def find_all_similar_pairs(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return all similar pairs between a probe set and an earlier indexed set."""
    tile = _sort_for_search(tile)
    docs = tile["doc"]
    sizes = np.asarray(tile["size"])
    pairs = list(_iter_similar_pairs(tile, _factorize_keys(docs)[0], similarity))
    left, right, overlap = np.array(pairs, np.int64).reshape(-1, 3).T
    jaccard = overlap / (sizes[left] + sizes[right] - overlap)
    return pa.table(
        {"left": docs.take(left), "right": docs.take(right), "jaccard": jaccard}
    )


def _factorize_keys(keys: pa.ChunkedArray) -> tuple[np.ndarray, pa.ChunkedArray]:
    """Return order-preserving integer codes for row keys, and the distinct keys indexed by code."""
    values = list(
        zip(
            *(
                field.cast(pa.int64()).fill_null(0).to_pylist()
                for field in keys.flatten()
            )
        )
    )
    row_by_key = {value: row for row, value in enumerate(values)}
    codes = {value: code for code, value in enumerate(sorted(row_by_key))}
    return np.array([codes[value] for value in values]), keys.take(
        [row_by_key[v] for v in codes]
    )


def _sort_for_search(tile: pa.Table) -> pa.Table:
    """Sort rows consistently across tiles: ``stray`` rows last, and likely originals first."""
    shared_ratio = np.diff(from_arrow(tile["shingles"])[1]) / np.asarray(tile["size"])
    return tile.take(
        np.lexsort(
            (_factorize_keys(tile["doc"])[0], -shared_ratio, np.asarray(tile["stray"]))
        )
    )


def _iter_similar_pairs(
    tile: pa.Table, components: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(row, earlier row, overlap)`` for similar sets in different ``components``.

    The caller may merge components in place between results. Pairs within a merged component are
    then skipped.
    """
    sizes = np.asarray(tile["size"])
    is_indexed = np.asarray(tile["indexed"])
    shingles, offsets = from_arrow(tile["shingles"])
    vocabulary, tokens = np.unique(shingles, return_inverse=True)
    record_ids = parent_indices(offsets)
    n_shared = np.diff(offsets)
    index_mask = is_indexed[record_ids]
    index = InvertedIndex(
        tokens[index_mask], record_ids[index_mask], len(vocabulary), len(tile)
    )

    for row in np.flatnonzero(np.asarray(tile["searches"])).tolist():
        min_overlap = similarity.required_overlap(sizes[row], sizes[:row])
        is_eligible = is_indexed[:row] & (
            np.minimum(n_shared[:row], n_shared[row]) >= min_overlap
        )
        candidate_mask = bytearray(
            (is_eligible & (components[:row] != components[row])).tobytes()
        )
        if 1 in candidate_mask:
            query = tokens[offsets[row] : offsets[row + 1]]
            for matched_row, overlap in index.search(
                query, min_overlap, candidate_mask
            ):
                yield row, matched_row, overlap
                np.frombuffer(candidate_mask, bool)[
                    components[:row] == components[row]
                ] = False
