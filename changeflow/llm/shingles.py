"""Word shingle sets and the overlap bounds implied by a Jaccard similarity threshold."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from changeflow.llm.batches import to_utf8_bytes
from changeflow.llm.ragged import (
    offsets_from_lengths,
    concat_ranges,
    run_offsets,
    to_arrow,
)
from changeflow.llm.words import build_word_hashes

SKETCH_TYPE = (
    "struct<digest: binary, size: long, sample: array<long>, sample_overlap: long>"
)

# Samples exceed the minimum length for prefix filtering by one shingle per this many in the set.
_SHINGLES_PER_EXTRA = 20


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over sets of ``words``-word shingles.

    A text with fewer words forms a single shingle. Only ASCII letters are lowercased.
    Shingles are compared by their 64-bit hashes.
    """

    percent: int = 80
    words: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.words > 0):
            raise ValueError("percent must be from 1 to 100, and words positive")

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with any similar set, which is also that set's minimum size."""
        return -(-size * self.percent // 100)

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the overlap that sets of the given sizes need to meet the threshold."""
        return -(-(size + other_sizes) * self.percent // (100 + self.percent))

    def sets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingle hashes in ascending order."""
        return _to_list_array(self._sets(texts))

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each shingle set's ``digest``, ``size`` and a ``sample`` of its smallest hashes.

        The sample is a prefix longer than the number of shingles a similar set can lack. It thus
        contains the smallest shared hashes, and ``sample_overlap`` of those appear in both samples.
        """
        shingle_sets = self._sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        min_overlap = self.least_overlap(sizes)
        prefix_lengths = sizes - min_overlap + self._extra(sizes)
        fields = {
            "digest": pa.array(
                [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
            ),
            "size": sizes,
            "sample": _to_list_array(
                [
                    shingles[:length]
                    for shingles, length in zip(shingle_sets, prefix_lengths)
                ]
            ),
            "sample_overlap": self._extra(min_overlap),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _extra(self, size: np.ndarray) -> np.ndarray:
        return np.minimum(1 + size // _SHINGLES_PER_EXTRA, self.least_overlap(size))

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        rolling_hash, offsets = build_word_hashes(
            text.lower() for text in to_utf8_bytes(texts)
        )
        n_words = np.diff(offsets)
        lengths = np.minimum(n_words, self.words)
        counts = n_words - lengths + (n_words > 0)
        shingles = rolling_hash.of(
            concat_ranges(offsets[:-1], counts), np.repeat(lengths, counts)
        )
        sorted_shingles = map(
            np.sort, np.split(shingles, offsets_from_lengths(counts)[1:-1])
        )
        return [values[run_offsets(values)[:-1]] for values in sorted_shingles]


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_arrow(
        np.concatenate(arrays), offsets_from_lengths([len(values) for values in arrays])
    )
