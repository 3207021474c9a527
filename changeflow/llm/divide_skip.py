"""T-occurrence search in the inverted index of one block of sets (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np

# Cost of probing a posting list relative to merging it. Probes are cheap because they are vectorized.
_PROBE_COST = 0.001
_PROBES_AT_ONCE = 8192


class InvertedIndex:
    """Maps each token to a sorted posting list of the records that contain it."""

    def __init__(
        self, tokens: np.ndarray, records: np.ndarray, n_tokens: int, n_records: int
    ):
        """Build the index from postings. ``tokens`` and ``records`` hold zero-based ids."""
        self._stride = n_records
        # Append a sentinel key so that every binary search returns an in-bounds index.
        self._keys = np.sort(
            np.append(tokens * n_records + records, n_tokens * n_records)
        )
        self._starts = np.searchsorted(self._keys, np.arange(n_tokens + 1) * n_records)
        self._records = memoryview(self._keys % n_records)

    def search(
        self, tokens: np.ndarray, required: np.ndarray, eligible: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(record, count)`` for each ``eligible`` record meeting its ``required`` overlap.

        Implements DivideSkip: the short posting lists are merged to find candidates that meet a
        reduced threshold, and only those candidates are probed in the long lists. The caller may
        clear flags in ``eligible`` between results to skip those records.
        """
        threshold = int(required[np.frombuffer(eligible, bool)].min())
        lengths = self._starts[tokens + 1] - self._starts[tokens]
        tokens = tokens[np.argsort(-lengths)[: np.count_nonzero(lengths)]]
        if len(tokens) < threshold:
            return
        n_long = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1))
        )
        candidates = self._merge_skip(tokens[n_long:], threshold - n_long, eligible)
        # Start with small batches, since the first match often makes other candidates ineligible.
        batch_size = 1
        while batch := list(islice(candidates, batch_size)):
            records, counts = np.array(batch).T
            for record, count in self._probe(
                tokens[:n_long][::-1], records, counts, required
            ):
                if eligible[record]:
                    yield record, count
            batch_size *= 2

    def _merge_skip(
        self, tokens: np.ndarray, threshold: int, eligible: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Heap-merge posting lists, skipping records that cannot occur in ``threshold`` of them."""
        records = self._records
        list_bounds = zip(
            self._starts[tokens].tolist(), self._starts[tokens + 1].tolist()
        )
        heap = [(records[pos], pos, end) for pos, end in list_bounds]
        heapify(heap)
        while len(heap) >= threshold and (target := eligible.find(1, heap[0][0])) >= 0:
            top_is_eligible = target == heap[0][0]
            target += top_is_eligible
            popped = []
            while heap and heap[0][0] < target:
                popped.append(heappop(heap))
            if len(popped) < threshold:
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = heap[0][0]
            elif top_is_eligible:
                yield target - 1, len(popped)
            for _, pos, end in popped:
                if (pos := bisect_left(records, target, pos, end)) < end:
                    heappush(heap, (records[pos], pos, end))

    def _probe(
        self,
        tokens: np.ndarray,
        records: np.ndarray,
        counts: np.ndarray,
        required: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Binary-search posting lists for ``records``, pruning any that cannot reach ``required``."""
        while len(tokens) and len(records):
            step = max(1, _PROBES_AT_ONCE // len(records))
            keys = tokens[:step, None] * self._stride + records
            counts = counts + (
                self._keys[np.searchsorted(self._keys, keys)] == keys
            ).sum(axis=0)
            tokens = tokens[step:]
            can_match = counts + len(tokens) >= required[records]
            records = records[can_match]
            counts = counts[can_match]
        is_match = counts >= required[records]
        return zip(records[is_match].tolist(), counts[is_match].tolist())
