"""Cross-document substring deduplication using partitioned suffix trees.

The suffix tree of a corpus is far larger than the corpus, but the subtrees under different prefixes
are independent (ERA; Mansour, Allam, Skiadopoulos and Kalnis, 2011). The algorithm has four steps:

1. Prune suffixes that cannot be part of a long repeat, and merge duplicates into a single leaf.
2. Extend prefixes until the suffixes under each one fit in a task's memory.
3. Build each subtree from its sorted suffixes and their longest common prefix (LCP) lengths. An
   internal node ``window`` words deep is a repeat, and its leaves identify the earliest document.
4. Merge each document's repeated windows into maximal spans and remove them.

Trees are truncated at ``window`` words, and their edges are labelled with 64-bit hashes of word
n-grams, so each suffix is stored as a few integers rather than as text.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    least,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from changeflow.llm.batches import iter_slices, to_utf8_bytes, rebatch_by_key
from changeflow.llm.documents import (
    KEY_TYPE,
    apply_decisions,
    select_keyed_texts,
    with_text,
)
from changeflow.llm.ragged import (
    from_arrow,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_arrow,
)
from changeflow.llm.words import build_word_hashes
from changeflow.session import Materializer, materialized, scratch_tables

_PREFIX_LENGTHS = 4
_SPAN_ARROW_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_ARROW_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_spans", pa.list_(_SPAN_ARROW_TYPE)),
    ]
)
_RESULT_TYPE = (
    "struct<text: string, n_words: long, n_removed: long,"
    " removed_spans: array<struct<start: long, end: long>>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, max_subtree_leaves: int = 200_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ID.

    Sequences are matched exactly against the original input, ignoring whitespace between words.

    Returns every row of ``docs`` with the deduplicated ``text``, ``n_words``, ``n_removed`` and
    ``removed_spans`` (maximal ranges of word indices, end exclusive). Remaining words keep their
    spacing. A null text stays null and has no words. Rows with the same ID are not deduplicated
    against each other, and rows with a null ID are excluded from matching.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = select_keyed_texts(docs).where(col("doc.id").isNotNull())
    with scratch_tables(docs.sparkSession, "substring-dedup") as materialize:
        segments = _filter_shared_minimizers(
            _segment_by_minimizer(texts, window), materialize
        )
        distinct_segments = materialize(_deduplicate_segments(segments))
        leaves = materialize(_build_suffix_leaves(distinct_segments, texts, window))
        subtrees = _partition_by_prefix(
            leaves, len(_edges(window)), max_subtree_leaves, materialize
        )
        repeats = (
            subtrees.repartition("subtree")
            .sortWithinPartitions("subtree")
            .mapInArrow(
                _find_repeated_leaves, "stretch long, offset int, first_doc long"
            )
        )
        repeat = struct("offset", "first_doc")
        repeats = repeats.groupBy("stretch").agg(collect_list(repeat).alias("repeats"))
        repeats = materialize(
            repeats.join(distinct_segments, "stretch").select(
                "anchor", "content", "repeats"
            )
        )
        removals = materialized(
            _group_repeats_by_document(segments, repeats), "repeated-windows"
        )

    @arrow_udf(_RESULT_TYPE)
    def remove_repeats(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, starts in batches:
            for chunk in iter_slices(batch):
                rows = zip(
                    batch[chunk].cast(pa.large_binary()).to_pylist(), starts[chunk]
                )
                yield pa.array(
                    [
                        _remove_repeated_windows(text, doc_starts.values, window)
                        for text, doc_starts in rows
                    ],
                    _RESULT_ARROW_TYPE,
                )

    text = col("text").cast("string")
    return apply_decisions(
        docs, removals, lambda decision: remove_repeats(text, decision["starts"])
    )


def _edges(window: int) -> list[tuple[int, int]]:
    """Return the word range of each edge in a suffix's path. Each doubles the prefix length."""
    return list(
        pairwise(sorted({0, *(window >> level for level in range(_PREFIX_LENGTHS))}))
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` values."""
    argmin, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        argmin = np.where(values[step:] < values[:-step], argmin[step:], argmin[:-step])
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return argmin


def _segment_by_minimizer(texts: DataFrame, window: int) -> DataFrame:
    """Group each document's consecutive suffixes into segments that share a minimizer.

    A suffix's minimizer (``anchor``) is the n-gram with the smallest hash in its first ``window``
    words, so suffixes that match on those words have the same minimizer. ``content`` is the hash
    of all words covered by a segment's windows.
    """
    ngram_size = max(1, window // 4)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in iter_slices(batch["text"])
        ):
            rolling_hash, offsets = build_word_hashes(to_utf8_bytes(rows["text"]))
            suffixes = concat_ranges(
                offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
            )
            ngram_hashes = rolling_hash.of(
                np.arange(offsets[-1] - ngram_size + 1), ngram_size
            )
            minimizer_idx = _sliding_argmin(ngram_hashes, window - ngram_size + 1)[
                suffixes
            ]
            runs = run_offsets(minimizer_idx)
            starts, sizes = suffixes[runs[:-1]], np.diff(runs)
            row_idx = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.record_batch(
                {
                    "doc": rows["doc"].take(row_idx),
                    "anchor": ngram_hashes[minimizer_idx[runs[:-1]]],
                    "content": rolling_hash.of(starts, sizes + window - 1),
                    "start": (starts - offsets[row_idx]).astype(np.int32),
                    "size": sizes.astype(np.int32),
                }
            )

    return texts.mapInArrow(
        build_segments,
        f"doc {KEY_TYPE}, anchor long, content long, start int, size int",
    )


def _filter_shared_minimizers(
    segments: DataFrame, materialize: Materializer
) -> DataFrame:
    """Drop segments whose minimizer occurs in only one document, as no repeat can start in them."""
    with scratch_tables(segments.sparkSession, "stretches") as materialize_temp:
        segments = materialize_temp(segments)
        is_shared = (F.min("doc.id") < F.max("doc.id")).alias("shared")
        shared_minimizers = materialize_temp(
            segments.groupBy("anchor").agg(is_shared).where("shared")
        )
        return materialize(segments.join(shared_minimizers, "anchor", "left_semi"))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return each distinct segment's ID (``stretch``), ``first`` occurrence and last document."""
    distinct_segments = segments.groupBy("anchor", "content").agg(
        F.min(struct("doc", "start", "size")).alias("first"),
        F.max("doc.id").alias("last_doc"),
    )
    return distinct_segments.withColumn("stretch", monotonically_increasing_id())


def _build_suffix_leaves(
    distinct_segments: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Build one leaf per suffix of each segment, with its ``path`` and first and last document."""
    segment = struct("stretch", "last_doc", "first.start", "first.size")
    segments_by_doc = distinct_segments.groupBy("first.doc").agg(
        collect_list(segment).alias("stretches")
    )
    edges = _edges(window)

    def build_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in iter_slices(batch["text"])
        ):
            rolling_hash, offsets = build_word_hashes(to_utf8_bytes(rows["text"]))
            fields = map(np.asarray, rows["stretches"].flatten().flatten())
            segment_id, last_doc, start, size = fields
            row_idx = np.repeat(np.arange(len(rows)), rows["stretches"].value_lengths())
            suffixes = concat_ranges(offsets[row_idx] + start, size)
            paths = np.column_stack(
                [rolling_hash.of(suffixes + a, b - a) for a, b in edges]
            )
            yield pa.record_batch(
                {
                    "stretch": np.repeat(segment_id, size),
                    "offset": concat_ranges(np.zeros_like(size), size).astype(np.int32),
                    "first_doc": np.repeat(np.asarray(rows["id"])[row_idx], size),
                    "last_doc": np.repeat(last_doc, size),
                    "path": to_arrow(
                        paths.ravel(), np.arange(len(paths) + 1) * len(edges)
                    ),
                }
            )

    schema = "stretch long, offset int, first_doc long, last_doc long, path array<long>"
    return (
        with_text(segments_by_doc, texts)
        .select("doc.id", "text", "stretches")
        .mapInArrow(build_leaves, schema)
    )


def _partition_by_prefix(
    leaves: DataFrame, levels: int, max_leaves: int, materialize: Materializer
) -> DataFrame:
    """Assign each leaf a ``subtree`` key from its shortest prefix with at most ``max_leaves`` leaves.

    A full path that still exceeds the limit is a single node. Its earliest document is computed
    along with the count, so its key can be salted to spread the leaves across tasks.
    """
    leaves = leaves.withColumn("subtree", col("path")[0])
    pending_leaves = leaves
    for level in range(1, levels + 1):
        counts = pending_leaves.groupBy("subtree").agg(
            count("*").alias("n"), F.min("first_doc").alias("earliest")
        )
        oversized = materialize(counts.where(col("n") > max_leaves))
        if oversized.isEmpty():
            break
        leaves = leaves.join(oversized, "subtree", "left")
        if level < levels:
            subkey = col("path")[level]
        else:
            subkey = pmod(xxhash64("stretch", "offset"), ceil(col("n") / max_leaves))
            leaves = leaves.withColumn("first_doc", least("first_doc", "earliest"))
        is_oversized = col("n").isNotNull()
        partition_key = when(is_oversized, xxhash64("subtree", subkey)).otherwise(
            col("subtree")
        )
        leaves = leaves.withColumn("subtree", partition_key)
        pending_leaves = leaves.where(is_oversized)
        leaves = leaves.drop("n", "earliest")
    return leaves


def _find_full_depth_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf sort order and the full-depth nodes of the tree over ``paths``.

    A node's leaves are contiguous in sorted order, and its depth is the minimum LCP length among
    them. Nodes are therefore returned as offsets into the sorted leaves.
    """
    order = np.lexsort(paths.T[::-1])
    sorted_paths = paths[order]
    lcp_lengths = np.cumprod(sorted_paths[1:] == sorted_paths[:-1], axis=1).sum(axis=1)
    node_boundaries = np.flatnonzero(lcp_lengths < paths.shape[1]) + 1
    return order, np.concatenate([[0], node_boundaries, [len(paths)]])


def _find_repeated_leaves(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the leaves that occur after the earliest document of their full-depth node."""
    for leaves in rebatch_by_key(batches, "subtree"):
        order, node_offsets = _find_full_depth_nodes(
            from_arrow(leaves["path"])[0].reshape(len(leaves), -1)
        )
        node_first_doc = np.minimum.reduceat(
            np.asarray(leaves["first_doc"])[order], node_offsets[:-1]
        )
        first_doc = node_first_doc[parent_indices(node_offsets)]
        is_repeated = first_doc < np.asarray(leaves["last_doc"])[order]
        repeats = leaves.select(["stretch", "offset"]).take(order[is_repeated])
        yield from repeats.append_column(
            "first_doc", pa.array(first_doc[is_repeated])
        ).to_batches()


def _group_repeats_by_document(segments: DataFrame, repeats: DataFrame) -> DataFrame:
    """Collect each document's ``starts``: word indices of windows seen in an earlier document."""
    earlier_matches = F.filter(
        "repeats", lambda repeat: repeat["first_doc"] < col("doc.id")
    )
    starts = transform(earlier_matches, lambda repeat: col("start") + repeat["offset"])
    matches = segments.join(repeats, ["anchor", "content"]).select(
        "doc", starts.alias("starts")
    )
    return matches.groupBy("doc").agg(flatten(collect_set("starts")).alias("starts"))


def _remove_repeated_windows(
    text: bytes | None, starts: pa.Array | None, window: int
) -> tuple:
    """Remove the windows at ``starts`` and return ``(text, n_words, n_removed, removed_spans)``."""
    n_words = len((text or b"").split())
    if not starts:
        return text, n_words, 0, []
    starts = np.sort(np.asarray(starts))
    has_gap = np.diff(starts) > window
    span_starts = starts[np.append(True, has_gap)]
    span_ends = starts[np.append(has_gap, True)] + window

    data = np.frombuffer(text, np.uint8)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    word_offsets = np.append(
        np.flatnonzero(~is_space & np.append(True, is_space[:-1])), len(text)
    )
    deduped_text = b"".join(
        text[a:b]
        for a, b in zip(
            [0, *word_offsets[span_ends]], [*word_offsets[span_starts], len(text)]
        )
    )
    spans = list(zip(span_starts.tolist(), span_ends.tolist()))
    deduped_text = deduped_text.rstrip() if span_ends[-1] == n_words else deduped_text
    return deduped_text, n_words, int((span_ends - span_starts).sum()), spans
