"""Spark SQL expressions for bounded edit distance and candidate filtering."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    decode,
    get,
    lit,
    regexp_replace,
    shiftleft,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

# The bands for all error levels must fit in one 64-bit word.
MAX_EDITS = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), body)[0]


def _bitwise_or(masks: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two texts is at most ``max_edits``.

    Only the ``2 * max_edits + 1`` central diagonals of the distance matrix matter. A 64-bit word
    stores that band once per error level: bit ``(e, d)`` is set if the processed prefix of ``right``
    is within ``e`` edits of the prefix of ``left`` that is ``d`` characters longer. Each character
    of ``right`` then updates all cells in parallel with a few bit shifts.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    width = 2 * max_edits + 1
    levels = range(max_edits + 1)
    diagonals = {
        d: sum(1 << (errors * width + max_edits + d) for errors in levels)
        for d in range(-max_edits, max_edits + 1)
    }

    def select_diagonals(predicate: Callable[[int], Column]) -> Column:
        return _bitwise_or(
            when(predicate(d), mask).otherwise(0) for d, mask in diagonals.items()
        )

    def apply_deletions(state: Column) -> Column:
        return _bitwise_or(shiftleft(state, errors * (width + 1)) for errors in levels)

    def compute_final_state(chars: Column) -> Column:
        def advance(state: Column, step: Column) -> Column:
            match_mask = select_diagonals(
                lambda d: get(chars, step["at"] + d) == step["char"]
            )
            matched = apply_deletions(state).bitwiseAND(match_mask)
            below_limit = state.bitwiseAND((1 << max_edits * width) - 1)
            replaced = shiftleft(below_limit, width)
            inserted = shiftleft(below_limit, width - 1)
            return when(state == 0, state).otherwise(
                _bitwise_or([matched, replaced, inserted])
            )

        steps = transform(
            _split_characters(right),
            lambda char, pos: struct(char.alias("char"), pos.alias("at")),
        )
        return aggregate(
            steps, lit(1 << max_edits).cast("long"), advance, apply_deletions
        )

    accept_mask = select_diagonals(lambda d: F.length(left) - F.length(right) == d)
    return (
        let(_split_characters(left), compute_final_state).bitwiseAND(accept_mask) != 0
    )


def _split_characters(text: Column) -> Column:
    return when(text == "", array().cast("array<string>")).otherwise(split(text, ""))


def _segment_key(
    text: Column, indexed_length: Column, segment: int, shift: int, n_segments: int
) -> Column:
    start, stop = (
        (indexed_length.cast("long") * i / n_segments).cast("int")
        for i in (segment, segment + 1)
    )
    segment_text = substring(text, start + shift + 1, stop - start)
    return xxhash64(indexed_length, lit(segment), segment_text)


def segment_keys(text: Column, length: Column, max_edits: int) -> Column:
    """Build index keys from ``max_edits + 1`` evenly sized segments, each hashed with ``length``.

    By the pigeonhole principle, at least one segment is unchanged in any text within ``max_edits``.
    """
    n_segments = max_edits + 1
    return array(
        *(_segment_key(text, length, i, 0, n_segments) for i in range(n_segments))
    )


def shifted_keys(text: Column, length: Column, max_edits: int) -> Column:
    """Build the extra probe keys needed to find all similar texts of equal or shorter length.

    These supplement the text's own :func:`segment_keys`. Some unchanged segment ``i`` has at most
    ``i`` edits before it and ``max_edits - i`` after it, so only a few offsets need to be probed.
    """
    keys = [
        _segment_key(text, length - length_diff, i, shift, max_edits + 1)
        for length_diff in range(max_edits + 1)
        for i in range(max_edits + 1)
        for shift in range(-i, i + 1)
        if abs(length_diff - shift) <= max_edits - i and (length_diff or shift)
    ]
    return array(*keys).cast("array<bigint>")


def strands(text: Column, max_edits: int) -> Column:
    """Return the ``hash`` and ``length`` of the text's subsequence for each character class.

    An edit affects at most two of the ``2 * max_edits + 1`` classes, so similar texts share at
    least one subsequence. Replacing a word affects most classes but only one segment, so these
    subsequences distinguish variants of templated text that segments cannot. A character's class is
    determined by its last UTF-8 byte.
    """
    n_classes = 2 * max_edits + 1
    as_bytes = decode(text.cast("binary"), "ISO-8859-1")
    last_bytes = regexp_replace(as_bytes, r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])", "")

    def extract_subsequences(symbols: Column) -> Column:
        char_classes = (
            "".join(rf"\x{b:02X}" for b in range(c, 256, n_classes))
            for c in range(n_classes)
        )
        return array(
            *(regexp_replace(symbols, f"[^{chars}]+", "") for chars in char_classes)
        )

    return transform(
        let(last_bytes, extract_subsequences),
        lambda seq, c: struct(
            xxhash64(c, seq).alias("hash"), F.length(seq).alias("length")
        ),
    )


def passes_char_class_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Cheaply prefilter a pair by its per-class character counts. Similar texts always pass."""
    count_diffs = [
        left[c]["length"] - right[c]["length"] for c in range(2 * max_edits + 1)
    ]
    return sum(map(F.abs, count_diffs)) + F.abs(sum(count_diffs)) <= 2 * max_edits
