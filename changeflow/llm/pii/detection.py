"""Document-level PII detection using regex patterns, plus a CRF for the entities they miss."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from changeflow.llm.batches import apply_in_slices, iter_slices
from changeflow.llm.documents import valid_text, with_fields
from changeflow.llm.pii.crf import SemiCrf, fit_crf
from changeflow.llm.pii.examples import generate_examples
from changeflow.llm.pii.patterns import Span, find_pattern_spans
from changeflow.llm.pii.segments import ENTITY_PREFILTER_PATTERN
from changeflow.llm.ragged import offsets_from_lengths, parent_indices

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})
_DECODE_SLICE_BYTES = 1 << 18


@cache
def default_model() -> SemiCrf:
    """Fit the default model on synthetic lines. Training is deterministic and takes a few seconds.

    The model detects the regex entity kinds, including local and spelled-out forms, plus secrets,
    national ids, IBANs, birth dates, street addresses, and names preceded by a title or label.
    """
    return fit_crf(generate_examples())


def detect_pii(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Scan the full ``text`` of each document and add its PII ``spans`` and ``redacted`` text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``by_pattern`` flag. Spans are sorted by start. Regex matches are always kept, and model spans
    are added unless regex matches fully cover them. Redaction replaces a span with ``[KIND]``.

    Null and empty texts have no spans and are unchanged. Rows are processed independently with no
    shuffle, so ids and duplicates have no effect. Invalid UTF-8 is decoded as U+FFFD.
    """
    model = model or default_model()
    result_type = from_arrow_type(_FINDINGS_TYPE).simpleString()
    return with_fields(
        docs,
        apply_in_slices(lambda texts: scan(texts, model), valid_text(), result_type),
    )


def scan(texts: pa.Array, model: SemiCrf) -> pa.StructArray:
    """Return the ``spans`` and ``redacted`` form of each text. Spans never cross a newline."""
    split_texts = pc.split_pattern(texts.fill_null(""), "\n")
    lines = split_texts.flatten()
    row_offsets = np.asarray(split_texts.offsets)
    row_by_line = parent_indices(row_offsets)
    line_starts = offsets_from_lengths(np.asarray(pc.utf8_length(lines)) + 1)
    candidate_indices = np.flatnonzero(
        np.asarray(pc.match_substring_regex(lines, ENTITY_PREFILTER_PATTERN))
    )

    spans = [[] for _ in range(len(texts))]
    for line_idx, line_spans in zip(
        candidate_indices, _detect_line_spans(lines.take(candidate_indices), model)
    ):
        row = row_by_line[line_idx]
        offset = int(line_starts[line_idx] - line_starts[row_offsets[row]])
        spans[row] += (
            (kind, start + offset, end + offset, by_pattern)
            for kind, start, end, by_pattern in line_spans
        )

    has_pii = pa.array(map(bool, spans), pa.bool_())
    redacted = [
        _redact(texts[row].as_py(), row_spans)
        for row, row_spans in enumerate(spans)
        if row_spans
    ]
    redacted = pc.replace_with_mask(
        texts.cast(pa.string()), has_pii, pa.array(redacted, pa.string())
    )
    return pa.StructArray.from_arrays(
        [pa.array(spans, pa.list_(_SPAN_TYPE)), redacted], fields=_FINDINGS_TYPE
    )


def _detect_line_spans(lines: pa.Array, model: SemiCrf) -> Iterator[list[tuple]]:
    for batch_slice in iter_slices(lines, _DECODE_SLICE_BYTES):
        batch = lines[batch_slice].to_pylist()
        entities = [[] for _ in batch]
        for line_idx, span in model.decode(batch):
            entities[line_idx].append(span)
        yield from map(_combined, batch, entities)


def _combined(line: str, entities: list[Span]) -> list[tuple]:
    pattern_spans = find_pattern_spans(line)
    covered = bytearray(len(line))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    model_spans = [
        (*span, False) for span in entities if 0 in covered[span.start : span.end]
    ]
    return sorted(
        [(*span, True) for span in pattern_spans] + model_spans,
        key=lambda span: span[1],
    )


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
