"""Test PII detection. All addresses, numbers, names and secrets in this file are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from changeflow.llm import jobs
from changeflow.llm.pii import crf
from changeflow.llm.pii.detection import default_model, detect_pii, scan
from changeflow.llm.pii.examples import generate_examples
from tests.llm.corpus import make_df, has_extra_columns

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_matches(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        if kind == "card":
            luhn = sum(
                sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)
            )
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    candidates = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((k, *m.span()) for k, m in candidates if is_valid(k, m[0])),
        key=lambda span: span[1],
    )


def enumerate_labellings(start: int, scores: np.ndarray):
    """Yield every labelling of the tokens from ``start`` on, as ``(end, start, kind)`` segments."""
    n_tokens, max_length, n_kinds = scores.shape
    if start == n_tokens:
        yield []
        return
    yield from enumerate_labellings(start + 1, scores)
    for end in range(start + 1, min(start + max_length, n_tokens) + 1):
        for suffix in enumerate_labellings(end, scores):
            yield from ([(end, start, kind), *suffix] for kind in range(n_kinds))


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(6, 3, 2))
    transitions = rng.normal(size=(2, 2))
    scores[np.add.outer(np.arange(6), np.arange(3)) >= 6] = -np.inf
    paths = list(enumerate_labellings(0, scores))
    segment_masks = np.zeros((len(paths), *scores.shape), bool)
    transition_counts = np.zeros((len(paths), 2, 2))
    for i, path in enumerate(paths):
        for (end, start, kind), next_segment in zip(path, [*path[1:], None]):
            segment_masks[i, start, end - start - 1, kind] = True
            if next_segment and next_segment[1] == end:
                transition_counts[i, kind, next_segment[2]] += 1
    weights = np.exp(
        [
            scores[m].sum() + (transitions * c).sum()
            for m, c in zip(segment_masks, transition_counts)
        ]
    )

    valid_indices = np.argwhere(np.isfinite(scores)).tolist()
    segments = [
        (start + n + 1, start, kind, scores[start, n, kind])
        for start, n, kind in valid_indices
    ]
    assert crf.viterbi_decode(segments, transitions) == paths[weights.argmax()]

    start, length_idx = np.nonzero(np.isfinite(scores[:, :, 0]))
    marginals = crf.compute_marginals(
        np.exp(scores[:, :, None]), np.exp(transitions), (start, length_idx, 0 * start)
    )
    assert marginals[0] == pytest.approx(
        np.average(segment_masks, 0, weights)[start, length_idx]
    )
    assert marginals[1] == pytest.approx(np.average(transition_counts, 0, weights))


def test_pattern_spans_match_reference_regexes():
    rng = Random(0)
    fragments = [
        *"@..+-( \n%é😀0",
        "a",
        "x.y",
        "1.2",
        "25",
        "256",
        "0007",
        "4111 1111",
        "424242424242",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(6000)]
    detected = scan(pa.array(texts), default_model()).field("spans").to_pylist()
    actual = [
        [(s["kind"], s["start"], s["end"]) for s in spans if s["by_pattern"]]
        for spans in detected
    ]
    assert actual == list(map(plain_matches, texts))
    assert {span[0] for spans in actual for span in spans} == set(PATTERNS)


def test_exact_span_precision_and_recall_on_held_out_lines():
    examples = generate_examples(1500, seed=99)
    predicted = defaultdict(set)
    for line, span in default_model().decode([line for line, _ in examples]):
        predicted[line].add(span)
    true_positives = sum(
        len(predicted[line] & set(spans)) for line, (_, spans) in enumerate(examples)
    )
    assert true_positives / sum(map(len, predicted.values())) > 0.98
    assert true_positives / sum(len(spans) for _, spans in examples) > 0.98


def test_model_redacts_pii_missed_by_patterns_and_preserves_clean_text(spark):
    redacted = {
        "Write to jo at example dot com today": "Write to [EMAIL] today",
        "é😀\nhost 10.0.0.1, mail a@example.org": "é😀\nhost [IP], mail [EMAIL]",
        "so +1 (212) 555-0100 4111111111111111 and": "so [PHONE] [CARD] and",
        'set api_key = "0123abcd4567ef890123abcd" first': 'set api_key = "[SECRET]" first',
        "Ask Dr. Ada Example at 12 Sample Street, or call 212-555-0199.": (
            "Ask Dr. [NAME] at [ADDRESS], or call [PHONE]."
        ),
        "Born on 1970-01-15, SSN 000-12-3456": "Born on [BIRTH_DATE], SSN [NATIONAL_ID]",
    }
    clean = [
        "Licensed under the Sample License, Version 2.0. Copyright (c) 2019 Example Works",
        "The key point is that sales rose 12% to 1,234.50 on 2021-03-14 at 10:30:00.",
        *(None, "", "a" * 1_000_000 + "@", "9" * 100_000 + ".1.1.1", "7 " * 20_000),
    ]
    expected = redacted | dict(zip(clean, clean))
    rows = detect_pii(make_df(spark, [(None, text) for text in expected] * 2)).collect()
    assert {row.text: row.redacted for row in rows} == expected
    assert len(rows) == 2 * len(expected) and has_extra_columns(rows)
    assert detect_pii(make_df(spark, [])).collect() == []


def test_job_matches_reference_regexes_on_sample_corpus(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    texts = dict(zip(*table.to_pydict().values()))
    rows = jobs.run_pii_detection(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *counts, base_sha256, spans in rows:
        matches = plain_matches(texts[doc_id])
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert counts == [
            sum(match[0] == kind for match in matches) for kind in PATTERNS
        ]
        assert base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
        assert not spans or re.search("[0-9@]", texts[doc_id])
