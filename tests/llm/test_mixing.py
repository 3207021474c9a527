"""Test temperature-based source mixing against directly computed weights."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from changeflow.llm.mixing import mix_sources, compute_source_quotas
from tests.compare import get_physical_plan
from tests.llm.corpus import make_df, has_extra_columns

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
TOTALS = np.array([1_000_000, 90_000, 90_000, 8_000, 500])


def normalized_entropy(weights: np.ndarray) -> float:
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


@pytest.fixture
def quotas(spark):
    def solve(**constraints):
        rows = compute_source_quotas(
            make_df(spark, zip(TOTALS), "total long"), **constraints
        ).collect()
        weights = np.array([row.weight for row in rows])
        scaled_totals = TOTALS ** rows[0].exponent
        assert weights == pytest.approx(scaled_totals / scaled_totals.sum())
        return rows[0].exponent, weights, max(row.quota / row.total for row in rows)

    return solve


def test_exponent_meets_target_entropy_with_minimal_smoothing(quotas):
    _, weights, _ = quotas(target_entropy=0.8, max_epochs=1000)
    assert normalized_entropy(weights) == pytest.approx(0.8, abs=1e-5)
    assert quotas(target_entropy=0.1, max_epochs=4)[0] == 1


def test_max_epochs_takes_precedence_over_target_entropy(quotas):
    _, weights, epochs = quotas(target_entropy=0.8, max_epochs=4)
    assert normalized_entropy(weights) < 0.8 and 3.99 < epochs <= 4
    with pytest.raises(ValueError, match="cannot fill"):
        quotas(target_entropy=0.8, max_epochs=2, budget=10**7)


def test_quotas_are_filled_by_full_epochs_and_one_partial_epoch(spark):
    rng = Random(0)
    sources = ["web"] * 700 + ["books"] * 150 + [None] * 60 + [""] * 90
    docs = [
        (n, "word " * rng.randint(1, 20), source) for n, source in enumerate(sources)
    ]
    settings = {"budget": 9000, "block_tokens": 200}
    mixed_df = mix_sources(make_df(spark, docs, DOCUMENT_SCHEMA), **settings)
    rows = mixed_df.collect()
    assert has_extra_columns(rows) and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(mixed_df)
    )

    weights = {row.source: row.source_weight for row in rows}
    assert normalized_entropy(np.array(list(weights.values()))) == pytest.approx(
        0.98, abs=1e-5
    )
    for source, weight in weights.items():
        sampled_rows = [row for row in rows if row.source == source]
        assert sum(row.n_tokens for row in sampled_rows) == pytest.approx(
            9000 * weight, abs=11
        )
        first_quarter_tokens = sum(
            row.n_tokens for row in sampled_rows if row.position < 0.25
        )
        assert first_quarter_tokens == pytest.approx(2250 * weight, abs=11)
        doc_counts = Counter(row.doc_id for row in sampled_rows)
        assert (
            np.ptp([doc_counts[n] for n, _, doc_source in docs if doc_source == source])
            <= 1
        )

    order = [
        (row.epoch, row.doc_id) for row in sorted(rows, key=lambda row: row.position)
    ]
    epoch0_ids, epoch1_ids = (
        [n for e, n in order if e == epoch and sources[n] is None] for epoch in (0, 1)
    )
    assert (
        sorted(epoch0_ids) == sorted(epoch1_ids)
        and epoch0_ids != epoch1_ids
        and epoch0_ids != sorted(epoch0_ids)
    )
    rerun_df = mix_sources(
        make_df(spark, docs[::-1], DOCUMENT_SCHEMA).repartition(3), **settings
    )
    assert sorted(rerun_df.select("epoch", "doc_id").collect()) == sorted(order)


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x y", "a"),
        (3, "x", "b"),
        (3, "x", "b"),
    ]
    docs += [(3, "x", "a"), (4, "long " * 300_000, None)]
    mixed_df = mix_sources(
        make_df(spark, [*docs, (5, " ", "no tokens")], DOCUMENT_SCHEMA),
        target_entropy=0,
    )
    assert Counter(mixed_df.select("doc_id", "text", "source").collect()) == Counter(
        docs
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
