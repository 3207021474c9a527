"""Test the toxicity classifier's accuracy on held-out data. The toxic terms are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from changeflow.llm import jobs
from changeflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import make_df, has_extra_columns, words

LABEL_SCHEMA = "doc_id long, toxic int"


def text(rng: Random, *extra_terms: str) -> str:
    return " ".join([*words(rng, 30), *extra_terms])


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    docs = [(n, text(rng, *["snorkwit", "plumbvox"][: n % 3])) for n in range(300)]
    labels = [(n, int(n % 3 > 0)) for n in range(300)]
    edge_case_docs = [(300, None), (None, "no id"), docs[0]]
    edge_case_labels = [(300, 0), (None, 1), (1, 0), (2, None), (3, 7), (999, 1)]
    docs = make_df(spark, docs + edge_case_docs)
    labels = make_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    return fit_toxicity(docs, labels, rows_per_class=80)


def test_ngram_features_detect_unseen_misspellings(spark, model):
    rng = Random(1)
    terms_by_doc = [
        ("SNORKWITS!", "plumbvoxx"),
        ("snorkwiit", "unplumbvox"),
        (),
        ("harmless",),
    ]
    docs_df = make_df(
        spark, ((n, text(rng, *terms)) for n, terms in enumerate(terms_by_doc))
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [2, 3]


def test_scoring_handles_edge_case_rows_and_does_not_truncate_text(spark, model):
    toxic_ending = "fine " * 600_000 + "snorkwit plumbvox " * 30_000
    docs = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, "snorkwit"),
        (3, "snorkwit"),
        (4, toxic_ending),
    ]
    rows = score_toxicity(make_df(spark, docs), model).collect()
    scores = [row.score for row in rows]
    assert 0 <= scores[0] == scores[1] == scores[2] < 0.5 < scores[5]
    assert scores[3] == scores[4] <= 1
    assert has_extra_columns(rows)
    assert score_toxicity(make_df(spark, []), model).collect() == []


def test_model_trained_without_labels_drops_no_rows(spark):
    docs_df = make_df(spark, [(1, "snorkwit"), (2, None)])
    assert (
        drop_toxic(
            docs_df, fit_toxicity(make_df(spark, []), make_df(spark, [], LABEL_SCHEMA))
        ).count()
        == 2
    )


def test_job_is_accurate_on_held_out_data_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    held_out = np.array([zlib.crc32(str(n).encode()) % 5 == 0 for n in labels.doc_id])
    rows = {
        row.doc_id: row for row in jobs.run_toxicity_scoring(spark, data_dir).collect()
    }
    assert [rows[n].held_out for n in labels.doc_id] == list(held_out)
    is_correct = np.array([rows[n].predicted for n in labels.doc_id]) == labels.toxic
    assert is_correct[held_out & (labels.toxic == 0)].mean() >= 0.95
    assert is_correct[held_out & (labels.toxic == 1)].mean() >= 0.8

    labels.loc[held_out, "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert {
        row.doc_id: row for row in jobs.run_toxicity_scoring(spark, tmp_path).collect()
    } == rows
