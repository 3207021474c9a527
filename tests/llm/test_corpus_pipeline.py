"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter
from random import Random

from pyspark.sql.functions import lit

import corpus_pipeline
from changeflow.session import materialized
from tests.llm.corpus import make_df, words

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, output_dir, docs, labels) -> None:
    colliding_columns = {
        name: lit("mine") for name in ("score", "n_lines", "epoch", "token_ids")
    }
    make_df(spark, docs, DOCUMENT_SCHEMA).withColumns(colliding_columns).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(0)
    texts = {
        n: " ".join(words(rng, 80) + ["snorkwit"] * 3 * (n < 30)) for n in range(120)
    }
    texts |= {
        120: texts[40],
        121: f"{texts[41]}x\nits own line",
        122: f"{texts[42]} and three more",
        123: None,
        124: "",
    }
    docs = [
        (n, t, None, "rare" if n % 8 == 0 else None, len(t or ""))
        for n, t in texts.items()
    ]
    write_corpus(
        spark, tmp_path, docs + docs[50:51], [(n, int(n < 30)) for n in range(10, 100)]
    )

    df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    results = []
    input_dtypes = df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialized(stage(spark, df, str(tmp_path)), name)
        results.append(df.collect())

    non_toxic, line_deduped, doc_deduped, mixed, tokenized = (
        Counter(r.doc_id for r in rows) for rows in results
    )
    assert set(non_toxic) == set(range(30, 125))
    assert non_toxic - line_deduped == Counter([120])
    assert [(r.text, r.n_chars) for r in results[1] if r.doc_id == 121] == [
        ("its own line", 12)
    ]
    assert line_deduped - doc_deduped == Counter([50, 122])
    assert set(mixed) < set(doc_deduped) and all(
        mixed[n] >= 3 for n in doc_deduped if n % 8 == 0
    )
    assert {row.epoch for row in results[3]} == {"mine"}
    assert tokenized == mixed and all(
        row.n_tokens == len(row.token_ids) for row in results[4]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
