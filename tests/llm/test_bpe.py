"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from changeflow.llm import jobs
from changeflow.llm.bpe import (
    WordBpe,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from changeflow.llm.tokenizer_files import read_tokenizer
from tests.compare import get_physical_plan
from tests.llm.corpus import make_df, has_extra_columns, words


@pytest.fixture(scope="module")
def codec() -> WordBpe:
    return jobs.load_word_bpe()


@pytest.fixture(scope="module")
def expected():
    """Return a function that computes the reference token IDs and decoded text."""
    reference_tokenizer = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))

    def round_trip(text: str | None) -> tuple[tuple, str]:
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        return tuple(ids), reference_tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip


def test_round_trip_matches_reference_tokenizer(codec, expected):
    rng = Random(0)
    fragments = [
        "<|endoftext|>",
        "<|STARTOFTEXT|>",
        "'s",
        "'LL",
        "é",
        *"ΟΣİ表😀 \n\xa0 1½!a<|",
    ]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(2000)]
    code_points = [*range(0x3000), *range(0xE000, 0x110000, 97)]
    texts += [f"a{char}b {char}. 1{char}'s" for char in map(chr, code_points)]
    texts += [
        unit * count for unit in ("a", "ha", "!", "é") for count in (*range(140), 3001)
    ]
    texts += [
        " ".join(words(rng, 5000, "etaoinshrdlu")),
        "".join(words(rng, 2000, "etaoinsh")),
    ]
    ids = codec.encode(pa.array(texts))
    results = zip(map(tuple, ids.to_pylist()), codec.decode(ids).to_pylist())
    assert [
        text for text, actual in zip(texts, results) if actual != expected(text)
    ] == []


def test_speculative_tokens_pass_pair_checks_iff_correct(codec):
    random_words = pa.array(words(Random(1), 4000, "etaoinshrdlu"))
    symbols, offsets = codec.symbols_of(random_words)
    word_ids, tokens = codec.merges.speculate(symbols, offsets)
    merged_word_ids, merged_tokens = codec.merges.merge(
        symbols, offsets, np.arange(len(random_words))
    )
    rejected = set(word_ids[:-1][~codec.merges.compatible(tokens[:-1], tokens[1:])])
    mismatched = {
        n
        for n in range(4000)
        if list(tokens[word_ids == n]) != list(merged_tokens[merged_word_ids == n])
    }
    assert rejected == mismatched and 0 < len(mismatched) < 4000


@pytest.mark.parametrize(
    "round_trip",
    [
        encode_and_decode,
        lambda docs, codec: decode_documents(encode_documents(docs, codec), codec),
    ],
)
def test_handles_edge_case_rows(spark, codec, expected, round_trip):
    docs = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, "Twice"),
        (3, "Twice"),
        (4, "long text. " * 50_000),
    ]
    result = round_trip(make_df(spark, docs), codec)
    rows = result.collect()
    actual = Counter((row.doc_id, tuple(row.token_ids), row.decoded) for row in rows)
    assert actual == Counter((doc_id, *expected(text)) for doc_id, text in docs)
    assert has_extra_columns(rows) and "Exchange" not in get_physical_plan(result)
    assert round_trip(make_df(spark, []), codec).collect() == []


def test_replaces_invalid_bytes_and_skips_unknown_ids(spark, codec, expected):
    # Synthetic text with deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT string(X'6869FF') AS text")
    assert (
        tuple(encode_documents(malformed_df, codec).first().token_ids)
        == expected("hi�")[0]
    )
    ids = pa.array([None, [0, None, -1, 10**6, 1]], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == ["", '! "']


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(read_tokenizer("byte_bpe_50k.json"))


def test_job_matches_reference_on_sample_corpus(spark, data_dir, expected):
    def compute_digests(text: str) -> tuple:
        ids, decoded = expected(text)
        texts = " ".join(map(str, ids)), decoded
        return len(ids), *(sha256(part.encode()).hexdigest() for part in texts)

    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    actual = jobs.run_bpe_round_trip(spark, data_dir).collect()
    assert sorted(actual) == sorted(
        (doc["doc_id"], *compute_digests(doc["text"])) for doc in docs
    )
