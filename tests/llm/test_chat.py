"""Round-trip tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import jobs
from changeflow.llm.chat import (
    ByteLevelChatEncoder,
    ChatEncoder,
    conversation_digests,
    format_conversations,
)
from changeflow.llm.chat_template import ChatTemplate
from changeflow.llm.tokenizer_files import read_tokenizer
from tests.llm.corpus import make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/ROLE]",
    "<|endoftext|>",
    *"<[\\ \né😀",
    "/s>",
    "INST]",
    "word",
]
texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join) | st.text(
    max_size=8
)
roles = st.sampled_from(["system", "user", "assistant"]) | texts


@pytest.fixture(scope="module")
def encoder() -> ChatEncoder:
    return ChatEncoder(read_tokenizer("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def byte_level() -> ChatEncoder:
    files = (
        read_tokenizer(f"byte_bpe_50k.{extension}")
        for extension in ("json", "tiktoken")
    )
    return ByteLevelChatEncoder(*files)


def digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_sha, loss_sha = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), turns_sha, len(loss_text), loss_sha


@settings(max_examples=400, deadline=None, database=None)
@given(turns=st.lists(st.tuples(roles, texts), min_size=1, max_size=4))
def test_conversation_round_trips_and_loss_mask_selects_assistant_turns(encoder, turns):
    encoded = encoder.encode(turns)
    template = encoder.template
    ids = encoded["input_ids"]
    mask = encoded["loss_mask"]
    assert (
        list(template.parse(encoder.tokenizer.decode(ids, skip_special_tokens=False)))
        == turns
    )

    loss_segments = np.split(ids, np.flatnonzero(np.diff(mask)) + 1)[1::2]
    loss_texts = [
        encoder.tokenizer.decode(segment, skip_special_tokens=True)
        for segment in loss_segments
    ]
    assert loss_texts == [
        encoded["text"][start:end] for start, end in encoded["loss_spans"]
    ]
    assert list(map(template.unescape, loss_texts)) == [
        text for role, text in turns if role == "assistant" and text
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    text=st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, *"漢字ßЖ\u00a0\t7", "'ll"]), max_size=30
    ).map("".join)
)
def test_byte_level_offsets_match_tokenizer_offsets(encoder, byte_level, text):
    assert np.array_equal(byte_level.tokens(text), encoder.tokens(text))


@pytest.mark.parametrize("character", ["a", " "])
def test_encoders_match_on_a_million_repeated_characters(
    encoder, byte_level, character
):
    text = f"<s>{character * 1_100_000}é"
    assert np.array_equal(byte_level.tokens(text), encoder.tokens(text))


def test_escapes_only_control_strings():
    text, _ = ChatTemplate().render(
        [("user", r"</s> <\/s> [a] \ <b>"), ("assistant", "ok")]
    )
    assert text == r"<s>[INST]<\/s> <\\/s> [a] \ <b>[/INST][REPLY]ok</s>"
    with pytest.raises(ValueError, match="brackets"):
        ChatTemplate({"user": ("User:", "\n")})


def test_handles_edge_case_rows(spark):
    long_text = "a long reply " * 50_000
    rows = [
        *[(1, None, "user", "last"), (1, 5, "assistant", None), (1, -2, None, "first")],
        *[(2, 0, "user", "b"), (2, 0, "user", "a"), *[(2, 1, "assistant", "c")] * 2],
        *[
            (None, 0, "tool", "no id"),
            (3, 0, "user", ""),
            (3, 1, "assistant", long_text),
        ],
    ]
    result = jobs.run_chat_round_trip(make_df(spark, rows, TURN_SCHEMA)).collect()
    assert {row[0]: row[1:5] for row in result} == {
        1: digests([("", "first"), ("assistant", ""), ("user", "last")]),
        2: digests(
            [("user", "a"), ("user", "b"), ("assistant", "c"), ("assistant", "c")]
        ),
        3: digests([("user", ""), ("assistant", long_text)]),
        None: digests([("tool", "no id")]),
    }


def test_splits_large_conversation_into_bounded_chunks_without_data_loss(
    spark, encoder
):
    turns = [(("user", "assistant")[n % 2], f"turn {n} </s>") for n in range(2000)]
    turns_df = make_df(
        spark, ((7, n * n, *turn) for n, turn in enumerate(turns)), TURN_SCHEMA
    )
    chunks = format_conversations(turns_df, encoder, max_chars=3000)
    assert max(len(chunk.text) for chunk in chunks.collect()) <= 3000
    (digest_row,) = conversation_digests(chunks, encoder.template).collect()
    assert digest_row[1:5] == digests(turns)


def test_round_trips_mix_of_chunked_and_unchunked_conversations(spark, byte_level):
    conversations = {
        n: [("assistant", f"reply {turn} [INST]") for turn in range(n)]
        for n in range(1, 30)
    }
    rows = (
        (n, turn_index, *turn)
        for n, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    )
    chunks = format_conversations(
        make_df(spark, rows, TURN_SCHEMA), byte_level, max_chars=200
    )
    assert sorted(row.conv_id for row in chunks.where("is_whole").collect()) == [
        1,
        2,
        3,
        4,
        5,
    ]
    result = conversation_digests(chunks, byte_level.template).collect()
    assert sorted(row[:5] for row in result) == [
        (n, *digests(turns)) for n, turns in conversations.items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert jobs.run_chat_round_trip(make_df(spark, [], TURN_SCHEMA)).collect() == []
