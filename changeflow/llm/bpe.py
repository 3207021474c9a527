"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Each task pre-tokenizes a few megabytes of text at a time, encodes each distinct word once (see
:mod:`changeflow.llm.bpe_merges`), and gathers the token ids with Arrow. No shuffle is required.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, normalizers, pre_tokenizers

from changeflow.llm.batches import apply_in_slices, to_utf8_bytes
from changeflow.llm.bpe_merges import MergeTable
from changeflow.llm.documents import valid_text, with_fields
from changeflow.llm.ragged import offsets_from_lengths, to_arrow

# Larger slices contain more repeated words, so they benefit more from deduplication.
_SLICE_BYTES = 4 << 20
# Text below this code point is already NFC, with the same character classes in all Unicode versions.
_END_OF_LATIN = "ƀ"


def encode_documents(docs: DataFrame, codec: "WordBpe") -> DataFrame:
    """Add ``token_ids`` for each ``text``, without truncation.

    Null, empty and blank texts produce no tokens. Rows are encoded independently, so document ids
    and duplicate rows have no effect. Invalid UTF-8 is replaced with U+FFFD.
    """
    ids = apply_in_slices(codec.encode, valid_text(), "array<int>", _SLICE_BYTES)
    return docs.withColumn("token_ids", ids)


def decode_documents(encoded_df: DataFrame, codec: "WordBpe") -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, skipping nulls and unknown ids."""
    vocab = codec.spellings
    decoded = apply_in_slices(
        lambda ids: _decode(ids, vocab), col("token_ids"), "string", 1 << 20
    )
    return encoded_df.withColumn("decoded", decoded)


def encode_and_decode(docs: DataFrame, codec: "WordBpe") -> DataFrame:
    """Encode and decode in one Python worker per task, using half the memory of separate steps."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    result_type = "struct<token_ids: array<int>, decoded: string>"
    return with_fields(docs, apply_in_slices(round_trip, valid_text(), result_type))


class WordBpe:
    """A lowercasing byte-level BPE tokenizer that drops whitespace and adds end-of-word suffixes."""

    def __init__(self, tokenizer_json: str):
        """Load a ``tokenizers`` JSON string, raising ``ValueError`` for other tokenizer types."""
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if not (
            model.get("end_of_word_suffix")
            and _steps(spec["normalizer"], "normalizers")
            == ["NFC", "Replace", "Lowercase"]
            and _steps(spec["pre_tokenizer"], "pretokenizers") == ["Split", "ByteLevel"]
            and spec["decoder"] is None
        ):
            raise ValueError(
                "not a lower-casing byte-level BPE tokenizer with word ends"
            )

        ids = model["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self.spellings = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in model["merges"]
        ]
        self.merges = MergeTable(merges, len(self.spellings))
        suffixes = "", model["end_of_word_suffix"]
        self._symbols = np.array(
            [[ids[char + suffix] for suffix in suffixes] for char in _byte_alphabet()]
        )

        specials = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = pa.array(specials, pa.string())
        self._special_ids = pa.array(
            [[ids[token]] for token in specials], pa.list_(pa.int32())
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, specials)) or '(?!)'})"
        )
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._latin_word = regex.compile(pattern)
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return _encode_string_lists(
            pc.ascii_split_whitespace(texts.fill_null("")), self._encode_chunks
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Convert each list of ids to its token strings, joined by spaces."""
        return _decode(ids, self.spellings)

    def symbols_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged tokens (one per byte) and offsets of non-empty words."""
        offsets = offsets_from_lengths(np.asarray(pc.binary_length(words)))
        is_word_end = np.zeros(offsets[-1], np.uint8)
        is_word_end[offsets[1:] - 1] = 1
        return (
            self._symbols[
                np.frombuffer(b"".join(to_utf8_bytes(words)), np.uint8), is_word_end
            ],
            offsets,
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        slow_path_mask = pc.match_substring_regex(
            chunks, f"[{_END_OF_LATIN}-\U0010ffff]"
        )
        for special in self._specials.to_pylist():
            slow_path_mask = pc.or_(slow_path_mask, pc.match_substring(chunks, special))
        words = [
            (
                self._any_words(chunk)
                if use_slow_path
                else self._latin_word.findall(chunk.lower())
            )
            for chunk, use_slow_path in zip(
                np.asarray(chunks), np.asarray(slow_path_mask).tolist()
            )
        ]
        return _encode_string_lists(
            pa.array(words, pa.list_(pa.string())), self._encode_words
        )

    def _any_words(self, chunk: str) -> list[str]:
        """Pre-tokenize text in any script, using the ``tokenizers`` library's Unicode tables."""
        words = []
        for i, piece in enumerate(self._special.split(chunk)):
            if i % 2:
                words.append(piece)
            else:
                splits = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(piece)
                )
                words += (word for word, _ in splits)
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        tokens, offsets = self.merges.encode(*self.symbols_of(words))
        encoded = pa.concat_arrays(
            [self._special_ids, to_arrow(tokens.astype(np.int32), offsets)]
        )
        word_indices = pa.array(
            np.arange(len(words), dtype=np.int32) + len(self._specials)
        )
        return encoded.take(
            pc.coalesce(pc.index_in(words, self._specials), word_indices)
        )


def _steps(config: dict | None, steps_key: str) -> list[str]:
    return [step["type"] for step in (config or {}).get(steps_key, [])]


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next one from U+0100."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _encode_string_lists(
    lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Concatenate the token ids of each list's strings, encoding each distinct string once."""
    dict_array = pc.dictionary_encode(lists.flatten())
    ids = encode(dict_array.dictionary).take(dict_array.indices)
    return to_arrow(ids.values, np.asarray(ids.offsets)[np.asarray(lists.offsets)])


def _decode(ids: pa.ListArray, vocab: pa.Array) -> pa.Array:
    flat_ids = np.asarray(ids.flatten().fill_null(-1))
    tokens = vocab.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocab)))
    )
    offsets = offsets_from_lengths(np.asarray(ids.value_lengths().fill_null(0)))
    valid_offsets = offsets_from_lengths(np.asarray(tokens.is_valid()))
    return pc.binary_join(to_arrow(tokens.drop_null(), valid_offsets[offsets]), " ")
