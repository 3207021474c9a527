"""Format conversations for fine-tuning, with a token-aligned loss mask.

Each conversation is rendered in full and tokenized once. Two binary searches over the tokenizer's
character offsets then locate the token range of each turn.
"""

from base64 import b64decode
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    floor,
    isnull,
    length,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from changeflow.llm.batches import iter_slices
from changeflow.llm.chat_template import ChatTemplate, Turn
from changeflow.llm.ragged import concat_ranges
from changeflow.session import materialized

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_PART_COLUMNS = ["conv_id", "part", "text", "loss_spans"]
_PART_OR_DIGESTS_SCHEMA = pa.schema(
    [
        *map(_FORMATTED_SCHEMA.field, _PART_COLUMNS),
        ("digests", pa.struct(_DIGESTS_SCHEMA)),
    ]
)
_MARKER_CHARS = 16
_BATCH_CHARS = 1 << 20

# The standard pre-tokenization pattern for byte-level BPE.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class ChatEncoder:
    """A chat template paired with a tokenizer that treats its control strings as special tokens.

    Tokens therefore never cross a message boundary, so the loss mask covers messages exactly.
    """

    def __init__(
        self,
        tokenizer_json: str,
        template: ChatTemplate = ChatTemplate(),
        trained_roles: Sequence[str] = ("assistant",),
    ):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.template = ChatTemplate(
            template.markers, [*template.controls, *added_tokens]
        )
        self.tokenizer.add_special_tokens(self.template.controls)
        self.trained_roles = tuple(trained_roles)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize ``text``, returning token ids and their start and end character offsets."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        starts, ends = (
            np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
            .reshape(-1, 2)
            .T
        )
        return np.array(encoding.ids, np.int32), starts, ends

    def encode(self, turns: Sequence[Turn]) -> dict:
        """Encode one conversation as ``text``, ``input_ids``, ``loss_mask`` and ``loss_spans``."""
        text, spans = self.template.render(turns)
        ids, starts, ends = self.tokens(text)
        trained_spans = np.array(spans)[
            [role in self.trained_roles for role, _ in turns]
        ]
        start_idx = np.searchsorted(ends, trained_spans[:, 0], side="right")
        stop_idx = np.searchsorted(starts, trained_spans[:, 1], side="left")
        mask = np.zeros(len(starts), bool)
        mask[concat_ranges(start_idx, stop_idx - start_idx)] = True

        run_bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        loss_spans = zip(
            starts[run_bounds[::2]].tolist(), ends[run_bounds[1::2] - 1].tolist()
        )
        return {
            "text": text,
            "input_ids": ids,
            "loss_mask": mask,
            "loss_spans": list(loss_spans),
        }


class ByteLevelChatEncoder(ChatEncoder):
    """A faster encoder for byte-level BPE vocabularies also available as tiktoken ``ranks``.

    The tokens reproduce the text byte for byte, so offsets are cumulative sums of token lengths
    and do not need to be tracked through the merges.
    """

    def __init__(
        self,
        tokenizer_json: str,
        ranks: str,
        pattern: str = _PRETOKENIZE_PATTERN,
        **options,
    ):
        super().__init__(tokenizer_json, **options)
        ids = {
            b64decode(token): int(rank)
            for token, rank in map(str.split, ranks.splitlines())
        }
        special_tokens = {
            name: self.tokenizer.token_to_id(name) for name in self.template.controls
        }
        self._encoding = tiktoken.Encoding(
            "chat", pat_str=pattern, mergeable_ranks=ids, special_tokens=special_tokens
        )
        self._chars_begun = np.zeros(self._encoding.n_vocab, np.int32)
        self._starts_mid_char = np.zeros(self._encoding.n_vocab, bool)
        for token in chain(ids.values(), special_tokens.values()):
            is_lead_byte = [
                byte >> 6 != 0b10
                for byte in self._encoding.decode_single_token_bytes(token)
            ]
            self._chars_begun[token], self._starts_mid_char[token] = (
                sum(is_lead_byte),
                not is_lead_byte[0],
            )

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        try:
            ids = np.array(self._encoding.encode(text, allowed_special="all"), np.int32)
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive spaces.
            return super().tokens(text)
        char_counts = self._chars_begun[ids]
        ends = np.cumsum(char_counts)
        return ids, ends - char_counts - self._starts_mid_char[ids], ends


def format_conversations(
    turns_df: DataFrame, encoder: ChatEncoder, max_chars: int = 500_000
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training sequences.

    Returns ``conv_id``, ``part``, the formatted ``text``, ``input_ids``, ``loss_mask`` and
    ``loss_spans`` (the character ranges covered by the mask). Conversations longer than
    ``max_chars`` are split at turn boundaries into parts, encoded in separate tasks and ordered by
    ``part``. All others produce a single row with ``is_whole`` set.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    """
    turns_df = turns_df.select(
        col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *(coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")),
    )
    sorted_df = (
        _split_oversized_conversations(turns_df, max_chars)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "section", "is_whole", "role", "text")
        .withColumns({name: make_valid_utf8(name) for name in ("role", "text")})
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def encode_parts() -> Iterator[tuple[int, dict]]:
            for (conv_id, section, is_whole), rows in groupby(
                _rows(batches), itemgetter(0, 1, 2)
            ):
                turns = (row[3:] for row in rows)
                sized_turns = (
                    (len(r) + len(t) + _MARKER_CHARS, (r, t)) for r, t in turns
                )
                chunks = (
                    [list(turns)]
                    if is_whole
                    else _batch_by_size(sized_turns, max_chars)
                )
                for part, chunk in enumerate(chunks, start=section << 32):
                    row = dict(
                        encoder.encode(chunk),
                        conv_id=conv_id,
                        part=part,
                        is_whole=is_whole,
                    )
                    yield len(row["text"]), row

        return _batches(encode_parts(), _FORMATTED_SCHEMA)

    return sorted_df.mapInArrow(encode_partition, from_arrow_schema(_FORMATTED_SCHEMA))


def conversation_digests(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute conversation checksums to verify that formatting and masking were lossless.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (over each newline-terminated role and
    text), ``loss_chars`` and ``loss_sha256`` (over the unescaped text covered by the loss mask),
    and ``formatted_chars``. Unsplit conversations are hashed map-side. Only split ones have their
    text shuffled, and their parts are hashed incrementally, so they need not fit in memory.
    """

    def compute_digest(conv_id: int | None, parts: Iterable[tuple]) -> dict:
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, _, text, spans, _ in parts:
            formatted_chars += len(text)
            for role, content in template.parse(text):
                n_turns += 1
                turns_hash.update(f"{role}\n{content}\n".encode())
            for span in spans:
                loss_text = template.unescape(text[span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(_DIGESTS_SCHEMA.names, values))

    def digest_unsplit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def process_row(row: tuple) -> tuple[int, dict]:
            conv_id, _, text, _, is_whole = row
            if is_whole:
                return len(text), {
                    "conv_id": conv_id,
                    "digests": compute_digest(conv_id, [row]),
                }
            return len(text), dict(zip(_PART_COLUMNS, row))

        return _batches(map(process_row, _rows(batches)), _PART_OR_DIGESTS_SCHEMA)

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), itemgetter(0, 4))
        digests = (
            precomputed or compute_digest(conv_id, parts)
            for (conv_id, precomputed), parts in groups
        )
        return _batches(
            ((row["formatted_chars"], row) for row in digests), _DIGESTS_SCHEMA
        )

    return (
        formatted_df.select(*_PART_COLUMNS, "is_whole")
        .mapInArrow(digest_unsplit, from_arrow_schema(_PART_OR_DIGESTS_SCHEMA))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(finalize_digests, from_arrow_schema(_DIGESTS_SCHEMA))
    )


def _split_oversized_conversations(turns_df: DataFrame, max_chars: int) -> DataFrame:
    """Bucket each oversized conversation into sections by equal-width ranges of turn number."""
    turns_df = turns_df.withColumn("conversation", struct("conv_id"))
    turn_number = col("turn").cast("double")
    total_chars = F.sum(length("role") + length("text") + _MARKER_CHARS)
    stats_df = turns_df.groupBy("conversation").agg(
        ceil(total_chars / max_chars).alias("sections"),
        F.min(turn_number).alias("first"),
        (F.max(turn_number) - F.min(turn_number) + 1).alias("extent"),
    )
    oversized_df = materialized(stats_df.where("sections > 1"), "long-conversations")
    section = floor((turn_number - col("first")) / col("extent") * col("sections"))
    turns_df = turns_df.join(oversized_df, "conversation", "left")
    return turns_df.withColumns(
        {
            "section": coalesce(section, "sections", lit(0)),
            "is_whole": isnull("sections"),
        }
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield from zip(*batch[row_slice].to_pydict().values())


def _batch_by_size(
    sized_items: Iterable[tuple[int, object]], max_size: int
) -> Iterator[list]:
    """Batch ``(size, item)`` pairs up to ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for size, item in sized_items:
        if batch and batch_size + size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size
    if batch:
        yield batch


def _batches(
    sized_rows: Iterable[tuple[int, dict]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(rows, schema)
        for rows in _batch_by_size(sized_rows, _BATCH_CHARS)
    )
