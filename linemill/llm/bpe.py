"""Encode texts as byte-level BPE token ids, edit them and decode them, all without a shuffle.

A regex pre-tokenizes each text into pieces, which a `PrefixTable` encodes independently. Each
Python worker caches encoded pieces across tasks. Uncached pieces are encoded in sorted order, so
each one extends a prefix of the previous piece and reuses the table's entries for that shared
prefix.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property, lru_cache, partial
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    map_texts,
    lengths_to_offsets,
)
from linemill.llm.corpus import text_or_empty, select_texts
from linemill.llm.prefix_table import PrefixTable, Vocabulary

# Standard byte-level BPE pre-tokenization: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# The vocabulary is shipped with every task, so its id range is capped.
MAX_IDS = 2**21

# A transition from non-whitespace to whitespace is a piece boundary regardless of context.
_NEXT_BOUNDARY = regex.compile(r"\S\s")
_PREVIOUS_BOUNDARY = regex.compile(r"\S\s", regex.REVERSE)

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"
_REMEMBERED_IDS = 2**21
_BEYOND_CYRILLIC = re.compile("[^\0-\u052f]")
_PRIVATE_USE = "\ue000"


def read_ranks(
    name: str = MULTILINGUAL_RANKS, directory: str | None = None
) -> dict[bytes, int]:
    """Read a file with a base64 token and its rank on each line, by default from $TOKENIZER_DIR."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name), "rb"
    ) as file:
        entries = filter(None, map(bytes.split, file))
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each row and return `(doc_id, ids)`. `pattern` must have no capturing groups.

    A piece that is in the vocabulary is encoded as that single token. Special tokens are treated as
    ordinary text. Null or empty text yields no ids. Rows are independent, so `doc_id` may be null
    or duplicated. Long texts are not truncated, extra columns are ignored, and empty input yields
    empty output.
    """
    _validate_ranks(ranks)
    return map_texts(
        select_texts(docs),
        partial(_encode_batches, ranks=ranks, pattern=pattern),
        _ENCODED_SCHEMA,
    )


def decode_ids(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode token ids to bytes and return `(doc_id, ids, decoded)`.

    `decoded` is binary because the ids may end partway through a character. It is null if `ids` is
    null or contains a null or out-of-vocabulary id.
    """
    _validate_ranks(ranks)
    rows = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return map_batches(rows, partial(_decode_batches, ranks=ranks), _DECODED_SCHEMA)


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply `encode_texts` then `decode_ids`, using one Python worker per task instead of two."""
    _validate_ranks(ranks)

    def encode_and_decode(batches: Batches) -> Batches:
        return _decode_batches(_encode_batches(batches, ranks, pattern), ranks)

    return map_texts(select_texts(docs), encode_and_decode, _DECODED_SCHEMA)


def apply_edits_to_encoded(edits: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Apply each row's edit and return `(doc_id, ids)`, matching `encode_texts` on the new text.

    `edits` is `(doc_id, ids, start, end, replacement)`, with ids encoded using `SPLIT_PATTERN`. The
    0-based character range `[start, end)` is replaced with `replacement`. Only the surrounding
    words are re-encoded; all other ids are reused.

    A null `start` appends, a null `end` or one before `start` inserts, and a null `replacement`
    deletes. Out-of-range offsets are clamped to the text. The new `ids` are null if the old ones
    are null or do not decode to valid UTF-8. Rows are independent, so `doc_id` may be null or
    duplicated. Extra columns are ignored, and empty input yields empty output.
    """
    _validate_ranks(ranks)
    rows = edits.select(
        *(F.col(name).cast("bigint") for name in ("doc_id", "start", "end")),
        F.col("ids").cast("array<int>"),
        text_or_empty("replacement"),
    )
    return map_texts(rows, partial(_edit_batches, ranks=ranks), _ENCODED_SCHEMA)


class Encoder:
    """Batch BPE encoder with a bounded cache of token ids per piece."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._table = PrefixTable(Vocabulary(ranks))
        self._pattern = regex.compile(pattern)
        self._forget()

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        if len(self._ids.values) > _REMEMBERED_IDS:
            self._forget()
        get_piece_index = self._numbers.__getitem__
        piece_indices = [
            np.fromiter(map(get_piece_index, self._split(text)), np.int32)
            for text in texts
        ]
        uncached_pieces = [
            piece.encode() for piece in islice(self._numbers, len(self._ids), None)
        ]
        self._ids = pa.concat_arrays([self._ids, self._encode_pieces(uncached_pieces)])
        ids_by_piece = self._ids.take(
            np.concatenate([np.empty(0, np.int32), *piece_indices])
        )
        return to_list_array(
            ids_by_piece.values,
            ids_by_piece.offsets.to_numpy()[
                lengths_to_offsets(map(len, piece_indices))
            ],
        )

    def _split(self, text: str) -> list[str]:
        masked = (
            text.translate(self._too_new) if _BEYOND_CYRILLIC.search(text) else text
        )
        if masked == text:
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    @cached_property
    def _too_new(self) -> dict[int, str]:
        """Translation table that masks letters and digits unknown to Arrow as non-alphanumeric.

        `regex` tracks the latest Unicode version, while Arrow, like tiktoken, stops at Unicode 16.
        """
        all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
        alphanumerics = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
        unsupported_chars = alphanumerics.filter(
            pc.invert(pc.utf8_is_printable(alphanumerics))
        )
        return dict.fromkeys(map(ord, unsupported_chars.to_pylist()), _PRIVATE_USE)

    def _forget(self) -> None:
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        table = self._table
        ranks = self._table.vocabulary.ranks
        ids_by_piece = {}
        for piece in sorted(pieces):
            if piece in ranks:
                ids_by_piece[piece] = [ranks[piece]]
                continue
            prefix_length = _common_length(table.data, piece)
            table.truncate(prefix_length)
            table.append(piece[prefix_length:])
            ids_by_piece[piece] = table.ids()
        id_lists = [ids_by_piece[piece] for piece in pieces]
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return to_list_array(ids, lengths_to_offsets(map(len, id_lists)))


@lru_cache(maxsize=1)
def _get_worker_encoder(ranks: tuple[tuple[bytes, int], ...], pattern: str) -> Encoder:
    """Return this process's cached encoder. A new one needs megabytes of text to warm up."""
    return Encoder(dict(ranks), pattern)


def _encode_batches(
    batches: Batches, ranks: Mapping[bytes, int], pattern: str
) -> Batches:
    encoder = _get_worker_encoder(tuple(ranks.items()), pattern)
    for batch in batches:
        ids = encoder.encode(batch["text"].to_numpy(zero_copy_only=False))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _decode_batches(batches: Batches, ranks: Mapping[bytes, int]) -> Batches:
    vocab_ids = pa.array(list(ranks.values()), pa.int32())
    vocab_tokens = pa.array(list(ranks), pa.binary())
    for batch in batches:
        ids = batch["ids"]
        tokens = vocab_tokens.take(pc.index_in(ids.values, vocab_ids))
        token_lists = pa.ListArray.from_arrays(ids.offsets, tokens, mask=ids.is_null())
        yield batch.append_column("decoded", pc.binary_join(token_lists, b""))


def _edit_batches(batches: Batches, ranks: Mapping[bytes, int]) -> Batches:
    encoder = _get_worker_encoder(tuple(ranks.items()), SPLIT_PATTERN)
    token_lengths = np.zeros(MAX_IDS, np.int32)
    token_lengths[list(ranks.values())] = list(map(len, ranks))
    for batch in _decode_batches(batches, ranks):
        columns = (
            batch[name].to_pylist() for name in ("decoded", "start", "end", "text")
        )
        edits_by_row = {
            row: edit for row, edit in enumerate(map(_widen_edit, *columns)) if edit
        }
        encoded_spans = encoder.encode(text for _, _, text in edits_by_row.values())
        edited_ids: list[np.ndarray | None] = [None] * len(batch)
        for (row, (byte_start, byte_end, _)), span_ids in zip(
            edits_by_row.items(), encoded_spans
        ):
            old_ids = batch["ids"][row].values.to_numpy()
            token_start, token_end = np.searchsorted(
                lengths_to_offsets(token_lengths[old_ids]), [byte_start, byte_end]
            )
            edited_ids[row] = np.concatenate(
                [old_ids[:token_start], span_ids.values.to_numpy(), old_ids[token_end:]]
            )
        ids = pa.array(edited_ids, pa.list_(pa.int32()))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _widen_edit(
    data: bytes | None, start: int | None, end: int | None, replacement: str
) -> tuple[int, int, str] | None:
    """Expand an edit to every piece it can affect, and return that byte range and its new text."""
    if data is None:
        return None
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    start = len(text) if start is None else min(max(start, 0), len(text))
    end = min(max(end or 0, start), len(text))
    left_boundary = _PREVIOUS_BOUNDARY.search(text, 0, start)
    right_boundary = _NEXT_BOUNDARY.search(text, end)
    span_start = left_boundary.start() + 1 if left_boundary else 0
    span_end = right_boundary.start() + 1 if right_boundary else len(text)
    edited_span = text[span_start:start] + replacement + text[end:span_end]
    return len(text[:span_start].encode()), len(text[:span_end].encode()), edited_span


def _common_length(first: bytes, second: bytes) -> int:
    length = min(len(first), len(second))
    differing_bits = int.from_bytes(first[:length], "big") ^ int.from_bytes(
        second[:length], "big"
    )
    return length - (differing_bits.bit_length() + 7) // 8


def _validate_ranks(ranks: Mapping[bytes, int]) -> None:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("every single byte must be a token")
    ids = set(ranks.values())
    if len(ids) < len(ranks) or not 0 <= min(ids) <= max(ids) < MAX_IDS:
        raise ValueError(f"ranks must be distinct, from 0 and below {MAX_IDS}")
