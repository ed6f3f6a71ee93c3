"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from metatrail.llm.batches import iter_slices
from metatrail.llm.corpus import text_or_empty

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The tokenizer is broadcast, so its file size is capped.
MAX_TOKENIZER_BYTES = 1 << 26

_SLICE_BYTES = 1 << 21
_MAX_CACHE_BYTES = 1 << 24
_WORDS_PER_STRING = 200
_STRINGS_PER_CALL = 64

# With any of these options, a token's text no longer maps directly to the bytes it encodes.
_UNSUPPORTED_BPE_OPTIONS = (
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "dropout",
)

# UTF-8 lead bytes of all characters that are whitespace or might be treated as whitespace.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the ``ids`` as bytes. A
    document is split only if it exceeds the limit, and only its first piece may be shorter. A null
    or empty text yields just ``eos_id``. Duplicate rows are tokenized again to preserve additional
    epochs. Long texts are not truncated and other columns are ignored. Empty input produces empty
    output.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"a tokenizer file may hold at most {MAX_TOKENIZER_BYTES} bytes"
        )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, get_token_byte_lengths(tokenizer))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has a single core, so disable tokenizer parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        local_tokenizer, byte_lengths = tokenizer_broadcast.value
        encode = (
            partial(encode_whole, local_tokenizer)
            if byte_lengths is None
            else CachingWordEncoder(local_tokenizer, byte_lengths).encode
        )
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encode(batch["text"][row_slice].cast(pa.large_string()))
                ids = np.insert(ids, offsets[1:], eos_id)
                token_counts = np.diff(offsets) + 1
                yield _build_pieces_batch(
                    batch["doc_id"][row_slice],
                    ids,
                    token_counts,
                    max_tokens,
                    batch["text"].type,
                )

    def tokenize_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from tokenize_batches(batches)
        # Python workers are reused across tasks, and Arrow would otherwise retain this memory.
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(text_or_empty()).cast("binary").alias("text"),
    )
    return texts.mapInArrow(
        tokenize_and_release_memory,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    ids = []
    for start in range(0, len(texts), _STRINGS_PER_CALL):
        batch = texts[start : start + _STRINGS_PER_CALL].to_pylist()
        ids += (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        )
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), np.cumsum(
        [0, *map(len, ids)]
    )


class CachingWordEncoder:
    """Equivalent to ``encode_whole``, but caches token ids to encode each distinct word once."""

    def __init__(self, tokenizer: Tokenizer, byte_lengths: np.ndarray) -> None:
        self._tokenizer = tokenizer
        self._sizes = byte_lengths
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = _flatten(texts)
        is_split = _find_safe_splits(data, text_offsets)
        is_split[text_offsets] = True
        word_offsets = np.flatnonzero(is_split)
        # Dictionary encoding preserves first-occurrence order, so cached words keep their indices.
        num_cached = len(self._words) if self._words.nbytes < _MAX_CACHE_BYTES else 0
        words = pa.concat_arrays(
            [self._words[:num_cached], _split_at(data, word_offsets)]
        ).dictionary_encode()
        self._words = words.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:num_cached], self._encode_new(self._words[num_cached:])]
        )
        ids = self._ids.take(words.indices[num_cached:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_new(self, words: pa.LargeStringArray) -> pa.Array:
        """Concatenate words where safe, encode them, and recover each word's ids by byte offset."""
        data, byte_offsets = _flatten(words)
        is_break = ~_find_safe_splits(data, byte_offsets)[byte_offsets]
        is_break[::_WORDS_PER_STRING] = True
        ids, _ = encode_whole(self._tokenizer, _split_at(data, byte_offsets[is_break]))
        token_offsets = np.searchsorted(
            np.cumsum(self._sizes[ids]), byte_offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length for a plain, word-splitting byte-level tokenizer, else None."""
    config = json.loads(tokenizer.to_str())
    vocabulary = tokenizer.get_vocab()
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and not any(map(config["model"].get, _UNSUPPORTED_BPE_OPTIONS))
        and not any(
            t["lstrip"] or t["rstrip"] or re.search(r"[\s.,]", t["content"])
            for t in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token in added_tokens:
        byte_lengths[token["id"]] = len(token["content"].encode())
    return byte_lengths


def _find_safe_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where a plain byte-level tokenizer always splits.

    These are before a word's leading space, and between a letter and a period or comma.
    """
    is_space = data == ord(" ")
    is_space[offsets[offsets > 0] - 1] = False
    space_indices = np.flatnonzero(is_space)
    punctuation_indices = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[space_indices] = ~_IS_WHITESPACE_LEAD_BYTE[data[space_indices + 1]]
    is_split[punctuation_indices] = _IS_LETTER[data[punctuation_indices - 1]]
    return is_split


def _flatten(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split_at(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def _build_pieces_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    token_counts: np.ndarray,
    max_tokens: int,
    binary_type: pa.DataType,
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    starts = np.maximum(ends - max_tokens, 0)
    pieces = np.split(ids, np.cumsum(ends - starts)[:-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.array([piece.tobytes() for piece in pieces], binary_type),
        }
    )
