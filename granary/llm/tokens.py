"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from granary.llm.arrays import (
    binary_runs,
    make_byte_reader,
    lengths_to_offsets,
    mix64,
    iter_slices,
    expand_ranges,
    to_utf8_bytes,
)
from granary.llm.frames import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 256 * 1024
_BYTES_PER_CALL = 128 * 1024
_CACHE_BYTES = 96 * 1024 * 1024
_SLOT_BITS = 22
_MAX_CACHED_WORD_BYTES = 15


def tokenize_and_split(
    docs: DataFrame, capacity: int, eos_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split the result into pieces of at most `capacity` tokens.

    Only a document's first piece can be partial. The result has `doc_id`, `piece` (0-based), `start` (token offset),
    `length` and `ids` (packed as little-endian uint32). A null or empty text produces only `eos_id`.
    `tokenizer_file` is a `tokenizers` definition file, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`. It is
    broadcast, so executors do not need a local copy.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    token_byte_lengths = _get_token_byte_lengths(json.loads(definition.value))
    # A Python worker reuses its copy of a broadcast across tasks, so the encoder's word cache persists too.
    worker_state = docs.sparkSession.sparkContext.broadcast({})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "encoder" not in worker_state.value:
                worker_state.value["encoder"] = _CachingEncoder(
                    definition.value, token_byte_lengths
                )
            encoder = worker_state.value["encoder"]
            row_offset = 0
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                yield _build_pieces_batch(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    *encoder.encode(texts),
                    capacity,
                    eos_id,
                )
                row_offset += len(texts)

    id_type = docs.select("doc_id").dtypes[0][1]
    texts = docs.select("doc_id", text_or_empty("text")).toDF("doc_id", "text")
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def _get_token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return the byte length per token id for a plain byte-level BPE, whose tokens never span words; otherwise None."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and model.get("type") == "BPE"
    )
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    for token in added_tokens:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            re.search(r"[\s.,]", token["content"]),
        ]
    if (
        not is_byte_level
        or any(unsupported_options)
        or sum(len(token) == 1 for token in model["vocab"]) < 256
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.uint16
    )


class _WordCache:
    """Hash table that maps words to indexed entries of token ids, with vectorized lookups.

    A key packs a word's bytes and length into two integers. On a slot collision, the earlier word becomes a cache miss.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = bytearray(np.zeros(2, np.uint64))
        self._ids = bytearray()
        self._offsets = bytearray(np.zeros(2, np.int64))

    @property
    def is_full(self) -> bool:
        return len(self._keys) + len(self._ids) + len(self._offsets) > _CACHE_BYTES

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the entry index of each word, or 0 on a cache miss."""
        keys, slots = self._keys_of(data, offsets)
        entries = self._slots.take(slots).astype(np.intp)
        differences = (
            np.frombuffer(self._keys, np.uint64).reshape(-1, 2).take(entries, axis=0)
            ^ keys
        )
        return entries * (
            (differences[:, 0] | differences[:, 1] == 0)
            & (np.diff(offsets) <= _MAX_CACHED_WORD_BYTES)
        )

    def add(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        ids: np.ndarray,
        id_offsets: np.ndarray,
    ) -> np.ndarray:
        """Insert words with their token ids and return their entry indices."""
        keys, slots = self._keys_of(data, offsets)
        self._slots[slots] = entries = len(self._keys) // keys[0].nbytes + np.arange(
            len(keys)
        )
        self._offsets += (len(self._ids) // ids.itemsize + id_offsets[1:]).tobytes()
        self._keys += keys.tobytes()
        self._ids += ids.tobytes()
        return entries

    def ids_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the given entries, and the token count per entry."""
        offsets = np.frombuffer(self._offsets, np.int64)
        starts = offsets.take(entries)
        lengths = offsets[1:].take(entries) - starts
        return (
            np.frombuffer(self._ids, np.uint32).take(expand_ranges(starts, lengths)),
            lengths,
        )

    @staticmethod
    def _keys_of(
        data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        read = make_byte_reader(np.pad(data, (0, 8)))
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        length_byte = np.minimum(lengths, _MAX_CACHED_WORD_BYTES + 1).view(
            np.uint64
        ) << np.uint64(56)
        head = read(starts, lengths)
        tail = read(starts + 8, lengths - 8) | length_byte
        hashes = mix64(head + mix64(tail))
        return np.stack([head, tail], axis=1), (
            hashes >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)


class _CachingEncoder:
    """Encoder that caches token ids per word where possible, with the same output as tokenizing whole texts."""

    def __init__(self, definition: str, token_byte_lengths: np.ndarray | None):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._widths = token_byte_lengths
        self._memory = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the start offset of each text's ids."""
        if self._widths is None:
            ids = [self._ask([text]) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(
                [len(token_ids) for token_ids in ids]
            )
        if self._memory.is_full:
            self._memory = _WordCache()
        data, text_offsets = to_utf8_bytes(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        entries = self._memory.find(data, word_offsets)
        if len(cache_misses := np.flatnonzero(entries == 0)):
            words = (
                binary_runs(data, word_offsets).take(cache_misses).dictionary_encode()
            )
            new_entries = np.concatenate(
                [
                    self._learn(batch)
                    for batch in iter_slices(words.dictionary, _BYTES_PER_CALL)
                ]
            )
            entries[cache_misses] = new_entries[words.indices.to_numpy()]
        ids, lengths = self._memory.ids_of(entries)
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_bytes(words)
        # Each input string adds overhead, so keep words concatenated wherever the tokenizer will split them anyway.
        ids = self._ask(
            binary_runs(data, offsets[~_safe_split_mask(data)[offsets]])
            .cast(pa.string())
            .to_pylist()
        )
        return self._memory.add(
            data,
            offsets,
            ids,
            np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets),
        )

    def _ask(self, parts: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the tokenizer always splits, regardless of the wider context.

    It splits before a space or line feed that follows a visible character, and before `.` or `,` after a letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    # The range U+00C0 to U+07FF contains no whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[1:-1] |= is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    return is_boundary


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    token_counts = np.diff(offsets).astype(np.int64) + 1
    n_pieces = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
    pieces = expand_ranges(np.zeros_like(n_pieces), n_pieces)
    stops = token_counts[doc_indices] - (n_pieces[doc_indices] - 1 - pieces) * capacity
    lengths = np.minimum(stops, capacity)
    packed = binary_runs(
        np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False),
        lengths_to_offsets(lengths),
    )
    columns = [
        doc_ids.take(doc_indices),
        pieces.astype(np.int32),
        stops - lengths,
        lengths,
        packed,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
