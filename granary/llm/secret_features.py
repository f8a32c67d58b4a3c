"""Tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits, a single symbol, or a newline. A chunk is a run of adjacent tokens with no
whitespace between them, containing only letters, digits and `+/_.-`, as most keys do.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from granary.llm.arrays import make_byte_reader, find_byte_runs, mix64, to_utf8_bytes
from granary.llm.crf import N_FEATURE_SLOTS

_LOWER, _UPPER, _DIGIT, _NOT_ASCII, _NOT_HEX, _JOINER, _OTHER = (
    1 << bit for bit in range(7)
)
_WORD_MASK = _LOWER | _UPPER | _DIGIT | _NOT_ASCII
_LENGTH_CLASSES = np.searchsorted(
    [1, 2, 3, 5, 7, 11, 15, 19, 23, 31, 39, 63], np.arange(65)
).astype(np.uint16)
_WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)
# Setting this bit lowercases ASCII letters. Digits already have it set, so they are unchanged.
_CASE_BIT = 0x20


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, _OTHER, np.uint8)
    classes[128:] = _NOT_ASCII
    for characters, class_bits in (
        (" \t\r\v\f", 0),
        (string.ascii_lowercase, _LOWER | _NOT_HEX),
        (string.ascii_uppercase, _UPPER | _NOT_HEX),
        ("abcdef", _LOWER),
        ("ABCDEF", _UPPER),
        (string.digits, _DIGIT),
        ("+/_.-", _JOINER),
    ):
        classes[list(characters.encode())] = class_bits
    return classes


_BYTE_CLASSES = _build_byte_classes()


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens of a batch, with byte offsets. `firsts` holds each text's first token index, then the total."""

    text_offsets: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    shapes: np.ndarray
    chunk_shapes: np.ndarray
    file_kinds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.firsts) - 1, dtype=np.int32), np.diff(self.firsts)
        )


def tokenize(texts: pa.Array) -> Tokens:
    data, text_offsets = to_utf8_bytes(texts)
    classes = _BYTE_CLASSES.take(data)
    starts, ends, continues_token = find_byte_runs(
        classes > 0, (classes & _WORD_MASK) > 0, text_offsets
    )
    first_tokens = np.searchsorted(starts, text_offsets)
    lengths = ends - starts
    is_adjacent = np.zeros(len(starts) + 1, bool)
    is_adjacent[1:-1] = starts[1:] == ends[:-1]
    is_adjacent[first_tokens] = False

    class_bits = np.bitwise_or.reduceat(classes, starts).astype(np.uint16)
    shapes = (
        class_bits
        | _LENGTH_CLASSES.take(lengths, mode="clip") << 7
        | _pack_flags(11, is_adjacent[:-1], is_adjacent[1:])
    )
    transitions = np.flatnonzero(
        continues_token[1:-1] & (((classes[1:] ^ classes[:-1]) & (_UPPER | _DIGIT)) > 0)
    )
    chunk_shapes = _compute_chunk_shapes(
        starts, ends, class_bits, is_adjacent, transitions
    )
    word_hashes = mix64(
        make_byte_reader(data | _CASE_BIT)(starts, lengths)
    ) + lengths.view(np.uint64)
    return Tokens(
        text_offsets,
        first_tokens,
        starts,
        ends,
        word_hashes,
        shapes,
        chunk_shapes,
        _classify_file_kinds(class_bits, first_tokens),
    )


def _pack_flags(
    lowest_bit: int, low_flag: np.ndarray, high_flag: np.ndarray
) -> np.ndarray:
    return (low_flag.astype(np.uint16) << lowest_bit) | (
        high_flag.astype(np.uint16) << lowest_bit + 1
    )


def _compute_chunk_shapes(
    starts: np.ndarray,
    ends: np.ndarray,
    class_bits: np.ndarray,
    is_adjacent: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Encode, per token, its chunk's character classes, length and case/digit transition rate, plus boundary flags."""
    continues_chunk = is_adjacent.copy()
    continues_chunk[1:-1] &= ((class_bits[1:] | class_bits[:-1]) & _OTHER) == 0
    boundaries = np.flatnonzero(~continues_chunk)
    lengths = ends[boundaries[1:] - 1] - starts[boundaries[:-1]]
    n_transitions = np.bincount(
        np.searchsorted(starts[boundaries[:-1]], transitions, side="right") - 1,
        minlength=len(lengths),
    )
    transition_rate_bins = np.minimum(n_transitions * 7 // lengths, 3).astype(np.uint16)
    shapes = (
        np.bitwise_or.reduceat(class_bits, boundaries[:-1])
        | _LENGTH_CLASSES.take(lengths, mode="clip") << 7
    )
    return np.repeat(
        shapes | transition_rate_bins << 11, np.diff(boundaries)
    ) | _pack_flags(13, continues_chunk[:-1], continues_chunk[1:])


def _classify_file_kinds(
    class_bits: np.ndarray, first_tokens: np.ndarray
) -> np.ndarray:
    """Label each token with its text's binned punctuation and digit ratios, to distinguish prose, code and data."""
    n_tokens = np.diff(first_tokens)
    punctuation_ratios, digit_ratios = (
        np.diff(np.searchsorted(np.flatnonzero(class_bits & mask), first_tokens))
        / np.maximum(n_tokens, 1)
        for mask in (_JOINER | _OTHER, _DIGIT)
    )
    kinds = np.searchsorted([0.25, 0.5], punctuation_ratios) * 3 + np.searchsorted(
        [0.1, 0.3], digit_ratios
    )
    return np.repeat(kinds.astype(np.uint16), n_tokens)


def build_vocabulary(word_hashes: np.ndarray, min_count: int) -> np.ndarray:
    """Build a hash table of words seen at least `min_count` times. On a collision, keep the more frequent word."""
    unique_hashes, counts = np.unique(word_hashes, return_counts=True)
    frequent_hashes = unique_hashes[counts >= min_count][
        np.argsort(counts[counts >= min_count], kind="stable")
    ]
    table = np.zeros(N_FEATURE_SLOTS, np.uint64)
    table[frequent_hashes.astype(np.uint16)] = frequent_hashes
    return table


def extract_features(tokens: Tokens, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per feature template. Zero marks an out-of-vocabulary word or a neighbour outside the text."""
    slots = tokens.words.astype(np.uint16)
    word_ids = slots * (vocabulary.take(slots) == tokens.words)
    text_indices = tokens.owners

    def shift_within_text(values: np.ndarray, offset: int) -> np.ndarray:
        return (
            np.roll(values, -offset) * (np.roll(text_indices, -offset) == text_indices)
            if offset
            else values
        )

    yield from (shift_within_text(word_ids, offset) for offset in _WORD_OFFSETS)
    yield from (shift_within_text(tokens.shapes, offset) for offset in (-1, 0, 1))
    class_bits = tokens.chunk_shapes & 0x7F
    chunk_structure = tokens.chunk_shapes >> 7
    yield from (
        tokens.chunk_shapes,
        class_bits,
        chunk_structure,
        tokens.chunk_shapes >> 13,
    )
    yield class_bits | tokens.file_kinds << 7
