"""Build the word shingle set of each distinct text, globally ordered by ascending document frequency.

There are far too many shingles to shuffle as rows. Instead, texts are partitioned into blocks. Each block sends its
distinct shingles as packed arrays to the buckets that count them, and receives a one-byte log frequency per shingle.
A block sends each shingle only once, regardless of its frequency.
"""

from fractions import Fraction
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    binary_runs,
    lengths_to_offsets,
    run_length_encode,
    mix64,
    iter_slices,
    expand_ranges,
    to_utf8_bytes,
    hash_words,
)
from granary.llm.frames import count_partitions, text_digest, text_or_empty
from granary.scratch import materialize, measure

_SLICE_BYTES = 128 * 1024
_TEXT_BYTES_PER_ARRAY = 256
_MAX_BLOCK_GROWTH = 16
# An ordered shingle is encoded as a positive long: five bits of log frequency, then the high bits of its hash.
_HASH_BITS = 58
_MAX_LOG_FREQUENCY = 31
_SET_SCHEMA = "set_id long, digest binary, size long, shingles array<long>, anchor long, second_anchor long"


def build_shingle_sets(
    docs: DataFrame, n_words: int, threshold: Fraction, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized DataFrames: each document's `doc_id` and `digest`, and one shingle set per digest.

    Each set has a `set_id` and a `size`. `shingles` holds those shared with another text, in ascending order, or null
    if there are too few to reach the threshold with any text. The two anchors are MinHash values of these shingles.
    """
    texts = docs.select(
        "doc_id",
        text_or_empty("text").alias("text"),
        text_digest("text").alias("digest"),
    )
    doc_sizes = texts.select(
        "doc_id",
        "digest",
        (F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("bytes"),
    )
    doc_digests = measure(doc_sizes, bytes=F.sum("bytes"))
    n_blocks = _count_blocks(doc_digests.metrics["bytes"] or 0, block_bytes)
    n_blocks = max(n_blocks, docs.sparkSession.sparkContext.defaultParallelism)
    blocks = _deduplicate_texts(
        texts, doc_digests.rows, F.pmod(F.xxhash64("doc_id", "digest"), F.lit(n_blocks))
    )

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(block, n_words, n_blocks)

    def build_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_ordered_sets(block, responses, n_words, threshold)

    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "asker long, bucket long, keys binary, counts binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _compute_log_frequencies, "asker long, bucket long, commonness binary"
    )
    sets = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(build_sets, _SET_SCHEMA)
    )
    return doc_digests.rows.drop("bytes"), materialize(sets)


def _count_blocks(n_bytes: int, block_bytes: int) -> int:
    """Choose the block count. Each block writes to every bucket, so blocks grow with a large corpus to avoid tiny arrays."""
    target_blocks = min(
        count_partitions(n_bytes, block_bytes), isqrt(n_bytes // _TEXT_BYTES_PER_ARRAY)
    )
    return max(
        target_blocks, count_partitions(n_bytes, _MAX_BLOCK_GROWTH * block_bytes)
    )


def _deduplicate_texts(
    texts: DataFrame, doc_digests: DataFrame, block: Column
) -> DataFrame:
    """Deduplicate texts and partition by block. Duplicates span blocks; a marker row selects one in the lowest block."""
    markers = doc_digests.groupBy("digest").agg(F.min(block).alias("block"))
    with_markers = texts.select("digest", block.alias("block"), "text").unionByName(
        markers, allowMissingColumns=True
    )
    is_marker = F.col("text").isNull()
    follows_marker = F.lag(is_marker).over(
        Window.partitionBy("block", "digest").orderBy(is_marker.desc())
    )
    return (
        with_markers.repartition("block")
        .withColumn("is_picked", follows_marker)
        .filter("is_picked")
        .drop("is_picked")
    )


def _hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the shingle count per text."""
    words, lengths = hash_words(texts)
    # Zero-pad each text to complete the single shingle of a text with fewer than n_words words.
    padded = np.insert(words, np.repeat(np.cumsum(lengths), n_words), 0)
    hashes = np.zeros(len(padded) - n_words + 1, np.uint64)
    for offset in range(n_words):
        hashes ^= hashes >> np.uint64(29)
        hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    n_shingles = np.maximum(lengths - n_words + 1, lengths > 0)
    return (
        hashes[expand_ranges(lengths_to_offsets(lengths + n_words)[:-1], n_shingles)],
        n_shingles,
    )


def _build_inverted_index(
    block: pa.Table, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingle hashes, their document frequencies and concatenated posting lists."""
    parts = [
        _hash_shingles(texts, n_words)
        for texts in iter_slices(block["text"].combine_chunks(), _SLICE_BYTES)
    ]
    hashes, n_shingles = map(np.concatenate, zip(*parts))
    hashes, order = _stable_sort(hashes)
    text_indices = np.repeat(np.arange(len(block), dtype=np.int32), n_shingles).take(
        order
    )
    is_new = np.ones((2, len(hashes)), bool)
    is_new[0, 1:], is_new[1, 1:] = (
        hashes[1:] != hashes[:-1],
        text_indices[1:] != text_indices[:-1],
    )
    is_new_posting = is_new[0] | is_new[1]
    n_texts = np.diff(
        np.flatnonzero(is_new[0][is_new_posting]),
        append=np.count_nonzero(is_new_posting),
    )
    return hashes[is_new[0]], n_texts, text_indices[is_new_posting]


def _stable_sort(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices. Packing the index into the low bits is faster than argsort."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes.take(order)
    return sorted_hashes, order


def _build_frequency_requests(
    block: pa.Table, n_words: int, n_buckets: int
) -> pa.Table:
    """Pack 32-bit shingle keys and counts per bucket. A key collision inflates a frequency, which only affects ordering."""
    hashes, n_texts, _ = _build_inverted_index(block, n_words)
    buckets, lengths = run_length_encode(
        ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
            np.int64
        )
    )
    counts = np.minimum(n_texts, 255).astype(np.uint8)
    pack = partial(binary_runs, offsets=lengths_to_offsets(lengths))
    block_ids = pa.repeat(block["block"][0], len(buckets))
    return pa.table(
        {
            "asker": block_ids,
            "bucket": buckets,
            "keys": pack(hashes.astype(np.uint32)),
            "counts": pack(counts),
        }
    )


def _compute_log_frequencies(questions: pa.Table) -> pa.Table:
    """Compute each requested shingle's `commonness` as ceil(log2(document frequency)), or 0 if only one text has it."""
    counts, offsets = to_utf8_bytes(questions["counts"].combine_chunks())
    keys = to_utf8_bytes(questions["keys"].combine_chunks())[0].view(np.uint32)
    keys, order = _stable_sort(keys.astype(np.uint64) << np.uint64(32))
    is_duplicate = np.pad(keys[1:] == keys[:-1], 1)
    duplicate_indices = np.flatnonzero(is_duplicate[1:] | is_duplicate[:-1])
    positions, (_, n_blocks) = order[duplicate_indices], run_length_encode(
        keys[duplicate_indices]
    )
    totals = counts.astype(np.float32)
    totals[positions] = np.repeat(
        np.add.reduceat(
            counts[positions], lengths_to_offsets(n_blocks)[:-1], dtype=np.int64
        ),
        n_blocks,
    )
    log_frequencies = np.minimum(np.frexp(totals - 1)[1], _MAX_LOG_FREQUENCY).astype(
        np.uint8
    )
    return questions.select(["asker", "bucket"]).append_column(
        "commonness", binary_runs(log_frequencies, offsets)
    )


def _build_ordered_sets(
    block: pa.Table, responses: pa.Table, n_words: int, threshold: Fraction
) -> pa.Table:
    hashes, n_texts, postings = _build_inverted_index(block, n_words)
    log_frequencies = np.frombuffer(
        b"".join(responses.sort_by("bucket")["commonness"].to_pylist()), np.uint8
    )
    shared = np.flatnonzero(log_frequencies > 0)
    indices = np.repeat(shared, n_texts[shared])
    shared_postings = postings[
        expand_ranges(lengths_to_offsets(n_texts)[shared], n_texts[shared])
    ]
    sizes, n_shared = (
        np.bincount(text_indices, minlength=len(block))
        for text_indices in (postings, shared_postings)
    )
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )

    selected = np.flatnonzero(is_candidate[shared_postings])
    indices = indices[
        selected[
            np.lexsort((log_frequencies[indices[selected]], shared_postings[selected]))
        ]
    ]
    hash_prefixes = (hashes[indices] >> np.uint64(64 - _HASH_BITS)).astype(np.int64)
    shingles = log_frequencies[indices].astype(np.int64) << _HASH_BITS | hash_prefixes
    offsets = lengths_to_offsets(n_shared * is_candidate)
    min_hashes = np.zeros((2, len(block)), np.int64)
    for min_hash, hash_values in zip(
        min_hashes, (hash_prefixes, mix64(hashes[indices]).view(np.int64))
    ):
        min_hash[is_candidate] = np.minimum.reduceat(
            hash_values, offsets[:-1][is_candidate]
        )
    return pa.table(
        {
            "set_id": (block["block"][0].as_py() << 32) + np.arange(len(block)),
            "digest": block["digest"],
            "size": sizes,
            "shingles": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), shingles, mask=pa.array(~is_candidate)
            ),
            "anchor": min_hashes[0],
            "second_anchor": min_hashes[1],
        }
    )
