"""Test that packing preserves token IDs exactly and uses about as few sequences as best-fit decreasing."""

import os
import random
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from granary.llm.packing import pack_best_fit, pack_documents, assemble_sequences
from granary.llm.tokens import tokenize_and_split
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def expected_pieces(rows, capacity, tokenizer_file="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{tokenizer_file}")
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        end_offsets = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r'sa1.é\x85\xa0\x1c\u2029\u3000北🌽",
        " ",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                " a" * 15,
                " a" * 16,
                " a" * 31,
                "z" * 3000,
                generate_text(rng, 30_000),
            ]
        )
    )
    pieces_df = tokenize_and_split(
        documents(spark, rows), 16, 2, f"{os.environ['TOKENIZER_DIR']}/{name}"
    )
    assert_same_rows(collect_rows(pieces_df), expected_pieces(rows, 16, name))


def test_sharded_packing_adds_at_most_one_sequence_per_shard(spark):
    rng = random.Random(2)
    lengths = [
        rng.choice([rng.randint(1, 1024), rng.randint(1, 400), 300])
        for _ in range(6000)
    ]
    pieces_df = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    baseline_count = best_fit_decreasing(lengths, 1024)
    assert (
        count_sequences(collect_dicts(pack_best_fit(pieces_df, 1024, ["id"])), 1024)
        == baseline_count
    )
    rows, repartitioned_rows = (
        collect_dicts(pack_best_fit(df, 1024, ["id"], 1000).orderBy("id"))
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert rows == repartitioned_rows and [row["length"] for row in rows] == lengths
    assert count_sequences(rows, 1024) <= baseline_count + 6


def test_sequences_round_trip_edge_case_and_duplicate_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(20, generate_text(random.Random(3), 40))] * 2,
    ]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows), "length", "piece"), capacity=32
    )
    assert_same_rows(
        collect_rows(packed_df.drop("sequence_id", "offset")), expected_pieces(rows, 32)
    )
    pieces = collect_dicts(packed_df)
    ids_by_sequence = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert len(ids_by_sequence) == count_sequences(pieces, 32)
    assert all(
        ids_by_sequence[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in pieces
    )


def test_pieces_with_invalid_lengths_get_null_offsets(spark):
    pieces_df = spark.createDataFrame(
        list(enumerate([None, 0, -1, 9, 8, 1])), "id long, length int"
    )
    rows = collect_dicts(
        pack_best_fit(with_conflicting_columns(pieces_df, "offset"), 8, ["id"]).orderBy(
            "id"
        )
    )
    assert [row["offset"] for row in rows] == [None] * 4 + [0, 0]
    assert all(row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS)


def test_handles_empty_input(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).count() == 0
