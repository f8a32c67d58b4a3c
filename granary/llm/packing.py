"""Best-fit bin packing of documents into training sequences, in bulk-synchronous steps.

Pieces are range-sorted by descending length. Each piece longer than half the capacity starts a new sequence. The rest
are bucketed by length and packed longest first, one step per bucket:

1. The gaps (unused space at the end of each sequence) are also range-sorted.
2. Pieces and gaps are assigned round-robin by rank to lanes (logical partitions). Every lane gets a share of each
   length and each gap belongs to one lane, so pieces of equal length cannot all claim the same gap.
3. A task iterates over its lane and places each piece in the smallest gap that fits it, or starts a new sequence if
   there is none.
4. The remaining gaps are materialized for the next step.

With one lane this is exactly best-fit decreasing. Each additional lane adds about one sequence.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.frames import (
    leaves_only_its_result,
    count_partitions,
    pack_row,
    with_rank,
)
from granary.llm.tokens import tokenize_and_split
from granary.scratch import materialize, measure

_ADDED_COLUMNS = ("sequence_id", "offset")
# Each length bucket's upper bound is the capacity divided by one of these.
_BAND_DIVISORS = (1, 2, 4, 16)


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_token_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Split documents with `tokenize_and_split`, then add `sequence_id` and `offset` with `pack_best_fit`."""
    return pack_best_fit(
        tokenize_and_split(docs, capacity, end_token_id, tokenizer_file),
        capacity,
        ["doc_id", "piece"],
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and its pieces' `doc_ids` and `lengths` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", token_ids, "pieces.doc_id", "pieces.length"
    ).toDF("sequence_id", "ids", "doc_ids", "lengths")


def pack_best_fit(
    pieces: DataFrame, capacity: int, order: Sequence[str], lane_rows: int = 50_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and contiguous `offset`, keeping each sequence's length within `capacity`.

    The `order` columns break ties between pieces of equal `length`, making the result independent of partitioning.
    Duplicate rows are packed separately. Pieces whose length is null, below 1 or above `capacity` get nulls in both
    columns. Each task holds about `lane_rows` pieces and gaps.
    """
    # Materialize to keep the row ids stable, so that only lengths are packed and other columns are joined back later.
    indexed_pieces = materialize(
        pieces.select(
            pack_row(pieces, _ADDED_COLUMNS),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    length = F.col("row.length").cast("long")
    tiebreaker = F.struct(*[F.col("row")[name] for name in order])
    lengths = indexed_pieces.filter(length.between(1, capacity)).select(
        "number", length.alias("length"), tiebreaker.alias("turn")
    )
    return indexed_pieces.join(
        _places(lengths, capacity, lane_rows), "number", "left"
    ).select("row.*", *_ADDED_COLUMNS)


@leaves_only_its_result
def _places(lengths: DataFrame, capacity: int, lane_rows: int) -> DataFrame:
    """Return the `sequence_id` and `offset` for each `number`. A sequence's id is the rank of its first piece."""
    ranked = with_rank(lengths, F.desc("length"), "turn")
    length = F.col("length")
    boundaries = [*(capacity // divisor for divisor in _BAND_DIVISORS), 0]
    is_long, *bucket_filters = [
        length.between(low + 1, high) for high, low in pairwise(boundaries)
    ]
    n_gaps, *bucket_counts = ranked.agg(
        *map(F.count_if, [is_long & (length < capacity), *bucket_filters])
    ).first()

    long_pieces = ranked.filter(is_long).withColumnRenamed("rank", "sequence_id")
    placements = [
        long_pieces.select(
            "number", "sequence_id", F.lit(0).cast("long").alias("offset")
        )
    ]
    gaps = long_pieces.filter(length < capacity).select(
        "sequence_id", length.alias("offset")
    )
    for bucket_filter, n_pieces in zip(bucket_filters, bucket_counts):
        if n_pieces:
            pieces = ranked.filter(bucket_filter).drop("turn")
            step_result = measure(
                _run_packing_step(
                    pieces,
                    gaps,
                    capacity,
                    count_partitions(n_pieces + n_gaps, lane_rows),
                )
            )
            placements.append(step_result.rows.filter("number is not null"))
            gaps = step_result.rows.filter("number is null").drop("number")
            n_gaps = step_result.count - n_pieces
    return reduce(DataFrame.union, placements)


def _run_packing_step(
    pieces: DataFrame, gaps: DataFrame, capacity: int, n_lanes: int
) -> DataFrame:
    """Return the piece placements and remaining gaps. A gap has a null `number` and starts at its `offset`."""
    lane_id = (F.col("rank") % n_lanes).alias("lane")
    grouped_inputs = [
        df.select("*", lane_id).groupBy("lane")
        for df in (pieces, with_rank(gaps, "offset", "sequence_id"))
    ]

    def pack_cogroup(lane_pieces: pa.Table, lane_gaps: pa.Table) -> pa.Table:
        return _pack_lane(
            lane_pieces.sort_by("rank").to_pydict(),
            lane_gaps.sort_by("rank").to_pydict(),
            capacity,
        )

    return (
        grouped_inputs[0]
        .cogroup(grouped_inputs[1])
        .applyInArrow(pack_cogroup, "number long, sequence_id long, offset long")
    )


def _pack_lane(
    pieces: dict[str, list], gaps: dict[str, list], capacity: int
) -> pa.Table:
    sequences_by_gap_size: dict[int, list[int]] = defaultdict(list)
    for sequence_id, offset in zip(gaps["sequence_id"], gaps["offset"]):
        sequences_by_gap_size[capacity - offset].append(sequence_id)
    # Bit n is set if a gap of size n exists. Bit `capacity` stays set because a new sequence can always be started.
    gap_bitset = (
        sum(1 << gap_size for gap_size in sequences_by_gap_size) | 1 << capacity
    )
    rows = []
    for row_id, rank, length in zip(pieces["number"], pieces["rank"], pieces["length"]):
        candidate_bits = gap_bitset >> length
        gap_size = length + (candidate_bits & -candidate_bits).bit_length() - 1
        sequence_id = (
            rank if gap_size == capacity else sequences_by_gap_size[gap_size].pop()
        )
        if gap_size < capacity and not sequences_by_gap_size[gap_size]:
            gap_bitset ^= 1 << gap_size
        sequences_by_gap_size[gap_size - length].append(sequence_id)
        gap_bitset |= 1 << (gap_size - length)
        rows.append((row_id, sequence_id, capacity - gap_size))
    rows += [
        (None, sequence_id, capacity - gap_size)
        for gap_size, sequence_ids in sequences_by_gap_size.items()
        if gap_size
        for sequence_id in sequence_ids
    ]
    column_names = ["number", *_ADDED_COLUMNS]
    return pa.table(
        [
            pa.array([row[i] for row in rows], pa.int64())
            for i in range(len(column_names))
        ],
        column_names,
    )
