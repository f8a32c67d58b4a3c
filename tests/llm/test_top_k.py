"""Test top-k search against a brute-force Python reference that scores every pair."""

import math
import random

import pytest

from granary.llm.top_k import quantize, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def brute_force_top_k(queries, candidates, k, skip_own_id=True):
    for query_id, query in queries:
        eligible = [
            candidate
            for candidate in candidates
            if not (skip_own_id and candidate[0] == query_id)
        ]
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def test_matches_brute_force_across_tiles_and_passes_with_skewed_data(spark):
    rng = random.Random(1)
    rows = [
        (i, [rng.randint(-9, 9) for _ in range(6)] if i % 3 else [9] * 6)
        for i in range(-20, 400)
    ]
    rows += [(500, []), (501, [3]), (502, [0] * 6), (503, [1] * 9), rows[7], rows[7]]
    queries = [*rows[:400:20], *rows[-6:-1]]
    invalid_rows = [(600, None), (601, [1, None]), (None, [9] * 6)]
    queries_df, candidates_df = (
        with_conflicting_columns(
            create_vectors_df(spark, valid_rows + invalid_rows), "width", "bin"
        )
        for valid_rows in (queries * 2, rows)
    )
    result_df = top_k(
        queries_df, candidates_df, 7, n_bins=16, query_block=10, candidate_block=150
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(collect_rows(result_df), brute_force_top_k(queries, rows, 7))


def test_scores_beyond_double_precision_with_fewer_than_k_candidates(spark):
    rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [-(2**30), 5])]
    result_df = top_k(
        create_vectors_df(spark, rows),
        create_vectors_df(spark, rows),
        5,
        skip_own_id=False,
    )
    assert_same_rows(
        collect_rows(result_df), brute_force_top_k(rows, rows, 5, skip_own_id=False)
    )
    with pytest.raises(ValueError, match="overflow"):
        top_k(
            create_vectors_df(spark, [(1, [2**40])]), create_vectors_df(spark, rows), 5
        )


@pytest.mark.parametrize("component", [2895, 4097])
def test_ranks_near_ties_within_and_beyond_single_precision(spark, component):
    rows = [(i, [component * (-1) ** i, i]) for i in range(1, 30)]
    result_df = top_k(
        create_vectors_df(spark, rows[:2]), create_vectors_df(spark, rows), 20
    )
    assert_same_rows(collect_rows(result_df), brute_force_top_k(rows[:2], rows, 20))


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], []), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_eligible_candidates(spark, queries, candidates):
    assert (
        top_k(
            create_vectors_df(spark, queries), create_vectors_df(spark, candidates), 3
        ).count()
        == 0
    )


def test_quantize_floors_values_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame(
        list(enumerate(embeddings)), "id int, embedding array<float>"
    ).orderBy("id")
    assert [
        vector for (vector,) in collect_rows(df.select(quantize("embedding", 64)))
    ] == [[32, -1, 0], [], *[None] * 4]
