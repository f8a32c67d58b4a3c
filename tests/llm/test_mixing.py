"""Test that source mixing produces the target proportions, Poisson-distributed copy counts and a global shuffle."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from granary.llm.mixing import mix_sources
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_rows

SOURCE_SIZES = {"hot": 6000, "small": 1000, None: 500, "unwanted": 500}


@pytest.fixture
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return documents(
        spark,
        [(doc_id, "ten bytes.", None, source) for doc_id, source in enumerate(sources)],
    )


def test_poisson_sampling_matches_target_weights(docs, any_size):
    weights = {"hot": 2, "small": 1, None: 1, "absent": 4}
    mixed_df = mix_sources(docs, weights, epochs=1.5)
    assert not any(
        operator in get_executed_plan(mixed_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    rows = collect_dicts(mixed_df)
    assert {row["source"]: row["rate"] for row in rows} == {
        "hot": 1.0,
        "small": 3.0,
        None: 6.0,
    }
    for source, rate in (("hot", 1), ("small", 3), (None, 6)):
        copy_counts = Counter(row["doc_id"] for row in rows if row["source"] == source)
        assert copy_counts.total() / len(rows) == pytest.approx(
            weights[source] / 4, abs=0.02
        )
        for count, n_documents in Counter(copy_counts.values()).items():
            expected = (
                SOURCE_SIZES[source]
                * math.exp(-rate)
                * rate**count
                / math.factorial(count)
            )
            assert abs(n_documents - expected) < 4 * math.sqrt(expected) + 2
    assert len({(row["doc_id"], row["copy"]) for row in rows}) == len(rows)


def test_shuffle_is_global_random_and_reproducible(docs):
    rows, repartitioned_rows = (
        collect_rows(mix_sources(df).select("doc_id", "shuffle_key"))
        for df in (docs, docs.repartition(7))
    )
    assert rows == repartitioned_rows == sorted(rows, key=lambda row: row[1])
    assert sum(row[0] < next_row[0] for row, next_row in zip(rows, rows[1:])) / len(
        rows
    ) == pytest.approx(0.5, abs=0.02)
    expected_hot_fraction = math.sqrt(SOURCE_SIZES["hot"]) / sum(
        map(math.sqrt, SOURCE_SIZES.values())
    )
    assert sum(doc_id < SOURCE_SIZES["hot"] for doc_id, _ in rows) / len(
        rows
    ) == pytest.approx(expected_hot_fraction, abs=0.02)
    assert (
        collect_rows(mix_sources(docs, seed=1).select("doc_id", "shuffle_key")) != rows
    )


def test_handles_large_rate_whose_exponential_underflows(spark):
    mixed_df = mix_sources(
        documents(spark, [(1, "only", None, "a")]), epochs=10_000, size=F.lit(1)
    )
    copy_indices = sorted(index for (index,) in collect_rows(mixed_df.select("copy")))
    assert (
        copy_indices == list(range(len(copy_indices)))
        and abs(len(copy_indices) - 10_000) < 400
    )


def test_preserves_columns_for_edge_case_rows(spark):
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 100_000]),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
    ]
    rows = collect_dicts(
        mix_sources(
            with_conflicting_columns(documents(spark, input_rows), "rate", "COPY"),
            epochs=15,
        )
    )
    assert {(row["doc_id"], row["text"]) for row in rows} == set(input_rows)
    assert (
        all(row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS)
        and rows[0]["rate"] == 15
    )
    assert set(
        Counter(row["copy"] for row in rows if row["doc_id"] == 50).values()
    ) == {2}


def test_empty_input_and_non_positive_weights(spark, docs):
    assert (
        mix_sources(documents(spark, [])).count()
        == mix_sources(docs, {"hot": 0}).count()
        == 0
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"hot": -1})
