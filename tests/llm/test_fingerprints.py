"""Test that fingerprint match rates estimate the weighted Jaccard similarity of the texts."""

import math
import random
from collections import Counter

import pytest

from granary.llm.fingerprints import (
    compute_fingerprint,
    estimate_similarity,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def test_weighted_jaccard_estimate_is_unbiased(spark):
    rng, n_samples = random.Random(1), 2048
    pairs = [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a", "a a a a"),
        ("a b", "c d"),
        ("a " * 900, "a " * 1000),
    ]
    for _ in range(40):
        words = generate_text(rng, rng.choice([3, 30, 300])).split()
        pairs.append(
            tuple(
                " ".join(rng.choices(words, k=rng.randint(20, 400))) for _ in range(2)
            )
        )
    fingerprints_df = spark.createDataFrame(
        pairs, "one string, other string"
    ).withColumns(
        {
            "first": compute_fingerprint("one", n_samples),
            "second": compute_fingerprint("other", n_samples),
        }
    )
    errors = []
    for left_text, right_text, estimate in collect_rows(
        fingerprints_df.select(
            "one", "other", estimate_similarity("first", "second", n_samples)
        )
    ):
        left_counts = Counter(left_text.split())
        right_counts = Counter(right_text.split())
        exact = (left_counts & right_counts).total() / (
            left_counts | right_counts
        ).total()
        assert estimate == pytest.approx(
            exact, abs=4 * math.sqrt(exact * (1 - exact) / n_samples) + 0.001
        )
        errors.append(estimate - exact)
    assert abs(sum(errors) / len(errors)) < 0.005


def test_fingerprint_depends_only_on_full_text_and_seed(spark):
    long_text = generate_text(random.Random(2), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two  words",
        "words\ntwo",
        long_text,
        long_text + " tail" * 200_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2]), "fingerprint"
    )
    rows = collect_dicts(with_fingerprints(docs)) + collect_dicts(
        with_fingerprints(docs.repartition(20))
    )
    fingerprints = {row["text"]: row["fingerprint"] for row in rows}
    assert len(rows) == 4 * len(texts) and all(
        fingerprints[row["text"]] == row["fingerprint"] for row in rows
    )
    assert (
        fingerprints[None] == fingerprints[""] == fingerprints[" \t\r\n"] == bytes(128)
    )
    assert (
        fingerprints["Two  words"] == fingerprints["words\ntwo"]
        and len(set(fingerprints.values())) == len(texts) - 3
    )
    assert (
        collect_dicts(with_fingerprints(documents(spark, [(1, long_text)]), seed=1))[0][
            "fingerprint"
        ]
        != fingerprints[long_text]
    )


def test_handles_empty_input(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
