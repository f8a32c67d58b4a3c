"""Test the Jaccard similarity join against a brute-force pairwise comparison in plain Python."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from granary.llm import jaccard
from granary.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from granary.llm.prefix_tree import find_similar_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import force_large_data_plans, assert_same_rows, collect_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, n_words):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def links(rows, config):
    shingle_sets = [
        (doc_id, shingles(text, config.n_words)) for doc_id, text in sorted(rows)
    ]
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if (overlap := len(left_set & right_set)) and overlap >= config.ratio * (
            len(left_set) + len(right_set) - overlap
        ):
            yield left_id, right_id, overlap / len(left_set | right_set)


def brute_force_groups(rows, config):
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for left_id, right_id, _ in links(rows, config):
        if labels[left_id] != labels[right_id]:
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                member: min_label if label == max_label else label
                for member, label in labels.items()
            }
    return [
        (doc_id, len(shingles(text, config.n_words)), labels[doc_id])
        for doc_id, text in rows
    ]


def generate_near_duplicates(seed):
    """Generate successively edited texts with similarities above and below any threshold; many share a passage."""
    rng, texts = random.Random(seed), []
    shared_passage = generate_text(rng, 30).split()
    for _ in range(25):
        words = generate_text(
            rng, rng.choice([1, 2, 4, 12, 40, 90])
        ).split() + rng.choice([[], [], shared_passage])
        for _ in range(rng.choice([1, 2, 6, 25])):
            texts.append(rng.choice([" ", "\n", " \t"]).join(words))
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = (
                generate_text(rng, rng.randint(0, 2)).upper().split()
            )
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


@pytest.mark.parametrize("ratio", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_trie_search_matches_brute_force(ratio):
    rng = random.Random(1)
    sets = [sorted(rng.sample(range(9), rng.randint(1, 9))) for _ in range(150)]
    sizes = np.array([len(elements) + rng.choice([0, 0, 1]) for elements in sets])
    actual = find_similar_sets(
        np.concatenate(sets),
        np.array([*map(len, sets)]),
        sizes,
        np.arange(100),
        np.arange(60, 150),
        ratio,
    )
    overlaps = {
        (left, right): len({*sets[left]} & {*sets[right]})
        for left in range(100)
        for right in range(60, 150)
    }
    expected = [
        (*pair, n)
        for pair, n in overlaps.items()
        if n >= ratio * int(sizes[list(pair)].sum() - n)
    ]
    assert (
        sorted(
            (left, *match)
            for left, *match_arrays in actual
            for match in zip(*match_arrays)
        )
        == expected
    )


def test_groups_match_brute_force_across_blocks_and_index_shards(spark):
    rows = generate_near_duplicates(1)
    config = SimilarityConfig(3, 0.9, block_bytes=5000, grove_weight=4000)
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "set_id", "component"), config
    )
    assert_same_rows(collect_rows(groups_df), brute_force_groups(rows, config))


def test_groups_match_brute_force_without_broadcast(spark):
    rows = generate_near_duplicates(2)
    config = SimilarityConfig(grove_weight=2000)
    with force_large_data_plans(spark):
        groups_df = find_near_duplicate_groups(documents(spark, rows), config)
    assert_same_rows(collect_rows(groups_df), brute_force_groups(rows, config))


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = generate_near_duplicates(3)
    config = SimilarityConfig(2, 0.7, grove_weight=4000)
    pairs_df, members_df = find_similar_pairs(documents(spark, rows), config)
    min_id_by_text = {text or "": doc_id for doc_id, text in sorted(rows, reverse=True)}
    assert_same_rows(
        collect_rows(members_df),
        [(doc_id, min_id_by_text[text or ""]) for doc_id, text in rows],
    )
    assert_same_rows(
        collect_rows(pairs_df),
        links([(doc_id, text) for text, doc_id in min_id_by_text.items()], config),
    )


def test_large_near_duplicate_cluster_needs_few_index_probes(spark):
    words = generate_text(random.Random(4), 200).split()
    rows = [
        (
            doc_id,
            " ".join(
                [*words[: doc_id % 200], f"edit{doc_id}", *words[doc_id % 200 + 1 :]]
            ),
        )
        for doc_id in range(1500)
    ]
    original_walk = jaccard._CandidateSets.walk
    probe_counts = []

    def spy_walk(candidate_sets, visits, *args, **kwargs):
        probe_counts.append(visits.count())
        return original_walk(candidate_sets, visits, *args, **kwargs)

    with patch.object(jaccard._CandidateSets, "walk", spy_walk):
        groups_df = find_near_duplicate_groups(
            documents(spark, rows), SimilarityConfig(grove_weight=20_000)
        )
    assert {label for *_, label in collect_rows(groups_df)} == {0}
    # The index has 90 shards, but each document should probe only a few on average.
    assert sum(probe_counts) < 4 * len(rows)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 150_000)
    base_words = [f"w{i}" for i in range(8)]
    rows = [
        (9, long_text),
        (8, f"{long_text} end"),
        (7, f"{long_text[:500_000]} {generate_text(rng, 50_000)}"),
        (6, None),
        (5, None),
    ]
    rows += [(4, "same row"), (4, "same row"), (None, "SAME  row"), (None, "no id")]
    # Similarities exactly at the threshold and just below it.
    rows += [
        (1, " ".join(base_words)),
        (2, " ".join([*base_words, "x"])),
        (3, " ".join(base_words[1:])),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        row for row in set(rows) if row[0] not in (9, 2) and row[1] != "SAME  row"
    ]
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in collect_dicts(deduplicated_df)],
        expected,
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
