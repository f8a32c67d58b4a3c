"""Test that resharding preserves rows, respects shard capacities and minimizes data movement."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from granary.llm.sharding import ShardedCorpus
from granary.llm.transfers import solve_min_cost_flow, allocate_proportionally
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_dicts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def shard_bytes(rows):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_min_cost_flow_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(150):
        sources = rng.integers(3, size=6)
        sinks = rng.integers(4, size=6)
        costs = rng.integers(6, size=(3, 4))
        supply = np.bincount(sources, minlength=3)
        demand = np.bincount(sinks, minlength=4)
        flow = solve_min_cost_flow(supply, demand, costs)
        assert (
            flow.min() >= 0
            and (flow.sum(axis=1) == supply).all()
            and (flow.sum(axis=0) == demand).all()
        )
        assert (flow * costs).sum() == costs[
            sources, np.array(list(permutations(sinks)))
        ].sum(axis=1).min()
    assert allocate_proportionally(10**18 + 1, [0.5, 0, 1.5]) == [
        25 * 10**16,
        0,
        75 * 10**16 + 1,
    ]


def test_reshard_adds_and_removes_shards_with_skewed_data(spark, tmp_path):
    rng = random.Random(2)
    input_rows = [
        (i, generate_text(rng, rng.randint(1, 60)) if i % 3 else "hot " * 40)
        for i in range(2400)
    ]
    input_rows += [(5000 + i, f"twin {i // 2}") for i in range(200)]
    max_row_bytes = max(len(text.encode()) for _, text in input_rows) + 1
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.create(documents(spark, input_rows), 3)
    old_rows = initial_rows = collect_dicts(corpus.read())
    assert max(block.n_rows for block in corpus.blocks()) < len(input_rows) / 15

    for capacities in ([1, 1, 1, 1], [3, 1]):
        result, new_rows = corpus.reshard(capacities), collect_dicts(corpus.read())
        assert_same_rows([(row["doc_id"], row["text"]) for row in new_rows], input_rows)
        old_sizes, sizes = shard_bytes(old_rows), shard_bytes(new_rows)
        targets = Counter(
            dict(enumerate(allocate_proportionally(sizes.total(), capacities)))
        )
        assert sizes.keys() == targets.keys() and all(
            abs(sizes[shard] - targets[shard]) <= 2 * max_row_bytes for shard in sizes
        )
        assert (
            result.planned_bytes == (old_sizes - targets).total()
            and result.kept_blocks >= 10
        )
        old_shard_by_id = {row["doc_id"]: row["shard"] for row in old_rows}
        moved_bytes = sum(
            row["size"]
            for row in new_rows
            if row["shard"] != old_shard_by_id[row["doc_id"]]
        )
        assert moved_bytes == pytest.approx(result.planned_bytes, abs=2 * max_row_bytes)
        assert (
            len(
                {
                    (row["text"], row["shard"])
                    for row in new_rows
                    if row["text"].startswith("twin")
                }
            )
            == 100
        )
        old_rows = new_rows
    assert_same_rows(
        map(dict.values, collect_dicts(corpus.read(generation=0))),
        map(dict.values, initial_rows),
    )


def test_reshard_preserves_columns_of_edge_case_rows(spark, tmp_path):
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "é" * 1_000_000]),
        (None, "no id"),
        (30, "twice"),
        (30, "twice"),
    ]
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.create(
        with_conflicting_columns(documents(spark, input_rows), "shard", "write"), 2
    )
    corpus.reshard([0, 1, 1])
    rows = collect_dicts(corpus.read())
    assert set(shard_bytes(rows)) <= {1, 2}
    expected = [
        (doc_id, text, len((text or "").encode()) + 1) for doc_id, text in input_rows
    ]
    assert_same_rows(
        [(row["doc_id"], row["text"], row["size"]) for row in rows], expected
    )
    assert all(
        row[name] == "theirs"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name != "size"
    )
    with pytest.raises(FileExistsError):
        corpus.create(documents(spark, input_rows), 2)
    with pytest.raises(ValueError, match="capacities"):
        corpus.reshard([0, 0])


def test_reshard_empty_corpus(spark, tmp_path):
    corpus = ShardedCorpus(spark, str(tmp_path))
    corpus.create(documents(spark, []), 2)
    assert corpus.reshard([1] * 3).planned_bytes == 0
    assert corpus.read().select("doc_id", "size", "shard", "slot").collect() == []
