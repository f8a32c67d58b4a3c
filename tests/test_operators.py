"""Test distributed operators against sequential references, using skewed keys and long chains."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from granary.operators import graphs
from granary.operators.lookup import join_many, lookup
from granary.operators.running import with_exclusive_prefix_sum
from granary.plans.chunks import plan_greedy
from granary.scratch import measure
from tests.brute_force.common import greedy_chunks
from tests.support import force_large_data_plans, assert_same_rows, collect_rows


def test_lookup_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(20_000).select(
        "id", F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id")).alias("key")
    )
    with force_large_data_plans(spark):
        joined_df = lookup(
            facts_df,
            measure(
                spark.range(10).select(
                    F.col("id").alias("key"), F.lit("x").alias("found")
                )
            ),
            "key",
        )
        rows = collect_rows(joined_df.select("id", "found", F.spark_partition_id()))
    assert_same_rows(
        [row[:2] for row in rows],
        [(i, "x" if i % 10 < 8 or i < 10 else None) for i in range(20_000)],
    )
    assert max(Counter(row[2] for row in rows).values()) < 20_000 / 5


@pytest.mark.parametrize(("n_left", "n_right"), [(6000, 2), (2, 6000), (110, 110)])
def test_join_many_balances_partitions_with_skew_on_either_side(spark, n_left, n_right):
    left, right = (
        list(enumerate([0] * n_hot + [None] * 500 + list(range(1, 2000))))
        for n_hot in (n_left, n_right)
    )
    left_df = spark.createDataFrame(left, "a int, key long")
    right_df = spark.createDataFrame(right[:-9], "b int, key int")
    with force_large_data_plans(spark):
        actual = collect_rows(
            join_many(left_df, measure(right_df), "key").select(
                "key", "a", "b", F.spark_partition_id()
            )
        )
    assert_same_rows(
        [row[:3] for row in actual], collect_rows(left_df.join(right_df, "key"))
    )
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 4


def test_join_many_handles_empty_inputs(spark, any_size):
    non_empty_df = spark.range(3)
    empty_df = spark.range(0)
    assert (
        join_many(non_empty_df, measure(empty_df), "id").count()
        == join_many(empty_df, measure(empty_df), "id").count()
        == 0
    )


def test_prefix_sum_carries_across_block_boundaries(spark, any_size):
    groups = {"hot": range(900), "a": range(3), "z": range(60)}
    df = spark.createDataFrame(
        [(name, n) for name, values in groups.items() for n in values],
        "name string, n int",
    )
    expected = [
        (name, n, total - n)
        for name, values in groups.items()
        for n, total in zip(values, accumulate(values))
    ]
    assert_same_rows(
        collect_rows(
            with_exclusive_prefix_sum(df, "before", F.col("n"), "name", ["n"])
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("limit", "offsets_per_task"), [(0, 40), (100, 150), (100, 10**6), (10**12, 1)]
)
def test_greedy_chunks_are_independent_of_task_size(spark, limit, offsets_per_task):
    choice = random.Random(limit).choice
    sizes = {
        "even": [7] * 1200,
        "exact": [50] * 300,
        "mixed": [
            choice([None, 0, 0, 1, 3, 49, 99, 100, 101, 5_000_000_000])
            for _ in range(900)
        ],
        "unknown": [None] * 50,
        "single": [101],
    }
    files = [
        Row(folder=name, fname=f"{pos:05}", size=size)
        for name in sizes
        for pos, size in enumerate(sizes[name])
    ]
    plan_df = plan_greedy(
        spark.createDataFrame(files, "folder string, fname string, size bigint"),
        limit,
        offsets_per_task,
    )
    chunks = greedy_chunks(files, limit).items()
    expected = [
        (folder, file.fname, file.size or 0, chunk)
        for (folder, chunk), chunk_files in chunks
        for file in chunk_files
    ]
    assert_same_rows(collect_rows(plan_df), expected)


def test_connected_components_of_chain_star_and_cycle(spark, any_size):
    components = {
        "chain": [(i, i + 1) for i in range(300)],
        "hub": [(0, i) for i in range(1, 300)] * 2,
        "ring": [(i, (i + 1) % 9) for i in range(9)] + [(4, 4)],
    }
    edges = [
        (f"{name} {u}", f"{name} {v}")
        for name, pairs in components.items()
        for u, v in pairs
    ]
    labels = collect_rows(
        graphs.connected_components(
            spark.createDataFrame(edges, "a string, b string"), block_size=100
        )
    )
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert (
        len({label for _, label in labels})
        == len({(node.split()[0], label) for node, label in labels})
        == 3
    )


def test_nearest_sinks_match_bfs_on_chains_branches_and_cycles(spark, any_size):
    randrange = random.Random(5).randrange
    edges = [(i + 1, i) for i in range(1000, 1120)]
    edges += [(randrange(150), randrange(170)) for _ in range(300)]
    edges += [(4000 + i, 4000 + randrange(i)) for i in range(20, 60) for _ in range(12)]
    edges += [(i, 1120) for i in range(4000, 4020)]
    edges += [(2000 + i, 2000 + (i + 1) % 7) for i in range(7)] + [
        (2010, 2000),
        (3000, 3001),
        (3001, 3000),
    ]
    edges = [(source, target) for source, target in edges if source != target]
    sources = {source for source, _ in edges}

    def find_nearest_sink(node):
        frontier = {node}
        for distance in range(len(edges) + 1):
            if frontier - sources:
                return node, min(frontier - sources), distance
            frontier = {target for source, target in edges if source in frontier}
        return node, None, None

    sinks_df = graphs.find_nearest_sinks(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert_same_rows(collect_rows(sinks_df), map(find_nearest_sink, sources))


def test_nearest_sinks_in_deep_graph_branching_at_every_level(spark):
    nodes = range(2, 2000)
    edges = [(node, node // 2 * 2 - offset) for node in nodes for offset in (1, 2)] + [
        (-1, -2),
        (-2, -1),
        (1999, -1),
    ]
    sinks_df = graphs.find_nearest_sinks(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert_same_rows(
        collect_rows(sinks_df),
        [(-1, None, None), (-2, None, None), *[(node, 0, node // 2) for node in nodes]],
    )
