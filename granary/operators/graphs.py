"""Graph algorithms for linked records.

No step collects a node's full adjacency list, and every join goes through `lookup`, so high-degree nodes do not
cause skew. Both algorithms run to convergence regardless of path length.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.lookup import lookup
from granary.scratch import MaterializedFrame, materialize, measure
from granary.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Limits the number of edges a task holds in memory at a time.
_BLOCK_SIZE = 500_000
# A route may shortcut past a node with at most this many open routes.
_MAX_OPEN_ROUTES = 8


def connected_components(edges: DataFrame, block_size: int = _BLOCK_SIZE) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`. Isolated nodes are omitted.

    Each iteration contracts every node into the nearby node with the smallest hash, which shrinks even a path graph
    by a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Tasks process
    about `block_size` edges at a time and treat all nodes connected within a block as nearby, which eliminates most
    iterations.
    """
    contractions: list[MaterializedFrame] = []
    remaining = measure(_normalize_edges(edges))
    while remaining.count or not contractions:
        coalesced = remaining.rows.coalesce(remaining.count // block_size + 1)
        contractions.append(
            measure(_select_representatives(coalesced, len(contractions), block_size))
        )
        remaining = measure(
            _normalize_edges(
                _relabel(_relabel(remaining.rows, contractions[-1]), contractions[-1])
            )
        )
    # Propagate final labels to the original nodes. Chain small mappings as broadcast joins and materialize large ones.
    later_labels: list[MaterializedFrame] = []
    for contraction in reversed(contractions):
        if contraction.fits_broadcast and contraction is not contractions[0]:
            later_labels.insert(0, contraction)
        else:
            later_labels = [
                measure(reduce(_compose_labels, later_labels, contraction.rows))
            ]
    return later_labels[0].rows


def _compose_labels(labels: DataFrame, later: MaterializedFrame) -> DataFrame:
    return _relabel(labels.toDF("b", "a"), later).toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _select_representatives(edges: DataFrame, seed: int, block_size: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.select(
        "a",
        "b",
        *[
            F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
            for endpoint in ("a", "b")
        ],
    )
    candidates = ranked.mapInArrow(
        partial(_label_blocks, block_size=block_size),
        f"node {node_type}, rank bigint, choice {node_type}",
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("rank", "choice"))["choice"].alias("component")
    )


def _label_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, block_size):
            block.append(batch.slice(start, block_size))
            if sum(map(len, block)) >= block_size:
                yield _find_min_rank_nodes(pa.Table.from_batches(block))
                block = []
    if block:
        yield _find_min_rank_nodes(pa.Table.from_batches(block))


def _find_min_rank_nodes(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the minimum-rank node of its connected component within a block of edges."""
    endpoints = (
        pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    nodes = endpoints.dictionary
    pairs = endpoints.indices.to_numpy().reshape(2, -1)
    ranks = np.empty(len(nodes), np.int64)
    ranks[pairs] = [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    by_rank = np.argsort(ranks)
    pairs = np.argsort(by_rank)[pairs]
    parent = np.arange(len(nodes))
    while (parent[pairs[0]] != parent[pairs[1]]).any():
        np.minimum.at(parent, parent[pairs].max(axis=0), parent[pairs].min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    roots = by_rank[parent]
    return pa.record_batch(
        {"node": nodes.take(by_rank), "rank": ranks[roots], "choice": nodes.take(roots)}
    )


def _relabel(edges: DataFrame, labels: MaterializedFrame) -> DataFrame:
    """Replace `a` with its label and swap the endpoints, so that applying this twice relabels both."""
    labelled = lookup(edges.withColumnRenamed("a", "node"), labels, "node")
    return labelled.select(
        F.col("b").alias("a"), F.coalesce("component", "node").alias("b")
    )


def find_nearest_sinks(edges: DataFrame) -> DataFrame:
    """Return the nearest `sink` and its distance in `steps` for each `node` with an outgoing edge (`source`, `target`).

    A sink is a node with no outgoing edges; ties go to the smallest sink. Both columns are null if every path ends
    in a cycle. Each iteration extends the routes that could still improve the result with their targets' routes.
    Pointer jumping skips targets with few open routes, so the distance covered doubles per iteration along chains and
    reconverging branches. Where fan-out is high, it grows by at least one step.
    """
    distinct_edges = measure(edges.select("source", "target").distinct())
    sources = measure(
        distinct_edges.rows.select(
            F.col("source").alias("target"), F.lit(True).alias("goes_on")
        ).distinct()
    )
    routes = lookup(distinct_edges.rows, sources, "target").select(
        "source",
        F.inline(
            F.array(
                _route_struct(
                    F.col("target"), F.lit(1), F.col("goes_on").isNull(), is_new=True
                )
            )
        ),
    )
    while True:
        summary = measure(
            _summarize_routes(routes),
            improved=F.count_if("best.is_new"),
            open=F.count_if(F.size("ways") > 0),
        )
        if not (summary.metrics["improved"] and summary.metrics["open"]):
            nearest_sinks = summary.rows.select(
                "node", F.col("best.target").alias("sink"), "best.steps"
            )
            return sources.rows.select(F.col("target").alias("node")).join(
                nearest_sinks, "node", "left"
            )
        # A route longer than the edge count must contain a cycle.
        routes = materialize(
            _extend_routes(routes, summary).filter(
                F.col("steps") <= distinct_edges.count
            )
        )


def _route_struct(
    target: Column, steps: Column, arrived: Column | bool, is_new: bool
) -> Column:
    return F.struct(
        target.alias("target"),
        steps.cast("bigint").alias("steps"),
        F.lit(arrived).alias("arrived"),
        F.lit(is_new).alias("is_new"),
    )


def _can_improve_best(steps: Column) -> Column:
    return F.col("best").isNull() | (steps < F.col("best.steps"))


def _summarize_routes(routes: DataFrame) -> DataFrame:
    """Return each node's `best` completed route and the open routes (`ways`) that could improve on it.

    `ways` is capped at `_MAX_OPEN_ROUTES` + 1 entries; the extra entry signals that the limit was exceeded.
    """
    row_number = F.row_number().over(
        Window.partitionBy("source", "arrived").orderBy("steps", "target")
    )
    shortest_routes = routes.withColumn("turn", row_number).filter(
        F.col("turn") <= _MAX_OPEN_ROUTES + 1
    )
    nodes = shortest_routes.groupBy(F.col("source").alias("node")).agg(
        F.min(F.when(F.col("arrived"), F.struct("steps", "target", "is_new"))).alias(
            "best"
        ),
        F.collect_list(F.when(~F.col("arrived"), F.struct("steps", "target"))).alias(
            "ways"
        ),
    )
    return nodes.withColumn(
        "ways", F.filter("ways", lambda route: _can_improve_best(route["steps"]))
    )


def _extend_routes(routes: DataFrame, summary: MaterializedFrame) -> DataFrame:
    """Extend open routes by one round of pointer jumping.

    To keep the route count bounded, a node with many routes only takes shortcuts that do not increase it.
    """
    steps, n_open = F.col("steps"), F.size("ways")
    open_routes = lookup(
        routes.filter(~F.col("arrived")).withColumn("node", F.col("source")),
        summary,
        "node",
    )
    max_fanout = (
        F.when(n_open <= _MAX_OPEN_ROUTES, _MAX_OPEN_ROUTES)
        .otherwise(1)
        .alias("most_ways")
    )
    candidates = open_routes.filter(_can_improve_best(steps)).select(
        "source", F.col("target").alias("node"), "steps", max_fanout
    )

    completed = _route_struct(
        F.col("best.target"), steps + F.col("best.steps"), arrived=True, is_new=True
    )
    shortcuts = F.transform(
        "ways",
        lambda route: _route_struct(
            route["target"], steps + route["steps"], arrived=False, is_new=False
        ),
    )
    unchanged = F.array(
        _route_struct(F.col("node"), steps, arrived=False, is_new=False)
    )
    next_routes = F.when(n_open <= F.col("most_ways"), shortcuts).when(
        n_open > 0, unchanged
    )
    extended = lookup(candidates, summary, "node").select(
        "source", F.inline(F.array_append(next_routes, completed))
    )
    current_best = _route_struct(
        F.col("best.target"), F.col("best.steps"), arrived=True, is_new=False
    )
    best_routes = summary.rows.select(
        F.col("node").alias("source"), F.inline(F.array(current_best))
    )
    grouped = (
        extended.unionByName(best_routes)
        .filter(F.col("target") != F.col("source"))
        .groupBy("source", "target", "arrived")
    )
    return grouped.agg(F.min(F.struct("steps", "is_new")).alias("least")).select(
        "source", "target", "arrived", "least.*"
    )
