"""Plan byte transfers between shards as a minimum-cost flow, with one node per old shard and one per new shard."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np

_INFINITE_DISTANCE = np.iinfo(np.int64).max // 4


def allocate_proportionally(total: int, capacities: Sequence[float]) -> list[int]:
    """Return integer allocations that are proportional to `capacities` and sum to `total`."""
    if not sum(capacities) > 0 or min(capacities) < 0:
        raise ValueError("capacities must not be negative, and one must be positive")
    cumulative = list(accumulate(map(Fraction, capacities), initial=0))
    return [
        end - start
        for start, end in pairwise(
            total * subtotal // cumulative[-1] for subtotal in cumulative
        )
    ]


def solve_min_cost_flow(
    sizes: Sequence[int], targets: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost matrix `flow[old, new]` whose rows sum to `sizes` and columns to `targets`.

    `costs[old, new]` is a non-negative integer cost per byte. Uses the successive shortest path algorithm: an
    augmenting path may cancel earlier flow through reverse edges with negated cost.
    """
    supply = np.array(sizes, np.int64)
    demand = np.array(targets, np.int64)
    flow = np.zeros((len(supply), len(demand)), np.int64)

    def augment_flow(
        forward_edges: list[tuple[int, int]], reverse_edges: list[tuple[int, int]]
    ) -> None:
        source = forward_edges[-1][0]
        sink = forward_edges[0][1]
        amount = min(
            supply[source], demand[sink], *(flow[edge] for edge in reverse_edges)
        )
        supply[source] -= amount
        demand[sink] -= amount
        for edges, delta in ((forward_edges, amount), (reverse_edges, -amount)):
            for edge in edges:
                flow[edge] += delta

    for zero_cost_edge in zip(*np.nonzero(costs == 0)):
        augment_flow([zero_cost_edge], [])
    while supply.any():
        augment_flow(
            *_find_augmenting_path(
                supply > 0,
                demand > 0,
                costs,
                np.where(flow > 0, -costs, _INFINITE_DISTANCE),
            )
        )
    return flow


def _find_augmenting_path(
    has_supply: np.ndarray,
    has_demand: np.ndarray,
    costs: np.ndarray,
    reverse_costs: np.ndarray,
) -> tuple:
    """Find the shortest augmenting path with Bellman-Ford. Return its forward and reverse edges, from sink to source."""
    dist_old = np.where(has_supply, 0, _INFINITE_DISTANCE)
    dist_new = np.full(len(has_demand), _INFINITE_DISTANCE)
    pred_old = np.full(len(has_supply), -1)
    pred_new = np.full(len(has_demand), -1)
    is_improved = has_supply
    while is_improved.any():
        forward_dist = dist_old[:, None] + costs
        pred_new = np.where(
            forward_dist.min(axis=0) < dist_new, forward_dist.argmin(axis=0), pred_new
        )
        dist_new = forward_dist.min(axis=0)
        reverse_dist = dist_new + reverse_costs
        is_improved = reverse_dist.min(axis=1) < np.minimum(
            dist_old, _INFINITE_DISTANCE // 2
        )
        pred_old[is_improved], dist_old[is_improved] = (
            reverse_dist.argmin(axis=1)[is_improved],
            reverse_dist.min(axis=1)[is_improved],
        )
    forward_edges = []
    reverse_edges = []
    new = np.where(has_demand, dist_new, _INFINITE_DISTANCE).argmin()
    while new >= 0:
        old = pred_new[new]
        forward_edges.append((old, new))
        if (new := pred_old[old]) >= 0:
            reverse_edges.append((old, new))
    return forward_edges, reverse_edges
