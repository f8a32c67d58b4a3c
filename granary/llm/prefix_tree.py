"""Per-task logic of the Jaccard join: index a bounded number of sets in a trie and search it with a batch of probes."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from granary.llm.arrays import lengths_to_offsets, expand_ranges


@dataclass
class Node:
    """A trie node for sets with a common prefix. `edge` holds the elements between the parent and this node."""

    edge: np.ndarray
    ending: list[int]
    least_size: int
    longest_rest: int
    children: list["Node"] = field(default_factory=list)


def build_trie(
    paths: Sequence[np.ndarray], sizes: np.ndarray, indexed_ids: Sequence[int]
) -> list[Node]:
    """Return the top-level nodes of a path-compressed trie over `indexed_ids`. Paths must be ascending and non-empty."""
    roots: list[Node] = []
    stack = [
        (
            roots,
            sorted(
                indexed_ids, key=lambda set_id: paths[set_id].astype(">u4").tobytes()
            ),
            0,
        )
    ]
    while stack:
        siblings, subtree_ids, depth = stack.pop()
        for _, group in groupby(subtree_ids, key=lambda set_id: paths[set_id][depth]):
            members = list(group)
            prefix_length = _common_prefix_length(paths[members[0]], paths[members[-1]])
            terminal_ids = [
                set_id for set_id in members if len(paths[set_id]) == prefix_length
            ]
            max_length = max(len(paths[set_id]) for set_id in members)
            siblings.append(
                Node(
                    paths[members[0]][depth:prefix_length],
                    terminal_ids,
                    sizes[members].min(),
                    max_length - prefix_length,
                )
            )
            stack.append(
                (siblings[-1].children, members[len(terminal_ids) :], prefix_length)
            )
    return roots


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


def find_similar_sets(
    elements: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (indexed set id, matching probe ids, overlaps) for Jaccard similarities of at least `threshold`.

    `elements` concatenates all sets, each in ascending order, and `lengths` gives the element count of each. `sizes`
    may exceed `lengths` by omitted elements that occur in no other set. `indexed_ids` and `probe_ids` are set indices.

    All probes traverse the trie together, so the overlap with an edge is computed once for its whole subtree. A probe
    is pruned as soon as too few elements remain, in either the probe or the subtree, to reach the threshold.
    """
    if not (len(indexed_ids) and len(probe_ids)):
        return
    vocabulary, codes = np.unique(elements, return_inverse=True)
    offsets = lengths_to_offsets(lengths)
    probe_codes = codes[expand_ranges(offsets[probe_ids], lengths[probe_ids])]
    probe_by_element = np.repeat(np.arange(len(probe_ids)), lengths[probe_ids])
    postings = probe_by_element[np.argsort(probe_codes)]
    posting_counts = np.bincount(probe_codes, minlength=len(vocabulary))
    posting_offsets = lengths_to_offsets(posting_counts)
    probe_keys = probe_by_element * len(vocabulary) + probe_codes
    probe_ends = np.cumsum(lengths[probe_ids])

    def meets_threshold(
        overlap: np.ndarray, active: np.ndarray, size: int
    ) -> np.ndarray:
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= (sizes[probe_ids[active]] + size) * threshold.numerator
        )

    trie = build_trie(np.split(codes, offsets[1:-1]), sizes, indexed_ids.tolist())
    stack = [(node, np.arange(len(probe_ids)), 0) for node in trie]
    while stack:
        node, active, overlap = stack.pop()
        edge_postings = postings[
            expand_ranges(posting_offsets[node.edge], posting_counts[node.edge])
        ]
        overlap = overlap + np.bincount(edge_postings, minlength=len(probe_ids))[active]
        n_remaining = probe_ends[active] - np.searchsorted(
            probe_keys, active * len(vocabulary) + node.edge[-1], side="right"
        )
        is_candidate = meets_threshold(
            overlap + np.minimum(n_remaining, node.longest_rest),
            active,
            node.least_size,
        )
        active, overlap = active[is_candidate], overlap[is_candidate]
        if len(active):
            for set_id in node.ending:
                is_match = meets_threshold(overlap, active, sizes[set_id])
                yield set_id, probe_ids[active[is_match]], overlap[is_match]
            stack.extend((child, active, overlap) for child in node.children)
