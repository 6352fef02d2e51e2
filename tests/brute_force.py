"""Brute-force reference implementations for testing the distributed graph and set algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations
from os.path import commonprefix

import numpy as np


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def one_edit_pairs(texts: Iterable[str]) -> list[tuple[str, str]]:
    """Return all pairs of strings with a Levenshtein distance of exactly one."""

    def is_one_edit_apart(shorter: str, longer: str) -> bool:
        prefix_len = len(commonprefix([shorter, longer]))
        return longer[prefix_len + 1 :] in (
            shorter[prefix_len:],
            shorter[prefix_len + 1 :],
        )

    pairs = combinations(sorted(set(texts), key=len), 2)
    return [
        (a, b) for a, b in pairs if len(b) - len(a) <= 1 and is_one_edit_apart(a, b)
    ]


def pagerank(
    nodes: Sequence, weights: Mapping[tuple, float], damping: float = 0.85
) -> dict:
    """Compute PageRank on the dense transition matrix, with enough power iterations to converge."""
    node_index = {node: i for i, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        matrix[node_index[source], node_index[target]] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    scores = uniform = np.ones(len(nodes)) / len(nodes)
    for _ in range(250):
        scores = (
            damping * np.einsum("i,ij->j", scores, matrix) + (1 - damping) * uniform
        )
    return dict(zip(nodes, scores, strict=True))


def frequent_sets(
    baskets: Iterable[tuple[list, int]], min_count: int, max_size: int
) -> dict:
    """Return weighted support counts for itemsets of size 2 to `max_size` that meet `min_count`."""
    counts = Counter()
    for items, weight in baskets:
        for size in range(2, max_size + 1):
            counts.update(dict.fromkeys(combinations(items, size), weight))
    return {items: count for items, count in counts.items() if count >= min_count}
