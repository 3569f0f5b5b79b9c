"""Brute-force reference implementations for checking job results on small inputs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np


def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, x in enumerate(first, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(second, 1):
            row.append(
                min(previous_row[j] + 1, row[j - 1] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]


def find_similar_pairs(
    texts: Iterable[str], max_distance: int = 2
) -> list[tuple[str, str, int]]:
    texts = sorted(texts)
    candidates = (
        (a, b)
        for i, a in enumerate(texts)
        for b in texts[i + 1 :]
        if abs(len(a) - len(b)) <= max_distance
    )
    return [
        (a, b, distance)
        for a, b in candidates
        if (distance := levenshtein(a, b)) <= max_distance
    ]


def neighbours(edges: Iterable[tuple]) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def shortest_path_lengths(
    adjacency: dict[Hashable, set], sources: Iterable
) -> dict[Hashable, int]:
    distances = dict.fromkeys(sources, 0)
    queue = list(distances)
    for vertex in queue:
        for neighbour in adjacency.get(vertex, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def components(vertices: Iterable, edges: Iterable[tuple]) -> list[set]:
    adjacency = neighbours(edges)
    visited = set()
    groups = []
    for vertex in vertices:
        if vertex not in visited:
            groups.append(set(shortest_path_lengths(adjacency, [vertex])))
            visited |= groups[-1]
    return groups


def modularity(edges: list[tuple], labels: dict) -> float:
    """Return the modularity of the community labels, given undirected (src, dst, weight) edges."""
    volumes = defaultdict(float)
    total_weight = sum(weight for _, _, weight in edges)
    for a, b, weight in edges:
        volumes[labels[a]] += weight
        volumes[labels[b]] += weight
    internal_weight = sum(weight for a, b, weight in edges if labels[a] == labels[b])
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def area_under_roc(scores: Iterable[float], labels: Iterable[int]) -> float:
    scores = np.array(list(scores))
    labels = np.array(list(labels), dtype=bool)
    differences = scores[labels][:, None] - scores[~labels][None, :]
    return float((differences > 0).mean() + (differences == 0).mean() / 2)


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Run k-means to convergence from ``n_init`` k-means++ initializations and return the lowest cost."""
    rng, costs = np.random.default_rng(0), []

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_distances = squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        previous_labels = None
        while not np.array_equal(
            previous_labels, labels := squared_distances(centroids).argmin(axis=1)
        ):
            previous_labels = labels
            centroids = np.array(
                [
                    points[labels == j].mean(axis=0) if j in labels else centroids[j]
                    for j in range(k)
                ]
            )
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)


def csv_fields(line: str) -> list[str | None] | None:
    """Parse an RFC 4180 line character by character and return its fields, or None if the quoting is malformed."""
    fields, field, state = [], "", "start"
    for char in line + ",":
        if state == "quoted":
            field, state = (
                (field, "closed") if char == '"' else (field + char, "quoted")
            )
        elif char == ",":
            fields.append(None if state == "start" else field)
            field, state = "", "start"
        elif char == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif state == "closed" or char in '"\r':
            return None
        else:
            field, state = field + char, "plain"
    return fields if state == "start" else None
