"""The little NumPy that runs inside tasks, on one bounded piece of data at a time."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Ship these functions with the task, so that executors needn't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(
    first: np.ndarray, second: np.ndarray, vertices: int
) -> np.ndarray:
    """For vertices numbered from 0 and edges between ``first`` and ``second``, the lowest vertex each can reach."""
    lowest = np.arange(vertices)
    while len(first):
        np.minimum.at(lowest, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(jumped := lowest[lowest], lowest):
            lowest = jumped
        first, second = lowest[first], lowest[second]
        apart = first != second
        first, second = first[apart], second[apart]
    return lowest


def top_k_similar_sets(
    sizes: np.ndarray, items: np.ndarray, neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each of a few sets, the places of its most similar others and their Jaccard similarities.

    ``items`` lists the sets' members one set after another. Ties take the earliest set.
    """
    distinct, columns = np.unique(items, return_inverse=True)
    places = np.arange(len(sizes))
    holds = np.zeros((len(sizes), len(distinct)), dtype=np.float32)
    holds[np.repeat(places, sizes), columns] = 1
    shared = (holds @ holds.T).astype(np.float64)
    remaining = shared / (sizes[:, None] + sizes - shared)
    best, similarities = [places], []
    for _ in range(neighbours):
        remaining[places, best[-1]] = -1
        best.append(remaining.argmax(axis=1))
        similarities.append(remaining[places, best[-1]])
    return np.column_stack(best[1:]), np.column_stack(similarities)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, at, None] - centres[:, at]) ** 2 for at in range(points.shape[1])
    )


def cluster_sums(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """One row per centre, over the points nearest to it: their weight, their cost, and their weighted sum."""
    distances = _squared_distances(points, centres)
    figures = (
        np.column_stack([np.ones(len(points)), distances.min(axis=1), points])
        * weights[:, None]
    )
    nearest = distances.argmin(axis=1)
    return np.column_stack(
        [np.bincount(nearest, column, len(centres)) for column in figures.T]
    )
