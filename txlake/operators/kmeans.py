"""K-means that fits multiple values of k and multiple initialisations at once.

MLlib would scan the points about twenty times for every k and every initialisation. Here all models share each
pass, both during k-means++ seeding (Arthur and Vassilvitskii 2007) and during Lloyd's iterations.
Every pass uses all points, with no sampling at any input size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    explode,
    from_json,
    lit,
    log,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from txlake.errors import NotConvergedError
from txlake.operators.in_task import cluster_sums
from txlake.workspace import materialize

NUM_INITIALIZATIONS = 8


def fit_centres(
    points: DataFrame,
    k_values: Iterable[int],
    seed: int,
    tolerance: float = 0.001,
    max_passes: int = 300,
) -> dict[int, list[list[float]]]:
    """Fit k-means on the array column ``point`` and return the centres for each k in ``k_values``.

    No cluster is empty, and k is capped at the number of distinct points. Each initialisation runs until the
    relative cost improvement of a pass falls below ``tolerance``, and the lowest-cost model is returned.
    Raises ``NotConvergedError`` if any initialisation needs more than ``max_passes``.
    """
    weighted = materialize(
        points.groupBy("point").agg(count("*").cast("double").alias("weight")), "points"
    )
    num_distinct = weighted.count()
    k_values = sorted({min(k, num_distinct) for k in k_values} - {0})
    if not k_values:
        return {}
    models = [
        (np.inf, centres[:k])
        for centres in _init_centres(weighted, k_values[-1], seed)
        for k in k_values
    ]

    best: dict[int, tuple[float, np.ndarray]] = {}
    for _ in range(max_passes):
        unconverged = []
        for (prev_cost, centres), sums in zip(
            models, _compute_cluster_sums(weighted, [c for _, c in models])
        ):
            k, cost = len(centres), sums[:, 1].sum()
            if sums[:, 0].all():
                if k not in best or cost < best[k][0]:
                    best[k] = cost, centres
                if cost < (1 - tolerance) * prev_cost:
                    unconverged.append((cost, sums[:, 2:] / sums[:, :1]))
        if not (models := unconverged):
            return {k: best[k][1].tolist() for k in k_values}
    raise NotConvergedError(f"The centres were still moving after {max_passes} passes")


def _init_centres(weighted: DataFrame, k: int, seed: int) -> list[np.ndarray]:
    """Sample ``k`` centres per initialisation with k-means++.

    A point is sampled in proportion to its weight times its squared distance to the nearest centre chosen so far:
    each point draws an exponential variate at that rate, and the smallest is selected. The variates are derived
    from hashes, so a given seed yields the same centres regardless of partitioning.
    """
    chosen: list[list[list[float]]] = [[] for _ in range(NUM_INITIALIZATIONS)]
    for step in range(k):
        rate = col("weight")
        if step:
            prior_centres = from_json(
                lit(json.dumps(chosen)), "array<array<array<double>>>"
            )[col("start")]
            rate *= nearest_centre(col("point"), prior_centres, len(chosen[0][0]))[
                "cost"
            ]
        uniform = (
            pmod(xxhash64(lit(seed), lit(step), "start", "point"), lit(1 << 52)) + 0.5
        ) / (1 << 52)
        candidates = weighted.withColumn(
            "start", explode(sequence(lit(0), lit(NUM_INITIALIZATIONS - 1)))
        )
        for init_index, point in (
            candidates.groupBy("start")
            .agg(max_by("point", rate / -log(uniform)))
            .collect()
        ):
            chosen[init_index].append(point)
    return [np.array(centres) for centres in chosen]


def _compute_cluster_sums(
    weighted: DataFrame, models: list[np.ndarray]
) -> list[np.ndarray]:
    """Compute ``cluster_sums`` for every model over all points. Each task emits one small table of partial sums."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = 0
        for batch in batches:
            points, weights = np.stack(batch["point"]), batch["weight"].to_numpy()
            totals = totals + np.concatenate(
                [cluster_sums(points, weights, centres).ravel() for centres in models]
            )
        if np.ndim(totals):
            yield pd.DataFrame({"cell": np.arange(len(totals)), "value": totals})

    cells = (
        weighted.mapInPandas(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    )
    sums = np.array([value for _, value in sorted(cells)]).reshape(
        -1, models[0].shape[1] + 2
    )
    return np.split(sums, np.cumsum([len(centres) for centres in models])[:-1])


def squared_distance(point: Column, centre: Column, dimensions: int) -> Column:
    return sum(((point[dim] - centre[dim]) ** 2 for dim in range(dimensions)), lit(0.0))


def nearest_centre(point: Column, centres: Column, dimensions: int) -> Column:
    """Return a struct of the nearest centre's squared distance (``cost``) and ``id``. Ties go to the lowest id."""

    def score_centre(centre: Column, index: Column) -> Column:
        return struct(
            squared_distance(point, centre, dimensions).alias("cost"), index.alias("id")
        )

    return array_min(transform(centres, score_centre))
