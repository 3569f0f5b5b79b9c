"""Message-passing graph algorithms over a materialized ``src``, ``dst`` edge list.

Edges are directed; include both directions for an undirected graph. The edges of high-degree vertices are salted
across tasks, and messages are partially aggregated per destination before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from txlake.operators.skew import SALT, find_hot_keys, is_small, lookup_join, task_count
from txlake.workspace import cached, materialize

# Number of iterations chained into one query plan before the result is materialized to truncate the lineage.
_ITERATIONS_PER_PLAN = 5


def breadth_first_search(
    edges: DataFrame,
    seeds: DataFrame,
    max_hops: int,
    extend_trail: Callable[[Column, Column], Column] = lambda trail, vertex: trail,
    cliques: DataFrame | None = None,
) -> DataFrame:
    """Return each ``vertex`` within ``max_hops`` of the seeds, with its minimum ``hops`` and a ``trail``.

    ``seeds`` has one row per ``vertex`` with its initial ``trail``. A newly visited vertex takes the minimum trail
    of its neighbours in the previous level, passed through ``extend_trail``. Use the seed id as the trail to get the
    nearest seed, or an array that ``extend_trail`` appends to for a shortest path. ``cliques`` optionally lists each
    ``vertex`` of a ``clique``, whose members are treated as neighbours without an explicit edge for every pair.

    A small frontier is broadcast. For large frontiers, the edges are repartitioned once and cached.
    """
    hot_keys = find_hot_keys(edges, ["src"])
    join_keys = ["src", SALT] if hot_keys else ["src"]
    partitioned_edges = (hot_keys.spread(edges) if hot_keys else edges).repartition(
        task_count(edges.sparkSession), *join_keys
    )
    min_trail = F.min("trail").alias("trail")

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        senders = frontier.select(col("vertex").alias("src"), "trail")
        if is_small(frontier):
            messages = edges.join(broadcast(senders), "src")
        else:
            messages = partitioned_edges.join(
                (hot_keys.replicate(senders) if hot_keys else senders).hint(
                    "shuffle_hash"
                ),
                join_keys,
            )
        messages = messages.select(col("dst").alias("vertex"), "trail")
        if cliques is None:
            return messages
        reached_cliques = (
            cliques.join(frontier, "vertex").groupBy("clique").agg(min_trail)
        )
        return messages.unionByName(
            lookup_join(cliques, reached_cliques, ["clique"], "inner").select(
                "vertex", "trail"
            )
        )

    levels = [
        materialize(seeds.select("vertex", lit(0).alias("hops"), "trail"), "frontier")
    ]
    with cached(partitioned_edges):
        while len(levels) <= max_hops and not levels[-1].isEmpty():
            visited = reduce(DataFrame.union, levels).select("vertex")
            next_frontier = (
                expand_frontier(levels[-1])
                .groupBy("vertex")
                .agg(min_trail)
                .join(visited, "vertex", "left_anti")
            )
            trail = extend_trail(col("trail"), col("vertex")).alias("trail")
            levels.append(
                materialize(
                    next_frontier.select(
                        "vertex", lit(len(levels)).alias("hops"), trail
                    ),
                    "frontier",
                )
            )
    return reduce(DataFrame.union, levels)


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` of every ``vertex`` in an undirected graph with a ``weight`` on each edge.

    The edges are repartitioned once and cached, so each iteration shuffles only the scores.
    """
    out_weights = materialize(
        edges.groupBy("src").agg(F.sum("weight").alias("total")), "strengths"
    )
    uniform_score = 1 / max(out_weights.count(), 1)
    hot_keys = find_hot_keys(edges, ["src"])
    transitions = lookup_join(
        edges, out_weights, ["src"], "inner", hot=hot_keys
    ).select("src", "dst", (col("weight") / col("total")).alias("share"))
    join_keys = ["src", SALT] if hot_keys else ["src"]
    transitions = (
        hot_keys.spread(transitions) if hot_keys else transitions
    ).repartition(task_count(edges.sparkSession), *join_keys)

    scores = out_weights.select("src", lit(uniform_score).alias("score"))
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    with cached(transitions):
        for iteration in range(1, iterations + 1):
            senders = hot_keys.replicate(scores) if hot_keys else scores
            messages = transitions.join(senders.hint("shuffle_hash"), join_keys)
            scores = (
                messages.groupBy("dst")
                .agg(updated_score.alias("score"))
                .withColumnRenamed("dst", "src")
            )
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    return scores.withColumnRenamed("src", "vertex")
