"""Community detection by modularity maximisation (Newman 2004), using parallel merges followed by local moves.

Merging communities u and v raises modularity in proportion to w(u,v) - vol(u) vol(v) / W, where vol is the
total weight of a community's incident edges and W is the sum of all volumes. Plain label propagation lacks the
second term, so a single hub's label can spread across the whole graph.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, sqrt, struct, when

from txlake.operators.components import compose_labels, relabel
from txlake.operators.skew import lookup_join
from txlake.workspace import materialize


def find_communities(
    edges: DataFrame, min_gain: float = 0.01, sweeps: int = 1
) -> DataFrame:
    """Assign a community ``label`` to each ``vertex`` of a weighted graph.

    ``edges`` must be materialized and list each edge in both directions. In a bipartite graph, give even IDs to the
    many low-degree vertices, such as customers, and odd IDs to the rest. Even vertices are merged first, because
    until then a hub is the strongest single connection of all its neighbours. Communities then merge until a level
    improves modularity by less than ``min_gain``, which is guaranteed because modularity is bounded.

    Finally, ``sweeps`` refinement passes move each vertex to its best community, one side at a time so that
    adjacent vertices never move simultaneously. Labels propagate only along edges.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    volumes = initial_volumes = _compute_volumes(edges)
    total_weight, modularity = _compute_modularity(volumes)
    graph, level_labels = edges, []
    for level in count():
        can_move = lit(True) if level else pmod("src", lit(2)) == 0
        merges = _merge_with_best_neighbour(graph, volumes, total_weight, can_move)
        graph = relabel(relabel(graph, merges, "src"), merges, "dst").groupBy(
            "src", "dst"
        )
        graph = materialize(
            graph.agg(F.sum("weight").alias("weight")), "community-graph"
        )
        volumes = _compute_volumes(graph)
        gain = _compute_modularity(volumes)[1] - modularity
        modularity += gain
        if gain > 0 or not level:
            level_labels.append(merges)
        if gain < min_gain and level:
            break

    labels = materialize(
        compose_labels(level_labels).join(initial_volumes.drop("inside"), "vertex"),
        "communities",
    )
    for parity in (0, 1) * sweeps:
        labels = materialize(
            _move_vertices(edges, labels, total_weight, parity), "communities"
        )
    return labels.select("vertex", "label")


def _compute_volumes(graph: DataFrame) -> DataFrame:
    internal_weight = F.sum(when(col("src") == col("dst"), col("weight")).otherwise(0))
    volumes = graph.groupBy(col("src").alias("vertex")).agg(
        F.sum("weight").cast("double").alias("volume"), internal_weight.alias("inside")
    )
    return materialize(volumes, "volumes")


def _compute_modularity(volumes: DataFrame) -> tuple[float, float]:
    """Return the total weight W and the modularity, treating each vertex as its own community."""
    total, internal, sum_squares = volumes.agg(
        F.sum("volume"), F.sum("inside"), F.sum(col("volume") ** 2)
    ).first()
    return (total, internal / total - sum_squares / total**2) if total else (1.0, 0.0)


def _max_by_gain(gain: Column, candidate: Column) -> Column:
    return F.max(struct(gain.alias("gain"), candidate.alias("choice")))


def _merge_with_best_neighbour(
    graph: DataFrame, volumes: DataFrame, total_weight: float, can_move: Column
) -> DataFrame:
    """Merge each vertex into its best neighbour if the gain is positive and the neighbour is larger.

    Merging only into larger neighbours prevents cycles. Gains are normalised by the square root of the neighbour's
    volume (Noack and Rotta 2009), since a hub sees gains of that order by chance alone.
    """
    sizes = volumes.select("vertex", "volume")
    src_sizes = sizes.toDF("src", "own")
    dst_sizes = sizes.toDF("dst", "other")
    edges = lookup_join(
        lookup_join(graph, src_sizes, ["src"], "inner"),
        dst_sizes,
        ["dst"],
        "inner",
        hot=graph,
    )
    gain = when(
        col("src") != col("dst"),
        col("weight") - col("own") * col("other") / total_weight,
    )
    best = edges.groupBy("src", "own").agg(
        _max_by_gain(gain / sqrt("other"), struct("other", "dst")).alias("best")
    )
    should_move = (
        can_move & (col("best.gain") > 0) & (col("best.choice") > struct("own", "src"))
    )
    label = when(should_move, col("best.choice.dst")).otherwise(col("src"))
    merges = materialize(
        best.select(col("src").alias("vertex"), label.alias("label")), "merges"
    )
    return relabel(merges, merges, "label")


def _move_vertices(
    edges: DataFrame, labels: DataFrame, total_weight: float, parity: int
) -> DataFrame:
    """Move each vertex of the given parity to the neighbouring community with the highest modularity gain."""
    dst_labels = labels.select("vertex", "label").toDF("dst", "offer")
    labelled_edges = lookup_join(
        edges.where(pmod("src", lit(2)) == parity), dst_labels, ["dst"]
    )
    weights = labelled_edges.groupBy(col("src").alias("vertex"), "offer").agg(
        F.sum("weight").alias("weight")
    )
    community_volumes = labels.groupBy(col("label").alias("offer")).agg(
        F.sum("volume").alias("size")
    )
    candidates = lookup_join(
        weights.join(labels, "vertex"),
        community_volumes,
        ["offer"],
        "inner",
        hot=dst_labels,
    )
    volume_without_self = col("size") - when(
        col("offer") == col("label"), col("volume")
    ).otherwise(0)
    gain = col("weight") - col("volume") * volume_without_self / total_weight
    moved = candidates.groupBy("vertex", "volume").agg(
        _max_by_gain(gain, col("offer"))["choice"].alias("label")
    )
    return labels.where(pmod("vertex", lit(2)) != parity).unionByName(moved)
