"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Each step maps every vertex to a nearby representative with a low hash and rewrites the graph over those
representatives. The graph shrinks by a constant factor per step, so even a long chain takes a logarithmic number
of steps. Each task searches its whole chunk of edges for representatives, which avoids many final iterations
on a small residual graph.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from txlake.errors import NotConvergedError
from txlake.operators.in_task import label_components
from txlake.operators.skew import is_small, lookup_join
from txlake.workspace import materialize

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_PARTITION = 1_000_000


def connected_components(
    edges: DataFrame, max_steps: int = 100, piece_edges: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return one row per ``vertex`` with its component ``label``, given undirected edges ``src``, ``dst``.

    The label is an arbitrary vertex of the component. Vertices with no edge to another vertex are omitted.
    Raises ``NotConvergedError`` after ``max_steps`` rather than returning partially merged components.
    """
    graph = materialize(_simplify_edges(edges), "links")
    steps: list[DataFrame] = []
    while not graph.isEmpty():
        if len(steps) == max_steps:
            raise NotConvergedError(
                f"Components were still merging after {max_steps} steps"
            )
        steps.append(_find_representatives(graph, len(steps), piece_edges))
        graph = materialize(
            _simplify_edges(
                relabel(relabel(graph, steps[-1], "src"), steps[-1], "dst")
            ),
            "links",
        )
    if not steps:
        return graph.select(col("src").alias("vertex"), col("dst").alias("label"))
    return materialize(compose_labels(steps), "components") if steps[1:] else steps[0]


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, scanning ``edges`` only once."""
    directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return edges.select(
        inline(directions), *(c for c in edges.columns if c not in ("src", "dst"))
    )


def relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace the vertices in ``column`` with their labels, leaving unmatched vertices unchanged."""
    lookup = labels.select(col("vertex").alias(column), col("label").alias("_label"))
    return (
        lookup_join(df, lookup, [column])
        .withColumn(column, coalesce("_label", column))
        .select(df.columns)
    )


def compose_labels(steps: Sequence[DataFrame]) -> DataFrame:
    """Compose the label mappings of successive contractions into final labels, starting from the smallest table."""
    labels = steps[-1]
    for step in reversed(steps[:-1]):
        labels = relabel(step, labels, "label")
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.where(col("src") != col("dst")).select(*endpoints).distinct()


def _find_representatives(edges: DataFrame, seed: int, piece_edges: int) -> DataFrame:
    """Map each vertex to the lowest-hash vertex reachable from it within any single chunk of edges."""

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first_batch in batches:
            chunk = pd.concat(
                [first_batch, *islice(batches, piece_edges // len(first_batch))]
            )
            codes, vertices = pd.factorize(np.concatenate([chunk["src"], chunk["dst"]]))
            ranks = np.empty(len(vertices), dtype=np.int64)
            ranks[codes] = np.concatenate([chunk["src_rank"], chunk["dst_rank"]])
            rank_order = np.argsort(ranks)
            positions = np.argsort(rank_order)[codes]
            roots = rank_order[
                label_components(
                    positions[: len(chunk)], positions[len(chunk) :], len(vertices)
                )
            ]
            yield pd.DataFrame(
                {
                    "vertex": vertices[rank_order],
                    "label": vertices[roots],
                    "rank": ranks[roots],
                }
            )

    ranked = edges.withColumns(
        {f"{end}_rank": xxhash64(lit(seed), end) for end in ("src", "dst")}
    )
    vertex_type = edges.schema["src"].dataType.simpleString()
    candidates = ranked.mapInPandas(
        contract, f"vertex {vertex_type}, label {vertex_type}, rank long"
    )
    labels = materialize(
        candidates.groupBy("vertex").agg(min_by("label", "rank").alias("label")),
        "leaders",
    )
    # While the graph is large, a round of pointer jumping saves more steps than it costs.
    return (
        labels
        if is_small(labels)
        else materialize(relabel(labels, labels, "label"), "leaders")
    )


def describe_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` (the component's minimum vertex) and ``component_size`` to each vertex.

    ``vertices`` has one row per ``vertex``. Isolated vertices form components of size 1.
    """
    labels = connected_components(edges)
    stats = labels.groupBy("label").agg(
        F.min("vertex").alias("component"), count("*").alias("component_size")
    )
    membership = lookup_join(labels, stats, ["label"], "inner").drop("label")
    return vertices.join(membership, "vertex", "left").withColumns(
        {
            "component": coalesce("component", "vertex"),
            "component_size": coalesce("component_size", lit(1)),
        }
    )
