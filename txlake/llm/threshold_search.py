"""Exact top-k search by integer inner product with the threshold algorithm (Fagin, Lotem and Naor 2003).

Each shard keeps one sorted list of its rows per dimension. A probe (query vector) scans each list in the
direction given by the sign of its component, and computes the full score of every row it visits. The values at
the current depth give an upper bound on the score of all unvisited rows, so the search stops once that threshold
is strictly below the kth score in each of the probe's score windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, isnotnull, lit, pmod, row_number, struct

from txlake.llm.windows import concat_ranges

# Initial scan depth for sorted access, and the factor by which it grows each round.
FIRST_DEPTH, DEPTH_GROWTH = 16, 3

_RESULT_COLUMNS = ("probe_id", "window_id", "vec_id", "score")


class SearchResult(NamedTuple):
    """Row indices (``places``) and scores of the top rows per window, plus the number of rows scored."""

    places: list[np.ndarray]
    scores: list[np.ndarray]
    scored: int


def _int_dtype_for(bound: int) -> type:
    return np.int32 if bound < 1 << 31 else np.int64


class SortedLists:
    """Index over a shard's vectors (ordered by id), with row indices sorted by descending value per dimension."""

    def __init__(self, vectors: np.ndarray):
        self._largest = int(np.abs(vectors).max(initial=0))
        self._vectors = vectors.astype(_int_dtype_for(self._largest))
        descending = np.argsort(-vectors.T, axis=1, kind="stable").astype(np.int32)
        # A negative probe component scans its dimension's list in reverse.
        self._lists = np.concatenate([descending, descending[:, ::-1]])

    def search(
        self,
        probe: np.ndarray,
        windows: Iterable[tuple[int, int]],
        k: int,
        excluded: np.ndarray,
    ) -> SearchResult:
        """Return the top ``k`` non-excluded rows per (low, high) score window. Ties go to the lowest row index."""
        windows, (n_rows, width) = list(windows), self._vectors.shape
        probe = probe.astype(
            _int_dtype_for(int(np.abs(probe).sum()) * max(self._largest, 1))
        )
        active_dims = np.flatnonzero(probe)
        list_ids = active_dims + width * (probe[active_dims] < 0)
        indices, scores = ([np.empty(0, np.int64) for _ in windows] for _ in range(2))
        seen, depth, pending = excluded.copy(), 0, range(len(windows))
        while pending and not seen.all():
            start = depth
            depth = min(max(depth * DEPTH_GROWTH, FIRST_DEPTH), n_rows)
            # An all-zero probe has no list to scan and scores every row equally, so visit all rows at once.
            visited = np.full(n_rows, not len(active_dims))
            visited[self._lists[list_ids, start:depth].ravel().astype(np.intp)] = True
            new_rows = np.flatnonzero(visited & ~seen)
            seen[new_rows] = True
            new_scores = np.einsum(
                "ij,j->i", self._vectors.take(new_rows, axis=0), probe
            )
            for i in pending:
                low, high = windows[i]
                in_range = (new_scores >= low) & (new_scores <= high)
                candidates = np.concatenate(
                    [indices[i], new_rows[in_range]]
                ), np.concatenate([scores[i], new_scores[in_range]])
                top_k = np.lexsort((candidates[0], -candidates[1]))[:k]
                indices[i], scores[i] = candidates[0][top_k], candidates[1][top_k]
                if len(top_k) == k:
                    windows[i] = scores[i][-1], high
            threshold = (
                self._vectors[self._lists[list_ids, depth - 1], active_dims]
                @ probe[active_dims]
            )
            pending = [i for i in pending if threshold >= windows[i][0]]
        return SearchResult(
            indices, scores, int(np.count_nonzero(seen) - np.count_nonzero(excluded))
        )


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    max_length = lengths.max(initial=0)
    matrix = np.zeros((len(vectors), max(max_length, width or 0)), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int, bool], pa.RecordBatch]]:
    """Split batches wherever the shard key (``family``, ``part``) or ``is_probe`` changes."""
    for batch in batches:
        keys = np.column_stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("family", "part", "is_probe")
            ]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for begin, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(keys[begin]), batch.slice(begin, end - begin)


def search_shards(
    corpus: DataFrame,
    probes: DataFrame,
    k: int,
    exclusion_col: str,
    num_partitions: int,
) -> DataFrame:
    """Return ``probe_id``, ``window_id``, ``vec_id``, ``score`` and ``rank`` of the top ``k`` rows per probe window.

    Both inputs have non-null ``vec_id``, ``label``, ``vector`` and shard key (``family``, ``part``) columns.
    ``probes`` has one row per probe and shard to search, with a ``windows`` array of ``id``, ``low`` and ``high``.
    Rows with the same ``exclusion_col`` value as the probe are skipped. Each task holds one shard in memory at a
    time, indexes it once, and streams that shard's probes through the index.
    """

    def search_batch(
        shard: pa.Table, index: SortedLists, width: int, probe_batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        ids = shard["vec_id"].to_numpy()
        exclusion_keys = shard[exclusion_col].to_numpy()
        matches = []
        probe_columns = (
            probe_batch[name].to_pylist()
            for name in ("vec_id", exclusion_col, "windows")
        )
        for probe, probe_id, exclusion_key, windows in zip(
            _to_matrix(probe_batch["vector"], width), *probe_columns
        ):
            result = index.search(
                probe,
                map(itemgetter("low", "high"), windows),
                k,
                exclusion_keys == exclusion_key,
            )
            for window, indices, scores in zip(windows, result.places, result.scores):
                matches += [
                    (probe_id, window["id"], *row)
                    for row in zip(ids[indices].tolist(), scores.tolist())
                ]
        return pa.record_batch(
            dict(
                zip(
                    _RESULT_COLUMNS,
                    np.array(matches, np.int64).reshape(-1, len(_RESULT_COLUMNS)).T,
                )
            )
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_key = None
        for (*shard_key, is_probe), group in groupby(
            split_batches_by_shard(batches), itemgetter(0)
        ):
            if not is_probe:
                loaded_key, shard = shard_key, pa.Table.from_batches(
                    batch for _, batch in group
                ).sort_by("vec_id")
                vectors = _to_matrix(shard["vector"].combine_chunks())
                index = SortedLists(vectors)
            elif shard_key == loaded_key:
                yield from (
                    search_batch(shard, index, vectors.shape[1], probe_batch)
                    for _, probe_batch in group
                )

    combined = corpus.unionByName(probes, allowMissingColumns=True).withColumn(
        "is_probe", isnotnull("windows")
    )
    # Assign a family's parts to consecutive partitions. Hash partitioning would leave some empty and overload others.
    partition_id = pmod(
        col("family") % num_partitions + col("part"), lit(num_partitions)
    ).cast("int")
    partitioned = combined.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("family", "part", "is_probe")
    candidates = partitioned.mapInArrow(
        search_partition, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    )
    # Spark applies the rank limit before the shuffle, so each task sends at most k rows per window.
    rank_window = Window.partitionBy("probe_id", "window_id").orderBy(
        desc("score"), "vec_id"
    )
    return candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def score_window(window_id: Column, low: Column, high: Column) -> Column:
    """Build one element of a probe's ``windows`` array. Both bounds are inclusive."""
    return struct(
        window_id.cast("long").alias("id"),
        low.cast("long").alias("low"),
        high.cast("long").alias("high"),
    )
