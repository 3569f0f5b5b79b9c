"""Sample the suffixes of a sparse suffix array so that no long match is missed and no block grows too large.

In each window of the match length, only the minimizer is indexed: the suffix whose first bytes, its *seed*, have the
smallest hash (Roberts et al. 2004). Equal windows select equal suffixes, and the seed determines their block.

A seed is *hot* if it occurs in very many distinct contexts, such as the end of a common line. Around a hot seed,
sampling gets denser and seeds get longer, in two steps, until the seed is the whole window. This spreads the
contexts across all blocks. A window's selection still depends only on its bytes, so results are unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from txlake.llm.scratch import ScratchSpace
from txlake.llm.suffix_blocks import SuffixBlocks
from txlake.llm.tables import select_content_bytes
from txlake.llm.windows import (
    KEY_BASE,
    RollingHash,
    byte_symbols,
    iter_rows,
    build_chunks,
)

# Number of suffixes a task extracts at a time. Periodic text produces one at every byte.
SUFFIXES_PER_CHUNK = 1 << 15
# Hot seeds are sent to every task, so each step keeps at most 4 MB of them, hottest first.
MAX_HOT_SEEDS = 1 << 19
# Expected number of occurrences in the sampled documents for a seed right at the hot threshold.
_TARGET_SAMPLE_HITS = 64

NO_SEEDS = np.empty(0, np.uint64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _compute_strides(blocks: SuffixBlocks) -> tuple[int, int]:
    """Return the sampling strides around a hot seed and around an extended seed that is still hot."""
    return isqrt(blocks.reach) + 1, 1


def sample_suffixes(
    batches: Iterable[pa.RecordBatch], blocks: SuffixBlocks, hot_seeds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of sampled suffix records with their seed hashes, from (doc_id, content) rows."""
    rolling_hash = RollingHash(KEY_BASE)
    position_mask = np.uint64((1 << 32) - 1)
    segments = ((doc_id, 0, content) for doc_id, content in iter_rows(batches))
    for content, window_starts, doc_ids, doc_offsets in build_chunks(
        segments, byte_symbols, blocks.length
    ):
        hashes = rolling_hash(content, blocks.seed_bytes)
        sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        positions = (
            _sliding_minimum(sort_keys, blocks.reach + 1)[window_starts] & position_mask
        ).view(np.int64)
        seeds = hashes[positions]
        run_starts = _find_run_starts(positions, seeds)
        for stride in _compute_strides(blocks) if len(hot_seeds) else ():
            is_hot = (
                hot_seeds.take(
                    np.searchsorted(hot_seeds, seeds[run_starts]), mode="clip"
                )
                == seeds[run_starts]
            )
            if not is_hot.any():
                break
            hot_windows = np.flatnonzero(
                np.repeat(is_hot, np.diff(run_starts, append=len(window_starts)))
            )
            positions[hot_windows] = (
                window_starts[hot_windows]
                + (positions[hot_windows] - window_starts[hot_windows]) % stride
            )
            seeds[hot_windows] = rolling_hash(content, blocks.length - stride + 1)[
                positions[hot_windows]
            ]
            run_starts = _find_run_starts(positions, seeds)

        run_ends = np.r_[run_starts[1:], len(window_starts)] - 1
        for offset in range(0, len(run_starts), SUFFIXES_PER_CHUNK):
            first = run_starts[offset : offset + SUFFIXES_PER_CHUNK]
            last = run_ends[offset : offset + SUFFIXES_PER_CHUNK]
            behind = positions[first] - window_starts[first]
            ahead = window_starts[last] + blocks.length - positions[first]
            fields = {
                "ahead": ahead,
                "behind": behind,
                "doc_id": doc_ids[first],
                "start": doc_offsets[first] + behind,
            }
            yield blocks.cut(content, positions[first], **fields), seeds[first]


def _find_run_starts(positions: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the start of each run of windows that select the same suffix. Its record covers only those windows."""
    return np.flatnonzero(
        np.r_[True, (positions[1:] != positions[:-1]) | (seeds[1:] != seeds[:-1])]
    )


def find_hot_seeds(
    documents: DataFrame, blocks: SuffixBlocks, limit: int
) -> np.ndarray:
    """Return the sorted hashes of seeds with more than ``limit`` distinct contexts, estimated from a sample."""
    sample_modulus = max(limit // _TARGET_SAMPLE_HITS, 1)
    hot_seeds = NO_SEEDS
    with ScratchSpace(documents.sparkSession, "suffix-sample") as scratch:
        sample = scratch.store(
            select_content_bytes(documents).where(
                pmod(F.hash("doc_id"), lit(sample_modulus)) == 0
            )
        )
        for _ in _compute_strides(blocks):
            counts = _count_seed_contexts(sample, blocks, hot_seeds).where(
                col("count") * sample_modulus > limit
            )
            top_seeds = (
                counts.orderBy(desc("count"), "seed")
                .limit(MAX_HOT_SEEDS)
                .toArrow()["seed"]
            )
            if not len(top_seeds):
                break
            hot_seeds = np.union1d(hot_seeds, top_seeds.to_numpy().view(np.uint64))
    return hot_seeds


def _count_seed_contexts(
    sample: DataFrame, blocks: SuffixBlocks, hot_seeds: np.ndarray
) -> DataFrame:
    """Return the ``count`` of distinct records for each ``seed``."""

    def extract_seed_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes, seeds in sample_suffixes(batches, blocks, hot_seeds):
            yield pa.record_batch(
                {"seed": seeds.view(np.int64), "text": suffixes["text"].tolist()}
            )

    records = sample.mapInArrow(extract_seed_contexts, "seed long, text binary")
    return records.select("seed", xxhash64("text")).distinct().groupBy("seed").count()
