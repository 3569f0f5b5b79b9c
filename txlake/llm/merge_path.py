"""Merge two sorted arrays of token end offsets with the Merge Path algorithm (Odeh et al. 2012).

The merge of A and B is a path through the grid of their indices that crosses each diagonal exactly once.
Binary searches along evenly spaced diagonals partition it into independent, equal-length segments, however
unevenly the inputs interleave. All segments then advance in lockstep, with each step vectorized across them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STEPS_PER_SEGMENT = 64


class TokenOverlaps(NamedTuple):
    """Indices in A and B of each overlapping token pair, and each side's cumulative token count at each group's end."""

    link_a: np.ndarray
    link_b: np.ndarray
    through_a: np.ndarray
    through_b: np.ndarray


def find_diagonal_splits(
    left: np.ndarray, right: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, return how many of the d smallest values come from ``left``. Ties go to ``left``."""
    low = np.maximum(diagonals - len(right), 0)
    high = np.minimum(diagonals, len(left))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        take_left = left[middle] <= right[diagonals[active] - 1 - middle]
        low[active[take_left]], high[active[~take_left]] = (
            middle[take_left] + 1,
            middle[~take_left],
        )
    return low


def align_token_ends(
    ends_a: np.ndarray, ends_b: np.ndarray, steps_per_segment: int = STEPS_PER_SEGMENT
) -> TokenOverlaps:
    """Align two tokenizations of the same bytes, each given as strictly increasing token end offsets.

    Each merge step compares one token from each side. The two overlap unless B's token ends where A's begins,
    in which case the step marks a group boundary. Each segment reports only its own boundaries, so once the
    segments are concatenated, a group left open by one ends at the first boundary in a later segment.
    """
    num_steps = len(ends_a) + len(ends_b)
    diagonals = np.arange(0, num_steps, steps_per_segment)
    index_a = find_diagonal_splits(ends_a, ends_b, diagonals)
    # Pad with sentinels because the last segment runs past the end of both arrays.
    sentinels = np.full(steps_per_segment + 1, np.iinfo(np.int64).max)
    offsets_a = np.r_[0, ends_a, sentinels]
    ends_b = np.r_[ends_b, sentinels]

    path_a = np.empty((steps_per_segment, len(index_a)), np.int32)
    is_boundary = np.empty((steps_per_segment, len(index_a)), bool)
    for step in range(steps_per_segment):
        end_b = ends_b[diagonals + step - index_a]
        path_a[step], is_boundary[step] = index_a, offsets_a[index_a] == end_b
        index_a += offsets_a[1:][index_a] <= end_b

    path_a = path_a.T.ravel()[:num_steps]
    is_boundary = is_boundary.T.ravel()[:num_steps]
    overlap_steps = np.flatnonzero(~is_boundary)
    boundary_steps = np.flatnonzero(is_boundary)
    overlap_a = path_a[overlap_steps]
    group_ends_a = path_a[boundary_steps]
    return TokenOverlaps(
        overlap_a,
        overlap_steps - overlap_a,
        group_ends_a,
        boundary_steps - group_ends_a + 1,
    )
