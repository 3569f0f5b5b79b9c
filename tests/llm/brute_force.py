"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from hashlib import sha256
from itertools import combinations, groupby


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def repeated_window_masks(
    sequences: Sequence[Sequence], width: int
) -> list[list[bool]]:
    """Return a mask per sequence marking the elements covered by a window that occurs more than once."""
    counts = Counter(
        items[i : i + width]
        for items in sequences
        for i in range(len(items) - width + 1)
    )
    masks = [[False] * len(items) for items in sequences]
    for items, mask in zip(sequences, masks):
        for i in range(len(items) - width + 1):
            if counts[items[i : i + width]] > 1:
                mask[i : i + width] = [True] * width
    return masks


def mask_to_spans(mask: Sequence[bool]) -> list[dict]:
    runs = (
        list(indices)
        for is_marked, indices in groupby(range(len(mask)), key=mask.__getitem__)
        if is_marked
    )
    return [{"begin": run[0], "end": run[-1] + 1} for run in runs]


def find_contamination_hits(
    texts: Sequence[str | None], benchmark_items: Sequence[tuple], ngram_size: int
) -> list[tuple[list[bool], list[str]]]:
    """For each text, return a mask of its contaminated words and the ids of the matching benchmark items."""

    def normalize_words(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = normalize_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    results = []
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    for words in map(normalize_words, texts):
        mask, matched_ids = [False] * len(words), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_ngram:
                    mask[start : start + width] = [True] * width
                    matched_ids |= item_ids_by_ngram[words[start : start + width]]
        results.append((mask, sorted(str(item_id) for item_id in matched_ids - {None})))
    return results


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text))
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, 1) if words else 0)
    }


def meets_jaccard_threshold(first: set, second: set, threshold_pct: int) -> bool:
    overlap = len(first & second)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(first) + len(second) - overlap
    )


def components(sets: Mapping[int, set], threshold_pct: int) -> dict[int, int]:
    """Map each set id to the lowest id in its connected component, using all-pairs Jaccard comparison."""
    component_ids = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        sizes = sorted((len(sets[a]), len(sets[b])))
        if (
            component_ids[a] != component_ids[b]
            and 100 * sizes[0] >= threshold_pct * sizes[1]
            and meets_jaccard_threshold(sets[a], sets[b], threshold_pct)
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                key: low if value == high else value
                for key, value in component_ids.items()
            }
    return component_ids


def min_bin_count(lengths: Sequence[int], capacity: int) -> int:
    def search(remaining: Sequence[int], loads: tuple[int, ...]) -> int:
        if not remaining:
            return len(loads)
        feasible_bins = {
            load: i for i, load in enumerate(loads) if load + remaining[0] <= capacity
        }
        options = [
            (*loads[:i], load + remaining[0], *loads[i + 1 :])
            for load, i in feasible_bins.items()
        ]
        return min(
            search(remaining[1:], option)
            for option in [*options, (*loads, remaining[0])]
        )

    return search(sorted(lengths, reverse=True), ())
