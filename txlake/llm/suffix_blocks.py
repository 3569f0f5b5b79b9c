"""Sort and merge sparse suffix array blocks, and find long matches from their longest common prefixes (LCPs)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

# Minimum number of bytes that two suffixes share if a long match covers their start positions.
SEED_BYTES = 32


def _as_byte_matrix(suffixes: np.ndarray) -> np.ndarray:
    return suffixes.view(np.uint8).reshape(-1, suffixes.itemsize)


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes each row shares with the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.roll(lcp, -1))


def _build_spans(
    suffixes: np.ndarray, behind: np.ndarray, ahead: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [suffixes["doc_id"], suffixes["start"] - behind, suffixes["start"] + ahead]
    )


class SuffixBlocks:
    """Operations on blocks of NumPy suffix records for matches of ``length`` bytes. Spans are (doc_id, begin, end) rows.

    A record's ``text`` holds the first ``ahead`` bytes of the suffix at ``start``, padded to ``length``, followed by the
    preceding ``behind`` bytes in reverse order. Blocks can therefore be sorted and compared without the documents.
    """

    def __init__(self, length: int):
        self.length = length
        self.seed_bytes = min(SEED_BYTES, (length + 1) // 2)
        self.reach = length - self.seed_bytes
        self._width = length + max(self.reach, 1)
        numeric_fields = [
            ("ahead", "<i4"),
            ("behind", "<i4"),
            ("doc_id", "<i8"),
            ("start", "<i8"),
        ]
        self.record = np.dtype([("text", f"S{self._width}"), *numeric_fields])

    def cut(
        self, content: np.ndarray, places: np.ndarray, **fields: np.ndarray
    ) -> np.ndarray:
        """Build records for the suffixes at offsets ``places`` in ``content``. ``fields`` supplies all but ``text``."""
        suffixes = np.empty(len(places), self.record)
        for name, values in fields.items():
            suffixes[name] = values
        windows = sliding_window_view(np.pad(content, self.length), self.length)
        text = _as_byte_matrix(suffixes)
        context_width = self._width - self.length
        columns = np.arange(self.length, dtype=np.int32)
        text[:, : self.length] = windows[places + self.length] * (
            columns < suffixes["ahead"][:, None]
        )
        reversed_context = windows[places][:, ::-1][:, :context_width]
        text[:, self.length : self._width] = reversed_context * (
            columns[:context_width] < suffixes["behind"][:, None]
        )
        return suffixes

    def pack(self, block: np.ndarray) -> bytes:
        return zstandard.compress(
            b"".join(block[name].tobytes() for name in self.record.names)
        )

    def unpack(self, packed: bytes) -> np.ndarray:
        columns = zstandard.decompress(packed)
        block = np.empty(len(columns) // self.record.itemsize, self.record)
        for name, (dtype, offset) in self.record.fields.items():
            block[name] = np.frombuffer(columns, dtype, len(block), offset * len(block))
        return block

    def merge(
        self, parts: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge ``parts`` into one sorted, deduplicated block, keeping the first occurrence of each record.

        Returns the block, the spans of all duplicated records, and the kept records' indices in the concatenated input.
        """
        suffixes = np.concatenate(parts)
        # For parts that are already sorted, the stable sort only has to merge them.
        source_indices = np.argsort(suffixes["text"], kind="stable")
        suffixes = suffixes.take(source_indices)
        is_duplicate = np.zeros(len(source_indices), bool)
        dedup_keys = _as_byte_matrix(suffixes)[:, : self.record.fields["doc_id"][1]]
        is_duplicate[1:] = (dedup_keys[1:] == dedup_keys[:-1]).all(axis=1)
        duplicates = suffixes.compress(_max_neighbour_lcp(is_duplicate))
        return (
            suffixes.compress(~is_duplicate),
            _build_spans(duplicates, duplicates["behind"], duplicates["ahead"]),
            source_indices[~is_duplicate],
        )

    def scan(
        self, new_block: np.ndarray, older_blocks: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the spans on both sides of every long match within ``new_block`` or between it and ``older_blocks``."""
        block, duplicate_spans, source_indices = self.merge([new_block, *older_blocks])
        lcp = _common_prefix_lengths(_as_byte_matrix(block)[:, : self.length])
        seed_ids = np.cumsum(lcp < self.seed_bytes)
        is_candidate = (
            (np.bincount(seed_ids) > 1)
            & (np.bincount(seed_ids, source_indices < len(new_block)) > 0)
        )[seed_ids]
        return np.concatenate(
            [
                duplicate_spans,
                self._long_matches(
                    block[is_candidate], lcp[is_candidate], seed_ids[is_candidate]
                ),
            ]
        )

    def _long_matches(
        self, block: np.ndarray, forward_lcp: np.ndarray, seed_ids: np.ndarray
    ) -> np.ndarray:
        """Return the span around each suffix's start that is covered by windows also found at another suffix.

        Two windows that begin ``offset`` bytes before their suffixes are equal if no LCP between the suffixes is
        shorter than the rest of the window, and likewise for the preceding ``offset`` bytes, sorted in reverse.
        Numbering these LCP intervals resolves all suffixes of a seed at once, without pairwise comparisons.
        """
        left_context = np.ascontiguousarray(
            _as_byte_matrix(block)[:, self.length : self._width]
        )
        order = np.lexsort(
            (left_context.view(f"S{left_context.shape[1]}").ravel(), seed_ids)
        )
        backward_lcp = _common_prefix_lengths(left_context[order])
        ranks = np.argsort(order)
        min_offsets = self.length - np.minimum(
            block["ahead"], _max_neighbour_lcp(forward_lcp)
        )
        max_offsets = np.minimum(
            block["behind"], _max_neighbour_lcp(backward_lcp)[ranks]
        )

        behind, ahead = np.zeros((2, len(block)), np.int64)
        for offset in range(
            min_offsets.min(initial=self.length), max_offsets.max(initial=0) + 1
        ):
            candidates = np.flatnonzero(
                (min_offsets <= offset) & (offset <= max_offsets)
            )
            forward_interval = np.cumsum(forward_lcp < self.length - offset)[candidates]
            backward_interval = np.cumsum(backward_lcp < offset)[ranks[candidates]]
            window_ids = np.unique_inverse(
                forward_interval << 32 | backward_interval
            ).inverse_indices
            repeated = candidates[np.bincount(window_ids)[window_ids] > 1]
            behind[repeated], ahead[repeated] = offset, np.maximum(
                ahead[repeated], self.length - offset
            )
        return _build_spans(block, behind, ahead)[ahead > 0]
