"""Match word windows of test items against one index segment by intersecting posting lists."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import chunk_slices, concat_ranges

_CANDIDATE_BATCH_SIZE = 1 << 19
_SHIFT = 32


class Windows(NamedTuple):
    """Word n-grams of the test items: each window's term IDs, padded with -1, and its item index."""

    terms: np.ndarray
    items: np.ndarray


def build_windows(terms: np.ndarray, item_bounds: np.ndarray, width: int) -> Windows:
    """Return the distinct sliding windows of each item. A non-empty item shorter than ``width`` gets one window."""
    lengths = np.diff(item_bounds)
    window_counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    items = np.repeat(np.arange(len(lengths), dtype=np.int32), window_counts)
    word_indices = concat_ranges(item_bounds[:-1], window_counts)[:, None] + np.arange(
        width
    )
    padded = np.where(
        word_indices < item_bounds[items + 1, None],
        terms[word_indices.clip(max=len(terms) - 1)],
        -1,
    )
    distinct = np.unique(np.column_stack([items, padded]), axis=0)
    return Windows(distinct[:, 1:], distinct[:, 0])


class Segment:
    """Posting lists of the query terms over consecutive documents, using segment-wide word positions."""

    def __init__(
        self, counts: np.ndarray, positions: np.ndarray, doc_bounds: np.ndarray
    ) -> None:
        """``positions`` concatenates the sorted posting lists in term ID order, and ``counts`` holds their lengths."""
        self.counts = counts
        self.positions = positions
        self.doc_bounds = doc_bounds
        self.firsts = np.cumsum(counts) - counts
        # Pack the term ID into the high bits so one sorted array supports binary search in every posting list.
        self.keys = np.append(
            np.repeat(np.arange(len(counts)) << _SHIFT, counts) + positions,
            np.iinfo(np.int64).max,
        )

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_bounds, positions, side="right") - 1

    def _gaps(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each position's distance to its term's next occurrence: 0 for padding, very large if there is none."""
        search_keys = (terms.clip(min=0).astype(np.int64) << _SHIFT) + positions
        return np.where(
            terms < 0,
            0,
            self.keys[np.searchsorted(self.keys, search_keys)] - search_keys,
        )

    def matches(
        self, windows: Windows, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the item indices, starts and ends of the window matches, in batches of bounded size."""
        frequencies = np.where(
            windows.terms < 0, len(self.positions) + 1, self.counts[windows.terms]
        )
        candidates = np.flatnonzero(frequencies.min(axis=1) > 0)
        for batch_slice in chunk_slices(
            frequencies[candidates].min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            batch = candidates[batch_slice]
            terms = windows.terms[batch]
            window_ids, starts = self._intersect(
                terms, np.argsort(frequencies[batch], axis=1), slop
            )
            window_ids, starts, ends = self._in_order(terms, window_ids, starts, slop)
            in_same_doc = self.documents_at(starts) == self.documents_at(ends - 1)
            yield windows.items[batch[window_ids[in_same_doc]]], starts[
                in_same_doc
            ], ends[in_same_doc]

    def _intersect(
        self, terms: np.ndarray, frequency_order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows and starts where each term is at most ``slop`` words past its offset, checking rarest first."""
        rarest = terms[np.arange(len(terms)), frequency_order[:, 0]]
        window_ids = np.repeat(np.arange(len(terms)), self.counts[rarest])
        max_starts = (
            self.positions[concat_ranges(self.firsts[rarest], self.counts[rarest])]
            - frequency_order[window_ids, 0]
        )
        window_ids = np.repeat(window_ids, slop + 1)
        starts = (max_starts[:, None] - np.arange(slop + 1)).ravel()
        window_ids = window_ids[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in frequency_order.T[1:]:
            within_slop = (
                self._gaps(
                    terms[window_ids, offsets[window_ids]], starts + offsets[window_ids]
                )
                <= slop
            )
            window_ids = window_ids[within_slop]
            starts = starts[within_slop]
        return window_ids, starts

    def _in_order(
        self, terms: np.ndarray, window_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter to candidates whose terms appear in order within ``slop``, and compute their end positions."""
        skipped = np.zeros_like(starts)
        for offset in range(terms.shape[1] if slop else 0):
            skipped = skipped + self._gaps(
                terms[window_ids, offset], starts + offset + skipped
            )
            within_slop = skipped <= (slop if offset else 0)
            window_ids = window_ids[within_slop]
            starts = starts[within_slop]
            skipped = skipped[within_slop]
        return (
            window_ids,
            starts,
            starts + (terms >= 0).sum(axis=1)[window_ids] + skipped,
        )


def merge_spans(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge each item's overlapping spans and return a three-row array of items, starts and ends."""
    order = np.lexsort((starts, items))
    items, starts, base = (
        items[order],
        starts[order],
        items[order].astype(np.int64) << _SHIFT,
    )
    running_max_end = np.maximum.accumulate(base + ends[order])
    is_span_start = base + starts >= np.append(0, running_max_end)[:-1]
    return np.array(
        [
            items[is_span_start],
            starts[is_span_start],
            (running_max_end - base)[np.roll(is_span_start, -1)],
        ]
    )
