"""Entries for a sparse suffix array that still detects every repeated window.

A *window* is any substring of `length` bytes within one document. Its *anchor* is the shorter substring
with the lowest hash (a minimizer, Roberts et al. 2004). The anchor depends only on the window's bytes,
so identical windows have the same anchor at the same offset, and adjacent windows usually share
an anchor. It is therefore enough to sort the suffixes that start at anchors.

An entry represents the consecutive windows that share one anchor. It is a fixed-width byte string:

    the suffix, up to the end of the last window | suffix length |
    the bytes before the anchor, reversed, back to the start of the first window | their length
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shortbook.llm.arrays import hash_rows
from shortbook.llm.string_merge import common_prefix_lengths, argsort_rows

# Number of windows processed at a time, chosen to keep the working arrays in the CPU cache.
_SLICE_SIZE = 1 << 17

MAX_DOC_ID = np.iinfo(np.int64).max


class Anchors(NamedTuple):
    """Anchor start positions in a block, and how far their windows extend `before` and `after` each position."""

    position: np.ndarray
    before: np.ndarray
    after: np.ndarray

    def take(self, indexer: np.ndarray) -> "Anchors":
        return Anchors(*(column[indexer] for column in self))


@dataclass(frozen=True)
class WindowParams:
    """Sizes derived from the window length."""

    length: int

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return min(self.length // 2 + 1, 32)

    @property
    def anchor(self) -> int:
        return self.length - self.reach

    @property
    def entry(self) -> int:
        return self.length + self.reach + 2


def _sliding_window_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the span covered on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ left >> np.uint32(15)) * np.uint32(0x85EBCA6B) + right) * np.uint32(
        0x9E3779B1
    )


class TextBlock:
    """Document texts concatenated into a single byte buffer."""

    def __init__(self, texts: list[bytes], window_params: WindowParams):
        self.windows = window_params
        padding = bytes(window_params.length)
        self.data = np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
        self.bounds = window_params.length + np.cumsum([0, *map(len, texts)])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def read(self, positions: np.ndarray, width: int) -> np.ndarray:
        return sliding_window_view(self.data, width)[positions]

    def anchors(self) -> Iterator[Anchors]:
        """Yield the anchors of all windows, one slice of the block at a time."""
        length = self.windows.length
        doc_ends = self.bounds[1:]
        for start in range(self.bounds[0], self.bounds[-1], _SLICE_SIZE):
            stop = min(start + _SLICE_SIZE, self.bounds[-1])
            hashes = _sliding_window_reduce(
                self.data[start : stop + length - 1].astype(np.uint32),
                self.windows.anchor,
                _combine_hashes,
            )
            sort_keys = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = _sliding_window_reduce(
                sort_keys, self.windows.reach + 1, np.minimum
            ).astype(np.int32)
            for end in doc_ends[
                slice(*np.searchsorted(doc_ends, [start, stop + length]))
            ].tolist():
                minimizers[max(end - start - length + 1, 0) : end - start] = -1
            changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
            first = np.append(0, changes)
            last = np.append(changes, len(minimizers)) - 1
            offset = minimizers[first].astype(np.int64)
            yield Anchors(start + offset, offset - first, last + length - offset).take(
                offset >= 0
            )

    def anchor_hashes(self, anchors: Anchors) -> np.ndarray:
        return hash_rows(self.read(anchors.position, self.windows.anchor))

    def single_windows(self, anchors: Anchors) -> Anchors:
        """Expand anchors into one suffix per window, each starting at its window's first byte."""
        counts = anchors.before + anchors.after - self.windows.length + 1
        first_starts = anchors.position - anchors.before
        starts = np.repeat(
            first_starts - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        return Anchors(
            starts, np.zeros_like(starts), np.full_like(starts, self.windows.length)
        )

    def entries(self, anchors: Anchors) -> np.ndarray:
        length = self.windows.length
        max_offset = self.windows.reach
        before = anchors.before.astype(np.uint8)[:, None]
        after = anchors.after.astype(np.uint8)[:, None]
        forward_bytes = self.read(anchors.position, length) * (
            np.arange(length, dtype=np.uint8) < after
        )
        backward_bytes = self.read(anchors.position - max_offset, max_offset)[
            :, ::-1
        ] * (np.arange(max_offset, dtype=np.uint8) < before)
        return np.hstack([forward_bytes, after, backward_bytes, before])


def compute_repeat_extents(
    lcp: np.ndarray,
    contexts: np.ndarray,
    doc_ids: np.ndarray,
    window_params: WindowParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far before and after each entry's anchor its windows match a smaller `doc_id`, or (0, 0) if none do.

    Entries must be sorted. `lcp` holds their longest common prefix lengths, and `contexts` their bytes after the suffix.
    Two windows with the same anchor offset are equal if their suffixes match for the rest of the window,
    as given by `lcp`, and the bytes before the anchor also match.
    """
    is_first = lcp < window_params.entry
    group_starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)

    shares_anchor = lcp[group_starts] >= window_params.anchor
    candidates = np.flatnonzero(shares_anchor | np.append(shares_anchor[1:], False))
    forward_lcp = lcp[group_starts[candidates]]
    candidate_contexts = contexts[group_starts[candidates]]
    candidate_doc_ids = min_doc_ids[candidates]
    backward_order = argsort_rows(candidate_contexts[:, 1:-1])
    backward_lcp = common_prefix_lengths(candidate_contexts[backward_order, 1:-1])
    backward_rank = np.argsort(backward_order)

    before, after = np.zeros((2, len(group_starts)), np.uint8)
    for offset in range(window_params.reach + 1):
        suffix_length = window_params.length - offset
        eligible = np.flatnonzero(
            (candidate_contexts[:, -1] >= offset)
            & (candidate_contexts[:, 0] >= suffix_length)
        )
        forward_groups = np.cumsum(forward_lcp < suffix_length)[eligible]
        backward_groups = np.cumsum(backward_lcp < offset)[backward_rank[eligible]]
        unique_windows, window_ids = np.unique(
            forward_groups * (len(candidates) + 1) + backward_groups,
            return_inverse=True,
        )
        window_min_doc_ids = np.full(len(unique_windows), MAX_DOC_ID)
        np.minimum.at(window_min_doc_ids, window_ids, candidate_doc_ids[eligible])
        repeated = candidates[
            eligible[window_min_doc_ids[window_ids] < candidate_doc_ids[eligible]]
        ]
        before[repeated] = offset
        after[repeated] = np.maximum(after[repeated], suffix_length)

    is_duplicate = min_doc_ids[group_ids] < doc_ids
    return np.where(is_duplicate, contexts[:, -1], before[group_ids]), np.where(
        is_duplicate, contexts[:, 0], after[group_ids]
    )
