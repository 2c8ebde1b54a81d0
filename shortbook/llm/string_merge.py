"""Front coding for sorted runs of fixed-width byte strings, and a k-way merge using an LCP-aware loser tree.

LCP stands for longest common prefix.
See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np

# Sentinel LCP length for an exhausted run. It is below any valid length, so the run loses every comparison.
_RUN_EXHAUSTED = -1


def argsort_rows(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix."""
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(),
        kind="stable",
    )


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's LCP length with the previous row. Rows must be at most 255 bytes wide."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = strings[1:] != strings[:-1]
    return mismatches.argmax(axis=1).astype(np.uint8)


def front_encode(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a sorted run as its LCP lengths and the concatenated suffixes that follow those prefixes."""
    lcps = common_prefix_lengths(strings)
    return lcps, strings[np.arange(strings.shape[1]) >= lcps[:, None]]


def _virtual_start_offsets(lcps: np.ndarray, width: int) -> np.ndarray:
    """Return each string's virtual start in the suffix buffer: its suffix offset minus its LCP length."""
    return np.cumsum(width - lcps.astype(np.int64)) - width


def front_decode(
    lcps: np.ndarray, suffixes: np.ndarray, width: int, first_column: int = 0
) -> np.ndarray:
    """Decode concatenated front-coded runs, returning each string's bytes from `first_column` onward."""
    offsets = _virtual_start_offsets(lcps, width)
    strings = np.empty((len(lcps), width - first_column), np.uint8)
    for column in range(first_column, width):
        source_offsets = np.maximum.accumulate(np.where(lcps <= column, offsets, 0))
        strings[:, column - first_column] = suffixes[source_offsets + column]
    return strings


def merge_runs(
    lcps: np.ndarray, suffixes: np.ndarray, run_lengths: Sequence[int], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated front-coded runs without decoding them.

    Returns the string indices in sorted order and each string's LCP length with its predecessor in that order.

    Each tree node stores the losing run and the LCP length between that run's head and the winning string.
    Along the path of the last emitted string, all LCPs are relative to that string, so the candidate with
    the longer LCP is the smaller one and no byte comparison is needed. Bytes are compared only when the
    LCP lengths tie, starting after the known prefix.
    """
    data = suffixes.tobytes()
    offsets = _virtual_start_offsets(lcps, width).tolist()
    input_lcps = lcps.tolist()
    num_runs = len(run_lengths)
    ends = list(accumulate(run_lengths))
    heads = [0, *ends[:-1]]

    def break_tie(run: int, other_run: int, known_lcp: int) -> tuple[int, int, int]:
        """Return the winning run, the losing run and the LCP length of their heads, which is at least `known_lcp`."""
        offset = offsets[heads[run]]
        other_offset = offsets[heads[other_run]]
        while (
            known_lcp < width
            and data[offset + known_lcp] == data[other_offset + known_lcp]
        ):
            known_lcp += 1
        if (
            known_lcp < width
            and data[offset + known_lcp] > data[other_offset + known_lcp]
        ):
            return other_run, run, known_lcp
        return run, other_run, known_lcp

    losers = [0] * num_runs
    loser_lcps = [_RUN_EXHAUSTED] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        run, other_run = winners[2 * node], winners[2 * node + 1]
        if run_lengths[run] and run_lengths[other_run]:
            winners[node], losers[node], loser_lcps[node] = break_tie(run, other_run, 0)
        else:
            winners[node], losers[node] = (
                (run, other_run) if run_lengths[run] else (other_run, run)
            )

    sorted_indices, output_lcps = [], []
    run, lcp = winners[1] if num_runs else 0, 0
    for _ in input_lcps:
        sorted_indices.append(heads[run])
        output_lcps.append(lcp)
        heads[run] += 1
        lcp = input_lcps[heads[run]] if heads[run] < ends[run] else _RUN_EXHAUSTED
        node = (num_runs + run) >> 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = other_lcp, lcp
            elif other_lcp == lcp and _RUN_EXHAUSTED < lcp < width:
                run, losers[node], loser_lcps[node] = break_tie(run, losers[node], lcp)
            node >>= 1
    return np.array(sorted_indices, np.int64), np.array(output_lcps, np.uint8)
