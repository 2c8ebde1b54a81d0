"""Anchor counting and run merging in the partitions and relays of the distributed suffix sort."""

from collections.abc import Iterator

import numpy as np

from shortbook.llm.arrays import isin_sorted, pack_arrays, unpack_arrays
from shortbook.llm.messages import Message
from shortbook.llm.string_merge import front_encode, front_decode, merge_runs
from shortbook.llm.suffixes import WindowParams, compute_repeat_extents


def pack_run(entries: np.ndarray, doc_ids: np.ndarray, partitions: np.ndarray) -> bytes:
    """Serialize sorted entries with front coding, along with each entry's smallest `doc_id` and target partition."""
    return pack_arrays(*front_encode(entries), doc_ids, partitions.astype(np.int32))


def parse_anchor_responses(responses: list[bytes]) -> list[np.ndarray]:
    """Parse `AnchorCountPool` responses into two sorted arrays: anchor keys seen more than once, and hot keys."""
    columns = zip(
        *(unpack_arrays(response, np.uint64, np.uint64) for response in responses)
    )
    return [np.sort(np.concatenate(anchor_keys)) for anchor_keys in columns]


class AnchorCountPool:
    """Sums the counts per anchor key: an anchor hash whose high 32 bits identify the partition that counts it."""

    def __init__(self, requests: list[Message]):
        anchor_keys, counts = zip(
            *(
                unpack_arrays(request.payload, np.uint64, np.int64)
                for request in requests
            )
        )
        self._requests = requests
        self._tickets, inverse = np.unique(
            np.concatenate(anchor_keys), return_inverse=True
        )
        self._totals = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)
        self._asked = np.split(inverse, np.cumsum([*map(len, anchor_keys)])[:-1])

    @property
    def destinations(self) -> np.ndarray:
        return self._tickets >> np.uint64(32)

    def request(self, indices: np.ndarray) -> bytes:
        return pack_arrays(self._tickets[indices], self._totals[indices])

    def pass_back(
        self, responses: list[bytes], response_indices: np.ndarray
    ) -> Iterator[Message]:
        return self._answers(
            *(
                isin_sorted(self._tickets, anchor_keys)
                for anchor_keys in parse_anchor_responses(responses)
            )
        )

    def judge(self, hot_threshold: int) -> Iterator[Message]:
        """Tell each sender which of its anchors are repeated and which are hot. A hash collision only adds work."""
        return self._answers(self._totals > 1, self._totals > hot_threshold)

    def _answers(self, is_shared: np.ndarray, is_hot: np.ndarray) -> Iterator[Message]:
        for request, indices in zip(self._requests, self._asked, strict=True):
            shared_keys = self._tickets[indices[is_shared[indices]]]
            hot_keys = self._tickets[indices[is_hot[indices]]]
            if len(shared_keys):
                yield request._replace(payload=pack_arrays(shared_keys, hot_keys))


class RunMergePool:
    """Merges runs with a loser tree and responds to each with its entries' repeat extents before and after the anchor."""

    def __init__(self, runs: list[Message], window_params: WindowParams):
        columns = list(
            zip(
                *(
                    unpack_arrays(run.payload, np.uint8, np.uint8, np.int64, np.int32)
                    for run in runs
                )
            )
        )
        self._runs = runs
        self._windows = window_params
        self._lengths = [len(prefix_lengths) for prefix_lengths in columns[0]]
        self._shared, self._tails, self._doc_ids, self._parts = map(
            np.concatenate, columns
        )
        self._order, self._prefixes = merge_runs(
            self._shared, self._tails, self._lengths, window_params.entry
        )
        self._is_new = self._prefixes < window_params.entry
        self._firsts = self._order[self._is_new]
        self._earliest = np.minimum.reduceat(
            self._doc_ids[self._order], np.flatnonzero(self._is_new)
        )
        self._entries: np.ndarray | None = None
        self.destinations = self._parts[self._firsts]

    def _decoded(self, first_column: int) -> np.ndarray:
        return front_decode(
            self._shared, self._tails, self._windows.entry, first_column
        )

    def request(self, indices: np.ndarray) -> bytes:
        if self._entries is None:
            self._entries = self._decoded(0)[self._firsts]
        return pack_run(
            self._entries[indices], self._earliest[indices], self.destinations[indices]
        )

    def pass_back(
        self, responses: list[bytes], response_indices: np.ndarray
    ) -> Iterator[Message]:
        """Forward each result to the duplicate with the smallest `doc_id`, and mark the others as fully repeated."""
        extents = np.hstack(
            [unpack_arrays(response, np.uint8, np.uint8) for response in responses]
        )
        contexts = self._decoded(self._windows.length)[self._order]
        group_ids = np.cumsum(self._is_new) - 1
        is_duplicate = self._earliest[group_ids] < self._doc_ids[self._order]
        return self._answers(
            np.where(
                is_duplicate,
                [contexts[:, -1], contexts[:, 0]],
                extents[:, response_indices[group_ids]],
            )
        )

    def find_repeats(self) -> Iterator[Message]:
        contexts = self._decoded(self._windows.length)[self._order]
        doc_ids = self._doc_ids[self._order]
        return self._answers(
            np.array(
                compute_repeat_extents(self._prefixes, contexts, doc_ids, self._windows)
            )
        )

    def _answers(self, sorted_extents: np.ndarray) -> Iterator[Message]:
        extents = np.empty((2, len(self._order)), np.uint8)
        extents[:, self._order] = sorted_extents
        for run, run_extents in zip(
            self._runs,
            np.split(extents, np.cumsum(self._lengths)[:-1], axis=1),
            strict=True,
        ):
            yield run._replace(payload=pack_arrays(*run_extents))
