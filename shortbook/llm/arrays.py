"""NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import zstandard

Item = TypeVar("Item")


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], target_weight: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total weight reaches `target_weight`."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += weight_fn(item)
        if total >= target_weight:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of a byte matrix."""
    words = np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 8))).view("<u8")
    hashes = np.zeros(len(words), np.uint64)
    for column in words.T:
        hashes = (hashes ^ column) * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize 1-D integer arrays into one compressed payload, to shuffle many small items as a single row.

    Bytes are grouped by position (every element's first byte, then every second byte, and so on),
    so the high bytes of small numbers compress to almost nothing.
    """
    byte_planes = [
        np.ascontiguousarray(array)
        .view(np.uint8)
        .reshape(-1, array.itemsize)
        .T.tobytes()
        for array in arrays
    ]
    return zstandard.compress(
        np.array([len(array) for array in arrays], np.int64).tobytes()
        + b"".join(byte_planes),
        1,
    )


def unpack_arrays(payload: bytes, *dtypes: type) -> list[np.ndarray]:
    """Deserialize a `pack_arrays` payload. `dtypes` must match the original arrays."""
    data = np.frombuffer(zstandard.decompress(payload), np.uint8)
    offset, arrays = 8 * len(dtypes), []
    for length, dtype in zip(
        data[:offset].view(np.int64).tolist(), map(np.dtype, dtypes), strict=True
    ):
        byte_planes = data[offset : offset + length * dtype.itemsize].reshape(
            dtype.itemsize, length
        )
        arrays.append(byte_planes.T.flatten().view(dtype))
        offset += byte_planes.size
    return arrays
