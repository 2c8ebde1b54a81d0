"""Locality-sensitive hashing (LSH) of unit vectors to cells of the E8 lattice.

E8 is the densest sphere packing in eight dimensions, so its cells are rounder than cubes and separate
nearby points less often. Decoding follows Conway and Sloane (1982).

Each hash table has two levels. The *coarse* cell partitions vectors across tasks. Within a task, each
vector probes its *fine* cell and the nearest neighbouring cells for candidates. Probing therefore
needs no extra shuffle: each vector is shuffled once per table.
"""

from dataclasses import dataclass, replace
from itertools import combinations, product
from math import ceil, log, pi, sqrt

import numpy as np


def _roots() -> np.ndarray:
    basis = np.eye(8)
    integer_roots = [
        a * basis[i] + b * basis[j]
        for i, j in combinations(range(8), 2)
        for a, b in product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        signs for signs in product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0
    ]
    return np.array([*integer_roots, *half_integer_roots])


# Offsets from a lattice point to its 240 nearest neighbours.
E8_ROOTS = _roots()

# The variance of one coordinate over a cell.
_CELL_VARIANCE = 929 / 12960

_HASH_MULTIPLIERS = np.random.default_rng(8).integers(1 << 62, size=8) * 2 + 1
_FINE_CELLS = 128
_MAX_CELLS_PER_PROJECTION = 400


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        errors[np.arange(len(odd_rows)), max_error_dims] < 0, -1, 1
    )
    return rounded


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the lattice point nearest to each row: all integers or all half-integers, with an even sum."""
    integer_points = _nearest_with_even_sum(points)
    half_integer_points = _nearest_with_even_sum(points - 0.5) + 0.5
    is_integer_closer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(is_integer_closer[:, None], integer_points, half_integer_points)


def _hash_lattice_points(lattice_points: np.ndarray) -> np.ndarray:
    """Hash lattice points linearly, so that a neighbour's key is the point's key plus the root's key."""
    return (2 * lattice_points).astype(np.int64) @ _HASH_MULTIPLIERS


def _projection_scale(num_cells: float) -> float:
    """Return the projection scale at which unrelated vectors collide with probability about 1 / `num_cells`."""
    return sqrt(num_cells**0.25 / (4 * pi) - _CELL_VARIANCE)


@dataclass(frozen=True)
class LatticeTables:
    """Independent LSH tables whose projections are determined by the seed and the vector dimension."""

    coarse_cells: float
    probes: int
    seed: int
    count: int = 1

    @classmethod
    def for_recall(
        cls, cosine: float, recall: float, coarse_cells: float, probes: int, seed: int
    ) -> "LatticeTables":
        """Create enough tables to reach the target `recall` for pairs with similarity exactly `cosine`.

        Gaussian projections of two unit vectors depend only on their angle, so the per-table collision
        probability can be estimated from 2D pairs, independently of the data.
        """
        single_table = cls(max(coarse_cells, 1), probes, seed)
        angles = np.linspace(0, 2 * pi, 16, endpoint=False)
        angles = np.concatenate([angles, angles + np.arccos(cosine)])
        vectors = np.column_stack([np.cos(angles), np.sin(angles)])
        left = np.arange(16)
        collisions = np.concatenate(
            [
                single_table.meet(vectors, left, left + 16, table_id)
                for table_id in range(400)
            ]
        )
        collision_probability = (collisions.sum() + 1) / (len(collisions) + 2)
        return replace(
            single_table,
            count=max(ceil(log(1 - recall) / log(1 - collision_probability)), 2),
        )

    def _project(
        self,
        unit_vectors: np.ndarray,
        table_id: int,
        projection_id: int,
        num_cells: float,
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table_id, projection_id])
        shift = rng.uniform(0, 2, 8)
        return (
            unit_vectors
            @ rng.standard_normal((unit_vectors.shape[1], 8))
            * _projection_scale(num_cells)
            + shift
        )

    def coarse(self, unit_vectors: np.ndarray, table_id: int) -> np.ndarray:
        """Return each vector's coarse cell key. Large cell counts use the product of several projections' cells."""
        num_projections = max(
            ceil(log(self.coarse_cells) / log(_MAX_CELLS_PER_PROJECTION)), 1
        )
        keys = np.zeros(len(unit_vectors), np.int64)
        for projection_id in range(1, num_projections + 1):
            points = self._project(
                unit_vectors,
                table_id,
                projection_id,
                self.coarse_cells ** (1 / num_projections),
            )
            keys = keys * 0x5851F42D4C957F2D + _hash_lattice_points(nearest_e8(points))
        return keys

    def fine(self, unit_vectors: np.ndarray, table_id: int) -> np.ndarray:
        """Return each vector's fine cell key, followed by the keys of its `probes` nearest neighbouring cells."""
        points = self._project(unit_vectors, table_id, 0, _FINE_CELLS)
        centres = nearest_e8(points)
        nearest = np.argpartition(
            (centres - points) @ E8_ROOTS.T, self.probes - 1, axis=1
        )[:, : self.probes]
        cell_keys = _hash_lattice_points(centres)[:, None]
        return np.hstack(
            [cell_keys, cell_keys + _hash_lattice_points(E8_ROOTS)[nearest]]
        )

    def meet(
        self,
        unit_vectors: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        table_id: int,
    ) -> np.ndarray:
        """Return whether each index pair collides in this table: the `left` vector probes the `right` vector's cell."""
        used = np.zeros(len(unit_vectors), bool)
        used[left] = used[right] = True
        compact_indices = np.cumsum(used) - 1
        coarse_keys = self.coarse(unit_vectors[used], table_id)
        fine_keys = self.fine(unit_vectors[used], table_id)
        left = compact_indices[left]
        right = compact_indices[right]
        return (coarse_keys[left] == coarse_keys[right]) & (
            fine_keys[left] == fine_keys[right, :1]
        ).any(axis=1)
