"""Pairwise comparison of the rows in each cell, in bounded-size tasks, without materializing all matching pairs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shortbook.operators.joins import skew_aware_join, get_shuffle_partitions
from shortbook.scratch import materialize


class Tile:
    """Rows from one cell, sorted by `node`, with a union-find structure that tracks their connected components."""

    def __init__(self, rows: pa.Table, across_bands: bool):
        self.rows = rows.sort_by("node")
        self.nodes = self.rows["node"].to_numpy()
        self._bands = self.rows["band"].to_numpy() if across_bands else None
        self._roots = np.arange(len(self.nodes))

    def owns(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the row index pairs this tile compares. Each pair in a cell is assigned once, in one order."""
        is_ordered = left < right
        return (
            is_ordered
            if self._bands is None
            else is_ordered & (self._bands[left] != self._bands[right])
        )

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of the given row index pairs."""
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    @property
    def lowest(self) -> np.ndarray:
        """The smallest node in each row's component. Edges to these nodes preserve the connectivity of all links."""
        return self.nodes[self._roots]


def compare_in_tiles(
    df: DataFrame, rows_per_band: int, compare: Callable[[Tile], pa.Table], schema: str
) -> DataFrame:
    """Apply `compare` to tiles that together cover every pair of `node`s in the same `cell`.

    A cell with more than `rows_per_band` rows is hashed into bands of about that size. Each pair of bands,
    including a band paired with itself, forms one tile. `df` is read twice.
    """
    band_counts = df.groupBy("cell").agg(
        ceil(count("*") / rows_per_band).alias("bands")
    )
    num_bands = coalesce("bands", lit(1))
    replicated = (
        skew_aware_join(
            df, materialize(band_counts.filter("bands > 1"), "crowded-cells"), "cell"
        )
        .withColumn("band", pmod(xxhash64("node"), num_bands))
        .withColumn("other", explode(sequence(lit(0), num_bands - 1)))
        .select(
            *df.columns,
            "band",
            least("band", "other").alias("low"),
            greatest("band", "other").alias("high"),
        )
    )
    tiles = replicated.repartition(
        get_shuffle_partitions(df), "cell", "low", "high"
    ).groupBy("cell", "low", "high")
    return tiles.applyInArrow(
        lambda key, tile: compare(Tile(tile, across_bands=key[1] != key[2])), schema
    )
