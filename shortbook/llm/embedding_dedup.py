"""Near-duplicate embedding detection: generate candidates from E8 lattice cells, then verify by cosine similarity.

Matching pairs are never shuffled. Each pair is counted only in the first hash table where it collides,
so tasks can emit one link count and one edge per vector, and the counts sum without double counting.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from shortbook.llm.arrays import batch_by_weight, group_indices_by_key
from shortbook.llm.lattice import LatticeTables
from shortbook.llm.tiles import Tile, compare_in_tiles
from shortbook.operators.graphs import connected_components
from shortbook.operators.joins import broadcast_if_small, counted_lookup
from shortbook.scratch import materialize

_PAIR_BATCH_SIZE = 200_000


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension into float64 rows. Scaling first avoids overflow and underflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_coarse_cells(vector: Column, tables: LatticeTables) -> Column:
    @arrow_udf("array<long>")
    def compute_cell_keys(vectors: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), tables.count), np.int64)
        for _, indices in group_indices_by_key(
            pc.list_value_length(vectors).to_numpy()
        ):
            unit_vectors = _l2_normalize(vectors.take(indices))
            keys[indices] = np.column_stack(
                [tables.coarse(unit_vectors, table) for table in range(tables.count)]
            )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), tables.count).cast(
            pa.list_(pa.int64())
        )

    return compute_cell_keys(vector)


def _find_similar_pairs(
    tile: Tile, unit_vectors: np.ndarray, probed_cells: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Compare the vectors in each fine cell with those that probe it, yielding matches as (2, n) index arrays."""
    members_by_cell = dict(group_indices_by_key(probed_cells[:, 0]))
    for cell, probe_indices in group_indices_by_key(probed_cells.ravel()):
        if len(probe_indices) < 2 or cell not in members_by_cell:
            continue
        members = members_by_cell[cell]
        queries = probe_indices // probed_cells.shape[1]
        batch_size = _PAIR_BATCH_SIZE // len(members) + 1
        for start in range(0, len(queries), batch_size):
            query_idx, member_idx = np.nonzero(
                unit_vectors[queries[start : start + batch_size]]
                @ unit_vectors[members].T
                >= threshold
            )
            pairs = np.array([queries[start + query_idx], members[member_idx]])
            yield pairs[:, tile.owns(*pairs)]


def _link_tile(tile: Tile, tables: LatticeTables, threshold: float) -> pa.Table:
    table = tile.rows["cell"][0]["table"].as_py()
    unit_vectors = _l2_normalize(tile.rows["vector"])
    row_counts = tile.rows["row_count"].to_numpy()
    link_counts = np.zeros(len(unit_vectors), np.int64)
    similar_pairs = _find_similar_pairs(
        tile, unit_vectors, tables.fine(unit_vectors, table), threshold
    )
    for batch in batch_by_weight(
        similar_pairs, lambda pairs: pairs.shape[1], _PAIR_BATCH_SIZE
    ):
        pairs = np.hstack(batch)
        for earlier_table in range(table):
            if pairs.size:
                pairs = pairs[:, ~tables.meet(unit_vectors, *pairs, earlier_table)]
        np.add.at(link_counts, pairs.ravel(), row_counts[pairs[::-1].ravel()])
        tile.link(*pairs)
    return pa.table({"a": tile.nodes, "b": tile.lowest, "links": link_counts}).filter(
        link_counts > 0
    )


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    num_probes: int = 12,
    cell_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows by linking pairs with cosine similarity of at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (number of other rows linked directly), `component_id`
    (the smallest id in its connected component) and `kept` (whether `vec_id` equals `component_id`).

    Pairs below the threshold are never linked. Pairs at the threshold are found with probability `recall`,
    closer pairs with higher probability, and identical vectors always. Coarse cells are sized for `cell_rows`
    unrelated vectors, so larger inputs use smaller cells and more hash tables to maintain recall.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never linked.
    Neither are rows with a null id, which are kept with a null `component_id`. Vectors of different dimensions
    never match. Repeated rows count as duplicates of each other. Empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    digest = when(
        is_valid,
        struct(
            xxhash64(vector).alias("high"), xxhash64(size(vector), vector).alias("low")
        ),
    )
    with_digests = vectors.select(
        col("vec_id").cast("long"), vector.alias("vector"), digest.alias("digest")
    )
    members = materialize(with_digests.drop("vector"), "vector-digests")

    dedup_aggs = (
        F.min("vec_id").alias("node"),
        count("*").alias("row_count"),
        first("vector").alias("vector"),
    )
    distinct = materialize(
        with_digests.groupBy("digest").agg(*dedup_aggs), "distinct-vectors"
    ).filter(isnotnull("digest"))
    tables = LatticeTables.for_recall(
        threshold, recall, distinct.count() / cell_rows, num_probes, seed
    )
    hashed = distinct.select(
        "*",
        posexplode(_assign_coarse_cells(col("vector"), tables)).alias("table", "key"),
    )
    cell = struct("table", "key", size("vector").alias("length")).alias("cell")
    cell_assignments = hashed.select(cell, "node", "row_count", "vector")
    edges = compare_in_tiles(
        cell_assignments,
        4 * cell_rows,
        lambda tile: _link_tile(tile, tables, threshold),
        "a long, b long, links long",
    )
    edges = materialize(edges, "vector-links")

    link_counts = materialize(
        edges.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links")),
        "link-counts",
    )
    nodes = distinct.drop("vector").join(
        broadcast_if_small(link_counts), "node", "left"
    )
    n_links = coalesce("links", lit(0)) + col("row_count") - 1
    groups = connected_components(nodes, "node", edges).select(
        "digest", "row_count", "component", n_links.alias("n")
    )
    valid_rows = counted_lookup(
        members.filter(isnotnull("digest")),
        materialize(groups, "vector-groups"),
        "digest",
    )
    all_rows = valid_rows.unionByName(
        members.filter(isnull("digest")), allowMissingColumns=True
    )
    component = coalesce("component", "vec_id")
    return all_rows.select(
        "vec_id",
        coalesce("n", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )
