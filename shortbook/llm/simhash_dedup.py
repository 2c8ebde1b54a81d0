"""Near-duplicate document detection using SimHash fingerprints and pivot-based filtering.

By the triangle inequality, if two fingerprints are within Hamming distance r, their distances to any
pivot differ by at most r. A single pivot prunes about 40% of unrelated pairs, and a few dozen leave
very few candidates to verify.

Pivot distances filter well but make poor partition keys because they concentrate around 32. Fingerprints are
therefore first bucketed into cells of a few thousand, such that any two within distance r share a cell.
"""

from collections.abc import Iterator
from itertools import combinations, count, islice, repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shortbook.llm.columns import text_or_empty, flatten_record
from shortbook.llm.tiles import Tile, compare_in_tiles
from shortbook.operators.graphs import connected_components
from shortbook.operators.joins import (
    broadcast_if_small,
    counted_lookup,
    skew_aware_join,
    get_shuffle_partitions,
    union_all,
)
from shortbook.scratch import materialize

SHINGLE_SEED = 42

_SHINGLE_BATCH_SIZE = 65_535
_ROW_BATCH_SIZE = 256


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text by a strict bitwise majority vote over its XXH64 shingle hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. Text with fewer than `shingle_words`
    words forms a single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def compute_simhash_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return `doc_id` and `fingerprint` (a long) for every row. Null text is treated as empty."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [simhash(text.as_py(), shingle_words) for text in batch["data"]],
                pa.int64(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("data")
    )
    return texts.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def iter_candidate_pairs(
    fingerprints: np.ndarray, pivots: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for `fingerprints` whose distances to every pivot differ by at most `radius`.

    Each (pivot, distance) pair has a bitmap of the rows whose distance to that pivot is within `radius` of that distance.
    Intersecting a row's bitmaps tests it against 64 other rows per machine word.
    """
    distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    within_radius = (
        np.abs(distances[:, None, :] - np.arange(65, dtype=np.int8)[:, None]) <= radius
    )
    packed = np.packbits(within_radius, axis=2)
    bitmaps = np.pad(packed, ((0, 0), (0, 0), (0, -packed.shape[2] % 8))).view(
        np.uint64
    )
    for start in range(0, len(fingerprints), _ROW_BATCH_SIZE):
        batch_distances = distances[:, start : start + _ROW_BATCH_SIZE]
        candidate_bitmaps = np.bitwise_and.reduce(
            bitmaps[np.arange(len(pivots))[:, None], batch_distances], axis=0
        )
        rows, words = np.nonzero(candidate_bitmaps)
        match_indices, bit_offsets = np.divmod(
            np.flatnonzero(
                np.unpackbits(candidate_bitmaps[rows, words].view(np.uint8))
            ),
            64,
        )
        yield start + rows[match_indices], 64 * words[match_indices] + bit_offsets


def build_cell_masks(radius: int, num_cells: int) -> list[int]:
    """Build signed bit masks, each wide enough for `num_cells`, so that fingerprints within `radius` match under at least one.

    The bits are split into `radius + blocks_per_mask` blocks, so at least `blocks_per_mask` contain no differing bits.
    """
    blocks_per_mask = next(
        n for n in count(1) if 64 * n // (radius + n) >= log2(num_cells)
    )
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, radius + blocks_per_mask))
        for first_bit in range(radius + blocks_per_mask)
    ]
    return [
        mask - (mask >> 63 << 64)
        for mask in map(sum, combinations(blocks, blocks_per_mask))
    ]


def _build_near_duplicate_edges(
    distinct_fingerprints: DataFrame, radius: int, num_pivots: int, cell_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) between `node`s with the same connected components as all fingerprint pairs within `radius`."""
    pivots = np.random.default_rng(0).integers(0, 1 << 64, num_pivots, np.uint64)

    def compare_tile(tile: Tile) -> pa.Table:
        fingerprints = tile.rows["fingerprint"].to_numpy().view(np.uint64)
        for left, right in iter_candidate_pairs(fingerprints, pivots, radius):
            is_match = tile.owns(left, right) & (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
            )
            tile.link(left[is_match], right[is_match])
        return pa.table({"a": tile.nodes, "b": tile.lowest}).filter(
            tile.nodes != tile.lowest
        )

    num_cells = max(
        ceil(distinct_fingerprints.count() / cell_rows),
        get_shuffle_partitions(distinct_fingerprints),
    )
    cell_ids = [
        pmod(
            xxhash64(col("fingerprint").bitwiseAND(lit(mask).cast("long"))),
            lit(num_cells),
        )
        + mask_index * num_cells
        for mask_index, mask in enumerate(build_cell_masks(radius, num_cells))
    ]
    cell_assignments = distinct_fingerprints.select(
        "node", "fingerprint", explode(array(*cell_ids)).alias("cell")
    )
    return compare_in_tiles(
        cell_assignments, 2 * cell_rows, compare_tile, "a long, b long"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    num_pivots: int = 32,
    cell_rows: int = 1024,
) -> DataFrame:
    """Add `component_id`, the smallest id in the connected component, to materialized (`doc_id`, `fingerprint`) rows.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. The result is exact for any
    `num_pivots` and `cell_rows`. Identical fingerprints are deduplicated before comparison.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31 bits")
    fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("row_count")
    )
    distinct_fingerprints = materialize(
        fingerprint_stats.filter(isnotnull("node")), "distinct-fingerprints"
    )
    components = connected_components(
        distinct_fingerprints,
        "node",
        _build_near_duplicate_edges(
            distinct_fingerprints, max_distance, num_pivots, cell_rows
        ),
    )
    grouped = counted_lookup(
        fingerprints,
        materialize(components.drop("node"), "fingerprint-groups"),
        "fingerprint",
    )
    component = when(isnotnull("doc_id"), col("component"))
    return grouped.select("doc_id", "fingerprint", component.alias("component_id"))


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row; see `simhash` and `group_fingerprints`.

    Null, empty and blank texts have fingerprint zero and are linked like any other text. Duplicate rows are
    preserved, and an id shared by several texts may merge their groups. Rows with a null id are never
    linked and get a null `component_id`. Empty input returns an empty result.
    """
    return group_fingerprints(
        materialize(compute_simhash_fingerprints(docs, shingle_words), "fingerprints"),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row with the smallest id from each `group_by_simhash` group, plus all rows with a null id.

    If several rows share that id, the one whose text sorts first by code point is kept. These rows are
    aggregated map-side, so an id may be duplicated any number of times.
    """
    aggregations = F.count("*").alias("count"), bool_or(
        col("doc_id") == col("component_id")
    ).alias("is_first")
    id_stats = (
        group_by_simhash(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(*aggregations)
    )
    representative_ids = materialize(id_stats.filter("is_first"), "kept-ids")
    unique_ids = broadcast_if_small(
        representative_ids.filter("count = 1").select("doc_id")
    )
    duplicate_ids = materialize(
        representative_ids.filter("count > 1").select("doc_id"), "repeated-ids"
    )

    records = docs.select(col("doc_id").cast("long"), struct("*").alias("record"))
    first_record = min_by("record", text_or_empty("record.text")).alias("record")
    deduplicated_records = (
        skew_aware_join(records, duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(first_record)
    )
    output_dfs = (
        records.filter(isnull("doc_id")),
        records.join(unique_ids, "doc_id", "left_semi"),
        deduplicated_records,
    )
    return flatten_record(union_all(output_dfs))
