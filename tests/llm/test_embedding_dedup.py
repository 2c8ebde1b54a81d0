"""Tests for embedding deduplication with lattice hashing, checked against brute-force pairwise comparison."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shortbook.llm.definitions import NEAR_DUPLICATE_EMBEDDINGS_SQL
from shortbook.llm.embedding_dedup import group_similar_embeddings
from shortbook.llm.lattice import E8_ROOTS, LatticeTables, nearest_e8
from shortbook.llm.queries import near_duplicate_embeddings
from tests.comparing import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_pairs(cosine, num_pairs, seed):
    rng = np.random.default_rng(seed)
    base = unit(rng.standard_normal((num_pairs, 64)))
    noise = rng.standard_normal((num_pairs, 64))
    orthogonal = unit(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    return base, cosine * base + (1 - cosine**2) ** 0.5 * orthogonal


def test_e8_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = nearest_e8(points)
    assert (
        len(E8_ROOTS) == 240
        and not (nearest.sum(axis=1) % 2).any()
        and not ((nearest - nearest[:, :1]) % 1).any()
    )
    min_neighbour_distances = np.linalg.norm(
        (points - nearest)[:, None] - E8_ROOTS, axis=2
    ).min(axis=1)
    assert (np.linalg.norm(points - nearest, axis=1) <= min_neighbour_distances).all()


@pytest.mark.parametrize("cells", [1, 50, 20_000])
def test_hash_tables_maintain_recall_and_limit_false_positives(cells):
    tables = LatticeTables.for_recall(0.9, 0.99, cells, 12, 0)
    vectors = np.vstack(make_vector_pairs(0.9, 1000, seed=1))
    indices = np.arange(1000)
    assert (
        np.any(
            [
                tables.meet(vectors, indices, indices + 1000, table_index)
                for table_index in range(tables.count)
            ],
            0,
        ).mean()
        > 0.96
    )
    assert (
        tables.meet(vectors, indices, np.roll(indices, 1), 0).mean()
        < 0.2 / cells + 0.005
    )


def test_links_only_pairs_above_similarity_threshold(documents):
    vectors = np.vstack(
        [
            *make_vector_pairs(0.9001, 300, seed=2),
            *make_vector_pairs(0.8999, 300, seed=3),
        ]
    )
    groups = sorted(
        group_similar_embeddings(
            documents(enumerate(vectors.tolist()), SCHEMA), cell_rows=32
        ).collect()
    )
    assert {row.n_links for row in groups} == {0, 1} and not any(
        row.n_links for row in groups[600:]
    )
    assert (
        sum(row.component_id == row.vec_id - 300 for row in groups[300:600])
        >= 0.95 * 300
    )


def test_tiles_dense_cluster_without_double_counting_links(documents, as_if_large):
    rng = np.random.default_rng(4)
    cluster = (
        rng.standard_normal(64) + 0.001 * rng.standard_normal((150, 64))
    ).tolist()
    groups = group_similar_embeddings(
        documents(enumerate(cluster + cluster[:1] * 50), SCHEMA), cell_rows=8
    ).collect()
    assert sorted(groups) == [(vec_id, 199, 0, vec_id == 0) for vec_id in range(200)]


def test_handles_edge_case_vectors(documents):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [-infinity, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
        (23, [1.0, 2.0, 0.0]),
    ]
    rows += [(24, [-1.0]), (24, [-1.0]), (None, [1.0, 2.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, None]]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (24, 1, 24, True),
        (24, 1, 24, True),
    ]
    assert Counter(
        group_similar_embeddings(documents(rows, SCHEMA)).collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(documents):
    assert group_similar_embeddings(documents([], SCHEMA)).collect() == []


def test_query_matches_reference_sql_for_transitive_duplicates(spark, tmp_path):
    base, orthogonal = make_vector_pairs(0.0, 20, seed=5)
    rotated_vectors = [
        np.cos(angle) * base + np.sin(angle) * orthogonal
        for angle in (0.0, 0.25, 0.5, 0.75, 1.6)
    ]
    vectors = np.vstack(rotated_vectors).astype(np.float32).tolist()
    embeddings = pa.array([*vectors, None, vectors[0]], pa.list_(pa.float32()))
    table = pa.table({"vec_id": range(102), "embedding": embeddings})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = (
        duckdb.connect()
        .register("embeddings", table)
        .sql(NEAR_DUPLICATE_EMBEDDINGS_SQL)
        .to_arrow_table()
    )
    assert_same_rows(near_duplicate_embeddings(spark, str(tmp_path)), expected)
