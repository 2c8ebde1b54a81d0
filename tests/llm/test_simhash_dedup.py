"""Tests for SimHash grouping against a bit-by-bit reference implementation and all-pairs comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from shortbook.llm.queries import near_duplicate_documents
from shortbook.llm.simhash_dedup import (
    build_cell_masks,
    drop_near_duplicates,
    group_fingerprints,
    iter_candidate_pairs,
    group_by_simhash,
)
from tests.llm.conftest import random_text


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=4):
    component_ids = {}
    for root in sorted(fingerprints):
        frontier = [] if root in component_ids else [root]
        while frontier:
            component_ids[node := frontier.pop()] = root
            neighbours = (
                other
                for other in fingerprints
                if (fingerprints[node] ^ fingerprints[other]).bit_count() <= radius
            )
            frontier = list({*frontier, *neighbours} - component_ids.keys())
    return component_ids


def flip_random_bits(value, num_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_pivot_filter_keeps_all_close_pairs_with_few_false_positives():
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = np.array(
        values + [flip_random_bits(value, 4, rng) for value in values], np.uint64
    )
    pivots = np.array([rng.getrandbits(64) for _ in range(32)], np.uint64)
    candidate_pairs = {
        (a, b)
        for pairs in iter_candidate_pairs(fingerprints, pivots, 4)
        for a, b in zip(*pairs)
        if a < b
    }
    assert (
        candidate_pairs >= {(index, index + 300) for index in range(300)}
        and len(candidate_pairs) < 310
    )


@pytest.mark.parametrize(
    "radius, cells", [(0, 4), (4, 1), (4, 10**6), (4, 10**8), (7, 1000)]
)
def test_fingerprints_within_radius_match_under_at_least_one_mask(radius, cells):
    rng = random.Random(1)
    masks = [mask % 2**64 for mask in build_cell_masks(radius, cells)]
    differences = [flip_random_bits(0, radius, rng) for _ in range(999)]
    assert all(
        any(not difference & mask for mask in masks) for difference in differences
    )


def test_components_match_reference_for_chains_and_dense_clusters(spark, as_if_large):
    rng = random.Random(2)
    values = [rng.getrandbits(64)]
    for step in range(60):
        values.append(flip_random_bits(values[-1], 5 if step % 20 == 19 else 4, rng))
    values += [flip_random_bits(0, rng.randrange(6), rng) for _ in range(200)] + [
        values[0]
    ] * 100
    fingerprints = dict(zip(rng.sample(range(1000), len(values)), values))
    rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    grouped_df = group_fingerprints(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"), cell_rows=16
    )
    assert sorted(grouped_df.select("doc_id", "component_id").collect()) == sorted(
        reference_components(fingerprints).items()
    )


def test_edge_case_rows(documents, odd_rows):
    rows = [*odd_rows, (20, "one two THREE"), (21, "a b c d e"), (22, "w " * 70_000)]
    component_ids = reference_components(
        {doc_id: reference_simhash(text) for doc_id, text in rows if doc_id is not None}
    )
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in group_by_simhash(
            documents(rows)
        ).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, reference_simhash(text), component_ids.get(doc_id))
        for doc_id, text in rows
    )


def test_keeps_one_row_per_duplicate_group(documents):
    text = random_text(5, 3000)
    docs_df = documents(
        [
            (3, text),
            (3, text),
            (4, text + " more"),
            (5, random_text(6, 50)),
            (6, None),
            (7, ""),
            (None, text),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 5, 6, None]
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_duplicate_id_keeps_first_text_in_sort_order(
    documents, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    texts = sorted(random_text(seed, 50) for seed in range(8))
    rows = [
        (1, texts[7]),
        *((2, text) for text in reversed(texts)),
        *[(2, texts[3])] * 500,
    ]
    deduplicated_df = drop_near_duplicates(documents(rows)).select("doc_id", "text")
    assert sorted(deduplicated_df.collect()) == [(1, texts[7]), (2, texts[0])]


def test_empty_input(documents):
    assert drop_near_duplicates(documents([])).collect() == []


def test_query_matches_reference(spark, small_dir, sample_texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in sample_texts}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints).items()
    ]
    assert sorted(near_duplicate_documents(spark, small_dir).collect()) == sorted(
        expected
    )
