"""Tests that weighted fingerprint collision rates match the generalised Jaccard similarity."""

import re
from collections import Counter
from itertools import combinations

from shortbook.llm.fingerprints import (
    fingerprint_similarity,
    compute_weighted_fingerprints,
)
from tests.llm.conftest import get_query_plan, random_text


def generalised_jaccard(first, second):
    first = Counter(first.lower().split())
    second = Counter(second.lower().split())
    return (first & second).total() / (first | second).total()


def test_collision_rates(spark, documents):
    texts = [
        "a",
        "a a a",
        "a " * 9 + "b",
        "a " + "b " * 9,
        "c",
        random_text(1, 400, 30),
        random_text(2, 700, 30),
        random_text(3, 2000),
    ]
    texts.append(texts[-1][:6000] + texts[-2])
    fingerprints = dict(
        compute_weighted_fingerprints(
            documents(enumerate(texts)), samples=1024
        ).collect()
    )
    pairs = [
        (a, b, fingerprints[a], fingerprints[b])
        for a, b in combinations(range(len(texts)), 2)
    ]
    pairs_df = spark.createDataFrame(pairs, "a int, b int, first string, second string")
    for a, b, estimate in pairs_df.select(
        "a", "b", fingerprint_similarity("first", "second")
    ).collect():
        exact = generalised_jaccard(texts[a], texts[b])
        assert abs(estimate - exact) <= 4 * (exact * (1 - exact) / 1024) ** 0.5 + 0.002


def test_edge_case_rows(documents, odd_rows):
    rows = compute_weighted_fingerprints(
        documents([*odd_rows, (20, "three two one")])
    ).collect()
    fingerprints = dict(rows)
    assert len(rows) == len({doc_id for doc_id, _ in odd_rows}) + 1
    assert all(re.fullmatch("[0-9a-f]{256}", value) for value in fingerprints.values())
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
    )
    assert (
        fingerprints[5] == fingerprints[20] and fingerprints[50] == fingerprints[2**62]
    )


def test_key_columns_do_not_collide_with_internal_columns(documents):
    fingerprints_df = compute_weighted_fingerprints(
        documents([(1, "a b")]), ["term", "weight", "doc_id"], samples=2
    )
    assert fingerprints_df.first()[:3] == ("extra", "extra", 1)


def test_similarity_is_null_for_null_fingerprint(spark):
    pair_df = spark.createDataFrame([("abcd", None)], "first string, second string")
    assert pair_df.select(fingerprint_similarity("first", "second")).first()[0] is None


def test_handles_empty_input_and_uses_no_python_udfs(documents, capsys):
    assert compute_weighted_fingerprints(documents([])).collect() == []
    assert not re.search(
        "Python|Arrow",
        get_query_plan(compute_weighted_fingerprints(documents([(1, "a")])), capsys),
    )
