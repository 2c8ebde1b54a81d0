"""Tests for substring deduplication against a brute-force sliding-window search."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from shortbook.llm.arrays import pack_arrays, unpack_arrays
from shortbook.llm.queries import repeated_passages
from shortbook.llm.string_merge import front_encode, front_decode, merge_runs
from shortbook.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.conftest import get_query_plan, random_text


def brute_force_dedup(rows, min_length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in texts]
    min_rank_by_window = {}
    for rank, (_, data) in sorted(zip(ranks, texts), key=lambda pair: pair[0]):
        for start in range(len(data) - min_length + 1):
            min_rank_by_window.setdefault(data[start : start + min_length], rank)
    for rank, (doc_id, data) in zip(ranks, texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if min_rank_by_window[data[start : start + min_length]] < rank:
                duplicate_mask[start : start + min_length] = b"\x01" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\x01+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(documents, rows, min_length=50, **options):
    deduplicated = remove_repeated_substrings(
        documents(rows), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduplicated
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, min_length))


STRINGS = st.text("ab\x00", min_size=5, max_size=5).map(str.encode)


@given(st.lists(st.lists(STRINGS, max_size=9), min_size=1, max_size=9))
def test_loser_tree_merge_returns_sort_order_and_lcp_lengths(runs):
    strings = [string for run in runs for string in sorted(run)]
    encoded_runs = [
        front_encode(np.frombuffer(b"".join(sorted(run)), np.uint8).reshape(-1, 5))
        for run in runs
    ]
    prefix_lengths, suffixes = map(np.concatenate, zip(*encoded_runs))
    order, lcp_lengths = merge_runs(
        prefix_lengths, suffixes, [len(run) for run in runs], 5
    )

    merged = [strings[index] for index in order]
    assert merged == sorted(strings)
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]
    assert front_decode(prefix_lengths, suffixes, 5).tobytes() == b"".join(strings)


def test_pack_arrays_round_trip():
    arrays = (
        np.array([-1, 2**40]),
        np.empty(0, np.int32),
        np.array([True, False]),
        np.array([7], np.uint32),
    )
    unpacked = unpack_arrays(pack_arrays(*arrays), *(array.dtype for array in arrays))
    assert [array.tolist() for array in unpacked] == [
        array.tolist() for array in arrays
    ]


def test_edge_case_rows(documents, odd_rows):
    assert_matches_brute_force(
        documents,
        [
            *odd_rows,
            (20, "x" * 70),
            (None, random_text(0, 30)),
            (21, random_text(0, 25_000)[70_000:]),
        ],
    )


def test_matches_require_min_length_and_never_span_documents(documents):
    text = random_text(3, 60).replace("ä", "a")
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, text[70:130]),
        (4, f"<{text[:49]}>"),
        (5, f"<{text[:50]}>"),
    ]
    rows += [
        (6, text[:50] + text[150:200]),
        (7, "\x00" * 49),
        (8, "\x00" * 60),
        (9, "\x00" * 49),
        (10, "\x00" * 50),
    ]
    assert_matches_brute_force(documents, rows)


def make_overlapping_documents(match_length):
    rng = random.Random(match_length)
    source = "".join(rng.choice("ab é") for _ in range(1500))

    def concat_random_substrings():
        return "".join(
            source[rng.randrange(1500) :][: rng.randrange(3 * match_length)]
            for _ in range(rng.randrange(6))
        )

    return [(rng.randrange(200), concat_random_substrings()) for _ in range(80)]


@pytest.mark.parametrize(
    "length, crowd", [(4, 10_000), (12, 3), (50, 10_000), (50, 2), (200, 10_000)]
)
def test_overlapping_documents_across_multiple_blocks(documents, length, crowd):
    assert_matches_brute_force(
        documents,
        make_overlapping_documents(length),
        length,
        block_bytes=1500,
        crowd=crowd,
    )


@pytest.mark.parametrize("fan_out, crowd", [(5, 10_000), (3, 4)])
def test_multi_level_sort(documents, fan_out, crowd):
    rows = [
        *make_overlapping_documents(50),
        (None, random_text(1, 30)),
        (300, random_text(1, 20)),
        (301, None),
    ]
    assert_matches_brute_force(
        documents, rows, block_bytes=800, crowd=crowd, fan_out=fan_out
    )


def test_multi_level_routing_without_duplicates(documents):
    assert_matches_brute_force(
        documents,
        [(1, random_text(1, 30)), (2, random_text(2, 30))],
        block_bytes=40,
        fan_out=3,
    )


def test_block_with_multiple_suffix_batches(documents):
    assert_matches_brute_force(
        documents,
        [
            (2, "z" * 300_000 + random_text(4, 20)),
            (1, "z" * 50),
            (3, "ab" * 40),
            (4, "ba" * 150_000),
        ],
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_spread_across_partitions(documents, doc_id):
    rows = [
        *((i, random_text(i, 12)) for i in range(100)),
        *[(doc_id, random_text(3, 20))] * 400,
    ]
    assert_matches_brute_force(documents, rows)
    partition_counts = (
        remove_repeated_substrings(documents(rows))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 0.4 * len(rows)


def test_empty_input(documents):
    assert remove_repeated_substrings(documents([])).collect() == []


def test_query_matches_brute_force_and_scans_input_once(
    spark, small_dir, sample_texts, capsys
):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(sample_texts, 50)
    ]
    result_df = repeated_passages(spark, small_dir)
    assert sorted(result_df.collect()) == sorted(expected)
    assert (
        get_query_plan(result_df, capsys).split("Initial Plan")[0].count("FileScan")
        == 1
    )
