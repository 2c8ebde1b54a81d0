"""Tests that shards are balanced, have contiguous slots and preserve all input rows."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from shortbook.llm.queries import balanced_shards
from shortbook.llm.sharding import assign_shards, write_shards
from tests.llm.conftest import random_text


def shard_bytes(rows):
    """Return the total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_splits_skewed_text_across_shards_and_colocates_small_groups(documents):
    rows = [
        (n, random_text(n // 3, n // 3 % 20 + 5) if n % 3 else random_text(-1, 15))
        for n in range(9000)
    ]
    assigned = assign_shards(documents(rows), 8).collect()
    sizes = shard_bytes(assigned)
    assert sorted(row[:2] for row in assigned) == rows
    assert all(
        abs(sizes[shard] * 8 / sum(sizes.values()) - 1) <= 0.02 for shard in range(8)
    )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in assigned}
    )
    assert [text for text, num_shards in shards_per_text.items() if num_shards > 1] == [
        rows[0][1]
    ]


def test_splits_duplicate_rows_that_exceed_range_capacity(documents, as_if_large):
    rows = [
        *((n, random_text(n, 10)) for n in range(2000)),
        *[(7, random_text(7, 10)), (None, None)] * 2000,
    ]
    assigned = assign_shards(documents(rows), 8).collect()
    sizes = shard_bytes(assigned)
    assert Counter(row[:2] for row in assigned) == Counter(rows)
    assert all(
        abs(sizes[shard] * 8 / sum(sizes.values()) - 1) <= 0.02 for shard in range(8)
    )


def test_edge_case_row_assignment_is_independent_of_partitioning(documents, odd_rows):
    docs_df = documents(odd_rows)
    assigned = assign_shards(docs_df, 40).collect()
    assert shard_bytes(assigned).keys() <= set(range(40))
    expected = [
        (doc_id, text, len((text or "").encode()) + 16, "extra")
        for doc_id, text in odd_rows
    ]
    assert Counter(
        (row.doc_id, row.text, row.size, row.key) for row in assigned
    ) == Counter(expected)
    assert Counter(assign_shards(docs_df.coalesce(1), 40).collect()) == Counter(
        assigned
    )


def test_output_files_have_contiguous_slots(documents, tmp_path):
    write_shards(
        documents((doc_id, random_text(doc_id, 10)) for doc_id in range(300)),
        str(tmp_path / "shards"),
        3,
    )
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 300 and all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


def test_empty_input(documents, tmp_path):
    assert write_shards(documents([]), str(tmp_path / "shards"), 3).collect() == []


def test_query_assigns_all_documents_to_balanced_shards(spark, small_dir, sample_texts):
    rows = balanced_shards(spark, small_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sample_texts
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = shard_bytes(rows)
    max_row_size = max(row.size for row in rows)
    assert all(
        abs(sizes.get(shard, 0) - sum(sizes.values()) / 40) <= max_row_size
        for shard in range(40)
    )
