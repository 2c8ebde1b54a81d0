"""Tests that mixing targets match a reference implementation and thresholds meet them at document granularity."""

import re
from collections import Counter, defaultdict

import pytest

from shortbook.llm.mixing import (
    assign_cyclic_weights,
    measure_documents,
    mix_documents,
    plan_mix,
    with_copy_counts,
)
from shortbook.llm.queries import source_mix
from tests.llm.conftest import get_query_plan

SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, word_budget, max_epochs):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        remaining_budget = word_budget - sum(targets.values())
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        capped_targets = {
            source: max_epochs * sizes[source]
            for source in uncapped_sources
            if shares[source] > max_epochs * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets, uncapped_sources = (
            targets | capped_targets,
            uncapped_sources - capped_targets.keys(),
        )


def group_by_source(rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.source].append(row)
    return grouped


def assert_valid_mixture(rows, budget):
    rows_by_source = group_by_source(rows)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    for source, target in reference_targets(
        sizes, weights, budget * sum(sizes.values()), 2
    ).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


def test_samples_meet_budgets_and_are_nested_with_skewed_sources(
    documents, as_if_large
):
    sources = ["hot", "hot", "hot", None, "", "Z", "￿", "😀"]
    rows = [
        (doc_id, "w " * (doc_id % 13), sources[doc_id % 8]) for doc_id in range(2000)
    ]
    sizes_df = measure_documents(
        documents([*rows, (2000, "w w", "tiny"), (2001, None, "wordless")], SCHEMA)
    )
    plan = plan_mix(
        sizes_df,
        assign_cyclic_weights(sizes_df, (3, 1, 2)),
        [0.2, 1.5, 9],
        2,
        buckets=16,
    )
    mixed_rows = with_copy_counts(sizes_df, plan).collect()
    previous_copies = {}
    for budget in 0.2, 1.5, 9:
        budget_rows = [row for row in mixed_rows if row.budget == budget]
        assert_valid_mixture(budget_rows, budget)
        assert len(budget_rows) == 2002 and all(
            row.copies >= previous_copies.get(row.doc_id, 0) for row in budget_rows
        )
        previous_copies = {row.doc_id: row.copies for row in budget_rows}


def test_meets_targets_with_mostly_duplicate_or_null_ids(documents):
    rows = [((n, 7, None)[n % 3], "w " * (n % 11), "ab"[n % 2]) for n in range(900)]

    def collect_mixture(docs_df):
        sizes_df = measure_documents(docs_df)
        return with_copy_counts(
            sizes_df,
            plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (3, 1, 2)), [0.9], 2),
        ).collect()

    actual = collect_mixture(documents(rows, SCHEMA))
    assert_valid_mixture(actual, 0.9)
    assert len(actual) == 900 and Counter(actual) == Counter(
        collect_mixture(documents(rows[::-1], SCHEMA).coalesce(1))
    )


def test_edge_case_rows_are_upsampled_unchanged(spark, documents, odd_rows):
    unweighted_rows = [(70, "no weight", "other"), (71, "bad weight", "bad")]
    docs_df = documents([*((*row, None) for row in odd_rows), *unweighted_rows], SCHEMA)
    weights_df = spark.createDataFrame(
        [(None, 1.0), ("bad", float("nan")), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    mixed_df = mix_documents(docs_df, weights_df, budget=3.0, max_epochs=2)
    assert mixed_df.columns == docs_df.columns
    assert Counter(mixed_df.collect()) == Counter(
        2 * [row for row in docs_df.collect() if row.source is None]
    )


def test_empty_input(documents):
    docs_df = documents([], SCHEMA)
    assert mix_documents(docs_df, assign_cyclic_weights(docs_df, [1])).collect() == []


def test_query_applies_thresholds_without_sort_or_python_udfs(
    spark, small_dir, sample_texts, capsys
):
    result_df = source_mix(spark, small_dir)
    assert not re.search(
        "Python|Arrow|Sort|hashpartitioning", get_query_plan(result_df, capsys)
    )
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, len(text.encode().split())) for doc_id, text in sample_texts
    )
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_valid_mixture(rows, 1.5)
