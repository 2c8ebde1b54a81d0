"""Tests that the jobs scale to large and skewed data, using synthetic rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    lit,
    repeat,
    spark_partition_id,
)

from shortbook.analytics.crowding import holder_overlap, similar_holders
from shortbook.models.candidates import CandidateModel
from shortbook.models.communities import describe_communities, with_labels, with_volumes
from shortbook.operators import graphs
from shortbook.operators.holders import build_holder_name_map
from shortbook.operators.joins import counted_lookup, skew_aware_join, tiled_join
from shortbook.operators.numbering import add_sequential_ids, add_group_row_numbers
from shortbook.queries.catalog import all_queries
from shortbook.scratch import materialize


def get_query_plan(rows, capsys):
    rows.explain("formatted")
    return capsys.readouterr().out


def max_partition_share(rows):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in rows.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark, settings, as_if_large):
    """Return 8,000 rows in 16 partitions, with half of the rows on hot key 0."""
    settings({"spark.sql.shuffle.partitions": "16"})
    return spark.range(8000, numPartitions=16).withColumn(
        "key", col("id") % 2 * col("id") % 1000
    )


@pytest.mark.parametrize(
    "name",
    [
        "short_interest_trend",
        "most_shorted_monthly",
        "holder_short_returns",
        "disclosure_event_study",
    ],
)
def test_plans_use_equi_joins_and_date_pushdown_without_python_udfs(
    spark, small_dir, capsys, name
):
    plan = get_query_plan(all_queries()[name](spark, small_dir), capsys)
    assert not re.search(r"CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
    assert "GreaterThanOrEqual(datum,2012-01-01)" in plan
    assert "landed_on" not in plan


def test_skew_aware_join_distributes_hot_key_for_large_lookup(skewed, capsys):
    lookup_df = materialize(skewed.groupBy("key").count().where("key <> 7"), "table")
    joined_df = skew_aware_join(skewed, lookup_df, "key")
    assert "Broadcast" not in get_query_plan(joined_df, capsys)
    assert sorted(joined_df.collect()) == sorted(
        skewed.join(lookup_df, "key", "left").collect()
    )
    assert max_partition_share(joined_df) < 0.2


def test_counted_lookup_does_not_shuffle_hot_keys(skewed):
    lookup_df = materialize(
        skewed.groupBy("key").agg(
            count("*").alias("row_count"), F.max("id").alias("last")
        ),
        "table",
    )
    joined_df = counted_lookup(skewed, lookup_df, "key", busiest_keys=3)
    assert sorted(joined_df.collect()) == sorted(
        skewed.join(lookup_df.drop("row_count"), "key").collect()
    )
    assert max_partition_share(joined_df) < 0.1


def test_small_lookup_is_broadcast(spark, capsys):
    facts_df = spark.range(10)
    assert "BroadcastHashJoin" in get_query_plan(
        skew_aware_join(facts_df, materialize(facts_df, "table"), "id"), capsys
    )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, capsys):
    names_df = spark.range(20_000).withColumn("holder", repeat(lit("long "), 200))
    joined_df = skew_aware_join(spark.range(5), materialize(names_df, "table"), "id")
    assert "Broadcast" not in get_query_plan(joined_df, capsys)
    assert sorted(joined_df.collect()) == [(i, "long " * 200) for i in range(5)]


def make_labelled_holdings(rows):
    """Build holders with one security each, half of which share the same label."""
    return materialize(
        rows.selectExpr("string(id) AS holder", "key AS label", "1L AS degree"),
        "labels",
    )


def make_star_step_runner(step_fn, high_expr, low_expr):
    def run(rows):
        edges_df = rows.selectExpr(f"{high_expr} AS high", f"{low_expr} AS low")
        return step_fn(edges_df, graphs._summarize_neighbourhoods(edges_df))

    return run


def name_map(rows):
    spellings_df = rows.selectExpr(
        "concat(lpad(string(key), 5, '0'), id) AS org_name", "1L AS row_count"
    )
    return build_holder_name_map(spellings_df)


def security_labels(rows):
    securities_df = rows.groupBy(col("key").alias("isin")).agg(
        count("*").alias("degree"), F.min("id").alias("label")
    )
    return with_labels(
        rows.toDF("holder", "isin"), "isin", materialize(securities_df, "labels")
    )


def leading_places(rows):
    model = CandidateModel(rows.toDF("holder", "isin"), top=1)
    return model.leading_entries(
        make_labelled_holdings(rows), model.market.withColumnRenamed("share", "score")
    )


SKEWED_JOINS = {
    "degrees": lambda rows: graphs.with_degrees(rows, "key"),
    "groups": lambda rows: graphs.build_group_edges(rows, "id", "key"),
    "large star": make_star_step_runner(graphs._large_star, "id + 1000", "key"),
    "small star": make_star_step_runner(graphs._small_star, "key + 8000", "id"),
    "name map": name_map,
    "labels": security_labels,
    "volumes": lambda rows: with_volumes(
        rows.toDF("id", "label"), make_labelled_holdings(rows)
    ),
    "communities": lambda rows: describe_communities(
        make_labelled_holdings(rows).repartition(16)
    ),
    "places": leading_places,
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_hot_key_does_not_cause_partition_skew(skewed, name):
    assert max_partition_share(SKEWED_JOINS[name](skewed)) < 0.2


def test_bars_are_filtered_by_ticker_before_shuffle(
    spark, small_dir, as_if_large, capsys
):
    all_queries()["ticker_prices"](spark, small_dir).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert (
        "BroadcastHashJoin"
        in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )


def test_tiled_join_distributes_hot_key_matches(skewed):
    left_df = skewed.where("id < 400")
    right_df = skewed.where("id BETWEEN 1000 AND 1300").withColumnRenamed("id", "other")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_size=16)
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    assert max_partition_share(joined_df) < 0.2


def test_sequential_ids_are_contiguous_across_partitions(skewed):
    numbered_df = add_sequential_ids(skewed, [desc("id")], "number", last=100)
    assert sorted(numbered_df.select("number", "id").collect()) == [
        (101 + n, 7999 - n) for n in range(8000)
    ]


def test_group_row_numbering_distributes_hot_key_across_partitions(skewed):
    ranked_df = add_group_row_numbers(skewed, "key", ["id"])
    hot_key_df = ranked_df.where("key = 0").select("place", "id", "group_size")
    assert sorted(hot_key_df.collect()) == [(n, 2 * n, 4000) for n in range(4000)]
    assert max_partition_share(ranked_df) < 0.4


@pytest.mark.parametrize("search", [holder_overlap, similar_holders])
def test_universally_held_security_does_not_cause_pair_explosion(spark, search):
    """Pairing all 60,000 holders would produce 1.8 billion rows. Only the first two share any other security."""
    isin_suffix = greatest("id", lit(1))
    isins = array(
        lit("CROWDED"), concat(lit("A"), isin_suffix), concat(lit("B"), isin_suffix)
    )
    holdings_df = spark.range(60_000).select(
        col("id").cast("string").alias("holder"),
        explode(isins).alias("isin"),
        lit(0.5).alias("position"),
    )
    assert [row[:4] for row in search(holdings_df).collect()] == [("0", "1", 3, 1.0)]
