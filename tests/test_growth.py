"""Tests for how much data the jobs shuffle, sort and broadcast, using synthetic rows."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from shortbook.analytics.quality import reconcile_panels
from shortbook.analytics.returns import join_short_interest_with_prices
from shortbook.analytics.short_interest import compute_daily_short_interest
from shortbook.files import get_file_size
from shortbook.functions.names import name_keys
from shortbook.market import DEFAULT_MARKET
from shortbook.models.candidates import CandidateModel, count_hits
from shortbook.models.communities import with_labels, with_volumes
from shortbook.operators.cleaning import RAW_COLUMNS, RECORD_COLUMNS
from shortbook.operators.graphs import page_rank
from shortbook.operators.holders import (
    apply_name_map,
    match_known_holders,
    count_raw_spellings,
)
from shortbook.operators.joins import sparse_lookup_join
from shortbook.operators.positions import (
    explode_spans_to_days,
    build_position_spans,
    repartition_and_explode_spans,
    repartition_spans,
)
from shortbook.operators.prices import BAR_VALUE_COLUMNS, build_price_panel, scan_prices
from shortbook.plans.derivation import InitialLoad, IncrementalLoad
from shortbook.plans.inputs import Feeds
from shortbook.plans.loads import _LoadRun
from shortbook.queries.catalog import all_queries
from shortbook.scratch import materialize
from shortbook.session import run_concurrently
from shortbook.warehouse.layouts import POSITIONS
from shortbook.warehouse.table import Table
from tests.comparing import assert_same_rows

START, END = date(2013, 1, 1), date(2013, 4, 10)


def sum_exchange_metric(
    plan, exchange_type="ShuffleExchangeExec", metric="shuffleRecordsWritten"
):
    """Sum a metric over all exchanges of the given type in an executed plan."""
    node_type = plan.getClass().getSimpleName()
    children = plan.children()
    if node_type == "AdaptiveSparkPlanExec":
        return sum_exchange_metric(plan.executedPlan(), exchange_type, metric)
    if node_type.endswith("QueryStageExec"):
        return sum_exchange_metric(plan.plan(), exchange_type, metric)
    node_value = (
        plan.metrics().apply(metric).value() if node_type == exchange_type else 0
    )
    return node_value + sum(
        sum_exchange_metric(children.apply(i), exchange_type, metric)
        for i in range(children.size())
    )


def count_shuffled_rows(df, *metric_args):
    df = df.select("*")
    df.toArrow()
    return sum_exchange_metric(df._jdf.queryExecution().executedPlan(), *metric_args)


@pytest.fixture
def shuffled_for_writes(monkeypatch, as_if_large):
    """Provide a runner that returns a job's result and the total rows shuffled by its Parquet writes."""
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def spy_write(writer, *args, **kwargs):
        shuffle_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, *args, **kwargs)

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", spy_write)
            return job(), sum(shuffle_counts)

    return run


@pytest.fixture
def reports(spark):
    """Return 4,000 records in which 20 holders increase their positions in 20 securities every ten days."""
    return spark.range(4000, numPartitions=2).selectExpr(
        "concat(id DIV 200 + 10, ' Capital') AS holder",
        "'Aero AG' AS issuer",
        "concat('DE', id DIV 10 % 20) AS isin",
        "1D + id % 10 AS position",
        f"date_add(DATE '{START}', int(id % 10 * 10)) AS date",
    )


def test_read_after_upsert_shuffles_only_rows_near_upserted_keys(
    warehouse, reports, as_if_large
):
    table = warehouse[POSITIONS]
    panel_df = explode_spans_to_days(build_position_spans(reports, END))
    is_revised = expr("holder = '10 Capital' AND isin = 'DE0' AND day(date) = 5")
    revised_df = panel_df.withColumn(
        "position", when(is_revised, 0.25).otherwise(col("position"))
    )
    table.append(panel_df)
    table.upsert(revised_df.filter(is_revised))
    assert count_shuffled_rows(table.read()) < 400
    assert_same_rows(table.read(), revised_df.toArrow())


@pytest.mark.parametrize("own, expected", [(None, "32"), ("0", "0")])
def test_monthly_partition_writes_skip_sort_unless_session_overrides(
    spark, warehouse, reports, settings, monkeypatch, own, expected
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    observed_values = []
    settings({conf_key: "0"})
    if own is None:
        spark.conf.unset(conf_key)

    def spy_write(writer, *args, **kwargs):
        observed_values.append(spark.conf.get(conf_key))
        original_write(writer, *args, **kwargs)
        observed_values.append(spark.conf.get(conf_key))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    panel_df = explode_spans_to_days(build_position_spans(reports, END))
    tables = [Table(spark, f"{warehouse.root}/{i}", POSITIONS) for i in range(3)]
    run_concurrently(spark, *(partial(table.append, panel_df) for table in tables))
    assert observed_values == [expected] * 6
    assert spark.conf.get(conf_key, None) == own
    assert [table.read().count() for table in tables] == [40_000] * 3


def test_spans_are_repartitioned_without_shuffle(
    reports, shuffled_for_writes, monkeypatch
):
    monkeypatch.setattr("shortbook.operators.positions.SPANS_PER_FILE", 500)
    spans_df = materialize(build_position_spans(reports, END).coalesce(1), "spans")
    panel_df, shuffled_rows = shuffled_for_writes(
        lambda: repartition_and_explode_spans(spans_df)
    )
    assert shuffled_rows + count_shuffled_rows(panel_df) == 0
    assert panel_df.rdd.getNumPartitions() >= 4
    assert_same_rows(panel_df, explode_spans_to_days(spans_df).toArrow())


@pytest.fixture
def feeds(spark, reports):
    raw_df = reports.selectExpr(
        "holder", "issuer", "isin", "string(position)", "string(date)", "date"
    )
    return Feeds(
        spark,
        {
            "disclosures": materialize(raw_df.toDF(*RAW_COLUMNS, "landed_on"), "raw")
        }.__getitem__,
    )


def test_incremental_load_shuffles_disclosures_once_to_build_spans(feeds, reports):
    stored_df = materialize(
        explode_spans_to_days(build_position_spans(reports, START)), "positions"
    )
    spans_df = IncrementalLoad(feeds, END, {POSITIONS: stored_df}).spans
    assert 0 < count_shuffled_rows(spans_df) <= 4000
    assert spans_df.count() == 4000


def test_deduplication_and_id_assignment_share_one_shuffle(
    feeds, reports, shuffled_for_writes
):
    load = InitialLoad(feeds, END)
    load.resolved = reports.union(reports.filter("position = 1"))
    numbered_df, shuffled_rows = shuffled_for_writes(lambda: load.new_records)
    expected = reports.orderBy("date", "holder", "isin").collect()
    assert sorted(numbered_df.collect()) == [
        (record_id, *row) for record_id, row in enumerate(expected, 1)
    ]
    assert shuffled_rows < 4500


def test_initial_and_incremental_loads_scale_partitions_to_batch_size(
    feeds, monkeypatch
):
    monkeypatch.setattr("shortbook.operators.joins.MOST_TASK_ROWS", 200)
    assert InitialLoad(feeds, END).spans.rdd.getNumPartitions() == 20
    assert (
        IncrementalLoad(
            feeds, date(2013, 1, 11), mark=date(2013, 1, 10)
        ).spans.rdd.getNumPartitions()
        == 2
    )


def test_apply_name_map_avoids_shuffling_rows_with_unchanged_names(spark, as_if_large):
    parsed_df = spark.range(30_000).selectExpr("concat('Fund ', id) AS raw_name", "id")
    resolved_name = when(col("id") % 100 == 0, "Fund 1").otherwise(col("raw_name"))
    name_map_df = parsed_df.select(
        col("raw_name").alias("org_name"), resolved_name.alias("resolved_name")
    )
    resolved_df = apply_name_map(
        parsed_df, count_raw_spellings(parsed_df), name_map_df
    ).select("id", "holder")
    assert count_shuffled_rows(resolved_df) < 1000
    assert_same_rows(
        resolved_df, parsed_df.select("id", resolved_name.alias("holder")).toArrow()
    )


@pytest.mark.parametrize("masks", [1, 1 << 20])
def test_sparse_lookup_join_is_exact_even_with_saturated_prefilter(
    spark, as_if_large, monkeypatch, masks
):
    monkeypatch.setattr("shortbook.operators.joins.SIEVE_MASKS", masks)
    facts_df = spark.range(2000).selectExpr("nullif(id % 1000, 6) AS key", "id")
    lookup_df = (
        facts_df.filter("key % 3 = 0")
        .groupBy("key")
        .agg(count("*").alias("row_count"), F.max("id").alias("last"))
    )
    joined_df = sparse_lookup_join(
        facts_df, materialize(lookup_df, "table"), "key", busiest_keys=3
    )
    assert_same_rows(
        joined_df, facts_df.join(lookup_df.drop("row_count"), "key", "left").toArrow()
    )


@pytest.fixture
def bars(spark):
    """Return 2,000 price bars covering 20 tickers over 100 days."""
    value_exprs = (f"double(id) AS {name}" for name in BAR_VALUE_COLUMNS)
    date_expr = f"date_add(DATE '{START}', int(id % 100)) AS date"
    return spark.range(2000).selectExpr(
        date_expr, *value_exprs, "concat('T', id DIV 100) AS ticker", "1 AS fetched_at"
    )


def test_price_panel_shuffles_bars_once(bars):
    tickers_df, calendar_df = (
        materialize(bars.select(name).distinct(), name) for name in ("ticker", "date")
    )
    panel_df = build_price_panel(scan_prices(bars, tickers_df), calendar_df)
    assert count_shuffled_rows(panel_df) < 2200
    assert_same_rows(panel_df, bars.drop("fetched_at").toArrow())


def test_short_interest_trend_scales_partitions_with_disclosure_count(
    spark, feeds, tmp_path, monkeypatch
):
    monkeypatch.setattr("shortbook.operators.joins.MOST_TASK_ROWS", 400)
    feeds.disclosures.write.parquet(str(tmp_path / "disclosures.parquet"))
    trend_df = all_queries()["short_interest_trend"](spark, str(tmp_path), END)
    assert trend_df.rdd.getNumPartitions() == 10
    assert trend_df.count() == 2000


def test_with_labels_broadcasts_only_hot_keys_of_large_lookup(spark):
    labels_df = materialize(
        spark.range(20_000).selectExpr(
            "string(id) AS holder", "id AS label", "2L AS degree"
        ),
        "all",
    )
    result_df = with_labels(labels_df.select("holder"), "holder", labels_df)
    assert (
        0
        < count_shuffled_rows(result_df, "BroadcastExchangeExec", "numOutputRows")
        <= 2000
    )
    assert_same_rows(result_df, labels_df.drop("degree").toArrow())


def test_reconcile_panels_shuffles_full_load_twice(feeds):
    spans_df = InitialLoad(feeds, END).spans
    report_df = reconcile_panels(
        spans_df, materialize(spans_df.filter("isin = 'DE0'"), "split"), END
    )
    assert count_shuffled_rows(report_df) < 8500
    assert report_df.groupBy().sum().first() == (38_000, 0, 0, 2000)


def test_price_join_does_not_reshuffle_daily_short_interest(
    spark, reports, bars, as_if_large
):
    daily_df = compute_daily_short_interest(
        materialize(build_position_spans(reports, END), "spans")
    )
    issuers_df = spark.range(19).selectExpr(
        "concat('DE', id) AS isin", "concat('T', nullif(id DIV 2, 3)) AS ticker"
    )
    issuers_df = materialize(issuers_df.withColumn("name", lit("Aero AG")), "issuers")
    stock_prices_df = bars.filter("volume % 7 > 0 AND ticker <> 'T1'")
    market_prices_df = bars.filter("volume < 90")
    joined_df = join_short_interest_with_prices(
        daily_df, issuers_df, stock_prices_df, market_prices_df
    )
    index_df = market_prices_df.selectExpr("date", "adj_close AS index_close")
    expected_df = (
        daily_df.join(index_df, "date")
        .join(issuers_df, "isin", "left")
        .join(stock_prices_df, ["ticker", "date"], "left")
    )
    assert_same_rows(joined_df, expected_df.select(*joined_df.columns).toArrow())
    assert count_shuffled_rows(joined_df) - count_shuffled_rows(daily_df) < 500


def test_with_volumes_broadcasts_only_largest_communities(spark):
    members_df = materialize(
        spark.range(20_000).selectExpr("id AS label", "id + 2 AS degree"), "members"
    )
    result_df = with_volumes(members_df.select("label"), members_df)
    assert (
        0
        < count_shuffled_rows(result_df, "BroadcastExchangeExec", "numOutputRows")
        <= 2000
    )
    assert_same_rows(result_df, members_df.toDF("label", "volume").toArrow())


def test_page_rank_intermediates_exclude_node_and_hub_names(spark, monkeypatch):
    observed_dtypes = set()

    def spy_materialize(df, purpose):
        observed_dtypes.update(
            dtype for _, dtype in df.dtypes if purpose in ("hubs", "scores")
        )
        return materialize(df, purpose)

    monkeypatch.setattr("shortbook.operators.graphs.materialize", spy_materialize)
    sources_df = spark.range(4).selectExpr(
        "concat('Fund ', id) AS node", "concat('DE', id) AS hub"
    )
    targets_df = spark.range(4).selectExpr(
        "concat('Fund ', id) AS node", "concat('DE', (id + 1) % 4) AS hub"
    )
    scores = dict(page_rank(sources_df, targets_df, iterations=2).collect())
    assert scores == pytest.approx({f"Fund {i}": 0.25 for i in range(4)})
    assert observed_dtypes == {"bigint", "double"}


def test_position_panel_shuffles_disclosures_once(
    spark, feeds, tmp_path, shuffled_for_writes
):
    feeds.disclosures.write.parquet(str(tmp_path / "disclosures.parquet"))
    panel_df, shuffled_rows = shuffled_for_writes(
        lambda: all_queries()["position_panel"](spark, str(tmp_path), END)
    )
    assert panel_df.count() == 40_000
    assert shuffled_rows < 4500


def test_matching_few_spellings_avoids_holder_table_fan_out(spark, shuffled_for_writes):
    holders_df = spark.range(2000).selectExpr(
        "id AS id_holder", "concat('Fund ', id) AS org_name"
    )
    spellings_df = spark.sql(
        "VALUES ('Fund 1'), ('FUND 2'), ('Other') AS spellings(org_name)"
    )
    match_job = partial(
        match_known_holders, spellings_df, holders_df.withColumns(name_keys("org_name"))
    )
    matches_df, shuffled_rows = shuffled_for_writes(match_job)
    assert sorted(matches_df.collect()) == [
        ("FUND 2", "key", 2, "Fund 2"),
        ("Fund 1", "exact", 1, "Fund 1"),
        ("Other", "new", None, "Other"),
    ]
    assert shuffled_rows + count_shuffled_rows(matches_df) < 6500


def test_incremental_load_reads_date_range_from_feed_once(feeds, warehouse, reports):
    warehouse[POSITIONS].append(
        explode_spans_to_days(build_position_spans(reports, date(2013, 1, 10)))
    )
    load = _LoadRun(date(2013, 1, 11)).plan(feeds, warehouse, DEFAULT_MARKET)
    for df in load.records, load.corrections:
        assert not set(df.inputFiles()) & set(feeds.disclosures.inputFiles())
    assert_same_rows(load.records, reports.filter("position = 2").toArrow())


def test_reconciliation_shuffles_disclosures_once_per_panel(
    spark, feeds, tmp_path, as_if_large
):
    dates_spanning_three_loads = expr(
        f"string(date_add(DATE '2012-12-01', 4 * datediff(landed_on, DATE '{START}')))"
    )
    feeds.disclosures.withColumn("datum", dates_spanning_three_loads).write.parquet(
        str(tmp_path / "disclosures.parquet")
    )
    report_df = all_queries()["split_load_reconciliation"](spark, str(tmp_path))
    assert report_df.groupBy().sum().first() == (0, 0, 0, 400 * 396)
    assert count_shuffled_rows(report_df) < 8500


def test_candidate_selection_and_evaluation_do_not_broadcast_pairs(spark, monkeypatch):
    broadcast_metric = ("BroadcastExchangeExec", "numOutputRows")
    counted_dfs = []
    pairs_df = spark.range(5000).selectExpr(
        "concat('Fund ', id DIV 10) AS holder", "concat('DE', id % 20) AS isin"
    )
    history_df = materialize(pairs_df, "history")
    candidates_df = CandidateModel(history_df).by_popularity()
    assert count_shuffled_rows(candidates_df, *broadcast_metric) <= 20

    candidates_df, original_count = (
        materialize(candidates_df, "candidates"),
        type(pairs_df).count,
    )
    monkeypatch.setattr(
        type(pairs_df), "count", lambda df: counted_dfs.append(df) or original_count(df)
    )
    assert [
        count_hits(candidates_df, holdout_df)
        for holdout_df in (history_df, candidates_df)
    ] == [0, 5000]
    assert [count_shuffled_rows(df, *broadcast_metric) for df in counted_dfs] == [0, 0]


def test_repartitioned_spans_are_smaller_on_disk_than_plain_copy(spark):
    observations_df = spark.range(100_000).selectExpr(
        "concat('Fund ', id DIV 50, ' Capital Management') AS holder",
        "'DE0' AS isin",
        "date_add(DATE '2012-01-01', pmod(hash(id DIV 50), 300) + int(id % 50) * 3 + pmod(hash(id), 3)) AS date",
        "pmod(hash(id, 1), 100) / 100 AS position",
    )
    baseline_df = materialize(
        build_position_spans(observations_df, END)
        .drop("previous_position")
        .coalesce(1),
        "plain",
    )
    repartitioned_df = repartition_spans(baseline_df)
    baseline_size, repartitioned_size = (
        sum(get_file_size(spark, uri) for uri in df.inputFiles())
        for df in (baseline_df, repartitioned_df)
    )
    assert repartitioned_size < 0.8 * baseline_size
    assert_same_rows(
        repartitioned_df, baseline_df.select(*repartitioned_df.columns).toArrow()
    )
