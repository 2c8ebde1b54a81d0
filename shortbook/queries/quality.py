"""Data-quality reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shortbook.analytics import quality
from shortbook.operators.cleaning import get_first_arrivals
from shortbook.operators.positions import build_position_spans, average_daily_positions
from shortbook.plans.derivation import simulate_incremental_records
from shortbook.plans.inputs import EXPORTED_TABLES, Feeds, read_exported_table
from shortbook.queries.common import (
    INITIAL_LOAD_END,
    MIDYEAR_END,
    REPORT_END,
    build_initial_load,
)
from shortbook.session import run_concurrently
from shortbook.sources.feeds import read_feed
from shortbook.sources.identifier_service import (
    get_latest_mappings,
    parse_mapping_responses,
)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each feed that would violate the warehouse's not-null, flag and key constraints."""
    feed_names = (
        "disclosures",
        "price_bars",
        "index_bars",
        "stored_stocks",
        "stored_positions",
    )
    return quality.count_feed_violations(
        **{name: read_feed(spark, data_dir, name) for name in feed_names}
    )


def warehouse_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations and duplicate holders or securities in the stored tables."""
    feeds = Feeds.in_folder(spark, data_dir)
    return quality.count_integrity_violations(
        **{
            table_spec.name: read_exported_table(feeds, table_spec)
            for table_spec in EXPORTED_TABLES
        }
    )


def isin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invalid ISINs, which would create spurious securities and position series."""
    return quality.validate_isins(read_feed(spark, data_dir, "disclosures"))


def isin_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely valid ISIN for each invalid one."""
    return quality.suggest_isin_repairs(isin_check(spark, data_dir))


def doubtful_name_merges(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Find holders that the initial load's prefix matching merges into an apparently different firm."""
    return quality.find_suspicious_name_merges(
        build_initial_load(spark, data_dir, end).names
    )


def ticker_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find securities whose ticker in the listings differs from the identifier service's latest response."""
    feeds = Feeds.in_folder(spark, data_dir)
    latest_mappings_df = get_latest_mappings(
        parse_mapping_responses(feeds.read("mapping_calls"))
    )
    return quality.find_ticker_mismatches(feeds.directory(), latest_mappings_df)


def ticker_coverage(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Count the disclosed securities and records that have no ticker or no prices."""
    load = build_initial_load(spark, data_dir, end)
    return quality.compute_ticker_coverage(load.records, load.directory, load.bars)


def price_gap_report(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Find date ranges where the price panel is forward-filled due to halts, delistings or feed gaps."""
    return quality.find_price_gaps(
        build_initial_load(spark, data_dir, end).price_history
    )


def price_spikes(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Find likely unit errors in the price feed, which would distort returns, betas and event studies."""
    return quality.find_price_spikes(build_initial_load(spark, data_dir, end).prices)


def issuer_name_history(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """List the issuer names each security was disclosed under, to reveal renames and misspellings."""
    return quality.build_issuer_name_history(
        build_initial_load(spark, data_dir, end).records
    )


def same_day_conflicts(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Find conflicting same-day disclosures that are masked by the panel's daily mean."""
    return quality.find_same_day_conflicts(
        build_initial_load(spark, data_dir, end).records
    )


def position_spikes(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Find likely unit errors below the automatic repair threshold, such as 49 instead of 0.49."""
    return quality.find_position_spikes(build_initial_load(spark, data_dir, end).spans)


def landing_delay_report(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Summarize arrival delays and count the disclosures that each month-end incremental load would miss."""
    return quality.summarize_arrival_delays(
        get_first_arrivals(build_initial_load(spark, data_dir, end).resolved)
    )


def split_load_reconciliation(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Reconcile an incrementally loaded position panel against a full load to measure drift."""
    load = build_initial_load(spark, data_dir, end)
    end_dates = (min(INITIAL_LOAD_END, end), min(MIDYEAR_END, end), end)
    full_spans_df, incremental_records_df = run_concurrently(
        spark,
        lambda: load.spans,
        lambda: simulate_incremental_records(load.feeds, *end_dates, tasks=load.tasks),
    )
    return quality.reconcile_panels(
        full_spans_df,
        build_position_spans(average_daily_positions(incremental_records_df), end),
        end,
        load.tasks,
    )
