"""Queries for index bars, stock bars and the price panel."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shortbook.plans.derivation import Load
from shortbook.plans.inputs import Feeds
from shortbook.plans.merges import merge_price_revisions, with_actions
from shortbook.plans.quarantine import filter_valid_bars, collect_rejected_bars
from shortbook.queries.common import (
    REPORT_END,
    create_warehouse_from_exports,
    build_initial_load,
    create_scratch_warehouse,
    build_incremental_load,
)
from shortbook.scratch import materialize
from shortbook.session import run_concurrently
from shortbook.warehouse.layouts import (
    ISSUERS,
    MARKETS,
    POSITIONS,
    REJECTED_BARS,
    STOCKS,
    TableSpec,
)
from shortbook.warehouse.store import Warehouse


def _store_bars(
    bars_df: DataFrame, load: Load, warehouse: Warehouse, table_spec: TableSpec
) -> DataFrame:
    """Append bars that have an adjusted close, quarantine the rest and return all input rows."""
    bars_df = materialize(bars_df, table_spec.name)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[table_spec].append(
            filter_valid_bars(bars_df), load.window.label
        ),
        lambda: warehouse.log(
            REJECTED_BARS,
            collect_rejected_bars({table_spec: bars_df}),
            load.window.label,
        ),
    )
    return bars_df


def market_index_load(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Write the daily market index bars, whose dates define the trading calendar."""
    load = build_initial_load(spark, data_dir, end)
    return _store_bars(load.markets, load, create_scratch_warehouse(spark), MARKETS)


def ticker_prices(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Return the latest version of each price bar for the disclosed securities' tickers."""
    return build_initial_load(spark, data_dir, end).prices


def price_panel(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Write each disclosed stock's prices on the index's trading days, forward-filling the adjusted close."""
    load = build_initial_load(spark, data_dir, end)
    return _store_bars(
        load.price_history, load, create_scratch_warehouse(spark), STOCKS
    )


def price_panel_update(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Extend the stored price panel for existing tickers from its last trading day."""
    load = build_incremental_load(spark, data_dir, end, ISSUERS, POSITIONS, STOCKS)
    return _store_bars(
        load.extended_stocks,
        load,
        create_warehouse_from_exports(spark, data_dir, STOCKS),
        STOCKS,
    )


def backfill_new_issuers(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Backfill the full price history for an incremental load's new securities."""
    load = build_incremental_load(spark, data_dir, end, ISSUERS, POSITIONS, STOCKS)
    return _store_bars(
        load.backfilled_stocks,
        load,
        create_warehouse_from_exports(spark, data_dir, STOCKS),
        STOCKS,
    )


def price_revision_merge(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Upsert new and revised bars into the stored prices and return the full table."""
    warehouse = create_warehouse_from_exports(spark, data_dir, STOCKS)
    return with_actions(
        warehouse[STOCKS],
        merge_price_revisions(Feeds.in_folder(spark, data_dir), warehouse, end),
    )
