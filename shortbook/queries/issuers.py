"""Queries for the issuer dimension, ticker lookups and the identifier service."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shortbook.operators import issuers
from shortbook.operators.numbering import add_update_time
from shortbook.plans.derivation import Load
from shortbook.plans.inputs import Feeds
from shortbook.plans.merges import refresh_issuers, with_actions
from shortbook.queries.common import (
    REPORT_END,
    append_and_read_back,
    create_warehouse_from_exports,
    build_initial_load,
    create_scratch_warehouse,
    build_incremental_load,
)
from shortbook.sources import identifier_service
from shortbook.sources.feeds import read_feed
from shortbook.warehouse.layouts import ISSUERS, POSITIONS, REJECTED_CALLS
from shortbook.warehouse.store import Warehouse


def ticker_lookup(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Look up the home-exchange ticker and name for each disclosed ISIN."""
    return build_initial_load(spark, data_dir, end).lookups


def unavailable_tickers(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Return mapped tickers that have no prices in the feed."""
    load = build_initial_load(spark, data_dir, end)
    return issuers.find_unavailable_tickers(load.lookups, load.bars)


def _store_issuers(load: Load, warehouse: Warehouse) -> DataFrame:
    run_label = load.window.label
    warehouse.report(
        run_label, {"unmapped_isins": issuers.count_unmapped_securities(load.lookups)}
    )
    return append_and_read_back(
        warehouse, ISSUERS, add_update_time(load.new_issuers, datetime.now()), run_label
    ).drop("update_time")


def issuer_dimension(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Write each disclosed ISIN and its name to the issuer dimension, setting the ticker only if it has prices."""
    return _store_issuers(
        build_initial_load(spark, data_dir, end), create_scratch_warehouse(spark)
    )


def new_issuers(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Append an incremental load's new securities to the issuer dimension."""
    load = build_incremental_load(spark, data_dir, end, ISSUERS, POSITIONS)
    return _store_issuers(load, create_warehouse_from_exports(spark, data_dir, ISSUERS))


def issuer_ticker_upsert(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Insert new securities, retry lookups for missing tickers and return the full issuer dimension."""
    warehouse = create_warehouse_from_exports(spark, data_dir, ISSUERS, POSITIONS)
    changes = refresh_issuers(Feeds.in_folder(spark, data_dir), warehouse, end)
    return with_actions(warehouse[ISSUERS], changes).drop("update_time")


def mapping_requests(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Build JSON requests to the identifier service for the disclosed ISINs."""
    return identifier_service.build_mapping_requests(
        build_initial_load(spark, data_dir, end).parsed.select("isin").distinct()
    )


def mapping_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged identifier service responses into ISIN, ticker and name, quarantining invalid calls."""
    calls_df = read_feed(spark, data_dir, "mapping_calls")
    create_scratch_warehouse(spark).log(
        REJECTED_CALLS, identifier_service.find_invalid_calls(calls_df), "answers"
    )
    return identifier_service.parse_mapping_responses(calls_df).drop("called_at")
