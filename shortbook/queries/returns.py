"""Queries that combine short positions with stock and index prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shortbook.analytics import returns
from shortbook.analytics.short_interest import compute_daily_short_interest
from shortbook.plans.derivation import Load
from shortbook.queries.common import (
    REPORT_END,
    build_initial_load,
    create_scratch_warehouse,
)
from shortbook.session import run_concurrently
from shortbook.warehouse.layouts import TableSpec

RESEARCH = TableSpec(
    "research",
    "isin string, date date, ticker string, name string, short_interest double, holder_count bigint, "
    "adj_close double, volume double, index_close double",
    monthly=True,
)


def _build_spans_issuers_and_stocks(load: Load) -> list[DataFrame]:
    return run_concurrently(
        load.feeds.spark,
        lambda: load.spans,
        lambda: load.priced_directory,
        lambda: load.price_history,
    )


def stock_returns(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Compute daily stock returns, excess returns over the index and rolling volatility."""
    load = build_initial_load(spark, data_dir, end)
    return returns.compute_stock_returns(load.price_history, load.markets)


def market_betas(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Compute each shorted stock's beta against the market index."""
    return returns.compute_market_betas(stock_returns(spark, data_dir, end))


def short_interest_with_prices(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Write a research table joining short interest, issuers, stock prices and the index for each trading day."""
    load = build_initial_load(spark, data_dir, end)
    table = create_scratch_warehouse(spark)[RESEARCH]
    spans_df, issuers_df, stocks_df = _build_spans_issuers_and_stocks(load)
    short_interest_df = compute_daily_short_interest(spans_df, load.tasks)
    table.replace(
        returns.join_short_interest_with_prices(
            short_interest_df, issuers_df, stocks_df, load.markets
        )
    )
    return table.read()


def disclosure_prices(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Join each reported position to the stock price as of its date."""
    load = build_initial_load(spark, data_dir, end)
    spans_df, issuers_df, stocks_df = _build_spans_issuers_and_stocks(load)
    return returns.join_disclosure_prices(
        spans_df, issuers_df, stocks_df, load.markets, load.history
    )


def disclosure_event_study(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Measure excess returns over the index before and after short positions are increased or covered."""
    load = build_initial_load(spark, data_dir, end)
    spans_df, issuers_df, stocks_df = _build_spans_issuers_and_stocks(load)
    daily_returns_df = returns.compute_stock_returns(stocks_df, load.markets)
    return returns.disclosure_event_study(
        spans_df, issuers_df, daily_returns_df, load.markets, load.history
    )


def holder_short_returns(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Compute monthly returns on each holder's disclosed short positions."""
    load = build_initial_load(spark, data_dir, end)
    spans_df, issuers_df, stocks_df = _build_spans_issuers_and_stocks(load)
    return returns.holder_short_returns(
        spans_df, issuers_df, returns.compute_stock_returns(stocks_df, load.markets)
    )


def short_interest_portfolios(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Compute next-month returns by short interest quintile to test whether heavily shorted stocks underperform."""
    load = build_initial_load(spark, data_dir, end)
    spans_df, issuers_df, stocks_df = _build_spans_issuers_and_stocks(load)
    return returns.build_short_interest_portfolios(
        spans_df, issuers_df, stocks_df, load.markets
    )
