"""Queries for short interest and disclosure activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shortbook.analytics import activity, short_interest
from shortbook.operators.cleaning import get_first_arrivals
from shortbook.operators.issuers import lookup_tickers
from shortbook.queries.common import REPORT_END, build_initial_load
from shortbook.session import run_concurrently


def open_positions_as_of(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Return each short position open as of `end`, with the age of its latest disclosure."""
    return short_interest.get_open_positions_as_of(
        build_initial_load(spark, data_dir, end).spans, end
    )


def short_interest_daily(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Compute disclosed short interest and its concentration per security and day."""
    load = build_initial_load(spark, data_dir, end)
    return short_interest.compute_daily_short_interest(load.spans, load.tasks)


def short_interest_trend(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Compare each security's short interest with its recent history to show build-ups and unwinding."""
    return short_interest.short_interest_trend(
        short_interest_daily(spark, data_dir, end)
    )


def short_interest_as_known(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Compute point-in-time short interest for backtests, using only filings received by each month end."""
    return short_interest.compute_point_in_time_short_interest(
        get_first_arrivals(build_initial_load(spark, data_dir, end).resolved), end
    )


def most_shorted_monthly(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Return the ten most shorted securities per month, with ticker and name."""
    load = build_initial_load(spark, data_dir, end)
    spans_df, issuers_df = run_concurrently(
        spark, lambda: load.spans, lambda: load.priced_directory
    )
    ranked_df = lookup_tickers(
        short_interest.most_shorted_monthly(spans_df), issuers_df
    )
    return ranked_df.select("month", "place", "isin", "ticker", "name", "mean_interest")


def holder_activity_monthly(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Summarize each holder's short book and turnover by month."""
    return activity.compute_monthly_holder_activity(
        build_initial_load(spark, data_dir, end).spans
    )


def activity_rollup(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Roll up disclosure activity by month, quarter, year and overall, including closings that daily statistics omit."""
    return activity.compute_activity_rollup(
        build_initial_load(spark, data_dir, end).spans
    )


def approx_active_counts(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Estimate daily distinct counts of holders, securities and positions reported in the trailing 30 days."""
    return activity.approx_active_counts(
        build_initial_load(spark, data_dir, end).records, end
    )


def approx_position_quantiles(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Compute approximate monthly quantiles of open position size over the daily panel."""
    return activity.approx_position_quantiles(
        build_initial_load(spark, data_dir, end).spans
    )
