"""Position history as date ranges: constant-position intervals, and short episodes from opening to closing."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    isnull,
    lit,
    product,
    when,
)

from shortbook.operators.positions import (
    SERIES_KEY,
    series_window,
    has_position_changed,
    valid_to_expr,
    is_position_open,
    span_days,
)


def build_position_intervals(spans: DataFrame, end: date) -> DataFrame:
    """Build SCD Type 2 validity intervals for positions. Reporting the same value again does not start a new one."""
    intervals = spans.filter(has_position_changed()).withColumn(
        "valid_to", valid_to_expr(end)
    )
    is_current = (col("valid_to") == end).alias("is_current")
    return intervals.select(
        *SERIES_KEY, col("date").alias("valid_from"), "valid_to", "position", is_current
    )


def _is_episode_start() -> Column:
    return is_position_open() & (coalesce("previous_position", lit(0.0)) <= 0)


def get_episode_openings(spans: DataFrame) -> DataFrame:
    """Return the `holder`, `isin` and `opened_on` of every episode."""
    return spans.filter(_is_episode_start()).select(
        *SERIES_KEY, col("date").alias("opened_on")
    )


def position_episodes(spans: DataFrame, end: date) -> DataFrame:
    """Return one row per run of consecutive days with a positive position. `closed_on` is null if still open on `end`."""
    running_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    last_open_date = F.max("valid_to")
    return (
        spans.filter(is_position_open())
        .withColumn(
            "opened_on",
            F.max(when(_is_episode_start(), col("date"))).over(running_window),
        )
        .groupBy(*SERIES_KEY, "opened_on")
        .agg(
            when(last_open_date < end, date_add(last_open_date, 1)).alias("closed_on"),
            F.sum(span_days()).cast("int").alias("open_days"),
            F.max("position").alias("peak_position"),
            (F.sum(col("position") * span_days()) / F.sum(span_days())).alias(
                "mean_position"
            ),
        )
    )


def compute_episode_survival(episodes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of episode durations, treating open episodes as censored.

    The unpartitioned windows process one row per distinct duration, bounded by the number of days in the period.
    """
    duration_counts = episodes.groupBy("open_days").agg(
        count("closed_on").alias("closed_count"),
        count_if(isnull("closed_on")).alias("censored_count"),
    )
    at_risk = F.sum(col("closed_count") + col("censored_count")).over(
        Window.orderBy(desc("open_days"))
    )
    survival = product(1 - col("closed_count") / col("at_risk")).over(
        Window.orderBy("open_days")
    )
    return duration_counts.withColumn("at_risk", at_risk).select(
        "open_days",
        "at_risk",
        "closed_count",
        "censored_count",
        survival.alias("survival"),
    )
