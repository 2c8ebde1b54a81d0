"""Disclosure activity metrics by holder and time period."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last_day,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from shortbook.functions.dates import month_start
from shortbook.functions.numbers import exceeds
from shortbook.operators.positions import SERIES_KEY, is_position_open, split_by_month

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0.0))


def compute_monthly_holder_activity(spans: DataFrame) -> DataFrame:
    """Aggregate each holder's month-end open positions and position changes during the month, including closings."""
    position = col("position")
    previous_position = coalesce("previous_position", lit(0.0))
    is_report_date = col("reported_on") == col("date")
    is_open_at_month_end = is_position_open() & (col("valid_to") == last_day("month"))
    return (
        split_by_month(spans.withColumn("reported_on", col("date")))
        .groupBy("holder", "month")
        .agg(
            count_if(is_open_at_month_end).alias("open_count"),
            _sum_where(is_open_at_month_end, position).alias("total_position"),
            F.sum("increase").alias("increases"),
            F.sum("covering").alias("coverings"),
            _sum_where(
                is_report_date & exceeds(position, previous_position),
                position - previous_position,
            ).alias("added"),
            _sum_where(
                is_report_date & exceeds(previous_position, position),
                previous_position - position,
            ).alias("covered"),
        )
    )


def compute_activity_rollup(observations: DataFrame) -> DataFrame:
    """Count observations, holders, securities, position changes and closings per month, quarter, year and overall.

    Each series is pre-aggregated to one row per month before being exploded into the four rollup levels.
    """
    metrics = {
        "increases": F.sum("increase"),
        "coverings": F.sum("covering"),
        "closings": count_if(~is_position_open() & (col("previous_position") > 0)),
    }
    monthly = observations.groupBy(*SERIES_KEY, month_start("date").alias("month")).agg(
        count("*").alias("observation_count"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    period_labels = [
        date_format("month", pattern) for pattern in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
    ]
    return (
        monthly.withColumn("period", explode(array(*period_labels, lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("observation_count").alias("observation_count"),
            count_distinct("holder").alias("holder_count"),
            count_distinct("isin").alias("isin_count"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )


def approx_active_counts(
    records: DataFrame, end: date, window_days: int = 30
) -> DataFrame:
    """Count records and estimate distinct holders, securities and holder-security pairs in each day's trailing window.

    HyperLogLog sketches are built once per day, so only these small sketches are replicated across windows.
    """
    sketch_inputs = {
        "holder_estimate": "holder",
        "isin_estimate": "isin",
        "pair_estimate": xxhash64(*SERIES_KEY),
    }
    daily_sketches = records.groupBy("date").agg(
        count("*").alias("record_count"),
        *(
            hll_sketch_agg(column, HLL_LG_CONFIG_K).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )
    return (
        daily_sketches.withColumn(
            "date", explode(sequence("date", date_add("date", window_days - 1)))
        )
        .filter(col("date") <= end)
        .groupBy("date")
        .agg(
            F.sum("record_count").alias("record_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def approx_position_quantiles(spans: DataFrame) -> DataFrame:
    """Count open panel rows per month and estimate their median, 90th and 99th percentile positions.

    The exploded daily rows feed directly into one mergeable quantile sketch per month and task.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    daily = split_by_month(spans.filter(is_position_open())).select(
        "month", "position", explode(sequence("date", "valid_to"))
    )
    monthly = daily.groupBy("month").agg(
        count("*").alias("row_count"),
        percentile_approx(
            "position", list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("values"),
    )
    return monthly.select(
        "month",
        "row_count",
        *(col("values")[i].alias(name) for i, name in enumerate(quantiles)),
    )
