"""Short interest (the sum of open positions in a security), computed from position spans."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    day,
    explode,
    greatest,
    last_day,
    lead,
    lit,
    row_number,
    sequence,
    stack,
    unix_date,
    when,
)

from shortbook.functions.dates import month_start, month_sequence
from shortbook.functions.numbers import snap_to_zero
from shortbook.operators.joins import get_shuffle_partitions
from shortbook.operators.positions import (
    PANEL_KEY,
    SERIES_KEY,
    is_position_open,
    span_days,
    split_by_month,
)

# Round short interest to this many decimals before ranking so floating-point error cannot break ties.
RANKING_DECIMALS = 6


def get_open_positions_as_of(spans: DataFrame, as_of_date: date) -> DataFrame:
    """Return positions open on `as_of_date`, with the last report's date and age. Positions never expire by age."""
    active_spans = spans.filter(
        is_position_open() & lit(as_of_date).between(col("date"), col("valid_to"))
    )
    return active_spans.select(
        *SERIES_KEY,
        "position",
        col("date").alias("last_date"),
        datediff(lit(as_of_date), "date").alias("age_days")
    )


def compute_daily_short_interest(
    spans: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Compute the sum, count, maximum and Herfindahl concentration of open positions per security and day.

    Spans with the same date range within a month are pre-aggregated. This leaves at most 496 rows per
    security and month regardless of holder count, which are exploded to daily rows after the last shuffle.
    Spark would size that shuffle by its small pre-explode size, so the partition count is set explicitly
    to `num_partitions`, defaulting to the session's shuffle partitions.
    """
    position = col("position")
    range_totals = (
        split_by_month(spans.filter(is_position_open()))
        .groupBy("isin", "date", "valid_to")
        .agg(
            F.sum(position).alias("total"),
            count("*").alias("holders"),
            F.max(position).alias("largest"),
            F.sum(position * position).alias("squares"),
        )
    )
    repartitioned = range_totals.repartition(
        num_partitions or get_shuffle_partitions(spans), "isin"
    )
    daily = repartitioned.withColumn("date", explode(sequence("date", "valid_to")))
    total = F.sum("total")
    return daily.groupBy("isin", "date").agg(
        total.alias("short_interest"),
        F.sum("holders").alias("holder_count"),
        F.max("largest").alias("largest_position"),
        (F.sum("squares") / (total * total)).alias("concentration"),
    )


def compute_short_interest_on_days(spans: DataFrame, days: DataFrame) -> DataFrame:
    """Compute `short_interest` per security for each `day` in `days`, which must have at most one day per month."""
    target_days = broadcast(days.select("day", month_start("day").alias("month")))
    monthly_spans = split_by_month(spans.filter(is_position_open())).join(
        target_days, "month"
    )
    active_spans = monthly_spans.filter(
        col("day").between(col("date"), col("valid_to"))
    )
    return active_spans.groupBy("isin", "day").agg(
        F.sum("position").alias("short_interest")
    )


def short_interest_trend(daily: DataFrame) -> DataFrame:
    """Return daily short interest with its 7-day lag and rolling 30-day mean and max. Missing days count as 0."""
    daily_window = Window.partitionBy("isin").orderBy("day")
    last_30_days = daily_window.rangeBetween(-29, 0)
    return daily.withColumn("day", unix_date("date")).select(
        "isin",
        "date",
        "short_interest",
        coalesce(
            F.max("short_interest").over(daily_window.rangeBetween(-7, -7)), lit(0.0)
        ).alias("week_ago"),
        (F.sum("short_interest").over(last_30_days) / 30).alias("mean_30d"),
        F.max("short_interest").over(last_30_days).alias("high_30d"),
    )


def most_shorted_monthly(spans: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` securities by mean short interest over its calendar days.

    Spark applies the per-month limit within each task before shuffling for the ranking.
    """
    monthly_means = (
        split_by_month(spans.filter(is_position_open()))
        .groupBy("month", "isin")
        .agg(
            (F.sum(col("position") * span_days()) / day(last_day("month"))).alias(
                "mean_interest"
            )
        )
    )
    rank_window = Window.partitionBy("month").orderBy(
        F.round("mean_interest", RANKING_DECIMALS).desc(), "isin"
    )
    return monthly_means.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )


def compute_point_in_time_short_interest(arrivals: DataFrame, end: date) -> DataFrame:
    """Compute month-end short interest from the records received by then, alongside the final value.

    The final value uses the same computation but treats each record as known on its own date, so both
    views share one pass. A series' position changes in a month only if records arrive that month with
    a date on or after the latest date already seen.
    """
    views = stack(lit(2), lit(True), greatest("date", "arrived_on"), lit(False), "date")
    monthly_updates = (
        arrivals.select(*PANEL_KEY, "position", views.alias("as_known", "known_on"))
        .groupBy(*PANEL_KEY, "as_known", month_start("known_on").alias("month"))
        .agg(F.sum("position").alias("total"), count("*").alias("records"))
        .filter(last_day("month") <= end)
    )
    series_window = Window.partitionBy(*SERIES_KEY, "as_known").orderBy("month")
    same_date_window = Window.partitionBy(*SERIES_KEY, "as_known", "date").orderBy(
        "month"
    )
    valid_until = coalesce(date_sub(lead("month").over(series_window), 1), lit(end))
    open_positions = (
        monthly_updates.withColumn("latest", F.max("date").over(series_window))
        .filter(col("date") == col("latest"))
        .withColumn("until", valid_until)
        .withColumn(
            "position",
            F.sum("total").over(same_date_window)
            / F.sum("records").over(same_date_window),
        )
        .filter(snap_to_zero(col("position")) > 0)
        .withColumn("month", explode(month_sequence("month", "until")))
    )
    as_known = col("as_known")
    return (
        open_positions.groupBy(last_day("month").alias("as_of"), "isin")
        .agg(
            F.sum(when(as_known, col("position")).otherwise(0.0)).alias(
                "known_interest"
            ),
            count_if(as_known).alias("known_holders"),
            F.sum(when(as_known, 0.0).otherwise(col("position"))).alias(
                "final_interest"
            ),
        )
        .filter(col("as_of") <= end)
    )
