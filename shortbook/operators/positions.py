"""Build the daily position panel from sparse records.

The intermediate representation is the *span*: one row per holder, security and reported day (`date`),
whose position is valid through `valid_to`. Its flags apply to its first day only. Spans hold the same
information as the daily panel in a fraction of the rows, so all shuffles operate on spans, which are
exploded to daily rows only in the final step.

A series has at most one span per calendar day, which bounds the size of every window partition here.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    last,
    last_day,
    lead,
    least,
    lit,
    sequence,
    when,
)

from shortbook.functions.dates import month_sequence
from shortbook.functions.numbers import exceeds, snap_to_zero
from shortbook.scratch import materialize

SERIES_KEY = ("holder", "isin")
PANEL_KEY = (*SERIES_KEY, "date")
FLAG_COLUMNS = ("covering", "increase")
PANEL_COLUMNS = ("date", *SERIES_KEY, "position", *FLAG_COLUMNS)

MEAN_DECIMALS = 14

SPANS_PER_FILE = 100_000


def series_window() -> WindowSpec:
    """Return a window partitioned by holder and security and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def repartition_by_series(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by series key so that deduplicating, averaging and building spans need no further shuffle."""
    return df.repartition(num_partitions, *SERIES_KEY)


def is_position_open() -> Column:
    """Return whether a short position is open."""
    return col("position") > 0


def has_position_changed() -> Column:
    """Return whether either change flag is set."""
    return col("covering") + col("increase") > 0


def valid_to_expr(end: date) -> Column:
    """Return the day before the series' next row, or `end` for its last row."""
    return coalesce(date_sub(lead("date").over(series_window()), 1), lit(end))


def average_daily_positions(records: DataFrame) -> DataFrame:
    """Return the mean position and `record_count` per holder, security and day.

    Means of three or more records are rounded, because their floating-point sum depends on row order.
    """
    count, mean = F.count("*"), avg("position")
    position = snap_to_zero(
        when(count > 2, F.round(mean, MEAN_DECIMALS)).otherwise(mean)
    )
    return records.groupBy(*PANEL_KEY).agg(
        position.alias("position"), count.alias("record_count")
    )


def change_flag_exprs() -> dict[str, Column]:
    """Return flags for the change from `previous_position` to `position`. A first report is an increase, even at 0."""
    position = col("position")
    previous = col("previous_position")
    return {
        "covering": (previous.isNotNull() & exceeds(previous, position)).cast("int"),
        "increase": (previous.isNull() | exceeds(position, previous)).cast("int"),
    }


def add_change_flags(observations: DataFrame) -> DataFrame:
    """Add each observation's `previous_position`, regardless of its age, and the resulting change flags."""
    return observations.withColumn(
        "previous_position", lag("position").over(series_window())
    ).withColumns(change_flag_exprs())


def build_position_spans(observations: DataFrame, end: date) -> DataFrame:
    """Build spans from `observations` through `end`. A series never expires: even a zero is carried forward."""
    return add_change_flags(
        observations.filter(col("date") <= end).withColumn(
            "valid_to", valid_to_expr(end)
        )
    )


def _set_span_start(spans: DataFrame, start: Column) -> DataFrame:
    """Set each span's start date to `start`, clearing the flags of spans that began earlier."""
    flags = {
        flag: when(start == col("date"), col(flag)).otherwise(0)
        for flag in FLAG_COLUMNS
        if flag in spans.columns
    }
    return spans.withColumns({**flags, "date": start})


def clip_spans_after_watermark(spans: DataFrame, watermark: date) -> DataFrame:
    """Clip spans to the days after `watermark`, the last date already loaded."""
    return _set_span_start(
        spans.filter(col("valid_to") > watermark),
        greatest("date", date_add(lit(watermark), 1)),
    )


def build_incremental_spans(
    observations: DataFrame, snapshot: DataFrame, watermark: date | None, end: date
) -> DataFrame:
    """Build the spans after `watermark`, seeded from `snapshot`, the stored panel's rows for that date.

    Every series in the snapshot is carried forward, with or without new observations, and its first new
    observation is compared with the stored position. Observations on or before the watermark are ignored.
    """
    if watermark is None:
        return build_position_spans(observations, end)
    seed = snapshot.select(*PANEL_KEY, "position")
    seeded = observations.filter(col("date") > watermark).unionByName(
        seed, allowMissingColumns=True
    )
    return clip_spans_after_watermark(build_position_spans(seeded, end), watermark)


def split_by_month(spans: DataFrame) -> DataFrame:
    """Split spans at month boundaries and add `month`, the first day of each resulting span's month."""
    monthly_spans = spans.withColumn(
        "month", explode(month_sequence("date", "valid_to"))
    )
    return _set_span_start(monthly_spans, greatest("date", "month")).withColumn(
        "valid_to", least("valid_to", last_day("month"))
    )


def span_days() -> Column:
    """Return the number of days that a span covers."""
    return datediff("valid_to", "date") + 1


def explode_spans_to_days(spans: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode spans into the daily panel without a shuffle: one row per span and day, including weekends."""
    exploded = spans.withColumn("day", explode(sequence("date", "valid_to")))
    return _set_span_start(exploded, col("day")).select(*PANEL_COLUMNS, *extra_columns)


def repartition_spans(spans: DataFrame, *extra_columns: str) -> DataFrame:
    """Distribute spans across many partitions. They are so compact that Spark would otherwise use few tasks.

    Spans are written to small files, and each task reads only a few. This avoids a shuffle, keeps
    the days of a series together, and lets the panel be read repeatedly without recomputing the spans.
    A span's end is stored as an offset from its start, which takes fewer bits than a second date.
    """
    spans = spans.select(*PANEL_COLUMNS, "valid_to", *extra_columns)
    offset_encoded = spans.withColumn("valid_to", datediff("valid_to", "date"))
    materialized = materialize(
        offset_encoded, "spans", maxRecordsPerFile=SPANS_PER_FILE, compression="zstd"
    )
    return materialized.withColumn("valid_to", date_add("date", "valid_to"))


def repartition_and_explode_spans(spans: DataFrame, *extra_columns: str) -> DataFrame:
    """Repartition spans for parallelism, then apply `explode_spans_to_days`."""
    return explode_spans_to_days(
        repartition_spans(spans, *extra_columns), *extra_columns
    )


def compare_panels(
    old: DataFrame, new: DataFrame, end: date, num_partitions: int | None = None
) -> DataFrame:
    """Compare two panels without exploding them. Each input holds only the dates on which it may change.

    Returns spans split at the dates of both panels, with the values of `new`, the `old_position`, and
    `flags_differ_on` set to the start date if the flags differ on it. A position is null before its series starts.
    No shuffle is needed if both inputs come from `repartition_by_series` with the same `num_partitions`.
    """
    old_columns = [
        col(name).alias(f"old_{name}") for name in ("position", *FLAG_COLUMNS)
    ]
    combined = new.select(*PANEL_COLUMNS).unionByName(
        old.select(*PANEL_KEY, *old_columns), allowMissingColumns=True
    )
    agg_exprs = [
        F.max(name).alias(name) for name in combined.columns if name not in PANEL_KEY
    ]
    running_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    forward_fill_exprs = {
        name: last(name, ignorenulls=True).over(running_window)
        for name in ("position", "old_position")
    }
    old_flags = [f"old_{flag}" for flag in FLAG_COLUMNS]
    return (
        (
            repartition_by_series(combined, num_partitions)
            if num_partitions
            else combined.repartition(*SERIES_KEY)
        )
        .groupBy(*PANEL_KEY)
        .agg(*agg_exprs)
        .withColumns({**forward_fill_exprs, "valid_to": valid_to_expr(end)})
        .fillna(0, [*FLAG_COLUMNS, *old_flags])
        .withColumn(
            "flags_differ_on",
            when(array(*FLAG_COLUMNS) != array(*old_flags), col("date")),
        )
        .drop(*old_flags)
    )
