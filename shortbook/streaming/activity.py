"""Streaming aggregation and sessionization of filings. Late rows update earlier results and are never dropped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from shortbook.functions.names import name_key
from shortbook.operators.cleaning import parse_disclosures_in_period
from shortbook.operators.holders import count_raw_spellings
from shortbook.operators.joins import counted_lookup
from shortbook.period import Period
from shortbook.scratch import materialize
from shortbook.sources.feeds import stream_feed
from shortbook.streaming.runner import UNTIL_CAUGHT_UP, Pace, start_stream
from shortbook.warehouse.layouts import TableSpec
from shortbook.warehouse.store import Warehouse

BURST_GAP_DAYS = 4
BURST_GROUP_KEY = ("clr_name", "isin")

WEEKLY_ACTIVITY = TableSpec(
    "weekly_activity",
    "isin string, week_start date, filing_count bigint, zero_count bigint, repaired_count bigint, max_position double",
    key=("isin", "week_start"),
)
# A late filing can merge two bursts, so a group's bursts are always replaced together.
FILING_BURSTS = TableSpec(
    "filing_bursts",
    "clr_name string, isin string, first_date date, last_date date, filing_count bigint, "
    "min_position double, max_position double",
    key=BURST_GROUP_KEY,
)


def weekly_activity(
    inbox: str, warehouse: Warehouse, period: Period, pace: Pace = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Start a stream that aggregates filings by security and week (Monday to Sunday) into `weekly_activity`.

    The aggregation runs in update mode. Its state is one row per security and week of `period`.
    """
    weekly_df = (
        parse_disclosures_in_period(
            stream_feed(warehouse.spark, inbox, "disclosures", pace.max_files), period
        )
        .groupBy("isin", trunc("date", "week").alias("week_start"))
        .agg(
            F.count("*").alias("filing_count"),
            count_if(col("position") == 0).alias("zero_count"),
            count_if("repaired").alias("repaired_count"),
            F.max("position").alias("max_position"),
        )
    )

    def process_batch(totals_df: DataFrame, _label: str) -> None:
        """Upsert the totals idempotently. A replayed batch must not be skipped, since running it commits the state."""
        warehouse[WEEKLY_ACTIVITY].upsert(totals_df)

    return start_stream(
        weekly_df, warehouse, "weekly-activity", process_batch, pace, "update"
    )


def _burst_agg_exprs(
    first_date: str,
    last_date: str,
    count: Column | str,
    min_position: str,
    max_position: str,
) -> list[Column]:
    return [
        F.min(first_date).alias("first_date"),
        F.max(last_date).alias("last_date"),
        F.sum(count).alias("filing_count"),
        F.min(min_position).alias("min_position"),
        F.max(max_position).alias("max_position"),
    ]


def merge_bursts(bursts_df: DataFrame, gap_days: int = BURST_GAP_DAYS) -> DataFrame:
    """Merge the bursts in each group that overlap or are at most `gap_days` apart."""
    group_window = Window.partitionBy(*BURST_GROUP_KEY).orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts_df.withColumn(
            "starts_anew", datediff("first_date", max_previous_end) > gap_days
        )
        .withColumn("burst", count_if("starts_anew").over(group_window))
        .groupBy(*BURST_GROUP_KEY, "burst")
        .agg(
            *_burst_agg_exprs(
                "first_date",
                "last_date",
                "filing_count",
                "min_position",
                "max_position",
            )
        )
        .drop("burst")
    )


def filing_bursts(
    inbox: str, warehouse: Warehouse, period: Period, pace: Pace = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Start a stream that sessionizes filings by holder and security into `filing_bursts`.

    Spark's session windows need a watermark, which would drop late filings. Instead, each new filing
    date is treated as a one-day burst and merged with the existing bursts of its group.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        filings_df = parse_disclosures_in_period(batch_df, period)
        table = warehouse[FILING_BURSTS]
        name_keys_df = count_raw_spellings(filings_df).select(
            "raw_name", "row_count", name_key(col("org_name")).alias("clr_name")
        )
        daily_bursts_df = (
            counted_lookup(
                filings_df, materialize(name_keys_df, "name-keys"), "raw_name"
            )
            .groupBy(*BURST_GROUP_KEY, "date")
            .agg(*_burst_agg_exprs("date", "date", lit(1), "position", "position"))
        )
        daily_bursts_df = materialize(daily_bursts_df.drop("date"), "filing-days")
        existing_df = table.read().join(
            daily_bursts_df.select(*BURST_GROUP_KEY).distinct(),
            list(BURST_GROUP_KEY),
            "left_semi",
        )
        table.upsert(merge_bursts(daily_bursts_df.unionByName(existing_df)), label)

    disclosures_stream = stream_feed(
        warehouse.spark, inbox, "disclosures", pace.max_files
    )
    return start_stream(
        disclosures_stream, warehouse, "filing-bursts", process_batch, pace
    )
