"""Streaming jobs that apply new and revised bars to the price panel and join filings to their daily bar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, date_sub, min_by
from pyspark.sql.streaming import StreamingQuery

from shortbook.operators.cleaning import parse_disclosures_in_period
from shortbook.operators.joins import skew_aware_join, anti_join_stored
from shortbook.operators.prices import (
    BAR_COLUMNS,
    BAR_KEY,
    select_home_exchange_bars,
    deduplicate_bars,
    build_price_panel,
    build_trading_calendar,
)
from shortbook.period import Period
from shortbook.plans.merges import merge_rows
from shortbook.scratch import materialize
from shortbook.session import run_concurrently
from shortbook.sources.feeds import stream_feed
from shortbook.streaming.runner import UNTIL_CAUGHT_UP, Pace, start_stream
from shortbook.warehouse.layouts import TableSpec
from shortbook.warehouse.store import Warehouse
from shortbook.warehouse.table import Table

_BAR_SCHEMA = "date date, high double, low double, open double, close double, volume double, adj_close double, ticker string"
_FILING_SCHEMA = "holder string, isin string, position double, date date, ticker string"
FILING_KEY = ("holder", "isin", "position", "date")

LIVE_STOCKS = TableSpec("live_stocks", _BAR_SCHEMA, key=BAR_KEY, monthly=True)
PANEL_BARS = TableSpec(
    "panel_bars", f"{_BAR_SCHEMA}, fetched_at timestamp_ntz", key=BAR_KEY, monthly=True
)

PRICED_FILINGS = TableSpec(
    "priced_filings",
    f"{_FILING_SCHEMA}, close double, volume double, adj_close double",
    key=FILING_KEY,
    monthly=True,
)
FILING_BARS = TableSpec("filing_bars", PANEL_BARS.columns, key=BAR_KEY, monthly=True)
FILINGS = TableSpec("filings", _FILING_SCHEMA, key=FILING_KEY, monthly=True)


def _upsert_latest_bars(
    table: Table, bar_versions_df: DataFrame, tickers_df: DataFrame, label: str
) -> DataFrame:
    """Upsert the incoming bars for `tickers_df` that are new or more recent than the stored version.

    Return the upserted rows, read back by `label` so that a replayed batch gets the same result.
    """
    incoming_df = materialize(
        deduplicate_bars(bar_versions_df).join(tickers_df, "ticker", "left_semi"),
        "delivered-bars",
    )
    existing_df = table.read_near(incoming_df, BAR_KEY).select(
        *BAR_KEY, col("fetched_at").alias("stored_at")
    )
    is_newer = col("stored_at").isNull() | (col("stored_at") < col("fetched_at"))
    updates_df = (
        incoming_df.join(existing_df.hint("merge"), list(BAR_KEY), "left")
        .filter(is_newer)
        .drop("stored_at")
    )
    table.upsert(updates_df, label)
    return table.read_labelled(label)


def live_price_panel(
    inbox: str,
    warehouse: Warehouse,
    tickers_df: DataFrame,
    markets_df: DataFrame,
    period: Period,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Start a stream that maintains the trading-day price panel for `tickers_df` in `live_stocks`.

    A revised bar also corrects the days forward-filled from it. Each ticker is rebuilt from its
    stored row on the trading day before its earliest changed bar (the `eve` column).
    """
    specs = (PANEL_BARS, LIVE_STOCKS)
    previous_date = coalesce("previous_date", date_sub("date", 1))
    calendar_df = broadcast(
        build_trading_calendar(markets_df).select("date", previous_date.alias("eve"))
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        changed_df = _upsert_latest_bars(
            warehouse[PANEL_BARS],
            select_home_exchange_bars(batch_df, period),
            tickers_df,
            label,
        )
        seed_dates_df = (
            changed_df.join(calendar_df, "date")
            .groupBy("ticker")
            .agg(min_by("eve", "date").alias("eve"))
        )
        seed_dates_df = materialize(seed_dates_df, "starts")
        since = seed_dates_df.agg(F.min("eve")).first()[0]
        bars_df, panel_df = (
            skew_aware_join(
                warehouse[spec].read(since), seed_dates_df, "ticker", "inner"
            )
            for spec in specs
        )
        bar_date, seed_date = col("date"), col("eve")
        seeded_df = (
            bars_df.filter(bar_date > seed_date)
            .select(*BAR_COLUMNS)
            .union(panel_df.filter(bar_date == seed_date).select(*BAR_COLUMNS))
        )
        merge_rows(
            warehouse[LIVE_STOCKS],
            build_price_panel(seeded_df, markets_df),
            panel_df.filter(bar_date >= seed_date),
        )

    bars_stream = stream_feed(warehouse.spark, inbox, "price_bars", pace.max_files)
    return start_stream(bars_stream, warehouse, "price-panel", process_batch, pace)


def priced_filings(
    disclosure_inbox: str,
    bar_inbox: str,
    warehouse: Warehouse,
    issuers_df: DataFrame,
    period: Period,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Join the disclosure and price streams into `priced_filings`, regardless of arrival order.

    Either side may be arbitrarily late and bars may be revised, but Spark's append-only stream-stream join
    cannot retract rows. Both sides are therefore stored as tables, and each batch rejoins the affected dates.
    """
    spark = warehouse.spark
    tickers_df = (
        issuers_df.groupBy("isin")
        .agg(min_by("ticker", "id_issuer").alias("ticker"))
        .dropna()
    )
    filings_stream = parse_disclosures_in_period(
        stream_feed(spark, disclosure_inbox, "disclosures", pace.max_files), period
    )
    bars_stream = select_home_exchange_bars(
        stream_feed(spark, bar_inbox, "price_bars", pace.max_files), period
    )

    def append_new_filings(incoming_df: DataFrame, label: str) -> DataFrame:
        table = warehouse[FILINGS]
        distinct_df = materialize(
            skew_aware_join(
                incoming_df.select(*FILING_KEY).distinct(), tickers_df, "isin", "inner"
            ),
            "filings",
        )
        table.append(
            anti_join_stored(
                distinct_df, table.read_near(distinct_df, FILING_KEY), FILING_KEY
            ),
            label,
        )
        return distinct_df

    def process_batch(batch_df: DataFrame, label: str) -> None:
        is_bar = col("isin").isNull()
        batch_filings_df, changed_bars_df = run_concurrently(
            spark,
            lambda: append_new_filings(batch_df.filter(~is_bar), label),
            lambda: _upsert_latest_bars(
                warehouse[FILING_BARS], batch_df.filter(is_bar), tickers_df, label
            ),
        )
        affected_keys_df = batch_filings_df.select(*BAR_KEY).union(
            changed_bars_df.select(*BAR_KEY)
        )
        candidate_bars_df = warehouse[FILING_BARS].read_near(affected_keys_df, BAR_KEY)
        joined_df = (
            warehouse[FILINGS]
            .read_near(affected_keys_df, BAR_KEY)
            .join(candidate_bars_df.hint("merge"), list(BAR_KEY))
        )
        joined_df = joined_df.join(
            affected_keys_df.distinct().hint("merge"), list(BAR_KEY), "left_semi"
        )
        warehouse[PRICED_FILINGS].upsert(
            joined_df.select(*PRICED_FILINGS.schema.names), label
        )

    combined_stream = filings_stream.select(*FILING_KEY).unionByName(
        bars_stream, allowMissingColumns=True
    )
    return start_stream(
        combined_stream, warehouse, "priced-filings", process_batch, pace
    )
