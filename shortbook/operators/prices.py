"""Build a price panel on the market's trading days from the versioned price feed.

Versions are first deduplicated to one bar per ticker and day, so the calendar bounds the size of
every window partition here.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from shortbook.functions.numbers import nan_to_null
from shortbook.period import Period

# The feed's suffix for the home exchange, its symbol for the market index, and that index's stored ticker.
HOME_SUFFIX = ".DE"
INDEX_SYMBOL = "^GDAXI"
INDEX_TICKER = "DAX"

BLOOM_FILTER_SIZE = 1 << 20

BAR_KEY = ("ticker", "date")
OHLCV_COLUMNS = ("high", "low", "open", "close", "volume")
BAR_VALUE_COLUMNS = (*OHLCV_COLUMNS, "adj_close")
BAR_COLUMNS = ("date", *BAR_VALUE_COLUMNS, "ticker")
FEED_COLUMN_MAPPING = {"bar_date": "date", "open_price": "open", "close_price": "close"}


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def _select_bar_versions(feed: DataFrame, ticker: Column, period: Period) -> DataFrame:
    value_columns = [nan_to_null(col(name)).alias(name) for name in BAR_VALUE_COLUMNS]
    bars = feed.withColumnsRenamed(FEED_COLUMN_MAPPING).filter(period.covers("date"))
    return bars.select("date", *value_columns, ticker.alias("ticker"), "fetched_at")


def select_home_exchange_bars(
    feed: DataFrame, period: Period, suffix: str = HOME_SUFFIX
) -> DataFrame:
    """Select all versions of the home exchange's bars in `period`, stripping `suffix` and converting NaN to null."""
    symbol = col("symbol")
    return _select_bar_versions(
        feed.filter(symbol.endswith(suffix)),
        left(symbol, length(symbol) - len(suffix)),
        period,
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the most recently fetched bar for each ticker and day, including any null values in it."""
    latest_values = [
        max_by(name, "fetched_at").alias(name)
        for name in (*BAR_VALUE_COLUMNS, "fetched_at")
    ]
    return bars.groupBy(*BAR_KEY).agg(*latest_values)


def scan_prices(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return the latest version of each bar in `bars` for the given `tickers`.

    A Bloom filter of at most `BLOOM_FILTER_SIZE` hashes prefilters the bars before the first shuffle.
    That shuffle partitions by ticker only, so the join and the panel's windows can reuse it.
    """
    slot = pmod(F.hash("ticker"), lit(BLOOM_FILTER_SIZE))
    bloom_filter = broadcast(tickers.select(slot.alias("wanted_slot")).distinct())
    candidates = bars.join(
        bloom_filter, slot == col("wanted_slot"), "left_semi"
    ).repartition("ticker")
    return (
        deduplicate_bars(candidates)
        .join(tickers, "ticker", "left_semi")
        .select(*BAR_COLUMNS)
    )


def scan_market_index(
    feed: DataFrame,
    period: Period,
    symbol: str = INDEX_SYMBOL,
    ticker: str = INDEX_TICKER,
) -> DataFrame:
    """Return the latest version of each market index bar in `period`. Each marks a trading day, even if all null."""
    versions = _select_bar_versions(
        feed.filter(col("symbol") == symbol), lit(ticker), period
    )
    return deduplicate_bars(versions).select(*BAR_COLUMNS)


def build_trading_calendar(markets: DataFrame) -> DataFrame:
    """Return each `date` in `markets` with its zero-based `day_number`, the `last_number` and its adjacent dates.

    The result has at most one row per calendar day regardless of feed size, so it is safe to broadcast.
    """
    dates = markets.agg(sort_array(collect_set("date")).alias("dates"))
    return dates.select(
        "dates", posexplode("dates").alias("day_number", "date")
    ).select(
        "date",
        "day_number",
        (size("dates") - 1).alias("last_number"),
        get("dates", col("day_number") - 1).alias("previous_date"),
        get("dates", col("day_number") + 1).alias("next_date"),
    )


def align_trading_days(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add trading day numbers. Rows on non-trading days are dropped, so they are never forward-filled."""
    return prices.join(
        broadcast(calendar.select("date", "day_number", "last_number")), "date"
    )


def forward_fill_adj_close(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expand aligned bars to one row per trading day until the next bar, forward-filling only the adjusted close."""
    fill_end = coalesce(lead("day_number").over(ticker_window()) - 1, "last_number")
    filled_adj_close = last("adj_close", ignorenulls=True).over(
        ticker_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    is_original_bar = col("gap") == 0
    return (
        bars.withColumns({"until": fill_end, "adj_close": filled_adj_close})
        .select(
            "ticker",
            *BAR_VALUE_COLUMNS,
            posexplode(sequence("day_number", "until")).alias("gap", "day_number")
        )
        .withColumns({name: when(is_original_bar, col(name)) for name in OHLCV_COLUMNS})
        .join(broadcast(calendar.select("day_number", "date")), "day_number")
        .select(*BAR_COLUMNS)
    )


def build_price_panel(prices: DataFrame, markets: DataFrame) -> DataFrame:
    """Build one row per ticker and trading day, from the ticker's first trading-day bar to the end of the calendar."""
    calendar = build_trading_calendar(markets)
    return forward_fill_adj_close(align_trading_days(prices, calendar), calendar)


def build_incremental_price_panel(
    prices: DataFrame, snapshot: DataFrame, watermark: date | None, markets: DataFrame
) -> DataFrame:
    """Build the panel for trading days after `watermark`, seeded from `snapshot`, the stored rows for that date."""
    if watermark is None:
        return build_price_panel(prices, markets)
    is_new = col("date") > watermark
    trading_days = markets.filter(is_new).select("date").union(snapshot.select("date"))
    return build_price_panel(
        prices.filter(is_new).unionByName(snapshot), trading_days
    ).filter(is_new)
