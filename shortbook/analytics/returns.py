"""Analytics that combine short positions with prices: returns, betas, event studies and portfolio sorts.

`issuers` is a stored table with one `ticker` and `name` per `isin`. `markets` and the calendar derived
from it have at most one row per day, so they are broadcast. The price panel is never broadcast: Spark
estimates its size from the bars it is expanded from, so its joins use a sort-merge hint.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    floor,
    get,
    lag,
    lead,
    lit,
    map_from_entries,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from shortbook.analytics.short_interest import (
    RANKING_DECIMALS,
    compute_short_interest_on_days,
)
from shortbook.functions.dates import month_start
from shortbook.functions.numbers import relative_change
from shortbook.operators.joins import skew_aware_join
from shortbook.operators.numbering import add_group_row_numbers
from shortbook.operators.positions import (
    FLAG_COLUMNS,
    PANEL_KEY,
    has_position_changed,
    is_position_open,
    split_by_month,
)
from shortbook.operators.prices import (
    BAR_KEY,
    align_trading_days,
    ticker_window,
    build_trading_calendar,
)
from shortbook.period import Period

VOLATILITY_WINDOW_DAYS = 20


def _with_return(panel: DataFrame, return_column: str) -> DataFrame:
    with_previous = panel.withColumn(
        "previous_close", lag("adj_close").over(ticker_window())
    )
    return with_previous.select(
        *BAR_KEY,
        relative_change(col("adj_close"), col("previous_close")).alias(return_column)
    )


def compute_stock_returns(stocks: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute daily stock, index and excess returns, and the 20-day rolling volatility."""
    rolling_window = ticker_window().rowsBetween(1 - VOLATILITY_WINDOW_DAYS, 0)
    has_full_window = (
        count("stock_return").over(rolling_window) == VOLATILITY_WINDOW_DAYS
    )
    index_returns = _with_return(markets, "index_return").drop("ticker")
    return (
        _with_return(stocks, "stock_return")
        .withColumn(
            "volatility_20",
            when(has_full_window, stddev_samp("stock_return").over(rolling_window)),
        )
        .join(broadcast(index_returns), "date", "left")
        .withColumn("excess_return", col("stock_return") - col("index_return"))
        .select(
            *BAR_KEY, "stock_return", "index_return", "excess_return", "volatility_20"
        )
    )


def compute_market_betas(returns: DataFrame, min_days: int = 30) -> DataFrame:
    """Regress each stock's returns on index returns (OLS). Requires `min_days` observations and non-constant index returns."""
    stock_column = "stock_return"
    index_column = "index_return"
    regressions = (
        returns.dropna(subset=[stock_column, index_column])
        .groupBy("ticker")
        .agg(
            count("*").alias("day_count"),
            regr_intercept(stock_column, index_column).alias("alpha"),
            regr_slope(stock_column, index_column).alias("beta"),
            when(
                F.min(stock_column) < F.max(stock_column),
                regr_r2(stock_column, index_column),
            ).alias("r_squared"),
            (F.min(index_column) < F.max(index_column)).alias("index_varies"),
        )
    )
    return regressions.filter(
        (col("day_count") >= min_days) & col("index_varies")
    ).drop("index_varies")


def join_short_interest_with_prices(
    daily_short_interest: DataFrame,
    issuers: DataFrame,
    stocks: DataFrame,
    markets: DataFrame,
) -> DataFrame:
    """Enrich short interest on trading days with the security's ticker, name, price and volume, and the index close.

    Rows per ticker and per security are both bounded by the calendar. Each ticker's prices are therefore
    joined as a single nested map, keyed by month and day, which avoids reshuffling the daily rows.
    """
    index_closes = markets.select("date", col("adj_close").alias("index_close"))
    bars_by_date = map_from_entries(
        collect_list(struct("date", struct("adj_close", "volume")))
    )
    monthly_bars = stocks.groupBy("ticker", month_start("date").alias("month")).agg(
        bars_by_date.alias("days")
    )
    price_maps = monthly_bars.groupBy("ticker").agg(
        map_from_entries(collect_list(struct("month", "days"))).alias("prices")
    )
    issuer_prices = issuers.join(price_maps.hint("merge"), "ticker", "left")
    enriched = daily_short_interest.join(broadcast(index_closes), "date").join(
        issuer_prices.hint("merge"), "isin", "left"
    )
    bar = try_element_at(try_element_at("prices", month_start("date")), col("date"))
    return enriched.withColumn("bar", bar).select(
        "isin",
        "date",
        "ticker",
        "name",
        "short_interest",
        "holder_count",
        "bar.*",
        "index_close",
    )


def join_disclosure_prices(
    observations: DataFrame,
    issuers: DataFrame,
    stocks: DataFrame,
    markets: DataFrame,
    period: Period,
) -> DataFrame:
    """Join each observation to the latest price on or before its date; later prices are never used.

    A ticker's panel has no gaps, so the as-of join reduces to an equi-join on the most recent trading day.
    """
    valid_to = coalesce(date_sub("next_date", 1), lit(period.end))
    trading_day_lookup = build_trading_calendar(markets).select(
        col("date").alias("trading_day"),
        explode(sequence("date", valid_to)).alias("date"),
    )
    prices = stocks.select(
        "ticker",
        col("date").alias("trading_day"),
        col("date").alias("price_date"),
        "adj_close",
    )
    return (
        skew_aware_join(
            observations.join(broadcast(trading_day_lookup), "date", "left"),
            issuers,
            "isin",
        )
        .join(prices.hint("merge"), ["ticker", "trading_day"], "left")
        .select(
            *PANEL_KEY, "position", *FLAG_COLUMNS, "ticker", "price_date", "adj_close"
        )
    )


def disclosure_event_study(
    observations: DataFrame,
    issuers: DataFrame,
    returns: DataFrame,
    markets: DataFrame,
    period: Period,
    days_before: int = 5,
    days_after: int = 20,
) -> DataFrame:
    """Compute mean and cumulative excess returns on the trading days around increases and coverings.

    Events are pre-aggregated per ticker and day, then joined to the ticker's returns as a single array
    bounded by the calendar. Day offsets are exploded after the join, so those rows are never shuffled.
    """
    valid_from = coalesce(date_add("previous_date", 1), lit(period.start))
    calendar = build_trading_calendar(markets)
    day_zero_lookup = calendar.select(
        "day_number", explode(sequence(valid_from, "date"))
    ).toDF("day_zero", "date")
    event_type = when(col("increase") == 1, "increase").otherwise("covering")
    events = (
        skew_aware_join(
            observations.filter(has_position_changed()), issuers, "isin", "inner"
        )
        .join(broadcast(day_zero_lookup), "date")
        .groupBy("ticker", "day_zero", event_type.alias("kind"))
        .agg(count("*").alias("events"))
    )
    sorted_returns = sort_array(collect_list(struct("day_number", "excess_return")))
    return_histories = (
        align_trading_days(returns, calendar)
        .groupBy("ticker")
        .agg(
            F.min("day_number").alias("first_number"),
            sorted_returns["excess_return"].alias("history"),
        )
    )
    mean_returns = (
        events.join(return_histories.hint("merge"), "ticker")
        .withColumn("day_offset", explode(sequence(lit(-days_before), lit(days_after))))
        .withColumn(
            "excess",
            get("history", col("day_zero") + col("day_offset") - col("first_number")),
        )
        .filter(col("excess").isNotNull())
        .groupBy("kind", "day_offset")
        .agg(
            F.sum("events").alias("event_count"),
            (F.sum(col("events") * col("excess")) / F.sum("events")).alias(
                "mean_excess"
            ),
        )
    )
    offset_window = Window.partitionBy("kind").orderBy("day_offset")
    return mean_returns.withColumn(
        "cumulative_excess", F.sum("mean_excess").over(offset_window)
    )


def holder_short_returns(
    spans: DataFrame, issuers: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute the mean daily short return per holder and month, weighted by the previous day's position.

    Spans are joined to returns on ticker and month, so the daily rows exist only within the join's tasks.
    """
    exposure_spans = spans.filter(is_position_open()).withColumns(
        {name: date_add(name, 1) for name in ("date", "valid_to")}
    )
    monthly_spans = split_by_month(
        skew_aware_join(exposure_spans, issuers, "isin", "inner")
    )
    daily_returns = returns.filter(col("excess_return").isNotNull()).select(
        "ticker",
        month_start("date").alias("month"),
        col("date").alias("day"),
        "stock_return",
        "excess_return",
    )
    weight = col("position")
    return (
        monthly_spans.join(daily_returns.hint("merge"), ["ticker", "month"])
        .filter(col("day").between(col("date"), col("valid_to")))
        .groupBy("holder", "month")
        .agg(
            count("*").alias("position_days"),
            (F.sum(-weight * col("stock_return")) / F.sum(weight)).alias(
                "short_return"
            ),
            (F.sum(-weight * col("excess_return")) / F.sum(weight)).alias(
                "short_excess"
            ),
        )
    )


def build_short_interest_portfolios(
    spans: DataFrame,
    issuers: DataFrame,
    stocks: DataFrame,
    markets: DataFrame,
    portfolios: int = 5,
) -> DataFrame:
    """Form equal-sized short interest portfolios on each month's last trading day and average their next-month returns."""
    month_ends = (
        markets.groupBy(month_start("date"))
        .agg(F.max("date").alias("day"))
        .select("day")
    )
    next_month_end = lead(struct("date", "adj_close")).over(ticker_window())
    forward_returns = (
        stocks.join(broadcast(month_ends), col("date") == col("day"))
        .withColumn("next", next_month_end)
        .filter(month_start("next.date") == add_months(month_start("date"), 1))
        .select(
            "ticker",
            "day",
            relative_change(col("next.adj_close"), col("adj_close")).alias(
                "forward_return"
            ),
        )
        .dropna()
    )
    short_interest = compute_short_interest_on_days(spans, month_ends).join(
        issuers, "isin"
    )
    constituents = short_interest.join(forward_returns, ["ticker", "day"]).drop(
        "ticker", "name"
    )
    ranked = add_group_row_numbers(
        constituents, "day", [F.round("short_interest", RANKING_DECIMALS), "isin"]
    )
    quintile = floor(portfolios * col("place") / col("group_size")).cast("int") + 1
    return ranked.groupBy(
        col("day").alias("formation_date"), quintile.alias("quintile")
    ).agg(
        count("*").alias("isin_count"),
        avg("short_interest").alias("mean_interest"),
        avg("forward_return").alias("mean_return"),
    )
