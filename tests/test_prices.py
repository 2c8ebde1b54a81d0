"""Tests for the price feed and price panel, using synthetic bars."""

from datetime import date

from shortbook.operators.marks import get_latest_snapshot
from shortbook.operators.prices import (
    select_home_exchange_bars,
    build_price_panel,
    build_incremental_price_panel,
    scan_prices,
)
from shortbook.period import Period
from tests.comparing import assert_same_rows
from tests.made_up import NAN, make_bar, make_df

BARS = [
    ("AAA", 2, 10.0, 9.5),
    ("AAA", 4, 99.0, 99.0),
    ("AAA", 7, 11.0, 10.5),
    ("BBB", 6, 20.0, 19.0),
    ("BBB", 7, 21.0, NAN),
]


def january(day: int) -> date:
    return date(2020, 1, day)


def scan_test_prices(spark, feed_rows):
    bars_df = select_home_exchange_bars(
        make_df(spark, "price_bars", feed_rows), Period.until(january(31))
    )
    return scan_prices(
        bars_df, make_df(spark, "ticker string", [("AAA",), ("AAA",), ("BBB",)])
    )


def make_prices_df(spark, rows):
    return scan_test_prices(
        spark,
        [
            make_bar(f"{ticker}.DE", january(day), *closes)
            for ticker, day, *closes in rows
        ],
    )


def make_trading_days_df(spark, *days):
    return make_df(spark, "date date", [(january(day),) for day in days])


def collect_closes(panel_df):
    return sorted(
        (row.ticker, row.date.day, row.close, row.adj_close)
        for row in panel_df.collect()
    )


def test_keeps_entire_latest_bar_version_and_ignores_other_exchanges(spark):
    revised_bar = make_bar("AAA.DE", january(2), None, NAN, fetched_on=january(9))
    ignored_bars = [
        make_bar(symbol, january(3), 1.0, 1.0)
        for symbol in ("AAA.F", "AAA.de", "AAA", "CCC.DE")
    ]
    assert collect_closes(
        scan_test_prices(
            spark,
            [
                revised_bar,
                make_bar("AAA.DE", january(2), 5.0, 5.0),
                revised_bar,
                *ignored_bars,
            ],
        )
    ) == [("AAA", 2, None, None)]


def test_forward_fills_only_adjusted_close_and_ignores_non_trading_days(spark):
    assert collect_closes(
        build_price_panel(
            make_prices_df(spark, BARS), make_trading_days_df(spark, 2, 3, 6, 7, 8)
        )
    ) == [
        ("AAA", 2, 10.0, 9.5),
        ("AAA", 3, None, 9.5),
        ("AAA", 6, None, 9.5),
        ("AAA", 7, 11.0, 10.5),
        ("AAA", 8, None, 10.5),
        ("BBB", 6, 20.0, 19.0),
        ("BBB", 7, 21.0, 19.0),
        ("BBB", 8, None, 19.0),
    ]


def test_initial_plus_incremental_load_matches_full_load(spark):
    prices_df = make_prices_df(spark, [*BARS, ("AAA", 10, 12.0, 11.5)])
    calendar_df = make_trading_days_df(spark, 2, 3, 6, 7, 8, 9, 10)
    for watermark in (january(3), january(8), january(10)):
        stored_df = build_price_panel(
            prices_df, calendar_df.filter(calendar_df.date <= watermark)
        )
        incremental_df = build_incremental_price_panel(
            prices_df, get_latest_snapshot(stored_df, watermark), watermark, calendar_df
        )
        assert_same_rows(
            stored_df.union(incremental_df), build_price_panel(prices_df, calendar_df)
        )
