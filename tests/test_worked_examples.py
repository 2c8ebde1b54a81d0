"""Tests for analytics reports, using synthetic datasets small enough to verify by hand."""

from datetime import date, datetime
from statistics import stdev

import pytest

from shortbook.analytics import quality, returns
from shortbook.analytics.episodes import compute_episode_survival
from shortbook.analytics.short_interest import compute_point_in_time_short_interest
from shortbook.period import Period
from shortbook.queries import quality as quality_queries
from shortbook.scratch import materialize
from tests.made_up import make_filing, make_df, write_feeds

PANEL_SCHEMA = "ticker string, date date, adj_close double"
RETURNS_SCHEMA = "ticker string, date date, stock_return double, excess_return double"
SPANS_SCHEMA = "holder string, isin string, date date, valid_to date, position double"


def january(day):
    return date(2013, 1, day)


def collect_rounded(df):
    return sorted(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in df.collect()
    )


@pytest.fixture
def issuers(spark):
    rows = [(f"DE{ticker}", ticker, ticker) for ticker in "ABCD"]
    return materialize(
        make_df(spark, "isin string, ticker string, name string", rows), "issuers"
    )


def test_returns_skip_weekends_and_volatility_requires_20_returns(spark):
    stocks_df = make_df(
        spark,
        PANEL_SCHEMA,
        [("A", january(3), 100.0), ("A", january(4), 110.0), ("A", january(7), 99.0)],
    )
    index_df = make_df(
        spark,
        PANEL_SCHEMA,
        [
            ("DAX", january(3), 50.0),
            ("DAX", january(4), 51.0),
            ("DAX", january(7), 51.0),
        ],
    )
    assert collect_rounded(returns.compute_stock_returns(stocks_df, index_df)) == [
        ("A", january(3), None, None, None, None),
        ("A", january(4), 0.1, 0.02, 0.08, None),
        ("A", january(7), -0.1, 0.0, -0.1, None),
    ]
    alternating_prices_df = make_df(
        spark,
        PANEL_SCHEMA,
        [("A", january(day), 1.0 + day % 2) for day in range(1, 22)],
    )
    volatility = [
        row[-1]
        for row in collect_rounded(
            returns.compute_stock_returns(alternating_prices_df, index_df)
        )
    ]
    assert volatility == [None] * 20 + [round(stdev([1.0, -0.5] * 10), 9)]


def test_beta_is_the_least_squares_slope(spark):
    rows = [
        ("A", 0.0, -1.0),
        ("A", 0.0, 0.0),
        ("A", 3.0, 1.0),
        ("A", None, 9.0),
        ("FEW", 1.0, 1.0),
        ("FEW", 2.0, 2.0),
    ]
    rows += [("STILL", float(i), 0.5) for i in range(3)]
    returns_df = make_df(
        spark, "ticker string, stock_return double, index_return double", rows
    )
    betas_df = returns.compute_market_betas(returns_df, min_days=3)
    assert collect_rounded(betas_df) == [("A", 3, 1.0, 1.5, 0.75)]


def test_weekend_event_aligns_to_next_trading_day(spark, issuers):
    excess_returns = {3: 0.01, 4: 0.02, 7: 0.04, 8: 0.08}
    position_changes = [
        ("DEA", january(4), 0, 1),
        ("DEA", january(5), 0, 1),
        ("DEA", january(8), 1, 0),
        ("DEA", january(7), 0, 0),
    ]
    event_study_df = returns.disclosure_event_study(
        make_df(
            spark,
            "isin string, date date, covering int, increase int",
            position_changes,
        ),
        issuers,
        make_df(
            spark,
            RETURNS_SCHEMA,
            [("A", january(day), 0.0, value) for day, value in excess_returns.items()],
        ),
        make_df(spark, "date date", [(january(day),) for day in excess_returns]),
        Period(january(1), january(8)),
        days_before=1,
        days_after=1,
    )
    assert collect_rounded(event_study_df) == [
        ("covering", -1, 1, 0.04, 0.04),
        ("covering", 0, 1, 0.08, 0.12),
        ("increase", -1, 2, 0.015, 0.015),
        ("increase", 0, 2, 0.03, 0.045),
        ("increase", 1, 2, 0.06, 0.105),
    ]


def test_short_return_is_negated_next_day_return(spark, issuers):
    spans_df = make_df(
        spark,
        SPANS_SCHEMA,
        [
            ("H", "DEA", january(2), january(2), 1.0),
            ("H", "DEA", january(3), january(3), 3.0),
        ],
    )
    daily_returns = [
        ("A", january(2), 0.9, 0.9),
        ("A", january(3), -0.1, -0.2),
        ("A", january(4), 0.02, 0.0),
    ]
    short_returns_df = returns.holder_short_returns(
        spans_df, issuers, make_df(spark, RETURNS_SCHEMA, daily_returns)
    )
    assert collect_rounded(short_returns_df) == [("H", january(1), 2, 0.01, 0.05)]


def test_portfolios_are_formed_at_month_end_and_use_next_month_returns(spark, issuers):
    month_ends = (january(31), date(2013, 2, 28))
    prices = {"A": 11.0, "B": 13.0, "C": 9.0, "D": 6.0}
    spans_df = make_df(
        spark,
        SPANS_SCHEMA,
        [
            ("H", f"DE{t}", january(2), month_ends[1], float(n))
            for n, t in enumerate("ABCD", 1)
        ],
    )
    stocks_df = make_df(
        spark,
        PANEL_SCHEMA,
        [
            row
            for t in "ABCD"
            for row in ((t, month_ends[0], 10.0), (t, month_ends[1], prices[t]))
        ],
    )
    calendar_df = make_df(
        spark, "date date", [(january(30),), *((day,) for day in month_ends)]
    )
    portfolios_df = returns.build_short_interest_portfolios(
        spans_df, issuers, stocks_df, calendar_df, portfolios=2
    )
    assert collect_rounded(portfolios_df) == [
        (month_ends[0], 1, 2, 1.5, 0.2),
        (month_ends[0], 2, 2, 3.5, -0.25),
    ]


def test_point_in_time_short_interest_excludes_filings_not_yet_received(spark):
    rows = [
        ("A", "DE1", january(5), 1.0, january(6)),
        ("A", "DE1", january(20), 0.0, date(2013, 2, 3)),
        ("B", "DE1", january(10), 0.5, january(10)),
        ("B", "DE1", january(10), 0.7, date(2013, 3, 1)),
    ]
    filings_df = make_df(
        spark,
        "holder string, isin string, date date, position double, arrived_on date",
        rows,
    )
    assert collect_rounded(
        compute_point_in_time_short_interest(filings_df, date(2013, 3, 31))
    ) == [
        (january(31), "DE1", 1.5, 2, 0.6),
        (date(2013, 2, 28), "DE1", 0.5, 1, 0.6),
        (date(2013, 3, 31), "DE1", 0.6, 1, 0.6),
    ]


def test_open_episodes_are_right_censored(spark):
    episodes_df = make_df(
        spark,
        "open_days int, closed_on date",
        [(2, january(9)), (2, None), (5, january(9)), (8, None)],
    )
    assert collect_rounded(compute_episode_survival(episodes_df)) == [
        (2, 4, 1, 1, 0.75),
        (5, 2, 1, 0, 0.375),
        (8, 1, 0, 1, 0.375),
    ]


def test_name_merge_is_not_suspicious_if_only_legal_suffix_differs(spark, tmp_path):
    names = ["First Bancorp", "Omega Zinc", "Delta Fund, L.P.", "Gamma Three"]
    names += 2 * [
        "First Bancorp Inc",
        "Omega Zinc Ltd",
        "Delta Fund Limited Partnership",
        "Gamma One",
    ]
    data_dir = write_feeds(
        tmp_path,
        disclosures=[make_filing(name, "DE1", "1", january(2)) for name in names],
    )
    assert quality_queries.doubtful_name_merges(spark, data_dir).collect() == [
        ("Gamma Three", "Gamma One", 1, 4)
    ]


def test_isin_repair_is_suggested_only_within_edit_distance_one(spark, tmp_path):
    valid_isin = "DE0000000009"
    expected = {
        "de0000000009 ": valid_isin,
        "DE0000000008": valid_isin,
        "DE000000009": valid_isin,
        "DE0000001108": None,
    }
    data_dir = write_feeds(
        tmp_path,
        disclosures=[
            make_filing("A", isin, "1", january(2)) for isin in (valid_isin, *expected)
        ],
    )
    assert {
        row.isin: row.suggested_isin
        for row in quality_queries.isin_repairs(spark, data_dir).collect()
    } == expected


def test_price_spike_must_far_exceed_previous_and_next_valid_prices(spark):
    closes = [5.0, 0.0, 500.0, None, 6.0, 700.0, 690.0]
    prices_df = make_df(
        spark,
        PANEL_SCHEMA,
        [("A", january(day), close) for day, close in enumerate(closes, 1)],
    )
    assert quality.find_price_spikes(prices_df).collect() == [
        ("A", january(3), 500.0, 5.0, 6.0)
    ]


def test_ticker_mismatches_use_only_latest_mapping(spark, tmp_path):
    request = '[{"idValue": "DE1"}, {"idValue": "DE2"}]'
    response_template = '[{"data": [{"ticker": "%s"}]}, {"data": [{"ticker": "%s"}]}]'
    data_dir = write_feeds(
        tmp_path,
        listings=[
            (f"DE{n}", "GY", "Common Stock", 0, f"T{n}", None) for n in (1, 2, 3)
        ],
        mapping_calls=[
            (1, datetime(2013, 1, 1), 200, request, response_template % ("OLD", "T2")),
            (2, datetime(2013, 1, 2), 200, request, response_template % ("T1", "NEW")),
        ],
    )
    assert quality_queries.ticker_disagreements(spark, data_dir).collect() == [
        ("DE2", "T2", None, "NEW", None)
    ]
