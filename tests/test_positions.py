"""Tests for the position panel and its statistics. All names and identifiers are synthetic."""

from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest
from hypothesis import strategies as st
from shortbook.operators.positions import (
    explode_spans_to_days,
    build_position_spans,
    average_daily_positions,
)
from shortbook.plans.derivation import InitialLoad
from shortbook.plans.inputs import Feeds
from tests.comparing import assert_same_rows
from tests.made_up import make_arrow_table, days, make_filing, make_df

RECORD_SCHEMA = "holder string, isin string, date date, position double"
PANEL_SCHEMA = (
    "date date, holder string, isin string, position double, covering int, increase int"
)
ALPHA = "Alpha Capital, L.P."
BETA = "BETA SOCIETE"


def january(day: int) -> date:
    return date(2019, 12, 31) + timedelta(day)


@pytest.fixture(scope="module")
def worked_example(spark):
    rows = [
        (ALPHA, "DE1", "0,60", 2),
        (ALPHA, "DE1", "0,60", 2),
        (ALPHA, "DE1", "0,70", 3),
        ("ALPHA CAPITAL LP", "DE1", "90,00", 3),
        ("Alpha Capitol LP", "DE1", "0,40", 6),
        ("Béta Société", "DE1", "0,50", 3),
        ("Beta Societe", "DE1", "0,50", 6),
        (BETA, "DE1", "0,00", 7),
        (BETA, "DE2", "1,20", 6),
        (BETA, "DE3", "1,20", 9),
    ]
    raw_df = make_df(
        spark, "disclosures", [make_filing(*row[:3], january(row[3])) for row in rows]
    )
    return InitialLoad(Feeds(spark, {"disclosures": raw_df}.get), january(8))


def test_initial_load_builds_expected_panel(worked_example):
    expected_series = {
        (ALPHA, "DE1"): [
            (0.6, 0, 1),
            (0.8, 0, 1),
            (0.8, 0, 0),
            (0.8, 0, 0),
            (0.4, 1, 0),
            (0.4, 0, 0),
            (0.4, 0, 0),
        ],
        (BETA, "DE1"): [
            (0.5, 0, 1),
            (0.5, 0, 0),
            (0.5, 0, 0),
            (0.5, 0, 0),
            (0.0, 1, 0),
            (0.0, 0, 0),
        ],
        (BETA, "DE2"): [(1.2, 0, 1), (1.2, 0, 0), (1.2, 0, 0)],
    }
    rows = [
        (january(day), *key, *row)
        for key, rows in expected_series.items()
        for day, row in enumerate(rows, 9 - len(rows))
    ]
    assert worked_example.records.count() == 8
    assert_same_rows(
        explode_spans_to_days(worked_example.spans),
        make_arrow_table(PANEL_SCHEMA, rows),
    )


def test_floating_point_error_does_not_set_flags_or_open_positions(spark):
    positions_by_day = {1: (0.2,), 2: (0.1, 0.2, 0.3), 3: (0.1, 0.2, -0.3), 4: (0.0,)}
    records_df = make_df(
        spark,
        RECORD_SCHEMA,
        [
            ("A", "DE1", january(day), value)
            for day in positions_by_day
            for value in positions_by_day[day]
        ],
    )
    spans = (
        build_position_spans(average_daily_positions(records_df), january(4))
        .orderBy("date")
        .collect()
    )
    assert [(span.covering, span.increase) for span in spans] == [
        (0, 1),
        (0, 0),
        (1, 0),
        (0, 0),
    ]
    assert spans[2].position == 0


def reference_panel(records, end_date):
    reported_positions = defaultdict(list)
    for holder, isin, day, position_tenths in records:
        reported_positions[holder, isin, day].append(Fraction(position_tenths, 10))
    rows = []
    for key in {key[:2] for key in reported_positions}:
        position = None
        for day in days(january(1), end_date):
            previous_position = position
            values = reported_positions.get((*key, day))
            position = sum(values) / len(values) if values else previous_position
            if position is not None:
                delta = 1 if previous_position is None else position - previous_position
                rows.append(
                    (day, *key, float(position), int(delta < 0), int(delta > 0))
                )
    return rows


date_strategy = st.sampled_from(
    [january(day) for day in (1, 2, 31, 32, 41, 42, 43, 60, 106, 107, 130, 131)]
)
record_strategy = st.tuples(
    st.sampled_from("AB"), st.sampled_from("XY"), date_strategy, st.integers(-1, 3)
)
