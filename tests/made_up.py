"""Synthetic test feeds. All names, identifiers and prices are fictitious, and many are deliberately malformed."""

import csv
import io
import json
import random
import unicodedata
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from shortbook.sources.feeds import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
NAN = float("nan")
WATERMARK = date(2012, 4, 1)

FIRMS = (
    "Alpha Capital, L.P.",
    "Alpha Partners Ltd.",
    "Béta Société S.à r.l.",
    "Müller Straße GmbH",
    "Ørn Æ Þing – “Łódź”\N{NO-BREAK SPACE}Fund",
    'Quote "Nord", Inc.',
    "Новый Капитал",
    "東京 資本",
    "Zeta \U0001f600 Fund",
    "Zeta Ａ Fund",
    "ABC",
    "AB",
    ". ,",
    "Long " + "and winding " * 40 + "Partners",
)
ISINS = (
    *(f"DE00000000{number:02}" for number in range(12)),
    "de0000000009 ",
    "DE000000009",
    'X"\\1',
    "US0000000002",
)
ISSUER_NAMES = (
    "Aero AG",
    "AERO AG.",
    "Bau SE",
    "Chem\nAG",
    "Düse\r\nKGaA",
    " Erz, AG ",
    "...",
)
EDGE_CASE_POSITIONS = (
    "57",
    "0.570",
    "0,57",
    "57,1",
    "0,571",
    "50,00",
    "6000,00",
    "49",
    " 0,61 ",
    "-0,52",
    "0,52",
    "-0,00",
    "0",
    "007,5",
    "1.234,5",
    "0,61 %",
    "NaN",
    "1e2",
    ",5",
    "5,",
    "+1",
    "0,5\n",
    "\t0,5",
    "٣",
    "",
    None,
)
EDGE_CASE_DATES = (
    "2011-12-31",
    "2012-01-01",
    "2012-02-29",
    "2012-04-01",
    "2012-04-02",
    "2012-12-30",
    "2012-12-31",
    "2013-06-30",
    "2013-07-01",
    "2013-12-31",
    "2014-01-01",
    "1999-01-01",
    "2013-02-29",
    "2013-1-6",
    "06.01.2013",
    "2013-01-06 ",
    "2013-01-06\n",
    "2013-01-06T00",
    "0000-01-01",
    "",
    None,
)


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame. `schema` is either a DDL string or a feed name."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_feeds(output_dir: Path, **feeds: Sequence[tuple]) -> str:
    """Write every feed to Parquet, using an empty table for any feed not provided."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, feeds.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_filing(
    holder: str,
    isin: str,
    position: str,
    position_date: date,
    landed_on: date | None = None,
) -> tuple:
    """Build a raw disclosure row."""
    return (
        holder,
        "Aero AG",
        isin,
        position,
        position_date.isoformat(),
        landed_on or position_date,
    )


def make_bar(
    symbol: str,
    bar_date: date,
    close: float | None,
    adj_close: float | None,
    fetched_on: date | None = None,
) -> tuple:
    """Build a price bar row with high, low, open and volume all set to `close`."""
    return (
        symbol,
        bar_date,
        *[close] * 5,
        adj_close,
        datetime.combine(fetched_on or bar_date, time(20)),
    )


def days(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _random_spelling(rng: random.Random, firm: str) -> str:
    typo_index = rng.randrange(len(firm))
    typo = firm[:typo_index] + firm[typo_index + 1 :]
    variants = (
        firm,
        firm.upper(),
        firm.replace(".", ""),
        unicodedata.normalize("NFD", firm),
        typo,
    )
    return rng.choices(variants, (60, 20, 10, 10, 1.5))[0]


def _generate_disclosures(rng: random.Random, min_rows: int) -> list[tuple]:
    rows = []
    while len(rows) < min_rows:
        firm_index = rng.randrange(len(FIRMS))
        firm = FIRMS[firm_index]
        isin = ISINS[(firm_index // 3 * 3 + rng.randrange(5)) % len(ISINS)]
        position_date = date(2012, 1, 1) + timedelta(
            rng.randrange(firm_index * 45, 740)
        )
        for _ in range(rng.randint(1, 5)):
            position_date += timedelta(rng.choice((0, 0, 1, 4, 5, 9)))
            row = [
                _random_spelling(rng, firm),
                f"Issuer {isin}" if rng.random() < 0.98 else rng.choice(ISSUER_NAMES),
                isin,
                rng.choice(
                    ("0,00", "0,10", "0,20", "0,30", "0,61", "1,20")
                    if rng.random() < 0.8
                    else EDGE_CASE_POSITIONS
                ),
                (
                    position_date.isoformat()
                    if rng.random() < 0.92
                    else rng.choice(EDGE_CASE_DATES)
                ),
            ]
            if rng.random() < 0.03:
                row[rng.randrange(3)] = rng.choice(("", None))
            for _ in range(rng.choice((1, 1, 2))):
                rows.append(
                    (
                        *row,
                        position_date
                        + timedelta(rng.choice((0, 1, 1, 2, -3, 40, 200))),
                    )
                )
    return rows


def _generate_symbol_bars(
    rng: random.Random, symbol: str, bar_dates: Sequence[date]
) -> list[tuple]:
    rows = []
    for bar_date in bar_dates:
        for delay_days in rng.choices(((0,), (0, 300)), (9, 1))[0]:
            prices = rng.choices(
                (round(rng.uniform(9, 11), 2), None, NAN, 0.0, 1000.0),
                (90, 2, 1, 1, 0.3),
                k=2,
            )
            rows += [
                make_bar(symbol, bar_date, *prices, bar_date + timedelta(delay_days))
            ] * rng.choices((1, 2), (9, 1))[0]
    return rows


def _generate_price_bars(rng: random.Random) -> list[tuple]:
    all_dates = days(date(2011, 12, 20), date(2014, 1, 10))
    rows = [
        make_bar("SHARED.DE", date(2012, 1, 3), 5.0, 5.0),
        make_bar("SHARED.DE", date(2012, 5, 2), 6.0, None),
    ]
    rows += [
        make_bar("SHARED.DE", date(2012, 6, 4), 7.0, 7.0),
        make_bar("SATURDAY.DE", date(2012, 6, 2), 1.0, 1.0),
    ]
    rows += [
        make_bar("FLAT.DE", date(2012, 2, 1), 3.0, 3.0),
        make_bar("OLD.DE", date(2011, 12, 30), 1.0, 1.0),
    ]
    for symbol in (
        "T0.DE",
        "T1.DE",
        "T2.DE",
        "T3.DE",
        "T4.DE",
        "T5.F",
        "T5.de",
        "UNLISTED.DE",
    ):
        listed_dates = all_dates[
            rng.choice((0, 0, 200)) : rng.choice((500, None, None))
        ]
        rows += _generate_symbol_bars(
            rng, symbol, [bar_date for bar_date in listed_dates if rng.random() < 0.9]
        )
    return rows


def _generate_listings(rng: random.Random) -> list[tuple]:
    tickers = (
        "T0",
        "T1",
        "T2",
        "T3",
        "T4",
        "T5",
        "T0",
        "SHARED",
        "SATURDAY",
        "FLAT",
        "OLD",
        None,
    )
    exchange_and_type = ("GY", "Common Stock")
    rows = [
        (isin, *exchange_and_type, 2, ticker, f"NAME {isin}")
        for isin, ticker in zip(ISINS, tickers, strict=False)
    ]
    for isin in ISINS[:7]:
        rows.append(
            (isin, rng.choice(("gy", "US", None)), "Common Stock", 0, "WRONG", "WRONG")
        )
        rows.append(
            (
                isin,
                *exchange_and_type,
                rng.choice((2, 3)),
                rng.choice(("T3", None)),
                rng.choice(("A", None)),
            )
        )
    return rows + rows[:3]


def _generate_mapping_calls(rng: random.Random) -> list[tuple]:
    rows = []
    for call_id in range(24):
        jobs = [
            {"idType": "ID_ISIN", "idValue": isin}
            for isin in rng.choices(ISINS, k=rng.randrange(6))
        ]
        match = {
            "data": [
                {"ticker": f"T{rng.randrange(6)}", "name": 'Ä "G"'},
                {"ticker": "LATER"},
            ]
        }
        outcomes = (
            match,
            match,
            {"error": "none"},
            {"data": []},
            {"data": None},
            {"data": [{"name": "ONLY"}]},
        )
        results = rng.choices(outcomes, k=len(jobs))
        body = json.dumps(results, indent=rng.choice((None, 1)))
        malformed_bodies = (
            None,
            "busy",
            body[:-1],
            body + " x",
            json.dumps(results[1:]),
            json.dumps([None] * len(jobs)),
            "{}",
        )
        response = (
            body if call_id >= len(malformed_bodies) else malformed_bodies[call_id]
        )
        status = 429 if call_id == 9 else 200
        rows.append(
            (
                call_id,
                datetime(2013, 1, 1 + call_id % 5),
                status,
                json.dumps(jobs),
                response,
            )
        )
    return rows
