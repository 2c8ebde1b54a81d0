"""Tests for column expressions, using synthetic and deliberately malformed strings."""

from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, sequence

from shortbook.functions.bits import range_mask, block_index
from shortbook.functions.dates import parse_date
from shortbook.functions.isin import isin_status
from shortbook.functions.names import fold_name, name_key, name_prefix
from shortbook.functions.numbers import is_decimal_number, repair_percent
from tests.made_up import make_df


def apply_column_function(spark, column_fn, values):
    df = make_df(spark, "text string", [(value,) for value in values])
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_fold_name_strips_latin_accents_and_preserves_other_scripts(spark):
    expected = {
        "Müller Straße": "Muller Strasse",
        "Socie\N{COMBINING ACUTE ACCENT}té": "Societe",
        "Ørn Æ Œ Ł Đ Þ ørn æ œ ł đ þ": "Orn AE OE L D Th orn ae oe l d th",
        "Ǿ Ǽ ệ": "O AE e",
        " ‘a’ “b”\N{NO-BREAK SPACE}– ": " 'a' \"b\" - ",
        "Новый и\N{COMBINING BREVE} ά が 한": "Новый и\N{COMBINING BREVE} ά が 한",
        None: None,
    }
    assert apply_column_function(spark, fold_name, expected) == expected


def test_name_key_lowercases_and_strips_only_commas_dots_and_spaces(spark):
    keys = {
        "A.B, C-D&E": "abc-d&e",
        "КАПИТАЛ\tAG": "капитал\tag",
        ". ,": "",
        "\U0001f600ABCDE": "\U0001f600abcde",
    }
    assert apply_column_function(spark, name_key, keys) == keys
    assert apply_column_function(spark, name_prefix, keys.values()) == {
        key: key[:5] for key in keys.values()
    }


def test_is_decimal_number_accepts_only_plain_decimals(spark):
    valid = ["0,61", "0.570", " 57 ", "-0,52", "007"]
    invalid = [
        "1.234,5",
        "0,61 %",
        "NaN",
        "1e2",
        ",5",
        "5,",
        "+1",
        "0,5\n",
        "\t1",
        "٣",
        "- 1",
        "",
        None,
    ]
    assert apply_column_function(
        spark, is_decimal_number, valid + invalid
    ) == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_repair_percent_rescales_once_and_only_above_threshold(spark):
    expected = {
        "0,61": 0.61,
        "50,00": 50.0,
        "50,01": 0.5001,
        "57": 0.57,
        "6000,00": 60.0,
        "-70": -70.0,
    }
    assert apply_column_function(spark, repair_percent, expected) == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(0, 9999, places=4), min_size=50, max_size=50))
def test_repair_percent_returns_nearest_double_to_decimal_result(spark, numbers):
    expected = {
        f"{n:f}".replace(".", ","): float(n / Decimal(100) if n > 50 else n)
        for n in numbers
    }
    assert apply_column_function(spark, repair_percent, expected) == expected


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2013-02-29",
        "2013-1-6",
        "06.01.2013",
        "2013-01-06 ",
        "2013-01-06\n",
        "2013-01-06T00",
    ]
    invalid += ["0000-01-01", "", None]
    assert apply_column_function(spark, parse_date, ["2012-02-29", *invalid]) == {
        "2012-02-29": date(2012, 2, 29),
        **dict.fromkeys(invalid),
    }


def test_isin_status_accepts_exactly_one_check_digit(spark):
    for body in ("DE000000000", "XSZ9A6Y9A5V", "ZZZZZZZZZZZ"):
        digits = "".join(str(int(char, 36)) for char in body)[::-1]
        luhn_sum = sum(
            sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(digits)
        )
        expected = {
            f"{body}{check_digit}": (
                "valid" if (luhn_sum + check_digit) % 10 == 0 else "bad_check_digit"
            )
            for check_digit in range(10)
        }
        assert apply_column_function(spark, isin_status, expected) == expected


def test_isin_status_flags_malformed_isins_as_bad_format(spark):
    malformed_isins = [
        "de0000000009",
        " DE0000000009",
        "DE000000009",
        "DE000000000A",
        "DE0000000009\n",
        "D-ü",
    ]
    assert set(apply_column_function(spark, isin_status, malformed_isins).values()) == {
        "bad_format"
    }


def test_range_mask_sets_exactly_the_bits_in_range(spark):
    boundaries = (-65, -64, -1, 0, 1, 62, 63, 64, 127, 200)
    ranges_df = make_df(
        spark,
        "first int, last int",
        [(first, last) for first in boundaries for last in boundaries if first <= last],
    )
    first, last = col("first"), col("last")
    blocks_df = ranges_df.withColumn(
        "block", explode(sequence(block_index(first), block_index(last)))
    )
    for low, high, block, mask in blocks_df.withColumn(
        "mask", range_mask(col("block"), first, last)
    ).collect():
        assert mask % 2**64 == sum(
            1 << n % 64 for n in range(low, high + 1) if n // 64 == block
        )
