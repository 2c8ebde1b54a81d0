"""Format and check digit validation for International Securities Identification Numbers (ISINs)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    conv,
    lit,
    reverse,
    split,
    transform,
    when,
)

ISIN_LENGTH = 12
ISIN_PATTERN = r"\A[A-Z]{2}[A-Z0-9]{9}[0-9]\z"


def _luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum: the digit sum after doubling every second digit from the right."""
    weighted = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (i % 2 + 1)
    )
    return aggregate(
        weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )


def isin_status(isin: Column) -> Column:
    """Classify an ISIN as `valid`, `bad_format` or `bad_check_digit`. The country code is not validated."""
    digits = array_join(transform(split(isin, ""), lambda char: conv(char, 36, 10)), "")
    return (
        when(~isin.rlike(ISIN_PATTERN), "bad_format")
        .when(_luhn_sum(digits) % 10 == 0, "valid")
        .otherwise("bad_check_digit")
    )
