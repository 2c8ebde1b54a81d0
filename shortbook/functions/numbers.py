"""Parsing and comparison of position values, which are percentages: 0.61 means 0.61%."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, isnan, lit, replace, trim, when

# Positions above this percentage are assumed to be missing their decimal comma.
MAX_PLAUSIBLE_POSITION = 50.0

# Positions closer than this are treated as equal, so summation order cannot trigger a flag.
TOLERANCE = 1e-9

DECIMAL_PATTERN = r"\A *-?[0-9]+(?:[.,][0-9]+)? *\z"


def _normalize_decimal_separator(text: Column) -> Column:
    return replace(trim(text), lit(","), lit("."))


def is_decimal_number(text: Column) -> Column:
    """Check whether the text is a number with at most one decimal comma or point. Returns false for null."""
    return text.isNotNull() & text.rlike(DECIMAL_PATTERN)


def parse_decimal_comma(text: Column) -> Column:
    """Parse text that satisfies `is_decimal_number` as a double."""
    return _normalize_decimal_separator(text).try_cast("double")


def repair_percent(text: Column, threshold: float = MAX_PLAUSIBLE_POSITION) -> Column:
    """Parse a position that satisfies `is_decimal_number`, dividing it once by 100 if it exceeds `threshold`.

    Scaling is applied to the string rather than by floating-point division, so `57,1` and `0,571`
    parse to the same double and can be deduplicated. Adding 0 normalizes `-0,00` to 0.
    """
    parsed = parse_decimal_comma(text)
    rescaled = concat(_normalize_decimal_separator(text), lit("e-2")).try_cast("double")
    return when(parsed > threshold, rescaled).otherwise(parsed + 0.0)


def exceeds(value: Column, other: Column) -> Column:
    """Check whether `value` exceeds `other` by at least `TOLERANCE`."""
    return value - other >= TOLERANCE


def differs(value: Column, other: Column) -> Column:
    """Check whether two values differ by at least `TOLERANCE`."""
    return F.abs(value - other) >= TOLERANCE


def snap_to_zero(value: Column) -> Column:
    """Replace values within floating-point tolerance of zero with 0."""
    return when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number and forward-fill it."""
    return when(~isnan(value), value)


def relative_change(current: Column, previous: Column) -> Column:
    """Compute the simple return between two prices, or null unless both are positive."""
    return when((current > 0) & (previous > 0), current / previous - 1)
