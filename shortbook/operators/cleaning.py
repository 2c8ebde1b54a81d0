"""Validate raw disclosures, parse them into typed rows and report rejection reasons."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, try_sum, when

from shortbook.functions.dates import parse_date
from shortbook.functions.names import fold_name
from shortbook.functions.numbers import (
    MAX_PLAUSIBLE_POSITION,
    is_decimal_number,
    parse_decimal_comma,
    repair_percent,
)
from shortbook.period import Period

RAW_COLUMNS = ("positionsinhaber", "emittent", "isin", "position_text", "datum")
RECORD_COLUMNS = ("holder", "issuer", "isin", "position", "date")


def is_blank(column: str) -> Column:
    """Check whether a string column is null or empty."""
    return col(column).isNull() | (col(column) == "")


def build_failure_conditions() -> dict[str, Column]:
    """Return the failure condition for each raw-row validation check, in order."""
    return {
        "holder": is_blank("positionsinhaber"),
        "issuer": is_blank("emittent"),
        "isin": is_blank("isin"),
        "position": ~is_decimal_number(col("position_text")),
        "date": parse_date(col("datum")).isNull(),
    }


def is_valid() -> Column:
    """Check whether a raw row passes all validation checks."""
    return ~reduce(or_, build_failure_conditions().values())


def compute_daily_checksums(raw_df: DataFrame) -> DataFrame:
    """Compute raw row counts and a checksum `digest` per `date`. Unparseable dates are grouped under null."""
    is_repaired = parse_decimal_comma(col("position_text")) > MAX_PLAUSIBLE_POSITION
    return raw_df.groupBy(parse_date(col("datum")).alias("date")).agg(
        count("*").alias("fetched_rows"),
        count_if(~is_valid()).alias("rejected_rows"),
        count_if(is_valid() & is_repaired).alias("repaired_rows"),
        try_sum(F.hash(*raw_df.columns)).alias("digest"),
    )


def get_rejected_disclosures(raw_df: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with the first failed check as `reason`."""
    reason = coalesce(
        *(when(failed, name) for name, failed in build_failure_conditions().items())
    )
    return raw_df.withColumn("reason", reason).filter(col("reason").isNotNull())


def parse_disclosures(
    raw_df: DataFrame, threshold: float = MAX_PLAUSIBLE_POSITION
) -> DataFrame:
    """Return the valid rows, typed and repaired, with English column names. Extra columns pass through.

    `raw_name` and `written_position` preserve the source values of `holder` and `position`.
    """
    position_text = col("position_text")
    return raw_df.filter(is_valid()).select(
        fold_name(col("positionsinhaber")).alias("holder"),
        col("emittent").alias("issuer"),
        "isin",
        repair_percent(position_text, threshold).alias("position"),
        col("datum").try_cast("date").alias("date"),
        (parse_decimal_comma(position_text) > threshold).alias("repaired"),
        *(column for column in raw_df.columns if column not in RAW_COLUMNS),
        col("positionsinhaber").alias("raw_name"),
        parse_decimal_comma(position_text).alias("written_position"),
    )


def _is_raw_date_in_period(period: Period) -> Column:
    """Check whether the raw date string falls within `period`.

    ISO dates sort lexicographically, and filtering on the string lets predicate pushdown skip files and row groups.
    """
    return col("datum").between(period.start.isoformat(), period.end.isoformat())


def parse_disclosures_in_period(raw_df: DataFrame, period: Period) -> DataFrame:
    """Apply `parse_disclosures` to the rows dated within `period`."""
    return parse_disclosures(raw_df.filter(_is_raw_date_in_period(period)))


def filter_disclosures_by_period(raw_df: DataFrame, period: Period) -> DataFrame:
    """Return the raw rows with a parseable date within `period`, without validating other columns."""
    return raw_df.filter(
        _is_raw_date_in_period(period) & parse_date(col("datum")).isNotNull()
    )


def dedupe_records(df: DataFrame) -> DataFrame:
    """Select and deduplicate `RECORD_COLUMNS`. Rows that differ only in issuer or position are all kept."""
    return df.select(*RECORD_COLUMNS).distinct()


def get_first_arrivals(df: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the earliest `landed_on` date of each as `arrived_on`."""
    return df.groupBy(*RECORD_COLUMNS).agg(F.min("landed_on").alias("arrived_on"))
