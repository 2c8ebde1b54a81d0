"""Export raw disclosures in their original download format."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shortbook.functions.dates import parse_date
from shortbook.operators.cleaning import filter_disclosures_by_period
from shortbook.period import Period
from shortbook.session import run_concurrently
from shortbook.sources.csv_files import write_disclosures

logger = logging.getLogger(__name__)


class ExtractResult(NamedTuple):
    """An extract's output folder and the number of rows skipped because their date could not be parsed."""

    folder: str
    undated_rows: int


def extract_disclosures(
    raw_df: DataFrame, date_a: date, date_b: date, output_dir: str
) -> ExtractResult:
    """Write the rows between two dates, given in either order, as CSV to a new folder named after the range."""
    period = Period.between(date_a, date_b)
    folder = f"{output_dir.rstrip('/')}/shortposition_{period.label}"
    _, undated_count = run_concurrently(
        raw_df.sparkSession,
        lambda: write_disclosures(filter_disclosures_by_period(raw_df, period), folder),
        raw_df.filter(parse_date(col("datum")).isNull()).count,
    )
    logger.info(
        "wrote %s; left out %d rows whose date cannot be read", folder, undated_count
    )
    return ExtractResult(folder, undated_count)
