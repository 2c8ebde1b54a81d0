"""High-water marks and date ranges for incremental loads."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_format,
    format_string,
    lit,
    max_by,
    when,
)

# Date formats for the disclosure site's search form and for download filenames.
FORM_DATE_FORMAT = "dd.MM.yyyy"
FILE_DATE_FORMAT = "yyyyMMdd"
DOWNLOAD_FILENAME_TEMPLATE = "shortposition_%s_%s.csv"


def get_high_water_mark(table: DataFrame) -> date | None:
    """Return the table's latest `date`, or None if it is empty."""
    return table.agg(F.max("date")).first()[0]


def get_min_date(df: DataFrame) -> date | None:
    """Return the earliest `date` in `df`, used as the lower bound when reading a stored table."""
    return df.agg(F.min("date")).first()[0]


def get_max_id(table: DataFrame, id_column: str) -> int:
    """Return the highest ID assigned so far, or 0 if there is none."""
    return table.agg(F.max(id_column)).first()[0] or 0


def get_latest_snapshot(table: DataFrame, watermark: date | None) -> DataFrame:
    """Return all rows on the `watermark` date. This is not the same as the latest row of each series."""
    return table.filter(col("date") == lit(watermark))


def filter_after_watermark(table: DataFrame, watermark: date | None) -> DataFrame:
    """Return the rows dated after `watermark`, or all rows if it is None."""
    return table if watermark is None else table.filter(col("date") > watermark)


def get_next_load_window(table: DataFrame, end: date) -> DataFrame:
    """Return one row with the table's watermark and the range from the next day to `end`. Bounds are never swapped."""
    watermark_stats = (
        table.groupBy("date")
        .count()
        .agg(F.max("date").alias("mark"), max_by("count", "date").alias("rows"))
    )
    start_date = date_add("mark", 1)
    end_date = lit(end)
    file_name = format_string(
        DOWNLOAD_FILENAME_TEMPLATE,
        date_format(start_date, FILE_DATE_FORMAT),
        date_format(end_date, FILE_DATE_FORMAT),
    )
    return watermark_stats.select(
        "mark",
        coalesce("rows", lit(0)).alias("snapshot_rows"),
        start_date.alias("start_date"),
        end_date.alias("end_date"),
        (end_date > col("mark")).alias("due"),
        date_format(start_date, FORM_DATE_FORMAT).alias("start_label"),
        date_format(end_date, FORM_DATE_FORMAT).alias("end_label"),
        when(start_date.isNotNull(), file_name).alias("file_name"),
    )
