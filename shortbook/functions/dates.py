"""Date parsing and month arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sequence, trunc, when

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, returning null for anything else."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month that overlaps the range `start` to `end`, inclusive."""
    return sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))
