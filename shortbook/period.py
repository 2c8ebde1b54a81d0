"""The date range that a job covers."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

# Start date of a full load.
HISTORY_START = date(2012, 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`. It is empty if `end` is before `start`."""

    start: date
    end: date

    @classmethod
    def between(cls, first: date, second: date) -> "Period":
        """Create a period from two bounds given in either order."""
        return cls(min(first, second), max(first, second))

    @classmethod
    def until(cls, end: date) -> "Period":
        """Create a period covering the full history through `end`."""
        return cls(HISTORY_START, end)

    def after(self, watermark: date | None) -> "Period":
        """Return the period left to load after `watermark`, or the whole period if it is None."""
        return (
            self
            if watermark is None
            else Period(watermark + timedelta(days=1), self.end)
        )

    def covers(self, column: str) -> Column:
        """Return whether the date in `column` falls within this period."""
        return col(column).between(self.start, self.end)

    @property
    def before(self) -> "Period":
        """The period covering all dates before `start`."""
        return Period(date.min, self.start - timedelta(days=1))

    @property
    def is_empty(self) -> bool:
        return self.end < self.start

    @property
    def label(self) -> str:
        """The date range formatted for file and directory names."""
        return f"{self.start:%Y%m%d}_{self.end:%Y%m%d}"
