"""Load inputs: the source feeds and the tables exported from a legacy store."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shortbook.functions.names import name_keys
from shortbook.market import DEFAULT_MARKET, Market
from shortbook.operators.issuers import select_best_listings
from shortbook.operators.prices import FEED_COLUMN_MAPPING
from shortbook.session import locked_cached_property
from shortbook.sources.csv_files import Downloads, scan_disclosures
from shortbook.sources.feeds import read_feed
from shortbook.sources.identifier_service import (
    get_latest_mappings,
    parse_mapping_responses,
    find_invalid_calls,
)
from shortbook.warehouse.layouts import (
    HOLDERS,
    ISSUERS,
    POSITIONS,
    REJECTED_CALLS,
    REJECTED_FILES,
    STOCKS,
    TableSpec,
)

EXPORTED_TABLES = (HOLDERS, ISSUERS, POSITIONS, STOCKS)
EXPORT_COLUMN_MAPPING = {
    **FEED_COLUMN_MAPPING,
    "position_date": "date",
    "position_pct": "position",
    "security_name": "name",
}


class Feeds:
    """The data sources of a load. `read` returns a feed by name and is only called for the feeds that a job needs.

    `Feeds.in_folder` reads Parquet; `Feeds(spark, spark.table)` reads the same names from a catalog.
    """

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self.read = read

    @staticmethod
    def in_folder(spark: SparkSession, data_dir: str) -> "Feeds":
        return Feeds(spark, partial(read_feed, spark, data_dir))

    @locked_cached_property
    def disclosures(self) -> DataFrame:
        """Raw disclosures."""
        return self.read("disclosures")

    def directory(self, market: Market = DEFAULT_MARKET) -> DataFrame:
        """Return a lookup table with at most one `ticker` and `name` per `isin`."""
        return select_best_listings(
            self.read("listings"), market.exchange, market.security_type
        )

    def replacing(self, **overrides: DataFrame) -> "Feeds":
        """Return a new `Feeds` with the named feeds overridden, e.g. with a single batch of `disclosures`."""
        return Feeds(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.read(name),
        )

    @property
    def refused(self) -> dict[TableSpec, DataFrame]:
        """Unreadable inputs, keyed by quarantine table."""
        return {}


class DownloadedFeeds(Feeds):
    """Feeds backed by raw downloads: disclosures from CSV files and tickers from logged service calls."""

    def __init__(self, feeds: Feeds, download_dir: str):
        super().__init__(feeds.spark, feeds.read)
        self.download_dir = download_dir

    @locked_cached_property
    def _downloads(self) -> Downloads:
        return scan_disclosures(self.spark, self.download_dir)

    @locked_cached_property
    def disclosures(self) -> DataFrame:
        return self._downloads.rows

    def directory(self, market: Market = DEFAULT_MARKET) -> DataFrame:
        """Return the latest logged mappings. `market` is ignored because the calls already target one market."""
        return get_latest_mappings(parse_mapping_responses(self.read("mapping_calls")))

    @property
    def refused(self) -> dict[TableSpec, DataFrame]:
        return {
            REJECTED_FILES: self._downloads.refused,
            REJECTED_CALLS: find_invalid_calls(self.read("mapping_calls")),
        }


def read_exported_table(feeds: Feeds, spec: TableSpec) -> DataFrame:
    """Read one of the `EXPORTED_TABLES` from the `stored_<name>` feed and conform its columns to the table schema."""
    df = feeds.read(f"stored_{spec.name}").withColumnsRenamed(EXPORT_COLUMN_MAPPING)
    if spec == HOLDERS:
        df = df.withColumns(name_keys("org_name"))
    return df.select(*spec.schema.names)
