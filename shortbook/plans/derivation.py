"""Transformations that derive each table from the feeds and the existing warehouse state.

A `Load` never modifies a stored table. Its properties are evaluated lazily, so a report can use
one without computing the rest; `shortbook.plans.loads` persists them all.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shortbook.market import DEFAULT_MARKET, Market
from shortbook.operators.cleaning import (
    RECORD_COLUMNS,
    dedupe_records,
    parse_disclosures_in_period,
    get_rejected_disclosures,
    compute_daily_checksums,
)
from shortbook.operators.corrections import build_correction_audit, build_rename_log
from shortbook.operators.holders import (
    apply_name_map,
    apply_holder_merges,
    build_holder_name_map,
    match_known_holders,
    count_raw_spellings,
    find_unregistered_holders,
)
from shortbook.operators.issuers import (
    nullify_unpriced_tickers,
    get_distinct_tickers,
    lookup_tickers,
    find_new_isins,
)
from shortbook.operators.joins import (
    anti_join_stored,
    estimate_num_partitions,
    union_all,
)
from shortbook.operators.marks import (
    filter_after_watermark,
    get_high_water_mark,
    get_max_id,
    get_latest_snapshot,
)
from shortbook.operators.numbering import add_sequential_ids
from shortbook.operators.positions import (
    repartition_by_series,
    build_incremental_spans,
    average_daily_positions,
    repartition_spans,
)
from shortbook.operators.prices import (
    BAR_KEY,
    select_home_exchange_bars,
    build_price_panel,
    build_incremental_price_panel,
    scan_market_index,
    scan_prices,
)
from shortbook.period import Period
from shortbook.plans.inputs import Feeds
from shortbook.scratch import materialize
from shortbook.session import locked_cached_property
from shortbook.warehouse.layouts import (
    HOLDER_MERGES,
    HOLDERS,
    ISSUERS,
    MARKETS,
    POSITIONS,
    RECORDS,
    STOCKS,
    TableSpec,
)
from shortbook.warehouse.table import Table, create_empty_df

RECORD_ORDER = ("date", "holder", "isin", "issuer", "position")

StoredTables = Mapping[TableSpec, DataFrame | Table]


def assign_record_ids(df: DataFrame, last_id: int, tasks: int) -> DataFrame:
    """Deduplicate records and assign sequential IDs after `last_id` in a deterministic order.

    Duplicates land in the same range partition, so one shuffle covers both deduplication and sorting.
    """
    partitioned_df = df.select(*RECORD_COLUMNS).repartitionByRange(
        tasks, *RECORD_ORDER[:-1]
    )
    return add_sequential_ids(
        dedupe_records(partitioned_df), RECORD_ORDER, "id_record", last_id
    )


def assign_holder_ids(
    name_map: DataFrame, stored_holders: DataFrame, last_id: int
) -> DataFrame:
    """Return the canonical names missing from `stored_holders`, with their keys and sequential IDs after `last_id`."""
    canonical_names = name_map.filter(col("org_name") == col("resolved_name"))
    return add_sequential_ids(
        find_unregistered_holders(canonical_names, stored_holders),
        ["org_name"],
        "id_holder",
        last_id,
    )


class Load(ABC):
    """Base plan for the rows added to the `stored` tables by loading `feeds` through `end`.

    Tables missing from `stored` are treated as empty. `mark` overrides the position panel's watermark.
    """

    def __init__(
        self,
        feeds: Feeds,
        end: date,
        stored: StoredTables | None = None,
        mark: date | None = None,
        market: Market = DEFAULT_MARKET,
    ):
        self.feeds = feeds
        self.end = end
        self.market = market
        self.history = Period(market.history_start, end)
        self._stored = dict(stored or {})
        self._given_mark = mark

    def stored(self, spec: TableSpec, since: date | None = None) -> DataFrame:
        """Read a table as it was before this load. Dates before `since` may be pruned."""
        table = self._stored.get(spec)
        if table is None:
            return create_empty_df(self.feeds.spark, spec)
        return table.read(since) if isinstance(table, Table) else table

    def _mark_of(self, spec: TableSpec) -> date | None:
        table = self._stored.get(spec)
        if table is None:
            return None
        return (
            table.last_day() if isinstance(table, Table) else get_high_water_mark(table)
        )

    def _last_id_of(self, spec: TableSpec) -> int:
        table = self._stored.get(spec)
        if spec == RECORDS and isinstance(table, Table):
            return table.last_appended_id()
        return 0 if table is None else get_max_id(self.stored(spec), *spec.key)

    @locked_cached_property
    def mark(self) -> date | None:
        """The watermark: the latest date already loaded."""
        return self._given_mark or self._mark_of(POSITIONS)

    @locked_cached_property
    def stocks_mark(self) -> date | None:
        """The price panel's watermark, which is before `mark` if the previous load ended on a weekend."""
        return self._mark_of(STOCKS)

    @locked_cached_property
    def snapshot(self) -> DataFrame:
        """The position panel's latest snapshot, the only part of it needed to compute new dates."""
        return get_latest_snapshot(self.stored(POSITIONS, self.mark), self.mark)

    @locked_cached_property
    def stocks_snapshot(self) -> DataFrame:
        """The price panel's latest snapshot."""
        return get_latest_snapshot(
            self.stored(STOCKS, self.stocks_mark), self.stocks_mark
        )

    @locked_cached_property
    def disclosures(self) -> DataFrame:
        """The raw input disclosures for this load."""
        return self.feeds.disclosures

    @locked_cached_property
    def feed_days(self) -> DataFrame:
        """Daily row counts and checksums of the raw disclosures."""
        return materialize(compute_daily_checksums(self.disclosures), "feed-days")

    @locked_cached_property
    def directory(self) -> DataFrame:
        """A lookup table with at most one `ticker` and `name` per `isin`."""
        return self.feeds.directory(self.market)

    @locked_cached_property
    def window(self) -> Period:
        """The date range that this load ingests."""
        return self.history.after(self.mark)

    @locked_cached_property
    def rejected(self) -> DataFrame:
        """The raw disclosures that fail validation, regardless of date."""
        return get_rejected_disclosures(self.disclosures)

    @locked_cached_property
    def late(self) -> DataFrame:
        """The valid disclosures dated before the load window."""
        return parse_disclosures_in_period(self.disclosures, self.window.before)

    @locked_cached_property
    def parsed(self) -> DataFrame:
        """The valid disclosures in the load window, including duplicates."""
        return parse_disclosures_in_period(self.disclosures, self.window)

    @locked_cached_property
    def spellings(self) -> DataFrame:
        """The raw holder spellings in the load window, with their row counts."""
        return materialize(count_raw_spellings(self.parsed), "spellings")

    @locked_cached_property
    def tasks(self) -> int:
        """The number of partitions for the window's disclosures and the stored series."""
        disclosure_count = self.spellings.agg(F.sum("row_count")).first()[0] or 0
        series_count = (
            get_latest_snapshot(self.stored(POSITIONS, self.mark), self.mark).count()
            if self.mark
            else 0
        )
        return estimate_num_partitions(
            self.feeds.spark, disclosure_count + series_count
        )

    @property
    @abstractmethod
    def names(self) -> DataFrame:
        """The mapping from each normalized `org_name` to the canonical `resolved_name` it is stored under."""

    @property
    @abstractmethod
    def renames(self) -> DataFrame:
        """The audit log rows for the spellings that `names` replaces."""

    @locked_cached_property
    def corrections(self) -> DataFrame:
        """The audit log of repaired positions and renamed holders."""
        return build_correction_audit(self.parsed, self.renames)

    @locked_cached_property
    def resolved(self) -> DataFrame:
        """The parsed disclosures with canonical holder names."""
        return apply_name_map(self.parsed, self.spellings, self.names)

    @locked_cached_property
    def records(self) -> DataFrame:
        """The deduplicated records in the load window."""
        return dedupe_records(repartition_by_series(self.resolved, self.tasks))

    @locked_cached_property
    def pending_records(self) -> DataFrame:
        """Records written by an interrupted run that are not yet reflected in the position panel."""
        return filter_after_watermark(
            self.stored(RECORDS, self.mark), self.mark
        ).select(*RECORD_COLUMNS)

    @locked_cached_property
    def new_records(self) -> DataFrame:
        """The records that are not stored yet, with their IDs."""
        pending_df = self.pending_records
        new_df = (
            self.resolved
            if pending_df.isEmpty()
            else anti_join_stored(self.resolved, pending_df, RECORD_COLUMNS)
        )
        return assign_record_ids(new_df, self._last_id_of(RECORDS), self.tasks)

    @locked_cached_property
    def new_holders(self) -> DataFrame:
        """The holders that are not registered yet, with their IDs."""
        return assign_holder_ids(
            self.names, self.stored(HOLDERS), self._last_id_of(HOLDERS)
        )

    def spans_of(self, records: DataFrame) -> DataFrame:
        """Build spans from `records` that extend the stored position panel through `end`."""
        records, snapshot = (
            repartition_by_series(df, self.tasks) for df in (records, self.snapshot)
        )
        return build_incremental_spans(
            average_daily_positions(records), snapshot, self.mark, self.end
        )

    @locked_cached_property
    def spans(self) -> DataFrame:
        """The position spans for the load window."""
        return self.spans_of(self.records)

    @locked_cached_property
    def new_spans(self) -> DataFrame:
        """The spans of the pending and new records, used to validate and write the panel's new dates."""
        return repartition_spans(
            self.spans_of(
                self.pending_records.union(self.new_records.select(*RECORD_COLUMNS))
            )
        )

    @locked_cached_property
    def lookups(self) -> DataFrame:
        """The `ticker` and `name` of each security first seen in this load."""
        isins = find_new_isins(self.parsed, self.stored(ISSUERS))
        return materialize(lookup_tickers(isins, self.directory), "lookups")

    @locked_cached_property
    def bars(self) -> DataFrame:
        """All versions of the home exchange's price bars over the full history."""
        return select_home_exchange_bars(
            self.feeds.read("price_bars"), self.history, self.market.suffix
        )

    @locked_cached_property
    def settling_bars(self) -> DataFrame:
        """The price bars used to validate the tickers of new securities."""
        return self.bars

    @locked_cached_property
    def has_new_tickers(self) -> bool:
        """Whether any new security has a ticker. If not, the historical price scan is skipped."""
        return not self.lookups.dropna(subset="ticker").isEmpty()

    @locked_cached_property
    def priced_directory(self) -> DataFrame:
        """The lookup table for all securities, disclosed or not, with unpriced tickers nulled as in the issuer dimension."""
        return materialize(
            nullify_unpriced_tickers(self.directory, self.bars), "directory"
        )

    @locked_cached_property
    def new_issuers(self) -> DataFrame:
        """The new securities with their IDs. Tickers without price data are set to null."""
        issuers = (
            nullify_unpriced_tickers(self.lookups, self.settling_bars)
            if self.has_new_tickers
            else self.lookups
        )
        return add_sequential_ids(
            issuers, ["isin"], "id_issuer", self._last_id_of(ISSUERS)
        )

    @locked_cached_property
    def markets(self) -> DataFrame:
        """The market index bars over the full history. Their dates define the trading calendar."""
        index_args = self.market.index_symbol, self.market.index_label
        return scan_market_index(
            self.feeds.read("index_bars"), self.history, *index_args
        )

    @locked_cached_property
    def new_markets(self) -> DataFrame:
        """The market index bars in the load window that are not stored yet."""
        return anti_join_stored(
            filter_after_watermark(self.markets, self.mark),
            self.stored(MARKETS),
            BAR_KEY,
        )

    @locked_cached_property
    def prices(self) -> DataFrame:
        """The current version of each price bar for the new securities' tickers."""
        return scan_prices(self.bars, get_distinct_tickers(self.lookups))

    @locked_cached_property
    def price_history(self) -> DataFrame:
        """The price panel for the new securities' tickers over the full history."""
        return build_price_panel(self.prices, self.markets)

    @locked_cached_property
    def extended_stocks(self) -> DataFrame:
        """The rows that extend the stored price panel to the new trading days.

        Two watermarks apply. The calendar resumes from the price panel's watermark, while bars are
        filtered by the position panel's, which is later if the previous load ended on a weekend.
        """
        prices = scan_prices(
            filter_after_watermark(self.bars, self.mark),
            get_distinct_tickers(self.stored(ISSUERS)),
        )
        incremental_panel = build_incremental_price_panel(
            prices, self.stocks_snapshot, self.stocks_mark, self.markets
        )
        return materialize(incremental_panel, "extended-stocks")

    @locked_cached_property
    def backfilled_stocks(self) -> DataFrame:
        """`price_history`, excluding dates already covered by another security with the same ticker."""
        if not self.has_new_tickers:
            return create_empty_df(self.feeds.spark, STOCKS)
        existing_keys = (
            self.stored(STOCKS)
            .select(*BAR_KEY)
            .union(self.extended_stocks.select(*BAR_KEY))
        )
        overlapping_keys = existing_keys.join(self.lookups, "ticker", "left_semi")
        return anti_join_stored(self.price_history, overlapping_keys, BAR_KEY)


class InitialLoad(Load):
    """A full-history load that resolves holder spellings against each other by frequency."""

    def __init__(
        self,
        feeds: Feeds,
        end: date,
        stored: StoredTables | None = None,
        prefix_rule: bool = True,
        market: Market = DEFAULT_MARKET,
    ):
        super().__init__(feeds, end, stored, market=market)
        self.prefix_rule = prefix_rule

    @locked_cached_property
    def names(self) -> DataFrame:
        return build_holder_name_map(self.spellings, self.prefix_rule)

    @locked_cached_property
    def renames(self) -> DataFrame:
        key_renames = build_rename_log(self.names, "name_key", "key_name")
        return key_renames.union(
            build_rename_log(self.names, "name_prefix", "prefix_name")
        )


class IncrementalLoad(Load):
    """A load of the dates after the watermark that resolves spellings against the stored holders only."""

    def match(self, holders: DataFrame) -> DataFrame:
        """Match the spellings in the load window against `holders`."""
        return match_known_holders(self.spellings, holders)

    @locked_cached_property
    def names(self) -> DataFrame:
        """The holder name map. Holders merged by a review still match, and resolve to the surviving holder."""
        holders = self.stored(HOLDERS)
        if HOLDER_MERGES not in self._stored:
            return self.match(holders)
        merges = self.stored(HOLDER_MERGES)
        return apply_holder_merges(
            self.match(holders.unionByName(merges.drop("new_name"))), merges
        )

    @locked_cached_property
    def renames(self) -> DataFrame:
        return build_rename_log(self.names, "name_key", "resolved_name")


class WarehouseUpdate(IncrementalLoad):
    """An incremental load of all tables that materializes shared intermediate results in scratch tables."""

    @locked_cached_property
    def parsed(self) -> DataFrame:
        """The parsed window, usually a small part of the feed, materialized to avoid rescanning the feed per table."""
        return materialize(
            parse_disclosures_in_period(self.disclosures, self.window),
            "window",
            compression="zstd",
        )

    def match(self, holders: DataFrame) -> DataFrame:
        return materialize(super().match(holders), "matches")


def simulate_incremental_records(
    feeds: Feeds, initial_end: date, *incremental_ends: date, tasks: int | None = None
) -> DataFrame:
    """Return the records that an initial load and later incremental loads would store, without building a warehouse.

    The load windows are disjoint, so one shuffle by series into `tasks` partitions deduplicates them all.
    """
    loads = [InitialLoad(feeds, initial_end)]
    for end in incremental_ends:
        holders = union_all(load.new_holders for load in loads)
        loads.append(
            IncrementalLoad(feeds, end, {HOLDERS: holders}, mark=loads[-1].end)
        )
    records = union_all(load.resolved.select(*RECORD_COLUMNS) for load in loads)
    return dedupe_records(
        repartition_by_series(records, tasks or sum(load.tasks for load in loads))
    )
