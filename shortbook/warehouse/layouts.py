"""Schemas and constraints for the warehouse tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table's name and DDL schema. `key` is the primary key, and `flags` lists columns restricted to 0 or 1.

    A `monthly` table is partitioned by the month of its `date` column.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    monthly: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


_BAR_SCHEMA = (
    "date date not null, high double, low double, open double, close double, volume double, "
    "adj_close double not null, ticker string not null"
)
RECORD_FIELDS = "holder string not null, issuer string not null, isin string not null, position double not null, date date not null"
_UPDATE_TIME_FIELD = "update_time timestamp_ntz not null"

RECORDS = TableSpec(
    "records",
    f"id_record bigint not null, {RECORD_FIELDS}, {_UPDATE_TIME_FIELD}",
    key=("id_record",),
    monthly=True,
)
HOLDERS = TableSpec(
    "holders",
    "id_holder bigint not null, org_name string not null, clr_name string not null, cut_name string not null, "
    + _UPDATE_TIME_FIELD,
    key=("id_holder",),
)
POSITIONS = TableSpec(
    "positions",
    "date date not null, holder string not null, isin string not null, position double not null, "
    "covering int not null, increase int not null",
    key=("holder", "isin", "date"),
    flags=("covering", "increase"),
    monthly=True,
)
ISSUERS = TableSpec(
    "issuers",
    f"id_issuer bigint not null, isin string not null, ticker string, name string, {_UPDATE_TIME_FIELD}",
    key=("id_issuer",),
)
STOCKS = TableSpec("stocks", _BAR_SCHEMA, key=("ticker", "date"), monthly=True)
MARKETS = TableSpec("markets", _BAR_SCHEMA, key=("ticker", "date"))
STA_RECORDS = TableSpec(
    "sta_records",
    "date date not null, num_holder bigint not null, num_isin bigint not null, num_coverring bigint not null, "
    "num_increase bigint not null",
    key=("date",),
)

BASE_TABLES = (RECORDS, HOLDERS, POSITIONS, ISSUERS, STOCKS, MARKETS)
ALL_TABLES = (*BASE_TABLES, STA_RECORDS)

# Quarantine and audit tables written by a load. A disclosure has `landed_on` or `file_id`, depending on its source.
REJECTED_DISCLOSURES = TableSpec(
    "rejected_disclosures",
    "positionsinhaber string, emittent string, isin string, position_text string, datum string, "
    "landed_on date, file_id bigint, reason string not null",
)
LATE_DISCLOSURES = TableSpec(
    "late_disclosures", f"{RECORD_FIELDS}, landed_on date, file_id bigint"
)
REJECTED_FILES = TableSpec(
    "rejected_files", "file_id bigint not null, reason string not null, record string"
)
REJECTED_CALLS = TableSpec(
    "rejected_calls",
    "call_id bigint not null, called_at timestamp_ntz, http_status int, request_json string, response_json string, "
    "reason string not null",
)
REJECTED_BARS = TableSpec(
    "rejected_bars",
    "table_name string not null, date date not null, high double, low double, open double, close double, "
    "volume double, ticker string not null, reason string not null",
)
CORRECTIONS = TableSpec(
    "corrections",
    "rule string not null, old_name string, new_name string, old_position double, new_position double, "
    "isin string, date date",
)
LOAD_RUNS = TableSpec(
    "load_runs",
    f"end date not null, is_first boolean not null, prefix_rule boolean not null, {_UPDATE_TIME_FIELD}",
)
RUN_MEASURES = TableSpec(
    "run_measures", "run string not null, measure string not null, value double"
)
UPDATE_LOG = TableSpec(
    "update_log",
    "end_date date not null, positions_mark date, stocks_mark date, seed_positions bigint, seed_stocks bigint, "
    + "".join(f"added_{spec.name} bigint, " for spec in BASE_TABLES)
    + "fetched_rows bigint, rejected_rows bigint, repaired_rows bigint, unmapped_isins bigint",
)
# The original `holders` row of each holder that was merged into `new_name` during a review.
HOLDER_MERGES = TableSpec(
    "holder_merges", f"{HOLDERS.columns}, new_name string not null", key=("org_name",)
)

LOG_TABLES = (
    REJECTED_DISCLOSURES,
    LATE_DISCLOSURES,
    REJECTED_FILES,
    REJECTED_CALLS,
    REJECTED_BARS,
    CORRECTIONS,
    LOAD_RUNS,
    RUN_MEASURES,
    UPDATE_LOG,
    HOLDER_MERGES,
)

# State persisted between runs: daily feed counts (null date if unparseable), valid disclosures dated
# after the end date, dates with stale statistics, and the current catch-up phase.
FEED_DAYS = TableSpec(
    "feed_days",
    "date date, fetched_rows bigint, rejected_rows bigint, repaired_rows bigint, digest bigint",
)
WAITING_DISCLOSURES = TableSpec(
    "waiting_disclosures",
    "positionsinhaber string, emittent string, isin string, position_text string, datum string",
)
STALE_DAYS = TableSpec("stale_days", "date date not null")
CATCH_UP_PHASE = TableSpec(
    "catch_up_phase",
    f"kind string not null, end date not null, {_UPDATE_TIME_FIELD}, taken_over date",
)
