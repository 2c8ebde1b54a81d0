"""Warehouse lifecycle: initialization, the initial full load and incremental loads.

A load can be interrupted at any point; the next run completes it before loading new data. Appends
are idempotent on each table's natural key, and tables are written in dependency order, so none
gets ahead of the tables it depends on.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from shortbook.market import DEFAULT_MARKET, Market
from shortbook.operators.issuers import count_unmapped_securities
from shortbook.operators.marks import filter_after_watermark
from shortbook.operators.numbering import add_update_time
from shortbook.operators.positions import explode_spans_to_days
from shortbook.operators.prices import BAR_KEY
from shortbook.period import Period
from shortbook.plans.derivation import InitialLoad, Load, StoredTables, WarehouseUpdate
from shortbook.plans.inputs import EXPORTED_TABLES, Feeds, read_exported_table
from shortbook.plans.quarantine import (
    require_no_rejected_rows,
    set_aside_once,
    filter_valid_bars,
    collect_rejected_bars,
)
from shortbook.plans.statistics import rebuild_statistics, restate_statistics
from shortbook.scratch import materialize, scratch_scope
from shortbook.session import run_concurrently
from shortbook.warehouse.constraints import require_valid
from shortbook.warehouse.layouts import (
    BASE_TABLES,
    CORRECTIONS,
    HOLDER_MERGES,
    HOLDERS,
    ISSUERS,
    LOAD_RUNS,
    MARKETS,
    POSITIONS,
    RECORDS,
    REJECTED_BARS,
    REJECTED_DISCLOSURES,
    STOCKS,
    UPDATE_LOG,
    TableSpec,
)
from shortbook.warehouse.store import Warehouse
from shortbook.warehouse.table import create_typed_row_df

# Write holders before the records that reference them, and prices before issuers, because only unknown
# issuers get a price backfill. Positions go last: their latest date is the watermark for the next run.
WRITE_ORDER = ((HOLDERS, MARKETS), (RECORDS, STOCKS), (ISSUERS,), (POSITIONS,))

# Label for rows imported from a legacy store.
IMPORTED_LABEL = "taken-over"

AfterWriteHook = Callable[[Sequence[TableSpec]], None]


class AlreadyLoadedError(ValueError):
    """Raised when an initial load would add dates to a warehouse that has already completed one."""


class UnfinishedLoadError(ValueError):
    """Raised when a job cannot start because an interrupted load left the tables inconsistent."""


class _LoadRun(NamedTuple):
    """The parameters of a load, recorded in `load_runs` before any base table is written."""

    end: date
    is_first: bool = False
    prefix_rule: bool = False

    def plan(self, feeds: Feeds, warehouse: Warehouse, market: Market) -> Load:
        stored = snapshot_stored_tables(warehouse)
        if self.is_first:
            return InitialLoad(feeds, self.end, stored, self.prefix_rule, market)
        return WarehouseUpdate(feeds, self.end, stored, market=market)


def init_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Open the warehouse in `warehouse_dir`, creating any of its six base tables that are missing."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.create_tables()
    return warehouse


def import_exported_tables(
    feeds: Feeds, warehouse: Warehouse, specs: Sequence[TableSpec] = EXPORTED_TABLES
) -> None:
    """Import tables exported from a legacy store, preserving IDs and timestamps. Non-empty targets are skipped."""

    def import_table(spec: TableSpec) -> None:
        if warehouse[spec].read().isEmpty():
            warehouse[spec].append(read_exported_table(feeds, spec), IMPORTED_LABEL)

    run_concurrently(feeds.spark, *(partial(import_table, spec) for spec in specs))


def initial_load(
    feeds: Feeds,
    warehouse_dir: str,
    end: date,
    *,
    market: Market = DEFAULT_MARKET,
    strict: bool = False,
    prefix_rule: bool = True,
    after_write: AfterWriteHook | None = None,
) -> Warehouse:
    """Build all seven tables from the start of the `market`'s history through `end`.

    Invalid rows are quarantined with a reason; a `strict` run fails instead, before writing
    any rows. `after_write` is called with each group of base tables once it is written.
    """
    warehouse = init_warehouse(feeds.spark, warehouse_dir)
    watermark = warehouse.mark()
    if watermark and watermark < end:
        raise AlreadyLoadedError(
            f"{warehouse_dir} is already loaded through {watermark}; update it instead"
        )
    _resume_and_load(
        _LoadRun(end, is_first=True, prefix_rule=prefix_rule),
        feeds,
        warehouse,
        market,
        strict,
        after_write,
    )
    rebuild_statistics(warehouse)
    return warehouse


def incremental_load(
    feeds: Feeds,
    warehouse_dir: str,
    end: date,
    *,
    market: Market = DEFAULT_MARKET,
    strict: bool = False,
    all_statistics: bool = True,
    after_write: AfterWriteHook | None = None,
) -> Warehouse:
    """Append the dates after the watermark through `end`, log the run in `update_log`, and rebuild the statistics.

    Stored rows never change: late-arriving disclosures are counted and quarantined. If `end` is not
    after the watermark, only the statistics are rebuilt. With `all_statistics=False`, statistics are
    computed for the new dates only, and only the last stored date of each panel is read.
    """
    warehouse = init_warehouse(feeds.spark, warehouse_dir)
    _resume_and_load(_LoadRun(end), feeds, warehouse, market, strict, after_write)
    (rebuild_statistics if all_statistics else restate_statistics)(warehouse)
    warehouse.tidy()
    return warehouse


def snapshot_stored_tables(warehouse: Warehouse) -> StoredTables:
    """Snapshot the tables that a load reads, isolating it from its own writes."""
    tables = (
        warehouse[spec].as_of_now()
        for spec in (*BASE_TABLES, REJECTED_BARS, HOLDER_MERGES)
    )
    return {table.layout: table for table in tables if table.exists()}


def _find_interrupted_run(
    warehouse: Warehouse, watermark: date | None
) -> _LoadRun | None:
    """Return the latest recorded run if the watermark has not reached its end date, otherwise None."""
    latest_run = (
        warehouse[LOAD_RUNS]
        .read()
        .select(*_LoadRun._fields)
        .orderBy(desc("end"))
        .first()
    )
    return (
        _LoadRun(*latest_run)
        if latest_run and (watermark is None or watermark < latest_run.end)
        else None
    )


def require_load_finished(warehouse: Warehouse) -> None:
    """Raise `UnfinishedLoadError` if the last load was interrupted.

    A load that found no holders produces no position panel and does not count as interrupted.
    """
    if (
        _find_interrupted_run(warehouse, warehouse.mark())
        and not warehouse[HOLDERS].read().isEmpty()
    ):
        raise UnfinishedLoadError(
            f"a load of {warehouse.root} has stopped; run it again first"
        )


def _resume_and_load(
    run: _LoadRun,
    feeds: Feeds,
    warehouse: Warehouse,
    market: Market,
    strict: bool,
    after_write: AfterWriteHook | None,
) -> None:
    """Resume any interrupted run, then load the remaining dates.

    The resumed run keeps its original parameters because some tables may already reach its end date.
    """
    watermark = warehouse.mark()
    if watermark and run.end <= watermark:
        return
    interrupted_run = _find_interrupted_run(warehouse, watermark)
    for current_run in (
        [interrupted_run, _LoadRun(run.end)] if interrupted_run else [run]
    ):
        if not Period(market.history_start, current_run.end).after(watermark).is_empty:
            with scratch_scope(warehouse.spark):
                _append_all(
                    current_run,
                    current_run.plan(feeds, warehouse, market),
                    warehouse,
                    strict,
                    after_write,
                )
            watermark = current_run.end


def derive_additions(
    load: Load, run_time: datetime
) -> tuple[dict[TableSpec, DataFrame], dict[TableSpec, DataFrame]]:
    """Return the rows to append by base table, and the rejected files, calls and bars by quarantine table."""
    positions, holders, issuers, stocks, markets = run_concurrently(
        load.feeds.spark,
        lambda: explode_spans_to_days(load.new_spans),
        lambda: load.new_holders,
        lambda: load.new_issuers,
        lambda: _exclude_quarantined_bars(
            load.extended_stocks.unionByName(load.backfilled_stocks), STOCKS, load
        ),
        lambda: _exclude_quarantined_bars(load.new_markets, MARKETS, load),
    )
    additions = {
        RECORDS: add_update_time(load.new_records, run_time),
        HOLDERS: add_update_time(holders, run_time),
        POSITIONS: positions,
        ISSUERS: add_update_time(issuers, run_time),
        STOCKS: filter_valid_bars(stocks),
        MARKETS: filter_valid_bars(markets),
    }
    return additions, {
        **load.feeds.refused,
        REJECTED_BARS: collect_rejected_bars({STOCKS: stocks, MARKETS: markets}),
    }


def append_tables(
    warehouse: Warehouse,
    additions: dict[TableSpec, DataFrame],
    table_groups: Sequence[Sequence[TableSpec]],
    after_write: AfterWriteHook | None = None,
) -> None:
    """Append to each group of tables in order, writing the tables within a group concurrently."""
    for specs in table_groups:
        run_concurrently(
            warehouse.spark,
            *(partial(warehouse[spec].append, additions[spec]) for spec in specs),
        )
        if after_write:
            after_write(specs)


def _append_all(
    run: _LoadRun,
    load: Load,
    warehouse: Warehouse,
    strict: bool,
    after_write: AfterWriteHook | None,
) -> None:
    spark = warehouse.spark
    run_time = datetime.now()
    label = load.window.label
    (additions, rejected), _ = run_concurrently(
        spark, partial(derive_additions, load, run_time), lambda: load.feed_days
    )
    if strict:
        require_no_rejected_rows({REJECTED_DISCLOSURES: load.rejected, **rejected})
    added = require_valid({**additions, POSITIONS: load.new_spans})

    run_concurrently(
        spark,
        partial(set_aside_once, load, warehouse),
        partial(_log_run_metrics, run, load, warehouse, added),
        lambda: warehouse.log(CORRECTIONS, load.corrections, label),
        lambda: warehouse.log(
            LOAD_RUNS,
            create_typed_row_df(
                spark, LOAD_RUNS, **run._asdict(), update_time=run_time
            ),
            label,
        ),
        *(partial(warehouse.log_new, spec, df) for spec, df in rejected.items()),
    )
    append_tables(warehouse, additions, WRITE_ORDER, after_write)


def _exclude_quarantined_bars(
    bars: DataFrame, spec: TableSpec, load: Load
) -> DataFrame:
    """Drop the bars that an interrupted run has already quarantined for this price table."""
    quarantined_bars = filter_after_watermark(
        load.stored(REJECTED_BARS), load.mark
    ).filter(col("table_name") == spec.name)
    return materialize(
        bars.join(quarantined_bars, list(BAR_KEY), "left_anti"), spec.name
    )


def _log_run_metrics(
    run: _LoadRun, load: Load, warehouse: Warehouse, added: dict[str, int]
) -> None:
    """Log the run's input metrics and the row counts it will append. A resumed run keeps the original values."""
    unmapped_count = count_unmapped_securities(load.lookups)
    label = load.window.label
    warehouse.report(label, {"unmapped_isins": unmapped_count})
    if run.is_first:
        return
    count_columns = "fetched_rows", "rejected_rows", "repaired_rows"
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]
    metrics_df = create_typed_row_df(
        warehouse.spark,
        UPDATE_LOG,
        end_date=run.end,
        positions_mark=load.mark,
        stocks_mark=load.stocks_mark,
        seed_positions=load.snapshot.count(),
        seed_stocks=load.stocks_snapshot.count(),
        **{f"added_{table}": count for table, count in added.items()},
        **load.feed_days.filter(load.window.covers("date"))
        .agg(*sum_exprs)
        .first()
        .asDict(),
        unmapped_isins=unmapped_count,
    )
    warehouse.log(UPDATE_LOG, metrics_df, label)
