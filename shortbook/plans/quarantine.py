"""Separate loadable rows from rows that must be quarantined."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shortbook.functions.names import name_keys
from shortbook.operators.cleaning import (
    RAW_COLUMNS,
    filter_disclosures_by_period,
    is_valid,
    parse_disclosures_in_period,
    get_rejected_disclosures,
)
from shortbook.operators.joins import anti_join_stored, union_all
from shortbook.period import Period
from shortbook.plans.derivation import Load
from shortbook.session import run_concurrently
from shortbook.warehouse.constraints import ConstraintViolation
from shortbook.warehouse.layouts import (
    CORRECTIONS,
    FEED_DAYS,
    LATE_DISCLOSURES,
    RECORDS,
    REJECTED_DISCLOSURES,
    WAITING_DISCLOSURES,
    TableSpec,
)
from shortbook.warehouse.store import Warehouse


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep the bars with a non-null adjusted close, which both price tables require."""
    return bars.filter(col("adj_close").isNotNull())


def collect_rejected_bars(bars_by_table: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Union the bars with a null adjusted close, tagged with their target `table_name` and a `reason`."""
    return union_all(
        bars.filter(col("adj_close").isNull()).withColumns(
            {"table_name": lit(spec.name), "reason": lit("adj_close")}
        )
        for spec, bars in bars_by_table.items()
    )


def require_no_rejected_rows(quarantined: Mapping[TableSpec, DataFrame]) -> None:
    """Raise `ConstraintViolation`, with counts per table and reason, if any of the DataFrames is non-empty."""
    reasons = union_all(
        df.select(lit(spec.name).alias("table"), "reason")
        for spec, df in quarantined.items()
    )
    counts = {
        (table, reason): count
        for table, reason, count in reasons.groupBy("table", "reason").count().collect()
    }
    if counts:
        raise ConstraintViolation(counts)


def filter_future_disclosures(raw_df: DataFrame, end: date) -> DataFrame:
    """Return the valid raw rows dated after `end`, which are deferred to a later run."""
    return (
        filter_disclosures_by_period(raw_df, Period(end + timedelta(days=1), date.max))
        .filter(is_valid())
        .select(*RAW_COLUMNS)
    )


def _exclude_loaded_records(late_df: DataFrame, records: DataFrame) -> DataFrame:
    """Drop the parsed rows already in `records`. Holders are joined on the name prefix, which resolution never changes."""
    late_df, records = (
        df.withColumns(name_keys("holder")) for df in (late_df, records)
    )
    return anti_join_stored(
        late_df, records, ["cut_name", "issuer", "isin", "position", "date"]
    )


def set_aside_once(load: Load, warehouse: Warehouse) -> None:
    """Idempotently quarantine invalid, late and future-dated disclosures from a feed that may overlap earlier runs.

    All valid rows up to the watermark are counted as late. However, only dates whose counts or
    checksum changed since the last run are reprocessed, and only rows that have not already been
    loaded or quarantined are written.
    """
    changed_dates = {
        row.date
        for row in load.feed_days.subtract(warehouse[FEED_DAYS].read())
        .select("date")
        .collect()
    }
    non_null_dates = sorted(changed_dates - {None})
    late_dates = [day for day in non_null_dates if load.mark and day <= load.mark]

    def get_disclosures_for_dates(dates: list[date]) -> DataFrame:
        return load.disclosures.filter(
            expr(f"datum IN ({', '.join(repr(day.isoformat()) for day in dates)})")
        )

    def report_late_count() -> None:
        daily_counts = load.feed_days.filter(col("date") <= load.mark)
        late_count = daily_counts.agg(
            F.sum(col("fetched_rows") - col("rejected_rows"))
        ).first()[0]
        warehouse.report(load.window.label, {"late_disclosures": late_count or 0})

    quarantined = {}
    if changed_dates:
        quarantined[REJECTED_DISCLOSURES] = (
            load.rejected
            if None in changed_dates
            else get_rejected_disclosures(get_disclosures_for_dates(non_null_dates))
        )
    if late_dates:
        late_df = parse_disclosures_in_period(
            get_disclosures_for_dates(late_dates), load.window.before
        )
        quarantined[LATE_DISCLOSURES] = _exclude_loaded_records(
            late_df, load.stored(RECORDS, since=late_dates[0])
        )
    if future_dates := [day for day in non_null_dates if day > load.end]:
        quarantined[WAITING_DISCLOSURES] = filter_future_disclosures(
            get_disclosures_for_dates(future_dates), load.end
        )
    jobs = [partial(warehouse.log_new, spec, df) for spec, df in quarantined.items()]
    run_concurrently(
        warehouse.spark, *jobs, *([report_late_count] if load.mark else [])
    )
    warehouse[FEED_DAYS].replace(load.feed_days)


def log_cleaning(load: Load, warehouse: Warehouse, run: str | None = None) -> None:
    """Log corrections and quarantine invalid and late disclosures. Assumes each row is delivered only once."""
    run = run or load.window.label

    def quarantine_late_disclosures() -> None:
        if load.mark:
            warehouse.log(LATE_DISCLOSURES, load.late, run)
            warehouse.report(
                run,
                {
                    "late_disclosures": warehouse[LATE_DISCLOSURES]
                    .read_labelled(run)
                    .count()
                },
            )

    run_concurrently(
        warehouse.spark,
        partial(warehouse.log, REJECTED_DISCLOSURES, load.rejected, run),
        lambda: warehouse.log(CORRECTIONS, load.corrections, run),
        quarantine_late_disclosures,
    )
