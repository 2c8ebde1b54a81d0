"""Queries that clean raw disclosures and build the holder dimension."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shortbook.functions.names import name_keys
from shortbook.operators import cleaning
from shortbook.operators.holders import select_raw_names, count_raw_spellings
from shortbook.operators.numbering import add_update_time
from shortbook.period import HISTORY_START
from shortbook.plans.extracts import extract_disclosures
from shortbook.plans.quarantine import log_cleaning, require_no_rejected_rows
from shortbook.queries.common import (
    REPORT_END,
    append_and_read_back,
    create_warehouse_from_exports,
    build_initial_load,
    create_scratch_warehouse,
    build_incremental_load,
)
from shortbook.scratch import new_scratch_path
from shortbook.session import run_concurrently
from shortbook.sources.csv_files import land_files, read_disclosures, scan_disclosures
from shortbook.sources.feeds import read_feed
from shortbook.warehouse.layouts import (
    CORRECTIONS,
    HOLDERS,
    POSITIONS,
    REJECTED_DISCLOSURES,
    REJECTED_FILES,
)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archived downloads to CSV files and read them into one raw table, quarantining malformed input."""
    download_dir = new_scratch_path(spark, "downloads")
    land_files(read_feed(spark, data_dir, "disclosure_files"), download_dir)
    scan_result = scan_disclosures(spark, download_dir)
    create_scratch_warehouse(spark).log(REJECTED_FILES, scan_result.refused, "ingest")
    return scan_result.rows


def disclosures_between(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORT_END,
    end: date = HISTORY_START,
) -> DataFrame:
    """Export raw disclosures in a date range to CSV and read them back. The bounds may be in either order."""
    raw_df = read_feed(spark, data_dir, "disclosures")
    return read_disclosures(
        spark,
        extract_disclosures(
            raw_df, start, end, new_scratch_path(spark, "extracts")
        ).folder,
    )


def parse_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid disclosures into typed records with normalized holder names and repaired positions."""
    parsed_df = cleaning.parse_disclosures(read_feed(spark, data_dir, "disclosures"))
    return parsed_df.select(*cleaning.RECORD_COLUMNS, "repaired", "landed_on")


def rejected_disclosures(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid disclosures with their rejection reasons. If `strict`, fail on them instead."""
    rejected_df = cleaning.get_rejected_disclosures(
        read_feed(spark, data_dir, "disclosures")
    )
    if strict:
        require_no_rejected_rows({REJECTED_DISCLOSURES: rejected_df})
    warehouse = create_scratch_warehouse(spark)
    warehouse.log(REJECTED_DISCLOSURES, rejected_df, "check")
    return warehouse[REJECTED_DISCLOSURES].read().drop("file_id")


def holder_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw holder name with its normalized form and two match keys."""
    spellings_df = count_raw_spellings(
        select_raw_names(read_feed(spark, data_dir, "disclosures"))
    )
    return (
        spellings_df.select("raw_name", "org_name")
        .toDF("raw_name", "holder")
        .withColumns(name_keys("holder"))
    )


def holder_name_map(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Map each normalized holder name to its key-matched name and its final name after prefix matching."""
    names_df = build_initial_load(spark, data_dir, end).names.withColumnRenamed(
        "resolved_name", "final_name"
    )
    return names_df.select(
        "org_name", "clr_name", "cut_name", "row_count", "key_name", "final_name"
    )


def clean_initial(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Return the full history as typed, repaired and deduplicated records with IDs and resolved names."""
    load = build_initial_load(spark, data_dir, end)
    records_df, _ = run_concurrently(
        spark,
        lambda: load.new_records,
        partial(log_cleaning, load, create_scratch_warehouse(spark)),
    )
    return records_df


def holder_registry(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Return the initial load's canonical holder names with their IDs and match keys."""
    return build_initial_load(spark, data_dir, end).new_holders


def correction_audit(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Write an audit log of the values repaired and names remapped by the initial load."""
    load = build_initial_load(spark, data_dir, end)
    return append_and_read_back(
        create_scratch_warehouse(spark),
        CORRECTIONS,
        load.corrections,
        load.window.label,
    )


def known_holder_matches(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Classify an incremental load's names as existing holders, variants of existing holders, or new."""
    return build_incremental_load(spark, data_dir, end, HOLDERS, POSITIONS).names


def clean_update(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Return records after the high-water mark, with names resolved against the holder dimension."""
    load = build_incremental_load(spark, data_dir, end, HOLDERS, POSITIONS)
    records_df, _ = run_concurrently(
        spark,
        lambda: load.records,
        partial(log_cleaning, load, create_scratch_warehouse(spark)),
    )
    return records_df


def new_holders(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Append an incremental load's new holders to the holder dimension, continuing the ID sequence."""
    load = build_incremental_load(spark, data_dir, end, HOLDERS, POSITIONS)
    warehouse = create_warehouse_from_exports(spark, data_dir, HOLDERS)
    new_holders_df = add_update_time(load.new_holders, datetime.now())
    return append_and_read_back(
        warehouse, HOLDERS, new_holders_df, load.window.label
    ).drop("update_time")
