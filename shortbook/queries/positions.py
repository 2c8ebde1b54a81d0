"""Queries for the position panel, daily statistics and position history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from shortbook.analytics import episodes
from shortbook.operators import statistics
from shortbook.operators.cleaning import get_first_arrivals
from shortbook.operators.positions import repartition_and_explode_spans
from shortbook.plans.merges import add_statistics, merge_records
from shortbook.queries.common import (
    MIDYEAR_END,
    REPORT_END,
    append_and_read_back,
    create_warehouse_from_exports,
    build_initial_load,
    create_scratch_warehouse,
    build_incremental_load,
)
from shortbook.scratch import materialize
from shortbook.warehouse.layouts import HOLDERS, POSITIONS, STA_RECORDS, TableSpec

POSITION_HISTORY = TableSpec(
    "position_history",
    "holder string, isin string, valid_from date, valid_to date, position double, is_current boolean",
)


def position_changes(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Return the mean position for each reported day, flagged as an increase, a covering or neither."""
    return build_initial_load(spark, data_dir, end).spans.drop("valid_to")


def position_panel(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Write the daily position panel by holder and security, with increase and covering flags."""
    load = build_initial_load(spark, data_dir, end)
    return append_and_read_back(
        create_scratch_warehouse(spark),
        POSITIONS,
        repartition_and_explode_spans(load.spans),
        load.window.label,
    )


def position_panel_update(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Extend the stored position panel from its latest date and return the appended rows."""
    load = build_incremental_load(spark, data_dir, end, HOLDERS, POSITIONS)
    warehouse = create_warehouse_from_exports(spark, data_dir, POSITIONS)
    return append_and_read_back(
        warehouse,
        POSITIONS,
        repartition_and_explode_spans(load.spans),
        load.window.label,
    )


def daily_stats(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Write daily counts of active holders, shorted securities, and position increases and decreases."""
    table = create_scratch_warehouse(spark)[STA_RECORDS]
    table.replace(
        statistics.daily_stats(build_initial_load(spark, data_dir, end).spans)
    )
    return table.read()


def daily_stats_refresh(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Write daily statistics for the stored positions, then add only the incremental load's dates."""
    load = build_incremental_load(spark, data_dir, end, HOLDERS, POSITIONS)
    warehouse = create_scratch_warehouse(spark)
    add_statistics(warehouse, load.stored(POSITIONS))
    add_statistics(warehouse, load.spans)
    return warehouse[STA_RECORDS].read()


def late_disclosure_merge(
    spark: SparkSession,
    data_dir: str,
    end: date = REPORT_END,
    cutoff: date = MIDYEAR_END,
) -> DataFrame:
    """Write the panel as known at `cutoff`, merge in all later records and return the restated rows."""
    arrivals_df = materialize(
        get_first_arrivals(build_initial_load(spark, data_dir, end).resolved),
        "arrivals",
    )
    is_known_at_cutoff = greatest("date", "arrived_on") <= cutoff
    warehouse = create_scratch_warehouse(spark)
    merge_records(warehouse, arrivals_df.filter(is_known_at_cutoff), cutoff)
    return merge_records(
        warehouse, arrivals_df.filter(~is_known_at_cutoff), end, mark=cutoff
    )


def position_intervals(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Write the position history as validity intervals (SCD Type 2) instead of one row per day."""
    table = create_scratch_warehouse(spark)[POSITION_HISTORY]
    table.replace(
        episodes.build_position_intervals(
            build_initial_load(spark, data_dir, end).spans, end
        )
    )
    return table.read()


def position_episodes(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Return each short position episode, from open to close, with its duration and size."""
    return episodes.position_episodes(
        build_initial_load(spark, data_dir, end).spans, end
    )


def episode_survival(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Estimate how long short positions stay open, treating ongoing episodes as right-censored."""
    return episodes.compute_episode_survival(position_episodes(spark, data_dir, end))
