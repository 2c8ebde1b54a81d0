"""Data quality reports on invalid, missing or inconsistent data in the feeds and stored tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    last_day,
    lead,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    trim,
    upper,
    when,
)

from shortbook.functions.dates import month_start
from shortbook.functions.isin import ISIN_LENGTH, isin_status
from shortbook.functions.names import name_stem
from shortbook.functions.numbers import TOLERANCE, differs, nan_to_null, snap_to_zero
from shortbook.operators.cleaning import build_failure_conditions, is_blank
from shortbook.operators.issuers import lookup_tickers, add_pricing_status
from shortbook.operators.joins import union_all, with_group_aggregates
from shortbook.operators.positions import (
    FLAG_COLUMNS,
    PANEL_KEY,
    series_window,
    compare_panels,
    span_days,
    split_by_month,
)
from shortbook.operators.prices import BAR_KEY, ticker_window
from shortbook.scratch import materialize
from shortbook.warehouse.constraints import constraint_violations, is_not_flag

PRICING_STATUSES = ("unmapped", "unpriced", "priced")


def count_feed_violations(
    disclosures: DataFrame,
    price_bars: DataFrame,
    index_bars: DataFrame,
    stored_stocks: DataFrame,
    stored_positions: DataFrame,
) -> DataFrame:
    """Count the rows of each raw feed that would violate each warehouse constraint."""
    missing_close_checks = {"adj_close": nan_to_null(col("adj_close")).isNull()}
    invalid_flag_checks = {flag: is_not_flag(flag) for flag in FLAG_COLUMNS}
    return union_all(
        [
            constraint_violations(
                disclosures, "disclosures", build_failure_conditions()
            ),
            constraint_violations(
                price_bars, "price_bars", missing_close_checks, ["symbol", "bar_date"]
            ),
            constraint_violations(
                index_bars, "index_bars", missing_close_checks, ["symbol", "bar_date"]
            ),
            constraint_violations(
                stored_stocks,
                "stored_stocks",
                missing_close_checks,
                ["ticker", "bar_date"],
            ),
            constraint_violations(
                stored_positions,
                "stored_positions",
                invalid_flag_checks,
                ["holder", "isin", "position_date"],
            ),
        ]
    )


def _summarize_integrity_rule(
    rule: str, values: DataFrame, is_violation: Column
) -> DataFrame:
    return values.agg(
        lit(rule).alias("rule"),
        count("*").alias("checked_values"),
        count_if(is_violation).alias("violations"),
    )


def _value_counts(values: DataFrame, count_column: str) -> DataFrame:
    return (
        values.toDF("value")
        .dropna()
        .groupBy("value")
        .agg(count("*").alias(count_column))
    )


def _check_foreign_key(
    rule: str, foreign_keys: DataFrame, referenced_keys: DataFrame
) -> DataFrame:
    joined = _value_counts(foreign_keys, "uses").join(
        _value_counts(referenced_keys, "targets"), "value", "left"
    )
    return _summarize_integrity_rule(rule, joined, col("targets").isNull())


def _check_uniqueness(rule: str, values: DataFrame) -> DataFrame:
    return _summarize_integrity_rule(
        rule, _value_counts(values, "uses"), col("uses") > 1
    )


def count_integrity_violations(
    holders: DataFrame, issuers: DataFrame, positions: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Count the distinct values checked and the violations for each undeclared foreign key or uniqueness rule."""
    return union_all(
        [
            _check_foreign_key(
                "position_holder",
                positions.select("holder"),
                holders.select("org_name"),
            ),
            _check_foreign_key(
                "position_isin", positions.select("isin"), issuers.select("isin")
            ),
            _check_foreign_key(
                "issuer_ticker", issuers.select("ticker"), stocks.select("ticker")
            ),
            _check_foreign_key(
                "stock_ticker", stocks.select("ticker"), issuers.select("ticker")
            ),
            _check_uniqueness("issuer_twice", issuers.select("isin")),
            _check_uniqueness("holder_twice", holders.select("clr_name")),
        ]
    )


def validate_isins(raw_records: DataFrame) -> DataFrame:
    """Return each distinct non-blank raw ISIN with its validation `status` and row count."""
    isins = (
        raw_records.filter(~is_blank("isin"))
        .groupBy("isin")
        .agg(count("*").alias("row_count"))
    )
    return isins.select("isin", isin_status(col("isin")).alias("status"), "row_count")


def suggest_isin_repairs(isin_statuses: DataFrame) -> DataFrame:
    """Suggest the most likely valid ISIN, or null, for each invalid ISIN reported by `validate_isins`.

    A match after trimming and uppercasing is preferred; otherwise one character may be wrong or missing.
    Ties go to the most frequently disclosed candidate. To avoid pairwise comparison, the join key is
    the ISIN with the character at `place` deleted, where 0 means no deletion.
    """
    isin_statuses = materialize(isin_statuses, "isins")
    isin = col("isin")
    normalized_isin = upper(trim("isin"))
    char_index = col("place")
    exploded = isin_statuses.withColumn(
        "place", explode(sequence(lit(0), lit(ISIN_LENGTH)))
    )

    def build_deletion_key(text: Column) -> Column:
        should_delete = (char_index > 0) & (length(text) == ISIN_LENGTH)
        return (
            when(should_delete, overlay(text, lit(""), char_index, 1))
            .otherwise(text)
            .alias("rest")
        )

    valid_by_key = exploded.filter(col("status") == "valid").groupBy(
        "place", build_deletion_key(isin)
    )
    candidates = valid_by_key.agg(
        F.min(struct(char_index > 0, -col("row_count"), isin)).alias("candidate")
    )
    return (
        exploded.filter(col("status") != "valid")
        .select("*", build_deletion_key(normalized_isin))
        .join(candidates, ["place", "rest"], "left")
        .groupBy("isin", "status", "row_count")
        .agg(F.min("candidate")["isin"].alias("suggested_isin"))
    )


def compute_ticker_coverage(
    records: DataFrame, directory: DataFrame, bars: DataFrame
) -> DataFrame:
    """Count unmapped, unpriced and priced securities and their records, including statuses with zero counts."""
    securities = add_pricing_status(
        lookup_tickers(records.groupBy("isin").count(), directory), bars
    )

    def count_by_status(status: str) -> Column:
        record_counts = when(col("status") == status, col("count"))
        return struct(
            lit(status).alias("status"),
            count(record_counts).alias("isin_count"),
            coalesce(F.sum(record_counts), lit(0)).alias("record_count"),
        )

    return securities.agg(
        array(*map(count_by_status, PRICING_STATUSES)).alias("tallies")
    ).select(inline("tallies"))


def find_price_gaps(stocks: DataFrame) -> DataFrame:
    """Find runs of consecutive trading days with no close per ticker. `ongoing` gaps extend to the end of the panel."""
    running_close_count = count("close").over(
        ticker_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    is_last = lead("date").over(ticker_window()).isNull()
    return (
        stocks.withColumns({"run": running_close_count, "is_last": is_last})
        .filter(col("close").isNull())
        .groupBy("ticker", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("gap_days"),
            bool_or("is_last").alias("ongoing"),
        )
        .drop("run")
    )


def find_price_spikes(prices: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find bars whose adjusted close is at least `factor` times both neighbours', likely quoted in cents instead of euros.

    Bars without a positive adjusted close are neither reported nor used as neighbours.
    """
    offset_fns = {"previous_close": lag, "next_close": lead}
    return (
        prices.filter(col("adj_close") > 0)
        .select(*BAR_KEY, "adj_close")
        .withColumns(
            {
                name: offset_fn("adj_close").over(ticker_window())
                for name, offset_fn in offset_fns.items()
            }
        )
        .dropna()
        .filter(col("adj_close") >= factor * greatest(*offset_fns))
    )


def find_ticker_mismatches(
    listed_directory: DataFrame, response_directory: DataFrame
) -> DataFrame:
    """Find securities present in both directories whose tickers differ, including those null on only one side."""
    sides = [
        directory.select(
            "isin",
            col("ticker").alias(f"{prefix}_ticker"),
            col("name").alias(f"{prefix}_name"),
        )
        for prefix, directory in (
            ("listed", listed_directory),
            ("answered", response_directory),
        )
    ]
    return (
        sides[0]
        .join(sides[1], "isin")
        .filter(~col("listed_ticker").eqNullSafe(col("answered_ticker")))
    )


def find_suspicious_name_merges(
    name_map: DataFrame, max_typo_edits: int = 2
) -> DataFrame:
    """Find names that the prefix rule merges into a name more than `max_typo_edits` edits away, ignoring legal forms.

    `name_map` comes from an initial load. Each output row is a name that would otherwise have been a
    separate holder, with the total row count of all its spellings.
    """
    merged = name_map.filter(col("key_name") != col("resolved_name"))
    edit_distance = levenshtein(
        name_stem(col("key_name")), name_stem(col("resolved_name"))
    )
    return (
        merged.groupBy("key_name", "resolved_name")
        .agg(F.sum("row_count").alias("row_count"), edit_distance.alias("edits"))
        .filter(col("edits") > max_typo_edits)
        .withColumnsRenamed({"key_name": "merged_name", "resolved_name": "final_name"})
    )


def build_issuer_name_history(records: DataFrame) -> DataFrame:
    """Return each security's disclosed issuer names with their date ranges. `is_main` marks the most frequent name."""
    names = records.groupBy("isin", "issuer").agg(
        count("*").alias("record_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    names = materialize(names, "issuer-names")
    main_name = F.min(struct(-col("record_count"), "issuer"))["issuer"].alias("main")
    return (
        with_group_aggregates(names, "isin", main_name)
        .withColumn("is_main", col("issuer") == col("main"))
        .drop("main")
    )


def find_same_day_conflicts(records: DataFrame) -> DataFrame:
    """Find days on which a holder reported conflicting positions in a security. The panel hides these by averaging."""
    position_counts = records.groupBy(*PANEL_KEY, "position").agg(
        count("*").alias("records")
    )
    daily_stats = position_counts.groupBy(*PANEL_KEY).agg(
        F.sum("records").alias("record_count"),
        count("*").alias("value_count"),
        F.min("position").alias("min_position"),
        F.max("position").alias("max_position"),
        snap_to_zero(F.sum(col("position") * col("records")) / F.sum("records")).alias(
            "mean_position"
        ),
    )
    return daily_stats.filter(col("value_count") > 1)


def find_position_spikes(observations: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find observations at least `factor` times as large as both neighbours, likely unit errors such as 49 for 0.49."""
    max_neighbour = greatest("previous_position", "next_position")
    return (
        observations.select(*PANEL_KEY, "position", "previous_position")
        .withColumn("next_position", lead("position").over(series_window()))
        .dropna()
        .filter(
            (max_neighbour > 0)
            & (col("position") >= factor * max_neighbour - TOLERANCE)
        )
    )


def summarize_arrival_delays(arrivals: DataFrame) -> DataFrame:
    """Summarize arrival delays per month and count the late-arriving records that a month-end update would miss.

    The quantiles are exact: they are computed from a histogram with one bucket per whole day of delay.
    """
    delay = datediff("arrived_on", "date").alias("delay")
    histogram = arrivals.groupBy(month_start("date").alias("month"), delay).agg(
        count("*").alias("records"),
        count_if(col("arrived_on") > last_day("date")).alias("missed"),
    )
    month_window = Window.partitionBy("month")
    window_totals = {
        "up_to": F.sum("records").over(month_window.orderBy("delay")),
        "total": F.sum("records").over(month_window),
    }

    def delay_percentile(percent: int) -> Column:
        return F.min(when(col("up_to") * 100 >= col("total") * percent, col("delay")))

    return (
        histogram.withColumns(window_totals)
        .groupBy("month")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("missed").alias("missed_count"),
            delay_percentile(50).alias("median_delay"),
            delay_percentile(95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def reconcile_panels(
    full_panel: DataFrame,
    split_panel: DataFrame,
    end: date,
    num_partitions: int | None = None,
) -> DataFrame:
    """Count the daily rows per month that match, differ, or exist in only one of two panels.

    Both panels are given as spans. If they are co-partitioned by series, pass `num_partitions` to avoid a shuffle.
    """
    full_position = col("position")
    split_position = col("old_position")
    shared_days = when(
        full_position.isNotNull() & split_position.isNotNull(), span_days()
    ).otherwise(0)
    flag_mismatch_days = least(
        col("flags_differ_on").eqNullSafe(col("date")).cast("int"), shared_days
    )
    mismatch_days = when(differs(full_position, split_position), shared_days).otherwise(
        flag_mismatch_days
    )
    return (
        split_by_month(compare_panels(split_panel, full_panel, end, num_partitions))
        .groupBy("month")
        .agg(
            F.sum(when(split_position.isNull(), span_days()).otherwise(0)).alias(
                "only_full"
            ),
            F.sum(when(full_position.isNull(), span_days()).otherwise(0)).alias(
                "only_split"
            ),
            F.sum(mismatch_days).alias("different"),
            F.sum(shared_days - mismatch_days).alias("matching"),
        )
    )
