"""Access to the warehouse tables stored under a common root directory."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from shortbook.operators.joins import union_all
from shortbook.session import run_concurrently
from shortbook.warehouse.layouts import (
    ALL_TABLES,
    BASE_TABLES,
    LOG_TABLES,
    POSITIONS,
    RUN_MEASURES,
    TableSpec,
)
from shortbook.warehouse.table import Table, create_single_row_df

logger = logging.getLogger(__name__)

# Columns summed for the summary's control total; a table has at most one of them.
SUMMED_COLUMNS = ("position", "adj_close", "num_holder")


def _conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in spec.schema
        if field.nullable and field.name not in df.columns
    }
    return df.withColumns(missing_columns).select(*spec.schema.names)


class Warehouse:
    """The tables under `root`, accessed by table spec: `warehouse[POSITIONS].read()`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._opened: dict[TableSpec, Table] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        return self._opened.setdefault(spec, Table(self.spark, self.root, spec))

    def tidy(self) -> None:
        """Run incremental compaction (`Table.tidy`) on every table opened through this instance."""
        run_concurrently(
            self.spark, *(table.tidy for table in list(self._opened.values()))
        )

    def create_tables(self) -> None:
        """Create any missing base tables, leaving existing ones unchanged."""
        run_concurrently(self.spark, *(self[spec].create for spec in BASE_TABLES))

    def mark(self) -> date | None:
        """Return the warehouse's high-water mark: the latest date loaded into the position panel."""
        return self[POSITIONS].last_day()

    def log(self, spec: TableSpec, df: DataFrame, run_id: str) -> None:
        """Append to a log table once per `run_id`. Extra columns are dropped and missing nullable ones set to null."""
        self[spec].append(_conform_to_schema(df, spec), label=run_id)

    def log_new(self, spec: TableSpec, df: DataFrame) -> None:
        """Like `log`, for rows earlier runs may have logged. Append only occurrences beyond those already stored."""
        table = self[spec]
        df = _conform_to_schema(df, spec)
        table.append(df.exceptAll(table.read()) if table.exists() else df)

    def report(self, run_id: str, metrics: Mapping[str, float | None]) -> None:
        """Write a run's metrics to `run_measures` and the Python log."""
        logger.info("%s: %s", run_id, dict(metrics))
        metrics_df = create_single_row_df(
            self.spark,
            run=run_id,
            **{name: lit(value).cast("double") for name, value in metrics.items()}
        )
        self.log(
            RUN_MEASURES,
            metrics_df.unpivot("run", None, "measure", "value"),
            "-".join((run_id, *metrics)),
        )

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name, for use in `spark.sql`."""
        for spec in (*ALL_TABLES, *LOG_TABLES):
            self[spec].read().createOrReplaceTempView(spec.name)

    def summary(
        self, specs: Sequence[TableSpec] = ALL_TABLES, with_tickers: bool = False
    ) -> DataFrame:
        """Return one row per table with its current row count, date range and control total."""
        summary_df = union_all(
            run_concurrently(
                self.spark, *(partial(self._summary_of, spec) for spec in specs)
            )
        )
        return (
            summary_df
            if with_tickers
            else summary_df.drop("ticker_count", "lowest_ticker")
        )

    def _summary_of(self, spec: TableSpec) -> DataFrame:
        columns = spec.schema.names
        date_col = col("date") if "date" in columns else lit(None).cast("date")
        value_col = next(
            (col(name) for name in SUMMED_COLUMNS if name in columns), lit(None)
        )
        ticker_col = col("ticker") if "ticker" in columns else lit(None).cast("string")
        df = self[spec].read()
        return df.agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.sum(value_col.cast("double")).alias("value_sum"),
            count_distinct(ticker_col).alias("ticker_count"),
            F.min(ticker_col).alias("lowest_ticker"),
        )
