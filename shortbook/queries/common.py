"""Default dates and shared setup helpers for the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shortbook.plans.derivation import InitialLoad, IncrementalLoad
from shortbook.plans.inputs import Feeds, read_exported_table
from shortbook.plans.loads import import_exported_tables
from shortbook.scratch import new_scratch_path
from shortbook.warehouse.layouts import TableSpec
from shortbook.warehouse.store import Warehouse

# The reporting end date, the end dates of the two preceding loads, and the start of the models' holdout period.
REPORT_END = date(2013, 12, 31)
INITIAL_LOAD_END = date(2012, 12, 30)
MIDYEAR_END = date(2013, 6, 30)
HOLDOUT_START = date(2013, 7, 1)


def build_initial_load(spark: SparkSession, data_dir: str, end: date) -> InitialLoad:
    """Plan a full-history load of the feeds in `data_dir` through `end`."""
    return InitialLoad(Feeds.in_folder(spark, data_dir), end)


def build_incremental_load(
    spark: SparkSession, data_dir: str, end: date, *exported_specs: TableSpec
) -> IncrementalLoad:
    """Plan an incremental load on top of the given exported tables in `data_dir`."""
    feeds = Feeds.in_folder(spark, data_dir)
    return IncrementalLoad(
        feeds, end, {spec: read_exported_table(feeds, spec) for spec in exported_specs}
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory, for queries that persist their results."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_warehouse_from_exports(
    spark: SparkSession, data_dir: str, *exported_specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse with copies of the given exported tables, leaving `data_dir` unmodified."""
    warehouse = create_scratch_warehouse(spark)
    import_exported_tables(Feeds.in_folder(spark, data_dir), warehouse, exported_specs)
    return warehouse


def append_and_read_back(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, run_label: str
) -> DataFrame:
    """Append `df` to a table and read back only the appended rows."""
    warehouse[spec].append(df, run_label)
    return warehouse[spec].read_labelled(run_label)
