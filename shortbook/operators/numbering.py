"""Consecutive row numbers in sort order, without moving all rows to a single partition."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shortbook.operators.joins import skew_aware_join
from shortbook.scratch import materialize


def add_sequential_ids(
    df: DataFrame, order_by: Sequence[str | Column], id_column: str, last: int = 0
) -> DataFrame:
    """Prepend `id_column` with consecutive IDs in the given sort order, starting at `last` + 1.

    Rows are numbered within each partition of a distributed sort. The result is materialized so that
    task retries cannot change it, and each partition's IDs are then offset by the row count of the
    preceding partitions. Only one row per partition is collected to the driver.
    """
    index_columns = {
        "_partition": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(index_columns), id_column, compression="zstd"
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_slot"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = last + 1 - min_row_id
        last += row_count
    offset = get(
        expr(f"array({', '.join(f'{value}L' for value in offsets)})"), "_partition"
    )
    return sorted_df.select((col("_slot") + offset).alias(id_column), *df.columns)


def add_group_row_numbers(
    df: DataFrame, group_column: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add `place`, the zero-based row number within each group, and `group_size`.

    Unlike a window function, this distributes a large group across many tasks.
    """
    numbered = add_sequential_ids(df, [group_column, *order_by], "place")
    group_stats = numbered.groupBy(group_column).agg(
        F.min("place").alias("_first"), count("*").alias("group_size")
    )
    joined = skew_aware_join(numbered, materialize(group_stats, "groups"), group_column)
    return joined.withColumn("place", col("place") - col("_first")).drop("_first")


def add_update_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add `update_time`, the wall-clock time of the run that writes the rows."""
    return df.withColumn("update_time", lit(run_time.isoformat()).cast("timestamp_ntz"))
