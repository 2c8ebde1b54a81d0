"""Salting for skewed keys: number the rows that share a key so that hash partitioning spreads them evenly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shortbook.operators.joins import skew_aware_join
from shortbook.operators.numbering import add_group_row_numbers
from shortbook.scratch import materialize


def with_duplicate_index(
    df: DataFrame, hot_keys: DataFrame, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Add `twin`, a zero-based row number within each `key` in `hot_keys`. It is null for all other rows.

    Hash functions skip nulls, so salting a key with `twin` redistributes only the hot-key rows. Only those are
    materialized and sorted, by `order_by` and then by a persisted row id, which spreads identical rows across
    tasks and is stable across task retries. Keys must not be null.
    """
    if hot_keys.isEmpty():
        return df.withColumn("twin", lit(None).cast("long"))
    keys = materialize(hot_keys.select("key"), "crowded-keys")
    hot_rows = skew_aware_join(df, keys, "key", "left_semi").withColumn(
        "serial", monotonically_increasing_id()
    )
    numbered = add_group_row_numbers(
        materialize(hot_rows, "twins"), "key", [*order_by, "serial"]
    )
    salted = numbered.select(*df.columns, col("place").alias("twin"))
    return salted.unionByName(
        skew_aware_join(df, keys, "key", "left_anti"), allowMissingColumns=True
    )
