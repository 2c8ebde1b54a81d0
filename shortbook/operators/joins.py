"""Joins for data that is too skewed for Spark's built-in skew handling."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from math import ceil, inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shortbook import files
from shortbook.functions.bits import bit_mask
from shortbook.scratch import materialize

# The maximum number of narrow rows a task should sort and group in memory, and the minimum that justifies a task.
MOST_TASK_ROWS = 500_000
MIN_ROWS_PER_TASK = 2_000

# Number of buckets that a salted join spreads each key across.
NUM_SALT_BUCKETS = 32

# After removing the top N hot keys, no remaining key accounts for more than 1/N of the rows.
MAX_HOT_KEYS = 10_000

# Target number of rows per key from each side of the join in one tile.
TILE_SIZE = 256

# Maximum number of 64-bit masks in a Bloom filter, regardless of the number of keys.
SIEVE_MASKS = 1 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for repartitioning small but compute-heavy data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate a partition count for `num_rows` rows that keeps the cores busy and the partition size bounded."""
    return max(
        ceil(num_rows / MOST_TASK_ROWS),
        min(num_rows // MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism),
        1,
    )


def _estimate_decoded_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size: an 8-byte slot plus any variable-length data."""
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_decoded_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            expr("0L"),
            lambda acc, item: acc
            + _estimate_decoded_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_decoded_bytes(
            map_keys(value), ArrayType(data_type.keyType)
        )
        content_bytes = key_bytes + _estimate_decoded_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    else:
        return expr("8L")
    return coalesce(content_bytes, lit(0)) + expr("8L")


def _is_broadcastable(table: DataFrame, most_bytes: float = inf) -> bool:
    """Check whether `table` is file-backed and its decoded size is within `most_bytes` and the broadcast threshold.

    Large files are rejected on size alone. Small ones are scanned, since repeated values compress to almost nothing.
    """
    spark = table.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.match(r"\s*(-?\d+)([kmgt]?)", threshold).groups()
    limit = min(int(number) * 1024 ** " kmgt".index(unit), most_bytes)
    uris = table.inputFiles()
    if not uris or any(
        total > limit
        for total in accumulate(files.get_file_size(spark, uri) for uri in uris)
    ):
        return False
    row_bytes = sum(
        _estimate_decoded_bytes(table[field.name], field.dataType)
        for field in table.schema
    )
    return (table.coalesce(1).agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if a stored table's decoded size is small, and a sort-merge join otherwise.

    File size alone is misleading, because a daily panel compresses to many rows per byte.
    """
    return broadcast(table) if _is_broadcastable(table) else table.hint("merge")


def add_bloom_filter_flag(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str | Column]
) -> DataFrame:
    """Add `may_match` without shuffling `df`: true if the row's `key` is in `keys_df`, with some false positives.

    The Bloom filter's size is bounded. More keys only pass more false positives to the exact join that follows.
    """
    key_hash = xxhash64(*key)
    slot = pmod(key_hash, lit(SIEVE_MASKS))
    bits = reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        (bit_mask(shiftright(key_hash, shift)) for shift in (32, 40, 48)),
    )
    bloom_filter = broadcast(
        keys_df.groupBy(slot.alias("_slot")).agg(bit_or(bits).alias("_mask"))
    )
    joined = df.join(bloom_filter, slot == col("_slot"), "left")
    return joined.select(
        *df.columns, col("_mask").bitwiseAND(bits).eqNullSafe(bits).alias("may_match")
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the rows whose `key` is in `keys_df`, plus any false positives, without shuffling `df`."""
    return add_bloom_filter_flag(df, keys_df, key).filter("may_match").drop("may_match")


def anti_join_stored(df: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in `stored`, a fact table that is never broadcast however well it compresses."""
    return df.join(stored.select(*key).hint("merge"), list(key), "left_anti").select(
        *df.columns
    )


def _as_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def skew_aware_join(
    facts: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts`, which may be skewed on `key`, to a much smaller stored `table` with one row per key.

    A small table is broadcast. A larger one is replicated `NUM_SALT_BUCKETS` times, and the facts are
    salted by source partition ID. This distributes even identical rows, and a retried task gets the
    same salt. Adaptive query execution splits any partitions that are still too large.
    """
    if _is_broadcastable(table):
        return facts.join(broadcast(table), _as_list(key), how)
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    salted = facts.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    return salted.join(replicated.hint("merge"), [*_as_list(key), "_salt"], how).drop(
        "_salt"
    )


def counted_lookup(
    facts: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    busiest_keys: int = MAX_HOT_KEYS,
    most_bytes: float = inf,
) -> DataFrame:
    """Left-join `facts` to a stored `table` with one row per `key`, whose `row_count` is the key's count in `facts`.

    For a large table, only the hot keys are broadcast. Their facts skip the shuffle and feed directly
    into the next aggregation; the remaining, unskewed keys use a sort-merge join. A table larger
    than `most_bytes` counts as large even if it is within the session's broadcast threshold.
    """
    keys = _as_list(key)
    lookup = table.drop("row_count")
    if _is_broadcastable(lookup, most_bytes):
        return facts.join(broadcast(lookup), keys, "left")
    sorted_by_count = (
        table.filter(col("row_count") > 1)
        .orderBy(desc("row_count"), *keys)
        .select(*lookup.columns)
    )
    hot_lookup = broadcast(
        materialize(sorted_by_count.limit(busiest_keys), "busiest-keys")
    )
    cold_joined = facts.join(hot_lookup, keys, "left_anti").join(
        lookup.hint("merge"), keys, "left"
    )
    return facts.join(hot_lookup, keys).unionByName(cold_joined)


def sparse_lookup_join(
    facts: DataFrame, table: DataFrame, key: str, busiest_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Join like `counted_lookup` when most facts have no match. A Bloom filter lets those skip the shuffle too."""
    lookup = table.drop("row_count")
    if _is_broadcastable(lookup):
        return facts.join(broadcast(lookup), key, "left")
    hot_lookup = materialize(
        table.orderBy(desc("row_count"), key).limit(busiest_keys), "busiest-keys"
    )
    flagged = add_bloom_filter_flag(facts, lookup, [key]).join(
        broadcast(hot_lookup), key, "left"
    )
    needs_lookup = col("may_match") & isnull("row_count")
    cold_joined = (
        flagged.filter(needs_lookup)
        .select(*facts.columns)
        .join(lookup.hint("merge"), key, "left")
    )
    return flagged.filter(~needs_lookup).select(*cold_joined.columns).union(cold_joined)


def with_group_aggregates(
    df: DataFrame, key: str | Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute `agg_exprs` per `key` and add the results to every row.

    A window or a direct join to the aggregates would send all rows of a hot key to one task.
    `df` is scanned more than once, so it should be cheap to read.
    """
    aggregates = df.groupBy(*_as_list(key)).agg(
        count("*").alias("row_count"), *agg_exprs
    )
    return counted_lookup(df, materialize(aggregates, "totals"), key)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_size: int = TILE_SIZE
) -> DataFrame:
    """Perform a many-to-many inner join that distributes a hot key's matches across many tasks.

    Adaptive query execution splits partitions by input size, so it misses a key whose few megabytes
    fan out into billions of matches. Here each side of such a key is hashed into bands of about
    `tile_size` rows, and each pair of left and right bands (a tile) gets its own join key.
    Both inputs are scanned twice, so they should be cheap to read.
    """
    keys = list(keys)
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    band_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(count_if("is_left") / tile_size).alias("left_bands"),
        F.ceil(count_if(~col("is_left")) / tile_size).alias("right_bands"),
    )
    hot_keys = materialize(
        band_counts.filter(greatest("left_bands", "right_bands") > 1), "busy-keys"
    )
    tile_key = [*keys, "left_band", "right_band"]

    def repartition_by_tile(
        df: DataFrame, this_side: str, other_side: str
    ) -> DataFrame:
        num_bands, num_other_bands = (
            greatest(f"{side}_bands", lit(1)) for side in (this_side, other_side)
        )
        return (
            df.join(hot_keys, keys, "left")
            .withColumn(f"{this_side}_band", pmod(xxhash64(*df.columns), num_bands))
            .withColumn(
                f"{other_side}_band", explode(sequence(lit(0), num_other_bands - 1))
            )
            .drop("left_bands", "right_bands")
            .repartition(get_shuffle_partitions(df), *tile_key)
        )

    joined = repartition_by_tile(left, "left", "right").join(
        repartition_by_tile(right, "right", "left").hint("merge"), tile_key
    )
    return joined.drop("left_band", "right_band")
