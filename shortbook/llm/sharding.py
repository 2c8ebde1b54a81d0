"""Size-balanced sharding using range partitioning on sampled splitters.

A record's key is its text hash followed by its id hash, which distributes records randomly across shards
while keeping identical texts adjacent. Keys are sampled in proportion to record size, and the sample
quantiles split the key space into many more ranges than shards. Range sizes are then computed exactly,
and oversized ranges are resampled and split again. Each shard consists of consecutive ranges.

The samples and ranges collected to the driver are bounded by the shard count, task count and tolerance.
"""

from collections import Counter
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    greatest,
    lit,
    lpad,
    nvl2,
    octet_length,
    row_number,
    struct,
    substring,
    xxhash64,
)

from shortbook.llm.columns import text_or_empty, deterministic_uniform, flatten_record
from shortbook.llm.twins import with_duplicate_index
from shortbook.operators.joins import get_shuffle_partitions
from shortbook.scratch import materialize

# Bytes counted per record in addition to its text.
RECORD_OVERHEAD_BYTES = 16

# Sampled keys per splitter. Ranges target half the size limit, so few end up exceeding it.
SAMPLES_PER_RANGE = 16

_HASH_DIGITS = 16


def _hex_hash(*values: Column | str) -> Column:
    return lpad(F.hex(xxhash64(*values)), _HASH_DIGITS, "0")


def _compute_key_sizes(keyed_docs: DataFrame) -> DataFrame:
    return materialize(
        keyed_docs.groupBy("key").agg(
            F.sum("size").alias("size"), F.count("*").alias("records")
        ),
        "keys",
    )


def _salt_oversized_keys(keyed_docs: DataFrame, oversized_keys: DataFrame) -> DataFrame:
    """Salt `oversized_keys` so that each of their rows gets a unique key with the same text-hash prefix."""
    salted_key = concat(substring("key", 1, _HASH_DIGITS), _hex_hash("key", "twin"))
    return (
        with_duplicate_index(keyed_docs, oversized_keys)
        .withColumn("key", nvl2("twin", salted_key, "key"))
        .drop("twin")
    )


def _range_index(key_col: str, splitters: set[str]) -> Column:
    """Return the key's range index: the number of splitters less than or equal to it."""
    sorted_splitters = np.array(sorted(splitters), f"S{2 * _HASH_DIGITS + 1}")

    @arrow_udf("long")
    def search(keys: pa.Array) -> pa.Array:
        fixed_width_keys = keys.to_numpy(zero_copy_only=False).astype(
            sorted_splitters.dtype
        )
        return pa.array(np.searchsorted(sorted_splitters, fixed_width_keys, "right"))

    return search(key_col) if splitters else lit(0).cast("long")


def _split_oversized_range(
    min_key: str, max_key: str, sample: pd.DataFrame | None, target_bytes: float
) -> set[str]:
    """Return splitters about `target_bytes` apart, estimated from the sample. The range is always split at least once.

    Identical texts are separated only when the range contains no other text.
    """
    prefix_length = (
        2 * _HASH_DIGITS
        if min_key[:_HASH_DIGITS] == max_key[:_HASH_DIGITS]
        else _HASH_DIGITS
    )
    quantiles = Counter([max_key[:prefix_length]])
    if sample is not None:
        cumulative_bytes = sample["weight"].cumsum().to_numpy()
        boundary_keys = sample["key"].iloc[
            np.searchsorted(
                cumulative_bytes[:-1],
                np.arange(target_bytes, cumulative_bytes[-1], target_bytes),
            )
        ]
        quantiles.update(key[:prefix_length] for key in boundary_keys)
    # Isolate a prefix that spans several quantiles in its own range: prefix + "~" sorts after all keys with that prefix.
    return {
        *quantiles,
        *(key + "~" for key, occurrences in quantiles.items() if occurrences > 1),
    }


def _compute_key_ranges(
    key_sizes: DataFrame, max_range_bytes: float
) -> tuple[set[str], pd.DataFrame]:
    """Return splitters that limit each range to `max_range_bytes` or a single key, and exact statistics per range."""
    splitters: set[str] = set()
    bytes_per_sample = max_range_bytes / 2 / SAMPLES_PER_RANGE
    for attempt in count():
        keys_with_range = key_sizes.withColumn("range", _range_index("key", splitters))
        sums = (F.sum(name).alias(name) for name in ("size", "records"))
        range_stats = keys_with_range.groupBy("range").agg(
            *sums, F.min("key").alias("lowest"), F.max("key").alias("highest")
        )
        ranges = range_stats.toArrow().sort_by("range").to_pandas()
        oversized_ranges = ranges[
            (ranges["size"] > max_range_bytes) & (ranges["lowest"] < ranges["highest"])
        ]
        if oversized_ranges.empty:
            return splitters, ranges
        sampled_keys = keys_with_range.where(
            deterministic_uniform("key", lit(attempt)) * bytes_per_sample < col("size")
        )
        weight = greatest("size", lit(bytes_per_sample)).alias("weight")
        sample = sampled_keys.where(
            col("range").isin(oversized_ranges["range"].tolist())
        ).select("range", "key", weight)
        samples_by_range = dict(
            iter(sample.toArrow().sort_by("key").to_pandas().groupby("range"))
        )
        for range_id, min_key, max_key in oversized_ranges[
            ["range", "lowest", "highest"]
        ].itertuples(index=False):
            splitters = splitters | _split_oversized_range(
                min_key, max_key, samples_by_range.get(range_id), max_range_bytes / 2
            )


def _assign_ranges_to_shards(
    ranges: pd.DataFrame, shards: int, num_tasks: int
) -> pa.Table:
    """Assign each range to a shard and a task based on its midpoint as a fraction of the total bytes."""
    midpoint = (ranges["size"].cumsum() - ranges["size"] / 2) / ranges["size"].sum()
    shard = (midpoint * shards).astype(np.int32)
    task = (midpoint * num_tasks).astype(np.int32)
    first_slot = ranges["records"].groupby(shard).cumsum() - ranges["records"]
    return pa.table(
        {
            "range": ranges["range"],
            "shard": shard,
            "task": task,
            "first_slot": first_slot,
        }
    )


def assign_shards(docs: DataFrame, shards: int, tolerance: float = 0.02) -> DataFrame:
    """Add each row's `size`, zero-based `shard`, and `slot`, a contiguous zero-based position within the shard.

    The size is the text's UTF-8 byte length plus `RECORD_OVERHEAD_BYTES`. Shard sizes deviate from the mean
    by at most `tolerance` times the mean or the largest record size, whichever is greater. Identical texts share
    a shard unless their combined size exceeds `tolerance` times the mean. The result is partitioned by range.

    Null text is treated as empty. Rows with the same text and `doc_id`, including nulls, get consecutive slots
    unless they also exceed that threshold and are split. With fewer records than shards, some shards are
    empty. Empty input returns an empty result.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    text = text_or_empty()
    num_tasks = get_shuffle_partitions(docs)
    key = concat(_hex_hash(text), _hex_hash("doc_id"))
    size = octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    keyed_docs = docs.select(
        struct("*").alias("record"), key.alias("key"), size.alias("size")
    )
    key_sizes = _compute_key_sizes(keyed_docs)
    max_range_bytes = (key_sizes.agg(F.sum("size")).first()[0] or 0) / max(
        shards / tolerance, num_tasks
    )
    oversized_keys = key_sizes.where(
        (col("records") > 1) & (col("size") > max_range_bytes)
    )
    if not oversized_keys.isEmpty():
        keyed_docs = _salt_oversized_keys(keyed_docs, oversized_keys)
        key_sizes = _compute_key_sizes(keyed_docs)

    splitters, ranges = _compute_key_ranges(key_sizes, max_range_bytes)
    range_assignments = docs.sparkSession.createDataFrame(
        _assign_ranges_to_shards(ranges, shards, num_tasks)
    )
    assigned_docs = keyed_docs.withColumn("range", _range_index("key", splitters)).join(
        broadcast(range_assignments), "range", "left"
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("task", "range").orderBy("key"))
        - 1
    )
    return flatten_record(
        assigned_docs.repartitionById(num_tasks, "task").withColumn("slot", slot),
        "size",
        "shard",
        "slot",
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, tolerance: float = 0.02
) -> DataFrame:
    """Write the output of `assign_shards` to the new directory `path` as Parquet partitioned by `shard`, and read it back.

    Multiple tasks can write to the same shard. Each file contains consecutive slots in sorted order.
    """
    assigned_docs = assign_shards(docs, shards, tolerance)
    assigned_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return docs.sparkSession.read.schema(assigned_docs.schema).parquet(path)
