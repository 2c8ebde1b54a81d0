"""Table storage on plain Parquet, with a new directory for every write.

    positions/write=00000002-append/month=201204/part-....parquet

A write is committed once Spark has created its `_SUCCESS` marker. As a result, a failed job never
exposes partial data, a DataFrame keeps the snapshot it was read from, and nothing ever has to
be deleted or overwritten. Only one job at a time may write to a table.
"""

import re
from collections.abc import Sequence
from copy import copy
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, month, rank, unix_date, year

from shortbook import files
from shortbook.functions.bits import block_index
from shortbook.operators.joins import (
    apply_bloom_filter,
    anti_join_stored,
    add_bloom_filter_flag,
)
from shortbook.operators.marks import get_min_date, get_high_water_mark, get_max_id
from shortbook.session import MAX_FILE_WRITERS_KEY, recommended
from shortbook.warehouse.layouts import TableSpec

# `Table.tidy` skips compaction for tables with at most this many active writes.
COMPACTION_WRITE_THRESHOLD = 8

# Label prefix of a compacted write. It supersedes earlier writes of its mode, starting at the number after the prefix.
_COMPACTION_MARKER_PREFIX = "folds-from-"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the target table's schema."""


class _Write(NamedTuple):
    number: int
    mode: str
    label: str | None
    folder: str

    @classmethod
    def of(cls, folder: str) -> "_Write":
        number, mode, label = re.search(
            r"/write=(\d+)-([a-z]+)(?:-([^/]+))?$", folder
        ).groups()
        return cls(int(number), mode, label, folder)


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer knows to be empty."""
    return spark.createDataFrame([], spec.schema).limit(0)


def create_single_row_df(spark: SparkSession, **values) -> DataFrame:
    """Create a single-row DataFrame from the given literals."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def create_typed_row_df(spark: SparkSession, spec: TableSpec, **values) -> DataFrame:
    """Create a single-row DataFrame with the table's types, casting from strings to avoid time zone conversion."""
    strings_df = create_single_row_df(
        spark,
        **{
            name: None if value is None else str(value)
            for name, value in values.items()
        },
    )
    return strings_df.select(
        *(strings_df[field.name].cast(field.dataType) for field in spec.schema)
    )


class Table:
    """A single warehouse table.

    A write may have a `label`, which acts as an idempotency key: a write whose label is already
    committed is skipped, so it is safe to rerun a load or replay a micro-batch.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.layout = spec
        self.path = f"{root.rstrip('/')}/{spec.name}"
        self._pinned: list[_Write] | None = None

    def as_of_now(self) -> "Table":
        """Return a snapshot for reading that excludes later writes."""
        snapshot = copy(self)
        snapshot._pinned = self._writes()
        return snapshot

    def exists(self) -> bool:
        return bool(self._writes())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(write.label == label for write in self._writes())

    def create(self) -> None:
        """Create the table if it does not exist, as one empty Parquet file that records the schema."""
        if not self.exists():
            self._write(create_empty_df(self.spark, self.layout), "create", None)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._write(df, "append", label)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert rows, superseding all existing rows with the same keys. Only the rows in `df` are written."""
        if not self.layout.key:
            raise ValueError(f"{self.layout.name} has no key to merge on")
        self._write(df, "upsert", label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with `df`."""
        self._write(df, "replace", label)

    def compact(self) -> None:
        """Compact all writes into one, so that reads no longer have to merge upserts."""
        if len(self._current_writes()) > 1:
            self.replace(self.read())

    def tidy(self) -> None:
        """Compact incrementally to limit directories per read, at a cost that scales with new rows, not table size.

        Recent appends and recent upserts are each compacted into one write, skipping leading writes that are larger
        than all later ones combined. A full compaction runs only once upserts reach a quarter of the table's size.
        """
        writes = self._current_writes()
        if len(writes) <= COMPACTION_WRITE_THRESHOLD:
            return
        sizes = {
            write: files.get_folder_size(self.spark, write.folder) for write in writes
        }
        if 4 * sum(
            sizes[write] for write in writes[1:] if write.mode == "upsert"
        ) >= sum(sizes.values()):
            self.compact()
            return
        for mode, read_writes in ("append", self._scan), ("upsert", self._latest):
            candidates = [write for write in writes[1:] if write.mode == mode]
            while candidates and sizes[candidates[0]] > sum(
                sizes[write] for write in candidates[1:]
            ):
                del candidates[0]
            if len(candidates) > 1:
                label = f"{_COMPACTION_MARKER_PREFIX}{candidates[0].number}"
                self._write(
                    read_writes(candidates).select(*self.layout.schema.names),
                    mode,
                    label,
                )

    def superseded(self) -> list[str]:
        """Return the directories of superseded or abandoned writes, for a retention job to delete."""
        active_writes = self._current_writes()
        older_writes = [
            write
            for write in self._attempts()
            if active_writes and write.number < active_writes[-1].number
        ]
        return [write.folder for write in older_writes if write not in active_writes]

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to rows dated on or after `since`.

        Upserts are merged on read. A Bloom filter limits the shuffle to rows that may match an upserted key.
        The filter groups dates into blocks, since restatements cover consecutive dates.
        """
        writes = self._current_writes()
        upserts = [write for write in writes[1:] if write.mode == "upsert"]
        base_df = self._scan([write for write in writes if write not in upserts], since)
        columns = self.layout.schema.names
        if not upserts:
            return base_df.select(*columns)
        updates_df = self._scan(upserts, since)
        key_columns = self.layout.key
        base_df = add_bloom_filter_flag(
            base_df,
            updates_df,
            [
                block_index(unix_date(name)) if name == "date" else name
                for name in key_columns
            ],
        )
        unchanged_df = base_df.filter(~col("may_match")).union(
            anti_join_stored(base_df.filter("may_match"), updates_df, key_columns)
        )
        return unchanged_df.select(*columns).union(
            self._latest(upserts, since).select(*columns)
        )

    def read_near(self, batch_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return a superset of the rows that match `batch_df` on `key_columns`.

        `batch_df` must be materialized and the key must include `date`. Dates before the batch are pruned and
        the rest is Bloom-filtered on its keys, so a downstream join's shuffle scales with the batch, not the table.
        """
        return apply_bloom_filter(
            self.read(get_min_date(batch_df)), batch_df, key_columns
        )

    def lacking(self, batch_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the rows of `batch_df` whose key is not in the table (an anti-join).

        `batch_df` must be materialized and the key must include `date`. A date's rows are usually mostly
        in the batch or mostly in the table, so a Bloom filter is built from the smaller side. Only rows
        that may be on both sides are then shuffled and compared.
        """
        if not self._current_writes():
            return batch_df
        existing_df = self.read(get_min_date(batch_df))
        signed_dates_df = batch_df.selectExpr("date", "1 AS lead").union(
            existing_df.selectExpr("date", "-1")
        )
        daily_count_diffs = (
            signed_dates_df.dropna().groupBy(unix_date("date")).sum("lead").collect()
        )
        batch_heavy_days = (
            ", ".join(
                str(day) for day, count_diff in daily_count_diffs if count_diff > 0
            )
            or "NULL"
        )
        is_batch_heavy = expr(f"unix_date(date) IN ({batch_heavy_days})").eqNullSafe(
            True
        )
        flagged_df = add_bloom_filter_flag(
            batch_df, existing_df.filter(is_batch_heavy), key_columns
        )
        is_new = is_batch_heavy & ~col("may_match")
        new_df, candidates_df = (
            flagged_df.filter(condition).drop("may_match")
            for condition in (is_new, ~is_new)
        )
        return new_df.union(
            anti_join_stored(
                candidates_df,
                apply_bloom_filter(existing_df, candidates_df, key_columns),
                key_columns,
            )
        )

    def last_day(self) -> date | None:
        """Return the latest `date`, which must be part of the key. For monthly tables, only the last month is scanned."""
        writes = self._current_writes()
        partition_dirs = [
            path
            for write in writes
            for path in files.glob(self.spark, f"{write.folder}/month=*")
        ]
        latest_month = max(
            (int(path.rpartition("=")[2]) for path in partition_dirs), default=None
        )
        since = date(*divmod(latest_month, 100), 1) if latest_month else None
        return get_high_water_mark(self._scan(writes, since))

    def last_appended_id(self) -> int:
        """Return the maximum id, or 0, of a table that is never upserted. Scanning stops at the latest non-empty write."""
        max_ids = (
            get_max_id(self._scan([write]), *self.layout.key)
            for write in reversed(self._current_writes())
        )
        return next(filter(None, max_ids), 0)

    def read_labelled(self, label: str) -> DataFrame:
        """Read the rows written with this label."""
        writes = [write for write in self._writes() if write.label == label]
        return self._scan(writes).select(*self.layout.schema.names)

    def _attempts(self) -> list[_Write]:
        return [
            _Write.of(folder)
            for folder in files.glob(self.spark, f"{self.path}/write=*")
        ]

    def _writes(self) -> list[_Write]:
        if self._pinned is not None:
            return self._pinned
        markers = files.glob(self.spark, f"{self.path}/write=*/_SUCCESS")
        return [_Write.of(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def _current_writes(self) -> list[_Write]:
        writes = [write for write in self._writes() if write.mode != "create"]
        last_replace_number = max(
            (write.number for write in writes if write.mode == "replace"), default=0
        )
        active_writes: list[_Write] = []
        for write in (write for write in writes if write.number >= last_replace_number):
            if write.label and write.label.startswith(_COMPACTION_MARKER_PREFIX):
                compacted_from = int(
                    write.label.removeprefix(_COMPACTION_MARKER_PREFIX)
                )
                active_writes = [
                    earlier
                    for earlier in active_writes
                    if earlier.number < compacted_from or earlier.mode != write.mode
                ]
            active_writes.append(write)
        return active_writes

    def _latest(
        self, upserts: Sequence[_Write], since: date | None = None
    ) -> DataFrame:
        """Return each key's rows from the most recent of `upserts` that contains the key."""
        df = self._scan(upserts, since)
        recency_rank = rank().over(
            Window.partitionBy(*self.layout.key).orderBy(desc("write"))
        )
        return (
            df.withColumn("_age", recency_rank).filter(col("_age") == 1)
            if len(upserts) > 1
            else df
        )

    def _scan(self, writes: Sequence[_Write], since: date | None = None) -> DataFrame:
        if not writes:
            return create_empty_df(self.spark, self.layout)
        partition_schema = (
            "write string, month int" if self.layout.monthly else "write string"
        )
        reader = self.spark.read.schema(
            f"{self.layout.columns}, {partition_schema}"
        ).option("basePath", self.path)
        df = reader.parquet(*(write.folder for write in writes))
        if since and self.layout.monthly:
            df = df.filter(col("month") >= since.year * 100 + since.month)
        return df.filter(col("date") >= since) if since else df

    def _write(self, df: DataFrame, mode: str, label: str | None) -> None:
        expected_dtypes = [
            (field.name, field.dataType.simpleString()) for field in self.layout.schema
        ]
        if sorted(df.dtypes) != sorted(expected_dtypes):
            raise SchemaMismatchError(
                f"{self.layout.name} takes {expected_dtypes}, not {df.dtypes}"
            )
        if label and not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(f"{label!r} cannot be part of a folder name")
        if label and self.has(label):
            return
        write_number = max((write.number for write in self._attempts()), default=0) + 1
        dir_name = "-".join(filter(None, (f"write={write_number:08d}", mode, label)))
        df = df.select(*self.layout.schema.names)
        writer = df.write
        if self.layout.monthly and mode != "create":
            writer = df.withColumn(
                "month", year("date") * 100 + month("date")
            ).write.partitionBy("month")
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        with recommended(df.sparkSession, MAX_FILE_WRITERS_KEY):
            writer.parquet(f"{self.path}/{dir_name}", compression="zstd")
