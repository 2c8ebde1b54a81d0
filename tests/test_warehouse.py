"""Tests for warehouse table schemas, writes and compaction, using synthetic data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from shortbook.warehouse.layouts import BASE_TABLES, POSITIONS, RUN_MEASURES
from shortbook.warehouse.table import (
    COMPACTION_WRITE_THRESHOLD,
    SchemaMismatchError,
    Table,
)
from tests.made_up import make_df

PANEL_SCHEMA = POSITIONS.columns.replace(" not null", "")
OLD, NEW = date(2012, 12, 31), date(2013, 1, 1)


def make_panel_df(spark, *rows):
    return make_df(
        spark,
        PANEL_SCHEMA,
        [(day, holder, "DE1", position, 0, 0) for day, holder, position in rows],
    )


def collect_positions(df):
    return sorted(df.select("date", "holder", "position").collect())


def test_create_tables_creates_empty_typed_tables_and_is_idempotent(spark, warehouse):
    warehouse.create_tables()
    for layout in BASE_TABLES:
        stored_df = spark.read.parquet(warehouse[layout].path).select(
            *layout.schema.names
        )
        assert stored_df.isEmpty()
        assert stored_df.dtypes == warehouse[layout].read().dtypes
        assert stored_df.schema.simpleString() == layout.schema.simpleString()
    warehouse[POSITIONS].append(make_panel_df(spark, (OLD, "A", 1.0)))
    warehouse.create_tables()
    assert collect_positions(warehouse[POSITIONS].read()) == [(OLD, "A", 1.0)]


def test_append_matches_columns_by_name_and_rejects_schema_mismatches(spark, warehouse):
    df = make_panel_df(spark, (OLD, "A", 1.0))
    for invalid_df in (
        df.drop("isin"),
        df.withColumn("extra", lit(1)),
        df.withColumn("position", lit("1")),
    ):
        with pytest.raises(SchemaMismatchError):
            warehouse[POSITIONS].append(invalid_df)
    warehouse[POSITIONS].append(df.select(*reversed(df.columns)))
    assert warehouse[POSITIONS].read().collect() == df.collect()


def test_labelled_append_is_atomic_and_idempotent(spark, warehouse):
    table = warehouse[POSITIONS]
    df = make_panel_df(spark, (OLD, "A", 1.0), (NEW, "B", 2.0))
    fails_for_one_holder = when(col("holder") == "A", 1.0).otherwise(
        raise_error("power cut")
    )
    failing_df = df.repartition(2).withColumn("position", fails_for_one_holder)
    with pytest.raises(PySparkException):
        table.append(failing_df, "run")
    assert table.read().isEmpty()
    table.append(df, "run")
    table.append(df, "run")
    assert collect_positions(table.read()) == collect_positions(df)


def test_unsorted_months_can_be_written_to_multiple_tables_concurrently(
    spark, tmp_path
):
    df = make_panel_df(
        spark, *((day, holder, 1.0) for holder in "ABCDEFGH" for day in (OLD, NEW))
    ).repartition(2, "holder")

    def append_and_count(table_id):
        table = Table(spark, str(tmp_path / str(table_id)), POSITIONS)
        table.append(df)
        return table.read().count()

    with ThreadPoolExecutor(max_workers=6) as pool:
        assert set(pool.map(append_and_count, range(30))) == {16}


def test_upserts_apply_in_order_and_reads_are_snapshots(spark, warehouse):
    table = warehouse[POSITIONS]
    table.append(make_panel_df(spark, (OLD, "A", 1.0), (OLD, "B", 1.0)))
    snapshot_df = table.read()
    table.upsert(make_panel_df(spark, (OLD, "A", 2.0), (OLD, "C", 2.0)))
    table.append(make_panel_df(spark, (NEW, "A", 3.0)))
    table.upsert(make_panel_df(spark, (OLD, "A", 4.0)))

    assert collect_positions(snapshot_df) == [(OLD, "A", 1.0), (OLD, "B", 1.0)]
    assert collect_positions(table.read()) == [
        (OLD, "A", 4.0),
        (OLD, "B", 1.0),
        (OLD, "C", 2.0),
        (NEW, "A", 3.0),
    ]
    assert collect_positions(table.read(since=NEW)) == [(NEW, "A", 3.0)]
    assert table.last_day() == NEW


def test_compaction_preserves_rows_and_deletes_no_files(spark, warehouse):
    table = warehouse[POSITIONS]
    table.append(make_panel_df(spark, (OLD, "A", 1.0), (NEW, "A", 1.0)))
    table.upsert(make_panel_df(spark, (OLD, "A", 2.0)))
    assert table.superseded() == []
    files_before = set(Path(table.path).rglob("*"))

    table.compact()
    assert collect_positions(table.read()) == [(OLD, "A", 2.0), (NEW, "A", 1.0)]
    assert [Path(write_dir).name for write_dir in table.superseded()] == [
        "write=00000001-append",
        "write=00000002-upsert",
    ]
    assert files_before < set(Path(table.path).rglob("*"))


def test_tidy_compacts_recent_writes_and_skips_large_old_write(spark, warehouse):
    table, expected = warehouse[POSITIONS], {
        (OLD, f"H{i}"): i / 7 for i in range(20_000)
    }
    table.append(
        make_panel_df(
            spark, *((*key, position) for key, position in expected.items())
        ).coalesce(1)
    )
    for i in range(10):
        table.append(make_panel_df(spark, (NEW, f"H{i}", 1.0)), f"batch-{i}")
        table.upsert(make_panel_df(spark, (NEW, f"H{i // 2}", 2.0 + i)))
        expected |= {(NEW, f"H{i}"): 1.0, (NEW, f"H{i // 2}"): 2.0 + i}
        table.tidy()
    write_dirs = {Path(path).parents[1].name for path in table.read().inputFiles()}
    assert (
        len(write_dirs) <= COMPACTION_WRITE_THRESHOLD
        and "write=00000001-append" in write_dirs
        and table.has("batch-0")
    )
    assert collect_positions(table.read()) == sorted(
        (*key, position) for key, position in expected.items()
    )


def test_measures_are_stored_once_per_run(warehouse):
    for _ in range(2):
        warehouse.report("run", {"hits": 3, "roc_auc": None})
    assert sorted(warehouse[RUN_MEASURES].read().collect()) == [
        ("run", "hits", 3.0),
        ("run", "roc_auc", None),
    ]
