"""Helpers for comparing Spark results with the reference SQL definitions, which run in DuckDB."""

from collections.abc import Mapping, Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shortbook.queries.definitions import resolve_build_order, statement
from shortbook.sources.feeds import SCHEMAS


class SqlReference:
    """Runs the SQL definitions against a directory of feeds. Each is materialized once, on first use.

    `replacements` maps SQL fragments, such as the end date or the exchange code, to their substitutes.
    """

    def __init__(self, data_dir: str, replacements: Mapping[str, str] | None = None):
        self.constants = replacements or {}
        self.connection = duckdb.connect()
        for feed in SCHEMAS:
            self.redefine(feed, f"FROM '{data_dir}/{feed}.parquet'")

    def redefine(self, name: str, sql: str, dependencies: Sequence[str] = ()) -> None:
        """Override a feed or definition with the result of `sql`. Call this before anything reads it."""
        for dependency in dependencies:
            self.table(dependency)
        self.connection.execute(f"CREATE OR REPLACE TABLE {name} AS {sql}")

    def table(self, name: str) -> pa.Table:
        for step in resolve_build_order(name):
            sql = statement(step)
            for old, new in self.constants.items():
                sql = sql.replace(old, new)
            self.connection.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
        return self.query(f"FROM {name}")

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def query(self, sql: str) -> pa.Table:
        return self.connection.sql(sql).to_arrow_table()


def _sort_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by rounded floats, so that floating-point error does not affect the order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(column, 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_columns + rounded_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats to nine digits."""
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-11
            )
        else:
            is_equal = pc.fill_null(
                pc.equal(actual_col, expected_col), False
            ).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )[:3]
        assert not len(
            mismatches
        ), f"{name}: {actual.take(mismatches).to_pylist()} instead of {expected.take(mismatches).to_pylist()}"
