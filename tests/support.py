"""Test helpers for comparing results, locating test data and injecting write failures."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from strongroom.sources.table import Table
from strongroom.sources.warehouse import Warehouse


class Crash(Exception):
    """A failure injected by a test."""


class CrashingWarehouse(Warehouse):
    """Reopens a warehouse's directory and fails right after writing the given table's files."""

    def __init__(self, warehouse: Warehouse, after: Table):
        super().__init__(warehouse.spark, warehouse.root)
        self.after = after

    def write_files(self, table: Table, rows: DataFrame) -> dict[str, str]:
        written_dirs = super().write_files(table, rows)
        if table.name == self.after.name:
            raise Crash(table.name)
        return written_dirs


def folders(
    warehouse: Warehouse, table: Table, partitions: list | None = None
) -> set[str]:
    """Return a table's data directories, which change whenever its rows are rewritten."""
    return set(warehouse.snapshot().tables[table.name].folders_of(partitions))


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb_sql(input_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with each ``NAME.parquet`` in ``input_dir`` registered as view ``NAME``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls last, timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = (rows.selectExpr(*columns) if columns else rows).toArrow()
    values = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return sorted(
        values, key=lambda row: [(v is None, 0 if v is None else v) for v in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _layout(actual) == _layout(
        expected
    ), f"{_layout(actual)} != {_layout(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for row, expected_row in zip(tuples(actual), tuples(expected), strict=True):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _layout(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
