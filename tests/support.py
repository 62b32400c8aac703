"""Test helpers for writing input tables, querying them with DuckDB, and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lotledger.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write dict rows to a single Parquet file using the named input table's schema."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, ARROW_TYPES[type_name]) for name, type_name in columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


class Tables:
    """A folder of Parquet input tables, exposed as DuckDB views."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for name in SCHEMAS:
            path = folder / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self._database.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")

    @classmethod
    def write(cls, folder: Path, **rows_by_table) -> "Tables":
        """Write the given rows to each input table; unspecified tables are written empty."""
        for name in SCHEMAS:
            write_rows(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
        return cls(folder)

    def arrow(self, sql: str) -> pa.Table:
        return self._database.cursor().sql(sql).to_arrow_table()

    def query(self, sql: str) -> list[dict]:
        return self.arrow(sql).to_pylist()

    def rows(self, table_name: str) -> list[dict]:
        return self.query(f"FROM {table_name}")


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def tuples(df, *columns) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _sort_key(row: dict) -> str:
    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        if isinstance(value, float | Decimal):
            return f"{float(value) + 0:.6g}"
        return None if isinstance(value, list | dict) else value

    return repr([normalize(value) for value in row.values()])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual_rows: list[dict], expected_rows: list[dict]) -> None:
    """Assert that both results have the same rows and columns, ignoring row order."""
    for actual, expected in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert list(actual) == list(
            expected
        ), f"columns {list(actual)} are not {list(expected)}"
        assert all(
            map(_values_match, actual.values(), expected.values())
        ), f"\n{actual}\nis not\n{expected}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def settings(spark, values: dict):
    """Override Spark session configuration, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
