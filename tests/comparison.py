"""Helpers for comparing Spark results with DuckDB reference queries, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geodispatch.specs import Specs

SPECS = Specs.load()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to naive UTC and make every column nullable."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return normalize_table(df.toArrow()).to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return [tuple(row.values()) for row in collect_rows(df.orderBy(*df.columns))]


def run_reference_query(data_dir: str, query_name: str) -> list[dict]:
    """Run the named reference query and return its rows."""
    return run_sql(data_dir, SPECS.sql(query_name)).to_pylist()


def assert_matches_reference(actual: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that ``actual`` has the same schema and rows as the named reference query."""
    assert_same_rows(actual.toArrow(), run_sql(data_dir, SPECS.sql(query_name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables are equal ignoring row order, tolerating floating-point error from summation order."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"\n{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = (
                [True]
                if actual_col.equals(expected_col)
                else [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatches = np.flatnonzero(np.logical_not(matches))
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\ninstead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    for column in table.schema:
        if pa.types.is_struct(column.type):
            table = table.append_column(
                f"has_{column.name}", table[column.name].is_valid()
            )
    table = table.flatten()
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return normalize_table(table).sort_by(
        [(column.name, "ascending") for column in sort_columns]
    )
