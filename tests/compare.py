"""Helpers for comparing a Spark result with a DuckDB query over the same archive."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltspan.sources.archive import TABLE_SCHEMAS


def run_sql(query: str, archive: str) -> pa.Table:
    with duckdb.connect() as db:
        for table in TABLE_SCHEMAS:
            path = Path(archive, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            db.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')")
        return pa.table(db.sql(query).arrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_values, expected_values = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_values.is_null().equals(expected_values.is_null()), field.name
            np.testing.assert_allclose(
                actual_values.to_numpy(),
                expected_values.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_values.equals(expected_values):
            row_idx = next(
                i
                for i in range(len(actual_values))
                if actual_values[i] != expected_values[i]
            )
            actual_values, expected_values = (
                actual.slice(row_idx, 1).to_pylist(),
                expected.slice(row_idx, 1).to_pylist(),
            )
            raise AssertionError(
                f"{field.name} differs:\n{actual_values}\n{expected_values}"
            )


def assert_matches_sql(result: DataFrame, query: str, archive: str) -> None:
    assert_same_table(result.toArrow(), run_sql(query, archive))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
