"""Compare a DataFrame with a reference SQL query that DuckDB runs over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {path.stem} as select * from read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=sort_key,
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns and rows match the query result, ignoring row order and floating-point rounding."""
    actual = actual_df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(map(_values_match, left, right)), f"{left} instead of {right}"
