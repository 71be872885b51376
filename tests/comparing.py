"""Compare Spark results with DuckDB SQL over the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with one view per table in the folder."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the result has the query's column names, types and rows, ignoring row order."""
    with connect_duckdb(folder) as connection:
        connection.register("actual", result.toArrow())
        connection.sql(f"CREATE TABLE expected AS {sql}")
        actual_schema, expected_schema = (
            [column[:2] for column in connection.sql(f"DESCRIBE {name}").fetchall()]
            for name in ("actual", "expected")
        )
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"

        select_list = ", ".join(
            f'round("{name}", 9)' if data_type == "DOUBLE" else f'"{name}"::VARCHAR'
            for name, data_type in actual_schema
        )
        actual_sql = f"SELECT {select_list} FROM actual"
        expected_sql = f"SELECT {select_list} FROM expected"
        extra_rows = connection.sql(
            f"{actual_sql} EXCEPT ALL {expected_sql}"
        ).fetchall()
        missing_rows = connection.sql(
            f"{expected_sql} EXCEPT ALL {actual_sql}"
        ).fetchall()
        assert not extra_rows and not missing_rows, (
            f"{len(extra_rows)} surplus rows, such as {sorted(extra_rows, key=str)[:3]}; "
            f"{len(missing_rows)} missing rows, such as {sorted(missing_rows, key=str)[:3]}"
        )


def collect_sorted_rows(result: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last. Timestamps are returned in UTC."""
    rows = (tuple(row.values()) for row in result.toArrow().to_pylist())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
