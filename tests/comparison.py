"""Helpers for comparing results with each other and with their reference SQL."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.sources.schemas import INPUTS


def run_sql(sql: str, directory: Path) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in `directory`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUTS:
            path = Path(directory) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to epoch seconds."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    expected = (
        collect_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else list(expected)
    )
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:5]}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True)
        if not all(
            _values_match(left, right)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert _column_types(actual) == _column_types(expected)
    assert_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaves = [leaves.apply(i) for i in range(leaves.size())]
    scans = [leaf for leaf in leaves if leaf.nodeName().startswith("Scan parquet")]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the shuffle records written. AQE must be disabled."""
    df.toArrow()

    def count_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return count_records_written(df._jdf.queryExecution().executedPlan())


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [round(value, 5) for value in row if isinstance(value, float)],
        str(row),
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-7)
    return left == right
