"""Helpers for comparing a DataFrame with expected rows from DuckDB or plain Python."""

import io
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def to_row_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps as naive UTC datetimes."""
    table = _normalize_types(table)
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest partition in the final stage."""
    return max(Counter(to_row_tuples(df.select(spark_partition_id()))).values())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result, ignoring row order."""
    actual = _normalize_types(df)
    expected = _normalize_types(run_sql(data_dir, sql))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert_same_rows(
        to_row_tuples(_dates_to_numbers(actual)),
        to_row_tuples(_dates_to_numbers(expected)),
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_types(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    )
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _dates_to_numbers(table: pa.Table) -> pa.Table:
    """Cast dates and timestamps to integers.

    A period containing the minimum or maximum timestamp can extend beyond Python's datetime range.
    """
    integer_types = {pa.date32(): pa.int32(), pa.timestamp("us"): pa.int64()}
    return table.cast(
        pa.schema(
            (field.name, integer_types.get(field.type, field.type))
            for field in table.schema
        )
    )


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[Sequence]:
    rows = to_row_tuples(rows) if isinstance(rows, DataFrame) else list(rows)
    is_double = [
        any(isinstance(value, float) for value in column)
        for column in zip(*rows, strict=True)
    ]
    column_order = sorted(range(len(is_double)), key=is_double.__getitem__)
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in column_order]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 8))
    return (1, value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
