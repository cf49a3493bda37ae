"""Helpers for collecting and comparing Spark and DuckDB results."""

import math
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.tables import SCHEMAS


def run_sql(warehouse_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a warehouse directory and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(warehouse_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result rows as tuples."""
    return list(
        zip(*(values.to_pylist() for values in _to_arrow(result).columns), strict=True)
    )


def column(df: DataFrame, name: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return sorted(
        (value for (value,) in to_tuples(df.select(name))),
        key=lambda value: (value is not None, value),
    )


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(to_tuples(result))


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(
        sorted(to_tuples(actual), key=_order),
        sorted(to_tuples(expected), key=_order),
        strict=True,
    ):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles_with_column(plan: str, column_name: str) -> int:
    """Count the shuffle exchanges in a formatted plan whose input includes the given column."""
    return sum(
        f"{column_name}#" in columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _order(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
