"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.inputs import INPUT_COLUMNS
from tallyhouse.sources.locations import Location

INT_MAX = 2**31 - 1


def april(day: int) -> date:
    return date(2023, 4, day)


def money(amount) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def make_df(columns: str, data: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``columns`` is a DDL schema or an input table name."""
    columns = INPUT_COLUMNS.get(columns, columns)
    schema = StructType.fromDDL(columns)
    return SparkSession.active().createDataFrame(_to_arrow_table(columns, data), schema)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that it raises when evaluated, simulating a source read failure."""
    return df.where(assert_true(rand() < 0, "the source broke").isNull())


def write_inputs(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in INPUT_COLUMNS.items():
        pq.write_table(
            _to_arrow_table(columns, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection.execute(statement)


def rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls last."""
    records = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        map(tuple, records), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_concurrently(check: Callable, cases: Iterable) -> None:
    """Run ``check`` on the cases concurrently, since a single case leaves most cores idle."""
    with ThreadPoolExecutor(8) as pool:
        futures = {case: pool.submit(check, case) for case in cases}
    for case, future in futures.items():
        if error := future.exception():
            error.add_note(f"in the case {case!r}")
            raise error


def list_parquet_files(directory: Location) -> set[Path]:
    """Recursively list the Parquet files under a local directory."""
    return set(Path(directory.uri).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _to_arrow_table(columns: str, data: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(columns))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in data], schema)
