"""Helpers to build small tables and to compare results."""

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardstar.expected import expected_sql
from wardstar.operators.skew import MAX_GROUP_ROWS_SETTING
from wardstar.sources.schemas import INPUT_SCHEMAS
from wardstar.sources.tables import create_report_df, table_path

# These settings force small inputs through the code paths meant for large, skewed data.
SKEW_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class Stop(Exception):
    """Raised by a test to simulate a node failure partway through a job."""


def new_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a SparkSession with isolated configuration and temporary views."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def started_together(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Call `run` concurrently with the parameters of each selected test that uses the fixture.

    Yields futures keyed by test ID. Query planning dominates jobs on small tables, so several can run at once.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {test.nodeid: pool.submit(run, **test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as "sf0.01"."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    return create_report_df(spark, rows, schema)


def input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each input table to `data_dir` as a single Parquet file; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            input_table(name, tables.get(name, ())), table_path(str(data_dir), name)
        )
    return str(data_dir)


def stored(data_dir: Path | str, name: str) -> list[dict]:
    """Read the rows of a Parquet table without Spark."""
    return pq.read_table(table_path(str(data_dir), name), partitioning=None).to_pylist()


def file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of each file under `directory`, to detect whether a job changed any."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def records(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts of plain Python values, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def query(data_dir: str, sql: str, *extra_tables: str) -> list[dict]:
    """Run a DuckDB query over the input tables and any `extra_tables` in `data_dir`."""
    with duckdb.connect() as conn:
        for name in (*INPUT_SCHEMAS, *extra_tables):
            path = table_path(data_dir, name)
            conn.read_parquet(
                f"{path}/*.parquet" if Path(path).is_dir() else path
            ).create_view(name)
        return conn.sql(sql).to_arrow_table().to_pylist()


def run_expected_sql(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's reference SQL queries and return its rows."""
    return query(data_dir, expected_sql(name))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else records(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert list(actual_row) == list(expected_row)
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: dict) -> tuple:
    non_float_key = [
        repr(_strip_timezone(value)) if not isinstance(value, float) else ""
        for value in row.values()
    ]
    return non_float_key, [value for value in row.values() if isinstance(value, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and _values_match(list(a.values()), list(b.values()))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and _strip_timezone(a) == _strip_timezone(b)
