"""Compare a Spark result with a DuckDB query over the same tables."""

import importlib.util
import math
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.pairing import Routing
from tillwise.session import run_concurrently
from tillwise.sources.schemas import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BIGINT[]": "array<bigint>"}


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL query, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query, ignoring row order and with doubles to nine digits."""
    with connect(data_dir) as connection:
        relation = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert result_df.dtypes == list(zip(relation.columns, expected_types))
        expected = relation.fetchall()
    assert_same_rows(
        list(zip(*(column.to_pylist() for column in result_df.toArrow().columns))),
        expected,
    )


def assert_all_routings_match(
    spark: SparkSession,
    routings: Mapping[str, Routing],
    compute: Callable,
    expected: list,
) -> None:
    """Run ``compute`` concurrently with each routing config and assert that every run returns the expected rows."""

    def check_routing(name: str) -> None:
        actual = compute(routing=routings[name]).collect()
        try:
            assert_same_rows(actual, expected)
        except AssertionError as error:
            raise AssertionError(f"route '{name}': {error}") from None

    run_concurrently(spark, [partial(check_routing, name) for name in routings])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _order(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
