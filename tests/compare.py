"""Helpers for comparing results as multisets of rows, ignoring row order."""

import json
import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from twinframe.sources.landing import SCHEMAS


def collect_rows(result):
    """Collect a DataFrame or Arrow table as a list of tuples, parsing JSON string columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*map(_values, table.column_names, table.columns)))


def run_sql(statement, landing_dir):
    """Run a DuckDB statement against the landing tables and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.register(name, pq.read_table(f"{landing_dir}/{name}.parquet"))
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that both results contain the same rows in any order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    extra_rows = (actual[len(expected) :] + expected[len(actual) :])[:3]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)}: {extra_rows}"


def _values(name, column):
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us", "UTC"))
    if name.endswith("_json"):
        return [json.loads(text, parse_int=float) for text in column.to_pylist()]
    return column.to_pylist()


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and isinstance(got, bool) == isinstance(wanted, bool)


def _sort_key(row):
    return [repr(v.astimezone(UTC) if isinstance(v, datetime) else v) for v in row]
