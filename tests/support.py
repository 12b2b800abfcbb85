"""Test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cinelake import schemas

DEFAULT_RUN_DATE = date(2024, 11, 29)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each named input table.

    `run_date` defaults to `DEFAULT_RUN_DATE`, `ingest_seq` to the row's position, and other columns to null.
    """
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        records = [
            {"ingest_seq": seq, "run_date": DEFAULT_RUN_DATE, **row}
            for seq, row in enumerate(rows, 1)
        ]
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        table = pa.Table.from_pylist(records, to_arrow_schema(schemas.INPUTS[name]))
        pq.write_table(table, table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing `read_counter` each time a job reads one."""

    def increment_counter() -> bool:
        read_counter.add(1)
        return True

    return df.where(
        F.udf(increment_counter, "boolean", useArrow=False).asNondeterministic()()
    )


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in schemas.INPUTS.keys() - schemas.ANNOTATIONS.keys():
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: dict) -> tuple:
    """Build a sort key with floats last so floating-point error cannot reorder rows with distinct keys."""
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values, [
        repr(value + 0.0) if isinstance(value, float) else "" for value in row.values()
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other and type(one) is type(other)


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that columns and rows match, including duplicate counts and ignoring order."""
    actual_rows = sorted(
        collect_dicts(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = list(expected)
    assert len(actual_rows) == len(expected_rows)
    if actual_rows:
        assert set(actual_rows[0]) == set(expected_rows[0])
        expected_rows = sorted(
            ({name: row[name] for name in actual_rows[0]} for row in expected_rows),
            key=_sort_key,
        )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
