"""Test helpers for writing small datasets and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from plateflow.catalog import Job, load_reference_sql
from plateflow.schema import DECLARED_TABLES, MONEY

Rows = Iterable[tuple | dict]


def build_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the declared schema from column-ordered tuples or partial dicts."""
    table = DECLARED_TABLES[table_name]
    records = [
        dict(row if isinstance(row, dict) else zip(table.columns, row)) for row in rows
    ]
    for field in table.fields:
        for record in records:
            if field.type == MONEY and record.get(field.name) is not None:
                record[field.name] = Decimal(str(record[field.name]))
    return pa.Table.from_pylist(records, to_arrow_schema(table.struct))


def write_dataset(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every declared table to `data_dir` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in DECLARED_TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input that has Parquet files."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = (
            [str(file) for file in path.glob("*.parquet")]
            if path.is_dir()
            else [str(path)]
        )
        if files:
            connection.read_parquet(files).create_view(path.stem)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sort_rows(tuple(record.values()) for record in records)


def collect_column_by_key(df: DataFrame, key: str, column: str) -> dict:
    pairs = collect_sorted_rows(df, key, column)
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_spec(result: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that the schema and rows match the job's reference SQL, within a float tolerance."""
    expected = connect_duckdb(data_dir).sql(load_reference_sql(job)).to_arrow_table()
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
    assert actual.num_rows == expected.num_rows

    float_cols = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    nested_cols = [f.name for f in actual.schema if pa.types.is_nested(f.type)]
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in float_cols + nested_cols
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.drop(float_cols).to_pylist(), expected.drop(float_cols).to_pylist()
    ):
        assert actual_row == expected_row, (actual_row, expected_row)
    for name in float_cols:
        assert_allclose(actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
