"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.sources.schemas import TABLE_COLUMNS, table_schema


def write_table(
    path: Path, table_name: str, records: Sequence[Mapping[str, object]]
) -> None:
    """Write a source table to Parquet. Omitted columns are null; omitted IDs increment from 1."""
    schema = to_arrow_schema(table_schema(table_name))
    unknown_columns = {column for record in records for column in record} - set(
        schema.names
    )
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    records_with_ids = [
        {schema.names[0]: row_id, **record} for row_id, record in enumerate(records, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records_with_ids, schema), path)


def write_tables(folder: Path, **tables: Sequence[Mapping[str, object]]) -> str:
    """Write all source tables and return the directory path. Omitted tables are written empty."""
    for table_name in TABLE_COLUMNS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.pop(table_name, [])
        )
    assert not tables, f"there are no tables {list(tables)}"
    return str(folder)


def stored_frame(
    spark: SparkSession, folder: Path, columns: str, records: Iterable[Sequence[object]]
) -> DataFrame:
    schema = StructType.fromDDL(columns)
    path = folder / f"{uuid.uuid4().hex}.parquet"
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    pq.write_table(pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), path)
    return spark.read.schema(schema).parquet(str(path))


def make_records(
    columns: str, *rows: Sequence[object], **shared: object
) -> list[dict[str, object]]:
    """Build records from space-separated column names and tuples, with ``shared`` as defaults."""
    return [{**shared, **dict(zip(columns.split(), row, strict=True))} for row in rows]


def sort_rows(rows: Iterable[Sequence[object]]) -> list[tuple]:
    """Sort rows by their non-float values, so floating-point error cannot affect the order."""

    def sort_key(row: Sequence[object]) -> list[tuple]:
        exact_values = [
            (v is None, 0 if v is None else v) for v in row if not isinstance(v, float)
        ]
        return [
            (is_null, type(v).__name__.replace("Decimal", "int"), v)
            for is_null, v in exact_values
        ]

    return sorted((tuple(row) for row in rows), key=sort_key)


def collect_rows(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect columns as sorted tuples, converting decimals to floats to simplify assertions."""
    rows = sort_rows(df.select(*columns.split()).collect())
    return [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for table_name in TABLE_COLUMNS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(
    columns: Sequence[str],
    actual_rows: Iterable[Sequence[object]],
    data_dir: str,
    sql: str,
) -> None:
    """Assert rows match DuckDB's: floats approximately, all else (including money) exactly."""
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert list(columns) == expected_columns
    assert sort_rows(actual_rows) == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in sort_rows(expected_rows)
    ]


@contextmanager
def failing(owner: type, method: str) -> Iterator[None]:
    """Patch a method to raise, and assert that the error propagates out of the block."""
    failure_patch = mock.patch.object(
        owner, method, side_effect=OSError("simulated crash")
    )
    with failure_patch, pytest.raises(Exception, match="simulated crash"):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
