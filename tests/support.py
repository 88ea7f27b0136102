"""Test helpers for building small tables and comparing results."""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.sources.schemas import SCHEMAS, to_ddl
from reelwright.sql_files import duckdb_sql


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        arrow_table(to_ddl(SCHEMAS[schema]) if schema in SCHEMAS else schema, rows)
    )


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(to_ddl(SCHEMAS[table_name]), rows), path)


def write_input_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write input tables to a folder as Parquet and return its path."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(query))


def expected_result(query_name: str, data_dir: str) -> pa.Table:
    """Return the result of the named DuckDB reference query on ``data_dir``."""
    return run_sql(duckdb_sql(query_name), data_dir)


def rows_of(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    values = [
        [_normalize_value(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that rows match, ignoring row order and floating-point rounding errors."""
    if not isinstance(actual, list) and not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
    actual, expected = _to_sorted_rows(actual), _to_sorted_rows(expected)
    mismatches = [
        (got, want) for got, want in zip(actual, expected) if not _is_close(got, want)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first got {mismatches[0][0]}, not {mismatches[0][1]}"
    assert len(actual) == len(expected)


def assert_ranked(
    lists: DataFrame | pa.Table, group_col: str, item_col: str, score_col: str
) -> dict[object, list]:
    """Assert consecutive ranks, unique items and non-increasing scores. Return each group's items in rank order."""
    groups = defaultdict(list)
    for key, *entry in rows_of(lists, group_col, "rank", item_col, score_col):
        groups[key].append(entry)
    for ranks, items, scores in (zip(*entries) for entries in groups.values()):
        assert ranks == tuple(range(1, len(ranks) + 1))
        assert len(set(items)) == len(items)
        assert all(higher >= lower - 1e-9 for higher, lower in pairwise(scores))
    return {key: [item for _, item, _ in entries] for key, entries in groups.items()}


def read_run_records(store_dir: Path, job: str) -> list[dict]:
    """Read a job's run records, oldest first."""
    return [
        json.loads(path.read_text())
        for path in sorted(store_dir.glob(f"_runs/{job}/[!.]*.json"))
    ]


def folder_bytes(folder: Path) -> int:
    return sum(path.stat().st_size for path in folder.rglob("*") if path.is_file())


def _to_sorted_rows(rows: DataFrame | pa.Table | list) -> list[tuple]:
    return sorted(rows, key=_sort_key) if isinstance(rows, list) else rows_of(rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors cannot change the order."""
    exact = [
        (0, value) if isinstance(value, int) else (1, str(value))
        for value in row
        if not isinstance(value, float)
    ]
    return exact, [
        round(value, 6)
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(want, list | tuple):
        return len(got) == len(want) and all(map(_is_close, got, want))
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
