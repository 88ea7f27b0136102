"""Helpers for creating, combining and checksumming DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelwright.functions.columns import literal


def with_totals(df: DataFrame, *totals: DataFrame) -> DataFrame:
    """Add the columns of one-row aggregates to every row, using scalar subqueries instead of joins."""
    aliases = [f"_totals_{index}" for index in range(len(totals))]
    subqueries = [
        total.selectExpr("struct(*)").scalar().alias(name)
        for total, name in zip(totals, aliases)
    ]
    return df.select("*", *subqueries).selectExpr(
        f"* EXCEPT ({', '.join(aliases)})", *(f"{name}.*" for name in aliases)
    )


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame with the given schema. The values are embedded in the query plan as literals."""
    fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in schema.items())
    values = literal([dict(zip(schema, row, strict=True)) for row in rows])
    return spark.sql(f"SELECT inline(CAST({values} AS array<struct<{fields}>>))")


def digest(df: DataFrame) -> tuple[int, int | None]:
    """Return the row count and an order-independent checksum. Assumes the rows are distinct."""
    return tuple(df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first())
