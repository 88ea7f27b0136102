"""Helpers for building columns from Spark SQL expression strings."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: object) -> str:
    """Format a Python value as a Spark SQL literal. Mappings become structs and sequences become arrays."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).lower()
        case int():
            return f"{value}L"
        case float():
            return f"double('{value}')"
        case str():
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            )
            return f"'{escaped}'"
        case datetime():
            return f"timestamp_micros({(value - _EPOCH) // timedelta(microseconds=1)}L)"
        case Mapping():
            fields = ", ".join(
                f"{literal(name)}, {literal(field)}" for name, field in value.items()
            )
            return f"named_struct({fields})"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL constant for {type(value).__name__}")


def lookup(mapping: Mapping, key: str) -> str:
    """Look up ``key`` in a small constant mapping, returning null if it is not found."""
    entries = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in mapping.items()
    )
    return f"try_element_at(map({entries}), {key})"


def collect_sorted_list(value: str, sort_key: str) -> str:
    """Aggregate the non-null values of a group into an array sorted by ``sort_key``, then by value."""
    entry = f"if({value} IS NULL, NULL, named_struct('place', {sort_key}, 'value', {value}))"
    return f"sort_array(collect_list({entry})).value"
