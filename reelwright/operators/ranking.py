"""Distributed ranking and row numbering that never move a whole table or large group into a single task.

``order`` is a list of SQL expressions, all ascending, that together define a total order with no ties.
``group_cols`` is a list of columns that contain no nulls.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.columns import literal, to_aliased_columns
from reelwright.functions.numbers import ratio_or_zero
from reelwright.operators.frames import with_totals
from reelwright.runtime.scratch import materialize

# Number of low bits in monotonically_increasing_id() that hold the row index within its partition.
_ROW_BITS = 33
# Largest rank limit that Spark pushes down before a shuffle by default.
_MAX_PUSHDOWN_LIMIT = 1000


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark applies the limit before the shuffle too, so a hot key shuffles at most ``n`` rows per task.
    """
    if n > _MAX_PUSHDOWN_LIMIT:
        return rank_in_groups(rows, group_cols, order, rank_col).filter(
            f"{rank_col} <= {n}"
        )
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )


def first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group_cols, order, 1, "_place").drop("_place")


def top_overall(
    rows: DataFrame, order: Sequence[str], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the global top ``n`` rows, ranked from 1. Only these rows are ranked in a single partition."""
    top_rows = rows.orderBy(*map(F.expr, order)).limit(n)
    return top_rows.selectExpr(
        "*", f"row_number() OVER (ORDER BY {', '.join(order)}) AS {rank_col}"
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers using a range-partitioned sort and per-partition offsets."""
    sorted_rows = _sort_into_ranges(rows, order)
    partition_sizes = dict(sorted_rows.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    return sorted_rows.selectExpr(
        "* EXCEPT (_range, _row)",
        f"{literal(list(offsets))}[_range] + _row AS {output_col}",
    )


def exclusive_running_sum(
    rows: DataFrame, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of a non-null integer column, using per-partition offsets."""
    sorted_rows = _sort_into_ranges(rows, order)
    partition_sums = dict(sorted_rows.groupBy("_range").sum(value_col).collect())
    offsets = list(
        accumulate(
            (
                partition_sums.get(index, 0)
                for index in range(max(partition_sums, default=0))
            ),
            initial=0,
        )
    )
    local_sum_expr = (
        f"sum({value_col}) OVER (PARTITION BY _range ORDER BY _row) - {value_col}"
    )
    return sorted_rows.repartitionById(len(offsets), "_range").selectExpr(
        "* EXCEPT (_range, _row)",
        f"{literal(offsets)}[_range] + {local_sum_expr} AS {output_col}",
    )


def rank_in_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    rank_col: str,
    **sum_exprs: str,
) -> DataFrame:
    """Rank each row within its group from 1, and add the group total of each expression in ``sum_exprs``.

    A large group spans many range partitions, and only one summary row from each goes to a single task.
    """
    sorted_rows = _sort_into_ranges(rows, [*group_cols, *order])
    partition_cols = [*group_cols, "_range"]
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    partition_stats = sorted_rows.groupBy(*partition_cols).agg(
        *to_aliased_columns(
            _first="min(_row)",
            _size="count(*)",
            **{name: f"sum({expr})" for name, expr in sum_exprs.items()},
        )
    )
    summaries = partition_stats.selectExpr(
        *partition_cols,
        f"sum(_size) OVER ({group_window} ORDER BY _range) - _size - _first + 1 AS _shift",
        *(f"sum({name}) OVER ({group_window}) AS {name}" for name in sum_exprs),
    )
    return sorted_rows.join(summaries, partition_cols).selectExpr(
        *rows.columns, f"int(_row + _shift) AS {rank_col}", *sum_exprs
    )


def running_shares(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` as a fraction of the group total, or 0 if the total is 0.

    A window sums within each range partition, and one summary row per partition supplies its offset.
    """
    sorted_rows = _sort_into_ranges(rows, [*group_cols, *order])
    partition_cols = [*group_cols, "_range"]
    group_window = f"PARTITION BY {', '.join(group_cols)}"
    partition_sums = sorted_rows.groupBy(*partition_cols).agg(
        *to_aliased_columns(_sum=f"sum({value_col})")
    )
    summaries = partition_sums.selectExpr(
        *partition_cols,
        f"sum(_sum) OVER ({group_window} ORDER BY _range) - _sum AS _before",
        f"sum(_sum) OVER ({group_window}) AS _total",
    )
    local_sums = sorted_rows.selectExpr(
        "*",
        f"sum({value_col}) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY _row) AS _within",
    )
    fraction_expr = ratio_or_zero("_before + _within", "_total")
    return local_sums.join(summaries, partition_cols).selectExpr(
        *rows.columns, f"{fraction_expr} AS {output_col}"
    )


def among_first(
    rows: DataFrame,
    order: Sequence[str],
    count: int,
    n_rows: int,
    sample_rows: int = 10_000,
) -> str:
    """Build a SQL predicate matching exactly the first ``count`` of ``n_rows`` rows, without a full sort.

    Two pivots from a bounded sample bracket the cutoff key, and one counting scan determines which
    interval contains it. Each iteration shrinks the search range about 50x, until it is small enough
    to sort directly. Sampling only affects pivot selection; the result is exact.
    """
    if not 0 < count < n_rows:
        return literal(count > 0)
    sort_key = f"struct({', '.join(f'{expr} AS part_{index}' for index, expr in enumerate(order))})"
    keys = rows.selectExpr(f"{sort_key} AS key")
    while n_rows > 2 * sample_rows:
        quantile = count / n_rows
        margin = 1.2 / math.sqrt(sample_rows)
        low, high = _keys_at_quantiles(
            keys.sample(sample_rows / n_rows), [quantile - margin, quantile + margin]
        )
        n_below_low, n_below_high = keys.selectExpr(
            f"count_if(key < {low})", f"count_if(key < {high})"
        ).first()
        if count < n_below_low:
            keys = keys.filter(f"key < {low}")
            n_rows = n_below_low
        elif count < n_below_high:
            keys = keys.filter(f"key >= {low} AND key < {high}")
            count = count - n_below_low
            n_rows = n_below_high - n_below_low
        else:
            keys = keys.filter(f"key >= {high}")
            count = count - n_below_high
            n_rows = n_rows - n_below_high
        if n_rows > 2 * sample_rows:
            keys = materialize(keys)
    (cutoff,) = _keys_at_quantiles(keys, [(count + 0.5) / n_rows])
    return f"{sort_key} < {cutoff}"


def exact_medians(rows: DataFrame, **columns: str) -> DataFrame:
    """Return a single row with the exact median of each column's non-null values, under the given aliases.

    Spark's median keeps every distinct value in one task. To limit memory use, values are first clamped to
    approximate percentiles on either side of the median, which preserves it and leaves few distinct values.
    """
    bounds_exprs = {
        f"_{name}": f"approx_percentile({value}, array(0.4999, 0.5001), 100000)"
        for name, value in columns.items()
    }
    median_exprs = {
        name: f"median(nvl2({value}, least(greatest({value}, _{name}[0]), _{name}[1]), NULL))"
        for name, value in columns.items()
    }
    return with_totals(rows, rows.agg(*to_aliased_columns(**bounds_exprs))).agg(
        *to_aliased_columns(**median_exprs)
    )


def _sort_into_ranges(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition, sort and materialize rows with their partition ID (``_range``) and local index (``_row``)."""
    sort_keys = [F.expr(key) for key in order]
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    row_index_expr = f"monotonically_increasing_id() & {(1 << _ROW_BITS) - 1}L"
    return materialize(
        sorted_rows.selectExpr(
            "*", "spark_partition_id() AS _range", f"{row_index_expr} AS _row"
        )
    )


def _keys_at_quantiles(keys: DataFrame, quantiles: Sequence[float]) -> list[str]:
    """Return the keys at the given quantiles as SQL literals. ``keys`` must fit in a single task."""
    sorted_keys = keys.selectExpr("sort_array(collect_list(key)) AS keys")
    index_exprs = (
        f"greatest(0, least(size(keys) - 1, int({literal(quantile)} * size(keys))))"
        for quantile in quantiles
    )
    quantile_keys = sorted_keys.selectExpr(
        *(f"keys[{index}]" for index in index_exprs)
    ).first()
    return [literal(key.asDict()) for key in quantile_keys]
