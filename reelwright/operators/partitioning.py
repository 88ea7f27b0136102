"""Repartitioning helpers for cases where Spark's default partitioning performs poorly."""

from pyspark.sql import DataFrame, GroupedData

# Above this many tasks per stage, scheduling overhead outweighs the extra parallelism.
MAX_TASKS = 100_000
_SMALLEST_SPLIT_BYTES = 4 << 20


def reshuffle_for_skew_join(lookup_table: DataFrame) -> DataFrame:
    """Rebalance a table that was just grouped by its join key before a potentially skewed join.

    Adaptive query execution (AQE) splits skewed partitions only when both sides are shuffled for the join,
    so the partitioning left by the aggregation has to be discarded.
    """
    return lookup_table.hint("rebalance")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan too small for Spark to split, so expensive row-level work uses every core.

    The size comes from the optimizer's estimate, so no job is triggered. Large tables are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(n_cores) if n_bytes < n_cores * _SMALLEST_SPLIT_BYTES else df


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by an evenly distributed key before compute-intensive work.

    AQE coalesces partitions by data size alone, which would leave most cores idle.
    """
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *key)


def group_round_robin(df: DataFrame, number: str, n_groups: int) -> GroupedData:
    """Group by the zero-based index column ``number``, assigning groups to partitions round-robin.

    Hash partitioning a few large groups would put two or three in some partitions and leave others empty.
    """
    return df.repartitionById(min(n_groups, MAX_TASKS), number).groupBy(number)
