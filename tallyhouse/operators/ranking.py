"""Top-N and ranking operators that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    when,
)

from tallyhouse.session import checkpoint_dataframe


def value_counts(df: DataFrame, columns: Sequence[str], position_col: str) -> DataFrame:
    """Return each value's exact ``count``, and its minimum ``position_col`` as ``first_seen``."""
    return df.groupBy(*columns).agg(
        count("*").alias("count"), F.min(position_col).alias("first_seen")
    )


def most_frequent(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` ``value_counts`` rows with ``rank``, breaking ties by ``first_seen``."""
    order_by = [desc("count"), asc("first_seen")]
    top_n = counts.orderBy(*order_by).limit(n)
    return top_n.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``rank``.

    Spark also applies this limit before the shuffle, so each task shuffles at most ``n`` rows of a
    skewed group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1).drop("rank")


def rank_all(
    df: DataFrame, value_col: str, id_col: str, slices: int | None = None
) -> DataFrame:
    """Rank all rows by ``value_col``, descending, without moving them to a single partition.

    Adds ``rank`` (1 plus the number of greater values) and ``running_total`` (the sum of all
    greater or equal values). Both are null for a null value.

    Rows are range-partitioned into slices, ranked within each slice, and offset by the preceding
    slices. Also partitioning on the unique ``id_col`` spreads a skewed value over several slices.
    """
    order_by = [desc_nulls_last(value_col), asc(id_col)]
    partitioned = (
        df.repartitionByRange(slices, *order_by)
        if slices
        else df.repartitionByRange(*order_by)
    )
    partitioned = checkpoint_dataframe(
        partitioned.withColumn("_slice", spark_partition_id())
    )
    # Both broadcasts are bounded: one stats row and at most two boundary rows per slice.
    slice_stats = broadcast(
        checkpoint_dataframe(_compute_slice_stats(partitioned, value_col))
    )
    boundary_ranks = broadcast(
        _rank_slice_boundaries(partitioned, slice_stats, value_col)
    )

    slice_window = Window.partitionBy("_slice").orderBy(desc_nulls_last(value_col))
    rank = coalesce("_edge_rank", col("_rows_before") + F.rank().over(slice_window))
    total = coalesce(
        "_edge_total", col("_sum_before") + F.sum(value_col).over(slice_window)
    )
    joined = partitioned.join(slice_stats, "_slice").join(
        boundary_ranks, value_col, "left"
    )
    return joined.select(
        *df.columns,
        when(isnotnull(value_col), rank).alias("rank"),
        when(isnotnull(value_col), total).alias("running_total"),
    )


def _compute_slice_stats(partitioned: DataFrame, value_col: str) -> DataFrame:
    preceding_slices = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partitioned.groupBy("_slice")
        .agg(
            count(value_col).alias("_rows"),
            F.sum(value_col).alias("_sum"),
            F.max(value_col).alias("_highest"),
            F.min(value_col).alias("_lowest"),
        )
        .withColumn(
            "_rows_before", coalesce(F.sum("_rows").over(preceding_slices), lit(0))
        )
        .withColumn(
            "_sum_before", coalesce(F.sum("_sum").over(preceding_slices), lit(0))
        )
    )


def _rank_slice_boundaries(
    partitioned: DataFrame, slice_stats: DataFrame, value_col: str
) -> DataFrame:
    """Compute the rank and running total of slice boundary values, which may span several slices.

    A boundary value gets its rank from the first slice containing it and its total from the last.
    """
    value = col(value_col)
    tie_count = col("count")
    rows_above = when(value == col("_highest"), 0).otherwise(col("_rows") - tie_count)
    running_sum = when(value == col("_lowest"), col("_sum")).otherwise(
        value * tie_count
    )
    return (
        partitioned.join(slice_stats, "_slice")
        .filter(value.isin(col("_highest"), col("_lowest")))
        .groupBy(value_col, *slice_stats.columns)
        .count()
        .groupBy(value_col)
        .agg(
            F.min(col("_rows_before") + rows_above + 1).alias("_edge_rank"),
            max_by(col("_sum_before") + running_sum, "_slice").alias("_edge_total"),
        )
    )
