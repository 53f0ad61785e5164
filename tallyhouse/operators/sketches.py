"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    struct,
)

# Merge in two stages, so that no single task receives a sketch from every task of a large scan.
_MERGE_TASKS = 256

# For a frequent-items sketch with m counters over n rows, the count error is below factor * n / m.
_MISCOUNT_FACTOR = 6

# Size of the quantile sketch. Its rank error is below 0.1% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096


def find_frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Find the values that make up at least ``min_fraction`` of the non-null rows, in one pass.

    Every such value is returned, and none with a frequency below ``min_fraction / 2``. The error in
    ``estimated_count`` is at most ``min_fraction / 4`` of ``total_count``, which is exact.
    """
    num_counters = lit(math.ceil(4 * _MISCOUNT_FACTOR / min_fraction))
    partial_sketches = (
        df.filter(isnotnull(column))
        .select(column, _merge_task_id())
        .groupBy("_merge_task")
        .agg(
            call_function("approx_top_k_accumulate", col(column), num_counters).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no rows.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_count"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_fraction))
    )
    return (
        merged.select(inline(top_k), "total_count")
        .toDF(column, "estimated_count", "total_count")
        .filter(col("estimated_count") >= 0.75 * min_fraction * col("total_count"))
    )


def estimate_percentiles(
    df: DataFrame, group_col: str, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of a non-null integer column in each group.

    Returns one row per group and ``percentile``, with the exact ``row_count``. Each estimate is an
    actual value from the group. Unlike ``percentile_approx``, this never converts it to a double.
    """
    partial_sketches = (
        df.select(group_col, column, _merge_task_id())
        .groupBy(group_col, "_merge_task")
        .agg(kll_sketch_agg_bigint(column, _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    merged = partial_sketches.groupBy(group_col).agg(
        kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    estimates = [
        struct(
            lit(percentile).alias("percentile"),
            kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)).alias(
                column
            ),
        )
        for percentile in percentiles
    ]
    return merged.select(
        group_col,
        kll_sketch_get_n_bigint("sketch").alias("row_count"),
        inline(array(*estimates)),
    )


def _merge_task_id() -> Column:
    return pmod(spark_partition_id(), _MERGE_TASKS).alias("_merge_task")
