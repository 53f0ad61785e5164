"""Skew-aware range partitioning for parallel JDBC reads.

Spark splits a column into equal-width ranges, so a single outlier ID puts all other rows in one
partition. This module counts each range in the database and recursively splits oversized ones.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

# Allowed partition size, as a multiple of the target row count.
_SKEW_TOLERANCE = 1.5
# Limit recursion, since range splits can never separate the rows of a single hot key.
_MAX_SPLIT_DEPTH = 4


def build_partition_predicates(
    fetch_one: Callable[[str], list[int | None]],
    table: str,
    column: str,
    num_partitions: int,
) -> list[str]:
    """Build SQL predicates on an integer column such that every row matches exactly one.

    ``fetch_one`` runs a query and returns its first row. Nulls get their own partition, and the
    first and last ranges are open-ended.
    """
    total_rows, min_value, max_value = fetch_one(
        f"SELECT {_column_stats_sql(column)} FROM {table}"
    )
    target_rows = total_rows / num_partitions

    def split_range(
        row_count: int, low: int, high: int, depth: int
    ) -> Iterator[tuple[int, int]]:
        if (
            low == high
            or row_count < _SKEW_TOLERANCE * target_rows
            or depth == _MAX_SPLIT_DEPTH
        ):
            yield row_count, low
            return
        num_splits = round(row_count / target_rows)
        bounds = sorted(
            {low + (high - low + 1) * i // num_splits for i in range(num_splits + 1)}
        )
        aggs = ", ".join(
            _column_stats_sql(
                f"CASE WHEN {column} BETWEEN {start} AND {end - 1} THEN {column} END"
            )
            for start, end in pairwise(bounds)
        )
        stats = fetch_one(
            f"SELECT {aggs} FROM {table} WHERE {column} BETWEEN {low} AND {high}"
        )
        for range_stats in zip(stats[::3], stats[1::3], stats[2::3]):
            if range_stats[0] > 0:
                yield from split_range(*range_stats, depth + 1)

    split_points, partition_rows = [], 0
    for row_count, low in split_range(total_rows, min_value, max_value, depth=0):
        if (
            partition_rows > 0
            and partition_rows + row_count >= _SKEW_TOLERANCE * target_rows
        ):
            split_points.append(low)
            partition_rows = 0
        partition_rows += row_count

    predicates = [f"{column} IS NULL"]
    for start, end in pairwise([None, *split_points, None]):
        lower_bound = (
            f"{column} IS NOT NULL" if start is None else f"{column} >= {start}"
        )
        predicates.append(
            lower_bound if end is None else f"{lower_bound} AND {column} < {end}"
        )
    return predicates


def _column_stats_sql(expr: str) -> str:
    return f"COUNT({expr}), MIN({expr}), MAX({expr})"
