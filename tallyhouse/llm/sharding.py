"""Assign rows to shards by traversing a weighted tree of regions, racks and shards.

At each level, every child is scored by hashing the row's key with the child's name and scaling by
its weight. The lowest score wins (CRUSH straw buckets, Weil et al., 2006). Children receive rows in
proportion to their weights. Scores are independent of siblings, so changing a weight only moves
rows into or out of the subtrees whose weight changed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.columns import unused_column_name, let, nested_literal
from tallyhouse.session import materialize_to_parquet

_SHARDS_SCHEMA = "array<struct<name: string, weight: double>>"
_RACKS_SCHEMA = (
    f"array<struct<name: string, weight: double, children: {_SHARDS_SCHEMA}>>"
)
_REGIONS_SCHEMA = (
    f"array<struct<name: string, weight: double, children: {_RACKS_SCHEMA}>>"
)


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """Shards grouped into racks and regions, each weighted by the sum of its shard weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be distinct")

    @classmethod
    def regular(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> ShardTree:
        """Build a tree of equally weighted shards, numbered from 0."""
        shards = []
        for number in range(regions * racks_per_region * shards_per_rack):
            rack = number // shards_per_rack
            shards.append(
                Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
            )
        return cls(tuple(shards))

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a tree with one more shard. Only that shard's proportional share of rows moves.

        The new shard gets its own region. Adding it to an existing rack would increase the weight
        of that rack and its region, which would also move rows to the other shards in them.
        """
        number = max(shard.number for shard in self.shards) + 1
        new_shard = Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)
        return ShardTree((*self.shards, new_shard))

    def reweighted(self, weights: dict[int, float]) -> ShardTree:
        """Return a tree with updated weights, keyed by shard number. Weight 0 drains a shard."""
        shards = (
            replace(shard, weight=weights.get(shard.number, shard.weight))
            for shard in self.shards
        )
        return ShardTree(tuple(shards))

    def shard_of(self, key: Column) -> Column:
        """Return the shard for a key, hashed as a string. All null keys map to the same shard."""

        def traverse_tree(key_hash: Column) -> Column:
            regions = nested_literal(
                _build_subtrees(self.shards, ["region", "rack", "number"]),
                _REGIONS_SCHEMA,
            )
            racks = _choose_weighted_child(regions, key_hash, level=0)["children"]
            shards = let(
                racks,
                lambda racks: _choose_weighted_child(racks, key_hash, level=1)[
                    "children"
                ],
            )
            return let(
                shards,
                lambda shards: _choose_weighted_child(shards, key_hash, level=2)[
                    "name"
                ].cast("int"),
            )

        return let(xxhash64(key.cast("string")), traverse_tree)


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` (row index within the shard), replacing any such existing columns.

    Slots are contiguous from 0 and ordered by key hash, giving a pseudorandom order independent of
    the input partitioning. Rows with equal keys, including nulls, share a shard and get consecutive
    slots in nondeterministic order. No single task has to sort an entire shard or a skewed key.
    """
    temp_cols = [
        unused_column_name(df, name)
        for name in ("reader", "slice", "position", "shift")
    ]
    input_partition_col, range_partition_col, position_col, offset_col = temp_cols
    sort_keys = ["shard", xxhash64(col(key).cast("string")), key, input_partition_col]
    indexed_df = materialize_to_parquet(
        df.withColumns(
            {
                "shard": tree.shard_of(col(key)),
                input_partition_col: spark_partition_id(),
            }
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                range_partition_col: spark_partition_id(),
                position_col: monotonically_increasing_id(),
            }
        )
    )
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy(range_partition_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = coalesce(F.sum(count("*")).over(preceding_window), lit(0))
    # Range partitioning limits this to one row per partition plus one per shard.
    offsets_df = indexed_df.groupBy("shard", range_partition_col).agg(
        (preceding_count - F.min(position_col)).alias(offset_col)
    )
    joined_df = indexed_df.join(broadcast(offsets_df), ["shard", range_partition_col])
    return joined_df.withColumn("slot", col(position_col) + col(offset_col)).drop(
        *temp_cols
    )


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write rows and their slots to a new Parquet directory, partitioned by shard."""
    sharded_df = assign_shards(df, tree, key).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)


def find_moved_rows(
    df: DataFrame, old_tree: ShardTree, new_tree: ShardTree, key: str = "doc_id"
) -> DataFrame:
    """Return rows whose shard differs between the trees, with ``old_shard`` and ``new_shard``."""
    shard_cols = {
        "old_shard": old_tree.shard_of(col(key)),
        "new_shard": new_tree.shard_of(col(key)),
    }
    return df.withColumns(shard_cols).filter("old_shard != new_shard")


def _build_subtrees(shards: Sequence[Shard], levels: list[str]) -> list[dict]:
    """Recursively group shards into subtrees by ``levels``, omitting those with zero weight."""
    if not levels:
        return []
    groups = defaultdict(list)
    for shard in shards:
        groups[str(getattr(shard, levels[0]))].append(shard)
    return [
        {"name": name, "weight": weight, "children": _build_subtrees(group, levels[1:])}
        for name, group in sorted(groups.items())
        if (weight := math.fsum(shard.weight for shard in group))
    ]


def _choose_weighted_child(children: Column, key_hash: Column, level: int) -> Column:
    """Return the child with the lowest exponentially distributed score, with weight as the rate."""

    def score_child(child: Column, index: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(key_hash, lit(level), child["name"]), 11
        )
        score = -log((hash_bits + 1) / float(1 << 53)) / child["weight"]
        return struct(score.alias("length"), index.alias("at"))

    return children[array_min(transform(children, score_child))["at"]]
