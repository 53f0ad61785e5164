"""Recursive Voronoi partitioning: distributed for large regions, then local to each task.

No choice of pivots can split a large group of near-duplicates. By the triangle inequality, however,
the members close to its pivot (the core) are all linked, so they are counted instead of compared.
Only pairs involving a non-core member (the rim) are compared, in slices. Slicing also handles
regions whose members are all far from the pivots, such as a long chain of overlapping texts.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.llm.jaccard import metric
from tallyhouse.llm.jaccard.islands import explode_rare_shingles
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import checkpoint_dataframe, materialize_to_parquet

_SET_COLUMNS = ["node", "first_id", "copies", "size", "shingles", "n_rare"]
_MEMBER_COLUMNS = ["region", "guest_bits", *_SET_COLUMNS]

# Bits 0 and 1 of guest_bits mark the two sides of a slice pair. Distributed splits use this range,
# and task-local splits use the remaining bits.
_CLUSTER_BITS = range(2, 32)

# A region's load is its shingle count plus this per-member overhead, which also caps its row count.
_LOAD_PER_MEMBER = 256

# A region that retains more than this fraction of its parent's load is not split again.
_STALL_RATIO = 0.9


def find_linked_members(
    islands: DataFrame, threshold: Fraction, task_load: int, count_links: bool
) -> DataFrame:
    """Materialize ``node``, ``first_id``, ``root`` and ``links``, one row per member and region.

    If ``count_links`` is false, ``links`` only indicates that a link exists. The core radius can
    then be doubled, since core members only need to be connected through the pivot.
    """
    core_radius = (
        float(1 - threshold) / (2 if count_links else 1) - metric.FLOAT_TOLERANCE
    )
    members = islands.select(
        col("island").cast("string").alias("region"),
        lit(0).cast("bigint").alias("guest_bits"),
        *_SET_COLUMNS,
        lit(None).cast("bigint").alias("parent_load"),
        lit(False).alias("in_core"),
    )
    regions, core_links = _split_oversized_regions(
        materialize_to_parquet(members), threshold, task_load, core_radius
    )
    pairwise_links = regions.groupBy("region").applyInArrow(
        lambda region: metric.join_region(region, threshold, _CLUSTER_BITS.stop),
        "node bigint, first_id bigint, root bigint, links bigint",
    )
    return materialize_to_parquet(reduce(DataFrame.union, core_links, pairwise_links))


def _split_oversized_regions(
    members: DataFrame, threshold: Fraction, task_load: int, core_radius: float
) -> tuple[DataFrame, list[DataFrame]]:
    """Split regions until each fits in a task. Return the regions and the links within cores."""
    member_load = size("shingles") + _LOAD_PER_MEMBER
    load = F.sum(member_load)
    in_core = col("in_core")
    finished, core_links = [], []
    for bit in _CLUSTER_BITS:
        stalled = coalesce(load > _STALL_RATIO * F.max("parent_load"), lit(False))
        aggregations = {
            "load": load,
            "stalled": stalled | lit(bit == _CLUSTER_BITS[-1]),
            "rim_slices": ceil(sum_or_zero(when(~in_core, member_load)) / task_load),
            "core_slices": ceil(sum_or_zero(when(in_core, member_load)) / task_load),
            "core_root": F.min(when(in_core, col("node"))),
            "core_copies": F.sum(when(in_core, col("copies"))),
        }
        oversized = checkpoint_dataframe(
            members.groupBy("region")
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
            .filter(col("load") > task_load)
            .withColumn("slices", col("rim_slices") + col("core_slices"))
        )
        n_oversized, n_stalled = oversized.agg(count("*"), count_if("stalled")).first()
        if not n_oversized:
            finished.append(members)
            break
        with_stats = join_lookup(members, oversized, "region", stored=True)
        finished.append(with_stats.filter("load IS NULL"))
        if n_stalled:
            finished.append(_slice_pairs(with_stats.filter("stalled")))
            core_links.append(_core_links(with_stats.filter("stalled AND in_core")))
        if n_stalled == n_oversized:
            break
        members = materialize_to_parquet(
            _split(with_stats.filter("NOT stalled"), threshold, bit, core_radius)
        )
    return (
        reduce(DataFrame.union, [part.select(_MEMBER_COLUMNS) for part in finished]),
        core_links,
    )


def _slice() -> Column:
    """Hash a member to a slice of its region. Rim slices are numbered first."""
    node_hash = xxhash64("node")
    rim_slices = col("rim_slices")
    core_slice = rim_slices + pmod(node_hash, col("core_slices"))
    return when(col("in_core"), core_slice).otherwise(pmod(node_hash, rim_slices))


def _split(
    members: DataFrame, threshold: Fraction, bit: int, core_radius: float
) -> DataFrame:
    """Apply one level of Voronoi partitioning. A region's slices share their candidate pivots."""
    sample_hash = xxhash64("node", lit(bit))
    candidates = (
        members.groupBy("region", "slices", pmod(sample_hash, lit(metric.PIVOTS)))
        .agg(
            F.min(struct(sample_hash.alias("draw"), "node", "size", "shingles")).alias(
                "drawn"
            )
        )
        .select(
            col("region").alias("parent"),
            explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
            "drawn.*",
        )
    )
    children = members.select(
        *_MEMBER_COLUMNS, col("load").alias("parent_load"), "in_core"
    )
    names = children.columns

    def assign_regions(part: pa.Table, candidate_pivots: pa.Table) -> pa.Table:
        if not len(part):
            return part.select(names)
        pivots = metric.prune_close_pivots(candidate_pivots.sort_by("draw"), threshold)
        subregions = []
        member_data = part.select(names[1:-1])
        for index, region in metric.voronoi_split(member_data, pivots, threshold, bit):
            in_core = np.zeros(len(region), bool)
            if index < len(pivots):
                is_close = (
                    metric.compute_pivot_distances(region, pivots.slice(index, 1))
                    <= core_radius
                )
                in_core = is_close[:, 0] & (region["guest_bits"].to_numpy() == 0)
            region_ids = pa.repeat(f"{part['region'][0]}/{index}", len(region))
            subregions.append(pa.table([region_ids, *region.columns, in_core], names))
        return pa.concat_tables(subregions)

    sliced = members.select(*_MEMBER_COLUMNS, "load", "in_core", _slice()).toDF(
        *names, "slice"
    )
    cogrouped = sliced.groupBy("region", "slice").cogroup(
        candidates.groupBy("parent", "slice")
    )
    return cogrouped.applyInArrow(assign_regions, children.schema)


def _core_links(members: DataFrame) -> DataFrame:
    links = col("core_copies") - col("copies")
    return members.filter(links > 0).select("node", "first_id", "core_root", links)


def _slice_pairs(members: DataFrame) -> DataFrame:
    """Create a region for each rim slice, and one for its cross pairs with each other slice."""
    own, other = _slice(), col("other")
    side = when(own < other, 1).when(own > other, 2).otherwise(0)
    slice_limit = when(col("in_core"), col("rim_slices")).otherwise(col("slices"))
    paired = members.join(_find_candidate_slices(members), ["region", "node"]).filter(
        other < slice_limit
    )
    return paired.withColumns(
        {
            "region": concat_ws(":", "region", least(own, other), greatest(own, other)),
            "guest_bits": col("guest_bits").bitwiseOR(side),
        }
    )


def _find_candidate_slices(members: DataFrame) -> DataFrame:
    """For each member, find the ``other`` slices of its region that share a rare shingle with it.

    Only these slices can contain a match, so a member with few candidates is replicated only a few
    times, however many slices its region has. Core members are matched against rim slices only.
    """
    in_core = col("in_core")
    rare_shingles = members.select(
        "region", "node", in_core, _slice().alias("other"), explode_rare_shingles()
    )
    join_key = xxhash64("region", "shingle", in_core).alias("topic")
    probe_in_core = explode(array_distinct(array(lit(False), ~in_core)))
    slice_lookup = (
        rare_shingles.withColumn("in_core", probe_in_core)
        .select(join_key, "other")
        .distinct()
    )
    matches = join_lookup(
        rare_shingles.select("region", "node", join_key), slice_lookup, "topic", "inner"
    )
    return matches.drop("topic").distinct()
