import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id

from tallyhouse.operators import claims as claims_module
from tallyhouse.operators.claims import losing_claimants
from tallyhouse.operators.clustering import assign_clusters
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.merge import upsert_totals
from tallyhouse.operators.ranking import (
    most_frequent,
    rank_all,
    top_per_group,
    value_counts,
)
from tallyhouse.operators.reconcile import find_mismatches
from tallyhouse.operators.sketches import find_frequent_values, estimate_percentiles
from tests.support import make_df, get_physical_plan, rows, run_concurrently


@pytest.fixture
def summary_and_delta(spark):
    summary = make_df("k string, v int", [("a", 1), ("b", 2), ("c", None), ("d", 4)])
    return summary, make_df(
        "k string, v int", [("b", 5), ("c", 3), ("d", None), ("e", 6)]
    )


def test_upsert_totals_propagates_nulls_by_default(summary_and_delta):
    merged = upsert_totals(*summary_and_delta, ["k"])
    assert dict(merged.collect()) == {"a": 1, "b": 7, "c": None, "d": None, "e": 6}


def test_upsert_totals_ignores_nulls_with_sum(summary_and_delta):
    merged = upsert_totals(*summary_and_delta, ["k"], F.sum)
    assert dict(merged.collect()) == {"a": 1, "b": 7, "c": 3, "d": 4, "e": 6}


def test_find_mismatches_distinguishes_null_total_from_missing_key(spark):
    stored = make_df("k int, v int", [(1, 1), (2, None), (3, None), (4, 4), (5, None)])
    current = make_df("k int, v int", [(1, 1), (2, None), (3, 0), (4, 5), (6, None)])
    assert rows(find_mismatches(stored, current, ["k"])) == [
        (3, "outdated", None, 0),
        (4, "outdated", 4, 5),
        (5, "obsolete", None, None),
        (6, "missing", None, None),
    ]


def test_most_frequent_breaks_ties_by_first_occurrence(spark):
    values = make_df("position int, value string", enumerate("zaazmm")).repartition(3)
    top = most_frequent(value_counts(values, ["value"], "position"), 2)
    assert rows(top.select("rank", "value", "count")) == [(1, "z", 2), (2, "a", 2)]


def test_top_per_group_limits_rows_before_shuffle(spark):
    top = top_per_group(
        spark.range(100).withColumn("g", col("id") > 5), ["g"], [desc("id")], 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top)
    assert rows(top) == [(4, False, 2), (5, False, 1), (98, True, 2), (99, True, 1)]


@pytest.mark.parametrize("slices", [None, 2, 13])
def test_ranks_and_running_totals_are_correct_across_partitions(spark, slices):
    rng = random.Random(3)
    values = [
        rng.choice([None, 0, 0, -4, -4, 9, rng.randint(-20, 20)]) for _ in range(200)
    ]
    non_null = [value for value in values if value is not None]
    expected = [
        (
            (n, None, None, None)
            if value is None
            else (
                n,
                value,
                1 + sum(v > value for v in non_null),
                sum(v for v in non_null if v >= value),
            )
        )
        for n, value in enumerate(values)
    ]
    assert (
        rows(rank_all(make_df("n int, v int", enumerate(values)), "v", "n", slices))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_without_broadcast_matches_plain_join(spark, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    keys = [1] * 700 + [None] * 300 + list(range(1000))
    facts = make_df("k bigint, v int", [(key, 0) for key in keys]).repartition(6)
    lookup = make_df(
        "k bigint, name string", [(1, "a"), (1, "b"), (2, None), (None, "c"), (-1, "d")]
    )
    expected = rows(facts.join(lookup, "k", how))
    assert rows(join_lookup(facts, lookup, "k", how)) == expected
    assert rows(join_lookup(facts, lookup, "k", how, stored=True)) == expected


def test_join_lookup_broadcasts_within_threshold_and_otherwise_salts_hot_keys(
    spark, setting
):
    facts = spark.range(8000, numPartitions=16).select(least("id", lit(100)).alias("k"))
    lookup = make_df("k bigint, name string", [(100, "x" * 1000)])
    assert "SortMergeJoin" not in get_physical_plan(join_lookup(facts, lookup, "k"))

    setting("spark.sql.autoBroadcastJoinThreshold", 250)
    setting("spark.sql.adaptive.enabled", False)
    salted = join_lookup(facts, lookup, "k")
    assert "SortMergeJoin" in get_physical_plan(salted)
    partition_sizes = (
        salted.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(count for _, count in partition_sizes.collect()) < 8000 / 3


def test_salted_join_supports_binary_keys(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    facts = make_df("k binary", [(b"\xff",)] * 50 + [(b"\xfe",)]).repartition(4)
    joined = join_lookup(facts, make_df("k binary, v int", [(b"\xff", 1)]), "k")
    assert rows(joined) == [(b"\xfe", None)] + [(b"\xff", 1)] * 50


def test_salted_join_preserves_columns_that_collide_with_internal_names(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    facts = make_df("k int, _hash string, _SALT string", [(1, "a", "b")] * 3)
    joined = join_lookup(facts, make_df("k int, _salts string", [(1, "c")]), "k")
    assert joined.columns == ["k", "_hash", "_SALT", "_salts"]
    assert rows(joined) == [(1, "a", "b", "c")] * 3


def resolve_claims_sequentially(claims: set[tuple[int, int]]) -> list[tuple[int, int]]:
    items_by_claimant, owners, losers = defaultdict(list), {}, []
    for claimant, item in claims:
        items_by_claimant[claimant].append(item)
    for claimant, items in sorted(items_by_claimant.items()):
        if blockers := [owners[item] for item in items if item in owners]:
            losers.append((claimant, min(blockers)))
        else:
            owners |= dict.fromkeys(items, claimant)
    return losers


def generate_claims(seed: int) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    return {(rng.randint(-40, 40), rng.randint(0, 90)) for _ in range(220)}


CLAIMS = {
    "none": set(),
    "uncontested": {(1, 1), (2, 2)},
    "long chain": {(n, item) for n in range(3000) for item in (n, n + 1)},
    "hot item": {(n, item) for n in range(1, 200) for item in (0, n)} | {(0, 1)},
    "claimant wider than a slice": (
        {(1, 0), (2, 0)}
        | {(claimant, n) for n in range(1, 100) for claimant in (2, 10 + n // 2)}
    ),
    **{f"random {seed}": generate_claims(seed) for seed in range(1, 4)},
}


@pytest.mark.parametrize("slices", [1, 4])
def test_losing_claimants_matches_sequential_resolution(spark, slices):
    def check(case: str):
        claims = make_df("claimant bigint, item bigint", CLAIMS[case])
        slice_size = len(CLAIMS[case]) // slices + 1
        assert rows(
            losing_claimants(claims, slice_size)
        ) == resolve_claims_sequentially(CLAIMS[case])

    run_concurrently(check, CLAIMS)


def test_claims_processed_scale_linearly_with_chain_length(spark, monkeypatch):
    original_fn = claims_module._judge_slices
    processed_counts = Counter()

    def counting_spy(claims, *args):
        processed_counts.update(row.claimant // 10_000 for row in claims.collect())
        return original_fn(claims, *args)

    def check(length: int):
        first = length * 10_000
        chain = {(n, item) for n in range(first, first + length) for item in (n, n + 1)}
        claims = make_df("claimant bigint, item bigint", chain)
        assert rows(
            losing_claimants(claims, slice_size=200)
        ) == resolve_claims_sequentially(chain)
        assert processed_counts[length] <= 2 * len(chain)

    monkeypatch.setattr(claims_module, "_judge_slices", counting_spy)
    run_concurrently(check, [400, 800])


def test_frequent_values_stay_within_error_bounds_on_sketch_overflow(spark):
    rng, min_share = random.Random(5), 0.02
    values = [int(rng.paretovariate(0.15)) % 10**9 for _ in range(30_000)]
    counts = Counter(values)
    df = make_df(
        "v bigint", [(value,) for value in values] + [(None,)] * 5000
    ).repartition(7)
    actual = {
        value: rest
        for value, *rest in find_frequent_values(df, "v", min_share).collect()
    }
    assert actual.keys() >= {
        v for v, count in counts.items() if count >= min_share * len(values)
    }
    for value, (estimate, total) in actual.items():
        assert total == len(values)
        assert counts[value] >= min_share / 2 * total
        assert abs(estimate - counts[value]) <= min_share / 4 * total


def test_all_null_column_has_no_frequent_values(spark):
    assert (
        rows(
            find_frequent_values(
                make_df("v string", [(None,)]).repartition(2), "v", 0.1
            )
        )
        == []
    )


def test_estimated_percentiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(7)
    groups = {
        1: sorted(10**17 + rng.randint(0, 10**6) for _ in range(60_000)),
        2: [-(10**18) + 1],
        3: [0] * 98 + [5, 9],
    }
    df = make_df(
        "g int, v bigint", [(g, v) for g, values in groups.items() for v in values]
    )
    actual = estimate_percentiles(df.repartition(5), "g", "v", [50, 90, 99]).collect()
    assert len(actual) == 9
    for group, count, percentile, value in actual:
        values = groups[group]
        assert count == len(values) and value in values
        assert bisect_left(values, value) <= (percentile + 0.5) / 100 * count
        assert bisect_right(values, value) >= (percentile - 0.5) / 100 * count


def generate_points(count: int) -> list[tuple[float, float]]:
    rng = random.Random(9)
    return [(rng.random(), rng.random()) for _ in range(count)]


POINTS = {
    "none": [],
    "one": [(0.5, 0.5)],
    "three different": [(0.1, 0.0), (0.7, 0.0), (0.0, 0.3)] * 20,
    "one barely different": [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0)] * 200 + [(1e-9, 0.0)],
    "scattered": generate_points(600),
}


@pytest.mark.parametrize("case", POINTS)
def test_clusters_are_non_empty_and_points_are_assigned_to_nearest_centroid(
    spark, case
):
    points = POINTS[case]
    actual = assign_clusters(
        make_df("x double, y double", points), ["x", "y"], 4
    ).collect()
    clusters = defaultdict(list)
    for x, y, cluster_id, _ in actual:
        clusters[cluster_id].append((x, y))
    centroids = {
        n: [sum(axis) / len(pts) for axis in zip(*pts)] for n, pts in clusters.items()
    }
    assert len(actual) == len(points)
    assert sorted(centroids) == list(range(min(4, len(set(points)))))
    num_misassigned = 0
    for *point, cluster_id, distance in actual:
        assert distance == pytest.approx(
            math.dist(point, centroids[cluster_id]), abs=1e-12
        )
        num_misassigned += (
            distance > min(math.dist(point, c) for c in centroids.values()) + 1e-9
        )
    assert num_misassigned <= 0.002 * len(points)
