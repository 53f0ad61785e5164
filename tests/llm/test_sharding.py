from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    find_moved_rows,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, rows

TREE = ShardTree.regular(regions=2, racks_per_region=2, shards_per_rack=3)
N_KEYS = 60_000


@pytest.fixture
def keys(spark):
    return spark.range(N_KEYS).toDF("doc_id")


def test_shard_row_counts_are_proportional_to_weights(keys):
    tree = TREE.reweighted({0: 3.0, 7: 0.0})
    counts = dict(keys.groupBy(tree.shard_of(col("doc_id"))).count().collect())
    expected = {
        shard.number: N_KEYS * shard.weight / 13
        for shard in tree.shards
        if shard.weight
    }
    assert counts == pytest.approx(expected, rel=0.06)


@pytest.mark.parametrize("tree", [TREE, TREE.grown()])
def test_adding_shard_moves_proportional_share_only_to_new_shard(keys, tree):
    moved_counts = Counter(
        row.new_shard for row in find_moved_rows(keys, tree, tree.grown()).collect()
    )
    assert moved_counts == pytest.approx(
        {len(tree.shards): N_KEYS / (len(tree.shards) + 1)}, rel=0.06
    )


def test_increasing_shard_weight_moves_rows_only_into_subtrees_containing_it(keys):
    moves_df = (
        find_moved_rows(keys, TREE, TREE.reweighted({0: 2.0}))
        .select("old_shard", "new_shard")
        .distinct()
    )
    for old, new in moves_df.collect():
        # Shard 0 is in the first subtree at every level, so a moved row must enter that subtree.
        assert (
            next(new // size for size in (6, 3, 1) if old // size != new // size) == 0
        )


def test_slots_are_contiguous_with_hot_and_null_keys(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids_df = make_df(
        "doc_id bigint", [(n,) for n in [*range(600), *[7] * 400, *[None] * 100]]
    )
    sharded_df = assign_shards(
        with_conflicting_columns(ids_df.repartition(6), "slice", "slot"), TREE
    )
    assert "Python" not in get_physical_plan(sharded_df)
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for row in sharded_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        shards_by_key[row.doc_id].add(row.shard)
        assert row.slice == "mine"
    assert sum(map(len, slots_by_shard.values())) == 1100
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_key.values())


def test_written_shard_assignments_are_independent_of_input_partitioning(
    spark, tmp_path
):
    corpus = make_documents_df([*EDGE_CASE_TEXTS * 10, "long " * 100_000])
    write_shards(corpus.repartition(5), TREE, str(tmp_path / "shards"))
    expected_df = assign_shards(corpus, TREE)
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")).select(expected_df.columns)
    ) == rows(expected_df)


def test_handles_empty_input_and_rejects_zero_weight_tree(spark):
    assert rows(assign_shards(make_documents_df([]), TREE)) == []
    with pytest.raises(ValueError, match="positive"):
        ShardTree((Shard(0, "north", "one", weight=0),))
