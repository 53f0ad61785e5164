import math

import numpy as np

from tallyhouse.llm import router
from tallyhouse.llm.neighbours import (
    build_index,
    nearest_neighbours,
    search,
    select_valid_vectors,
)
from tallyhouse.llm.queries import nearest_embeddings, read_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, rows, run_concurrently


def make_usable_vectors_df(values):
    df = make_df("vec_id bigint, embedding array<float>", values)
    return select_valid_vectors(
        with_conflicting_columns(df, "id", "vector", "partition")
    )


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = dict.fromkeys(vectors.keys() - {query_id}, 0.0)
        for vec_id in scores:
            for x, y in zip(vectors[query_id], vectors[vec_id]):
                scores[vec_id] += x * y
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return neighbours


def test_probing_all_partitions_is_exact_with_hot_vector_and_small_blocks(spark):
    rng = np.random.default_rng(1)
    values = (rng.normal(size=(300, 8)) * rng.lognormal(size=(300, 1))).astype(
        np.float32
    )
    values[::3] = 5 * values[1]
    vectors = dict(enumerate(values.tolist()))
    vectors_df = make_usable_vectors_df(vectors.items())
    index = build_index(vectors_df, n_partitions=4, block_values=8 * 40)
    assert index.sizes.sum() == 300
    actual_df = search(index, vectors_df.filter("id % 5 = 0"), k=7, probes=4)
    assert rows(actual_df) == brute_force_neighbours(vectors, range(0, 300, 5), 7)
    assert search(index, vectors_df.filter("id = 2"), k=290, probes=1).count() == 290


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {1: [1.0, 2.0], 2: [-1.0], 3: [0.5, 0.25, 9.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]

    def check(n_vectors: int):
        vectors = dict([*valid.items()][:n_vectors])
        vectors_df = make_usable_vectors_df(
            [*vectors.items()] * 2 + [*enumerate(invalid, 10), (None, [1.0])]
        )
        actual_df = nearest_neighbours(build_index(vectors_df), vectors_df, k=20)
        assert rows(actual_df) == brute_force_neighbours(vectors, vectors, 20)

    run_concurrently(check, [0, 1, 3])


def test_recall_against_brute_force_is_at_least_90_percent(spark, sample_dir):
    vectors = dict(
        read_table(spark, sample_dir, "embeddings")["vec_id", "embedding"].collect()
    )
    expected = brute_force_neighbours(vectors, [n for n in vectors if n % 20 == 0], 20)
    actual = rows(nearest_embeddings(spark, sample_dir))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    unranked = [
        {(query, *rest) for query, _, *rest in result} for result in (actual, expected)
    ]
    assert len(set.intersection(*unranked)) >= 0.9 * len(expected)


def test_partitioning_is_balanced_and_colocates_neighbours():
    rng = np.random.default_rng(2)
    sample = rng.normal(size=(32, 24)).repeat(50, axis=0) + 0.3 * rng.normal(
        size=(1600, 24)
    )
    graph = router.build_neighbour_graph(sample, 10)

    def colocated_fraction(partition_ids: np.ndarray) -> float:
        return (partition_ids[graph] == partition_ids[:, None]).mean()

    refined = router.partition_graph(graph, np.arange(1600) % 8, 8)
    assert (
        np.bincount(refined).max() <= 1.11 * 200 and colocated_fraction(refined) > 0.7
    )
    routed = router.fit_router(sample, 8).logits(sample).argmax(axis=1)
    assert np.bincount(routed).max() <= 1.5 * 200 and colocated_fraction(routed) > 0.9
