import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tallyhouse.llm.jaccard import drop_near_duplicates, jaccard_groups, metric, regions
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    generate_words,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import make_df, rows, run_concurrently


def find_similar_pairs(
    shingle_sets: list[set], threshold: Fraction
) -> list[tuple[int, int]]:
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and len(left & right) >= threshold * len(left | right)
    ]


def brute_force_groups(texts: list, shingle_size: int, threshold: str) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, 1))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts} - {()}
        )
    edges = find_similar_pairs(shingle_sets, Fraction(threshold))
    degrees = Counter(node for edge in edges for node in edge)
    roots = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (node, len(shingles), roots[node], degrees[node])
        for node, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicate_chains(
    seed: int, n_texts: int, n_words: int = 70
) -> list[list[str]]:
    """Generate chains of near-duplicates, each replacing one word in one of the last four texts."""
    rng = random.Random(seed)
    texts = [generate_words(seed, n_words)]
    while len(texts) < n_texts:
        words = list(rng.choice(texts[-4:]))
        words[rng.randrange(n_words)] = f"v{rng.randrange(50)}"
        texts.append(words)
    return texts


LONG_DOCUMENT_WORDS = generate_words(9, 60_000)
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(
        "a b",
        "A  B\n",
        "a b a",
        "b a",
        "a b c d",
        "a a a a",
        "a a a a a a",
        "É x",
        "é x",
    ),
    # With 4-word shingles, the first text has similarity 0.85 to the second and less to the third.
    *(" ".join(generate_words(5, n_words)) for n_words in (20, 23, 24)),
    *map(
        " ".join,
        generate_near_duplicate_chains(1, 120)
        + generate_near_duplicate_chains(2, 15) * 2
        + [
            LONG_DOCUMENT_WORDS,
            LONG_DOCUMENT_WORDS[3000:],
            LONG_DOCUMENT_WORDS[:30_000],
        ],
    ),
    *(" ".join([*generate_words(3, 60), f"tail{n}"]) for n in range(60)),
]


def test_groups_match_brute_force_across_task_loads(spark):
    def check(case: tuple):
        shingle_size, threshold, task_load = case
        corpus = with_conflicting_columns(
            make_documents_df(TEXTS), "fingerprint", "node", "size"
        )
        actual_df = jaccard_groups(
            corpus, shingle_size, float(threshold), task_load=task_load
        )
        assert rows(actual_df) == brute_force_groups(TEXTS, shingle_size, threshold)

    run_concurrently(check, [(4, "0.85", 10**6), (5, "0.8", 12_000), (1, "1", 10**6)])


def test_large_cluster_with_dense_core_and_outliers_matches_brute_force(spark):
    rng = random.Random(4)
    suffix_lengths = [rng.choice([1, 1, 1, 2, 5, 12, 20, 30]) for _ in range(150)]
    texts = [
        " ".join(generate_words(3, 100) + generate_words(seed, length))
        for seed, length in enumerate(suffix_lengths, 10)
    ]
    texts += texts[:20]
    expected = brute_force_groups(texts, 5, "0.8")
    representatives = [
        (node, texts[node]) for node, _, root, _ in expected if node == root
    ]
    cases = {jaccard_groups: expected, drop_near_duplicates: representatives}

    def check(operator):
        assert (
            rows(operator(make_documents_df(texts), task_load=8000)) == cases[operator]
        )

    run_concurrently(check, cases)


def test_long_chain_of_overlapping_texts_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    words = generate_words(6, 3100, vocabulary=10**6)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 3000, 10)]
    original_slice_pairs = regions._slice_pairs
    call_stats = []

    def spy_slice_pairs(members):
        paired_df = original_slice_pairs(members)
        call_stats.append((members.first().slices, paired_df.count()))
        return paired_df

    monkeypatch.setattr(regions, "_slice_pairs", spy_slice_pairs)
    # Two pivots cover as little of this chain as the default number would of a very long chain.
    monkeypatch.setattr(metric, "PIVOTS", 2)
    assert rows(
        jaccard_groups(make_documents_df(texts), task_load=4000)
    ) == brute_force_groups(texts, 5, "0.8")
    ((n_slices, n_shuffled_rows),) = call_stats
    assert n_slices > 20 and n_shuffled_rows < 15 * len(texts)


@pytest.mark.parametrize("matches", [0, 10**9], ids=["by products", "by counting"])
@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.95"])
def test_recursive_region_join_counts_each_pair_once(threshold, matches, monkeypatch):
    monkeypatch.setattr(metric, "_MATCHES_AT_ONCE", matches)
    texts = [
        text
        for seed in range(3)
        for text in generate_near_duplicate_chains(seed, 250, n_words=40)
    ]
    shingle_sets = [
        {hash(indexed_word) for indexed_word in enumerate(words)} for words in texts
    ]
    members = pa.Table.from_pylist(
        [
            dict(
                node=n,
                first_id=n,
                copies=2,
                size=len(shingles),
                shingles=[*shingles],
                guest_bits=0,
            )
            for n, shingles in enumerate(shingle_sets)
        ]
    )
    edges = find_similar_pairs(shingle_sets, Fraction(threshold))
    degrees = Counter(node for edge in edges for node in edge)
    roots = find_connected_components(degrees, edges)
    actual = metric.join_region(members, Fraction(threshold), first_bit=0).to_pylist()
    assert {row["node"]: (row["root"], row["links"]) for row in actual} == {
        node: (roots[node], 2 * degree) for node, degree in degrees.items()
    }


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (" ".join(generate_words(seed, 50)) for seed in range(3))
    expected = [
        (3, text_a + " more"),
        (None, text_b),
        (7, text_c),
        (8, None),
        (8, None),
        (9, ""),
    ]
    duplicates = [
        (4, text_a),
        (None, text_a),
        (3, text_a + " more"),
        (None, text_b),
        (11, text_c),
    ]
    corpus = with_conflicting_columns(
        make_df("doc_id bigint, text string", duplicates + expected), "leads"
    )
    actual_df = drop_near_duplicates(corpus)
    assert actual_df.dtypes == corpus.dtypes
    assert rows(actual_df.select("doc_id", "text", "leads")) == rows(
        (*row, "mine") for row in expected
    )


def test_empty_input_and_empty_texts_have_no_near_duplicates(spark):
    def check(texts: tuple):
        assert rows(jaccard_groups(make_documents_df(texts))) == brute_force_groups(
            texts, 5, "0.8"
        )

    run_concurrently(check, [(), (None, "")])
