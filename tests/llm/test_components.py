import random

from tallyhouse.llm.components import connected_components
from tests.llm.corpus import find_connected_components
from tests.support import make_df, rows


def test_labels_chains_stars_and_cycles_with_min_node_id(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(100, 400))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2)]
    ignored_edges = [(500, 500), (501, None), (None, None)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        make_df("a bigint, b bigint", edges + ignored_edges)
    )
    assert rows(actual_df) == sorted(expected.items())


def test_graph_without_edges_has_no_components(spark):
    assert rows(connected_components(make_df("a string, b string", []))) == []
