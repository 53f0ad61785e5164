"""Distributed connected components for graphs too large for a single machine."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import keeps_only_result, materialize_to_parquet


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its smallest reachable node as ``component``.

    ``edges`` has two columns of the same orderable type. Self-loops, duplicate edges and edges with
    a null endpoint are ignored. Large-star and small-star steps alternate (Kiveris et al., 2014),
    so the number of iterations is logarithmic in path length. No task holds all neighbours of a
    node, and every iteration is materialized to shared storage.
    """
    valid_edges = edges.toDF("one", "other").filter("one != other")
    links = valid_edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("smaller")
    )
    for step in cycle([_small_star, _large_star]):
        links = materialize_to_parquet(links.distinct())
        if _is_star_forest(links):
            break
        links = step(links)
    roots = links.select("smaller").distinct().select("smaller", "smaller")
    return links.union(roots).toDF("node", "component")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = links.select("node", lit(True).alias("is_leaf")).union(
        links.select("smaller", lit(False))
    )
    is_violation = bool_or("is_leaf") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_violation.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("smaller").alias("least"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("smaller") == col("least"), col("node")).otherwise(col("smaller"))
    joined = join_lookup(links, _min_neighbours(links), "node", "inner")
    return joined.select(source, "least").toDF("node", "smaller")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "smaller")
    joined = join_lookup(links, min_neighbours, "smaller")
    return joined.select("node", coalesce("least", "smaller").alias("smaller"))
