"""Approximate nearest neighbour search by inner product, over learned partitions.

A router trained on a bounded sample assigns each vector to one partition and routes each query to
its most probable partitions, whose vectors are scored exactly. The number of partitions to probe is
tuned by measuring recall on a sample of queries against a brute-force search over all vectors.

Vectors are DataFrames with an integer ``id`` and a numeric ``vector``, as returned by
``select_valid_vectors``.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import nested_literal
from tallyhouse.llm.router import SINGLE_PARTITION, Router, fit_router, resize_vectors
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.session import materialize_to_parquet

log = logging.getLogger(__name__)

SAMPLE_ROWS = 16_384
TRIAL_QUERIES = 256
BLOCK_VALUES = 2_000_000

_MIN_PARTITIONS = 32
_SAMPLE_ROWS_PER_PARTITION = 16
_SCORE_BATCH_SIZE = 1_000_000
_RESULT_SCHEMA = "query_id bigint, id bigint, partition bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized vectors with their ``partition``, the partition sizes, and the rows per task."""

    vectors: DataFrame
    router: Router
    sizes: np.ndarray
    block_rows: int


def select_valid_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Materialize the ``id`` and ``vector`` of the rows that are valid for search.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero, or that
    contain a null or non-finite component. Ids are deduplicated by keeping the lexicographically
    smallest vector. Vectors may differ in length: missing components are treated as zero.
    """
    values = col("vector")
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    return materialize_to_parquet(
        df.select(col(key).cast("bigint").alias("id"), col(vector).alias("vector"))
        .filter(isnotnull("id") & is_finite & exists(values, lambda value: value != 0))
        .groupBy("id")
        .agg(F.min(values).alias("vector"))
    )


def build_index(
    vectors: DataFrame,
    n_partitions: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
    block_values: int = BLOCK_VALUES,
) -> VectorIndex:
    """Train a router on at most ``sample_rows`` vectors, sampled by hash, and index every vector.

    By default there is one partition per block of ``block_values`` components, capped by the number
    the sample is large enough to train. Larger partitions are scored in multiple blocks.
    """
    n_rows, n_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    block_rows = max(block_values // (n_dims or 1), 1)
    target_partitions = n_partitions or max(n_rows // block_rows, _MIN_PARTITIONS)
    if min(n_rows, sample_rows) > 1:
        router = _fit_router_on_executor(
            _sample_by_hash(vectors, n_rows, sample_rows), target_partitions
        )
    else:
        router = SINGLE_PARTITION

    @arrow_udf("bigint")
    def assign_partition(values: pa.Array) -> pa.Array:
        return pa.array(router.logits(_to_matrix(values)).argmax(axis=1))

    partitioned = materialize_to_parquet(
        vectors.withColumn("partition", assign_partition("vector"))
    )
    sizes = np.zeros(router.n_partitions, np.int64)
    for partition, size in partitioned.groupBy("partition").count().collect():
        sizes[partition] = size
    return VectorIndex(partitioned, router, sizes, block_rows)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    trial_queries: int = TRIAL_QUERIES,
) -> DataFrame:
    """Run ``search`` with the fewest probes that reach ``recall`` on ``trial_queries`` queries."""
    recalls = recall_by_probes(index, queries, k, trial_queries)
    probes = min(int(recalls.searchsorted(recall)) + 1, len(recalls))
    log.info(
        "probing %d of %d partitions: recall %.3f",
        probes,
        len(recalls),
        recalls[probes - 1],
    )
    return search(index, queries, k, probes)


def search(index: VectorIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """Find each query's top ``k`` in its ``probes`` most probable partitions, excluding its own id.

    Returns ``query_id``, a one-based ``rank``, ``id`` and ``score``, the inner product summed in
    component order in double precision. Ties are broken by the smaller id. A query probes more
    partitions if they contain too few rows, so it gets fewer than ``k`` results only if the index
    is exhausted. Probing all partitions gives exact results.
    """
    if k < 1 or probes < 1:
        raise ValueError("a search needs at least one neighbour and one probe")
    routed = materialize_to_parquet(
        queries.withColumn("route", _route(index, probes, k + 1))
    )
    query_probes = routed.select("id", "vector", explode("route").alias("partition"))
    query_counts = np.zeros_like(index.sizes)
    for partition, count in query_probes.groupBy("partition").count().collect():
        query_counts[partition] = count

    # Split each partition into a grid, where each cell pairs a vector block with a query block.
    vector_blocks, query_blocks = (
        _partition_block_count(counts, index.block_rows)
        for counts in (index.sizes, query_counts)
    )
    group_keys = ["partition", "row", "column"]
    blocked_vectors = index.vectors.withColumns(
        {"row": _assign_block(vector_blocks), "column": _explode_blocks(query_blocks)}
    )
    blocked_queries = query_probes.withColumns(
        {"row": _explode_blocks(vector_blocks), "column": _assign_block(query_blocks)}
    )
    matches = (
        blocked_queries.groupBy(group_keys)
        .cogroup(blocked_vectors.groupBy(group_keys))
        .applyInArrow(
            lambda block, candidates: _search_block(block, candidates, k),
            _RESULT_SCHEMA,
        )
    )
    return _top_k_per_query(matches, k).select("query_id", "rank", "id", "score")


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, trial_queries: int = TRIAL_QUERIES
) -> np.ndarray:
    """Estimate recall at ``k`` for each probe count, starting from 1.

    At most ``trial_queries`` queries are sampled and sent to every task for brute-force scoring.
    """
    sample = _sample_by_hash(queries, queries.count(), trial_queries).toArrow()

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_block(sample, pa.table(batch), k).to_batches()

    ground_truth = _top_k_per_query(
        index.vectors.mapInArrow(score_all, _RESULT_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(index.router.n_partitions)
    probe_ranks = index.router.ranking(_to_matrix(sample["vector"])).argsort(axis=1)
    rows = pc.index_in(ground_truth["query_id"], sample["id"]).to_numpy()
    hits = np.bincount(
        probe_ranks[rows, ground_truth["partition"].to_numpy()],
        minlength=probe_ranks.shape[1],
    )
    return hits.cumsum() / len(ground_truth)


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], [desc("score"), asc("id")], k)


def _sample_by_hash(vectors: DataFrame, n_rows: int, size: int) -> DataFrame:
    """Sample up to ``size`` of ``n_rows`` vectors by hash, prefiltering to about twice as many."""
    bucket = pmod(xxhash64("id", lit(size)), lit(max(n_rows, 1)))
    return vectors.filter(bucket < 2 * size + 64).orderBy(bucket, "id").limit(size)


def _fit_router_on_executor(sample: DataFrame, n_partitions: int) -> Router:
    """Fit a router on an executor, so that only its weights are collected to the driver."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = _to_matrix(pa.chunked_array([batch["vector"] for batch in batches]))
        max_partitions = math.ceil(len(values) / _SAMPLE_ROWS_PER_PARTITION)
        for weight in fit_router(values, min(n_partitions, max_partitions)).weights:
            yield pa.record_batch({"shape": [weight.shape], "values": [weight.ravel()]})

    fitted = sample.coalesce(1).mapInArrow(
        fit, "shape array<bigint>, values array<float>"
    )
    return Router(
        [np.float32(values).reshape(shape) for shape, values in fitted.collect()]
    )


def _route(index: VectorIndex, probes: int, min_rows: int) -> Column:
    """Return the partitions to probe for each query, most probable first."""
    router, sizes = index.router, index.sizes

    @arrow_udf("array<bigint>")
    def route(values: pa.Array) -> pa.Array:
        order = router.ranking(_to_matrix(values))
        probe_mask = sizes[order].cumsum(axis=1) - sizes[order] < min_rows
        probe_mask[:, :probes] = True
        return arrays.to_list_array(order[probe_mask], probe_mask.sum(axis=1))

    return route("vector")


def _partition_block_count(counts: np.ndarray, block_rows: int) -> Column:
    n_blocks = np.maximum(-(-counts // block_rows), 1)
    return nested_literal(n_blocks.tolist(), "array<bigint>")[
        col("partition").cast("int")
    ]


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("id"), n_blocks)


def _explode_blocks(n_blocks: Column) -> Column:
    return explode(sequence(lit(0), n_blocks - 1))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    id_fields = dict.fromkeys(["query_id", "id", "partition"], pa.int64())
    schema = pa.schema({**id_fields, "score": pa.float64()})
    if not len(queries) or not len(candidates):
        return schema.empty_table()
    parts = _rank_candidates(queries, candidates.sort_by("id"), k)
    return pa.Table.from_batches(
        [pa.record_batch(part, schema) for part in parts], schema
    )


def _rank_candidates(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[list[np.ndarray]]:
    """Shortlist by matrix product, then rerank by sums that round identically in every task."""
    ids = candidates["id"].to_numpy()
    vectors = _to_matrix(candidates["vector"])
    # Only the first k + 1 duplicates of a vector can reach the top k (one may be the query itself).
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = group_ids.argsort(kind="stable")
    eligible = order[arrays.positions_in_runs(group_ids[order]) <= k]
    ids = ids[eligible]
    components = vectors[eligible].T.copy()
    partitions = candidates["partition"].to_numpy()[eligible]
    error_bounds = (
        4 * len(components) * np.finfo(float).eps * np.abs(components).max(axis=1)
    )
    kth = max(len(ids) - k - 1, 0)

    for batch in queries.to_batches(max(_SCORE_BATCH_SIZE // len(ids), 1)):
        query_ids = batch["id"].to_numpy()
        query_vectors = resize_vectors(_to_matrix(batch["vector"]), len(components))
        products = query_vectors @ components
        thresholds = (
            np.partition(products, kth, axis=1)[:, kth]
            - np.abs(query_vectors) @ error_bounds
        )
        rows, columns = np.nonzero(
            (products >= thresholds[:, None]) & (query_ids[:, None] != ids)
        )
        scores = np.zeros(len(rows))
        for query_component, candidate_component in zip(query_vectors.T, components):
            scores += query_component[rows] * candidate_component[columns]
        order = np.lexsort((ids[columns], -scores, rows))
        top_k = order[arrays.positions_in_runs(rows[order]) < k]
        yield [
            query_ids[rows[top_k]],
            ids[columns[top_k]],
            partitions[columns[top_k]],
            scores[top_k],
        ]
