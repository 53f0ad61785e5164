"""Build shingle sets for distinct texts and partition them into islands by prefix filtering.

Texts are hash-partitioned into blocks of a few megabytes. Each block's distinct shingles are packed
into binary values and counted across the corpus, and the counts are returned in the same order. A
shingle is thus shuffled once per block however frequent it is, and takes a few bytes, not a row.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, first, lit, pmod, xxhash64

from tallyhouse.llm import arrays
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.words import WHITE_SPACE, split_words, window_hashes
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import materialize_to_parquet

_BLOCK_BYTES = 4 << 20
_MAX_DOC_FREQUENCY = np.iinfo(np.uint16).max


def build_shingle_sets(
    documents: DataFrame, total_bytes: int, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Materialize one row per distinct text from ``doc_id``, ``fingerprint`` and ``text``.

    Each row has the ``fingerprint``, a unique ``node`` id, the smallest document id ``first_id``,
    the number of ``copies`` and the ``size`` of its shingle set. ``shingles`` lists those that may
    occur in other texts, rarest first, and is empty if there are too few to reach the threshold.
    Two linked texts always share one of their first ``n_rare`` shingles (the prefix), since the
    threshold bounds how many of one text's shingles the other can lack.
    """
    arrays.limit_arrow_batch_size(documents.sparkSession)
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(ceil(total_bytes / _BLOCK_BYTES), n_partitions)
    texts = (
        documents.mapInArrow(
            _deduplicate_within_batches,
            "fingerprint binary, first_id bigint, copies bigint, text string",
        )
        .withColumn("block", pmod(xxhash64("fingerprint"), lit(n_blocks)))
        .repartition("block")
        .groupBy("block", "fingerprint")
        .agg(
            F.min("first_id").alias("first_id"),
            F.sum("copies").alias("copies"),
            first("text").alias("text"),
        )
    )
    frequencies = (
        texts.groupBy("block")
        .applyInArrow(
            lambda block: _count_block_frequencies(block, shingle_words, n_blocks),
            "sender bigint, bucket bigint, tags binary, uses binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            _sum_corpus_frequencies, "sender bigint, bucket bigint, uses binary"
        )
    )
    # Re-alias the columns to avoid ambiguity: both sides of the cogroup derive from ``texts``.
    aliased_texts = texts.toDF(*texts.columns)
    cogrouped = aliased_texts.groupBy("block").cogroup(frequencies.groupBy("sender"))
    return materialize_to_parquet(
        cogrouped.applyInArrow(
            lambda block, counts: _select_shared_shingles(
                block, counts, shingle_words, threshold
            ),
            "fingerprint binary, node bigint, first_id bigint, copies bigint, size bigint,"
            " shingles array<bigint>, n_rare int",
        )
    )


def explode_rare_shingles() -> Column:
    """Explode the first ``n_rare`` shingles of a set into one ``shingle`` per row."""
    return explode(F.slice("shingles", 1, "n_rare")).alias("shingle")


def assign_islands(shingle_sets: DataFrame) -> DataFrame:
    """Return the sets that may have a link, with an ``island`` id. No link spans two islands."""
    candidates = shingle_sets.filter("n_rare > 0")
    prefixes = candidates.select("node", explode_rare_shingles())
    hubs = (
        prefixes.groupBy("shingle")
        .agg(F.min("node").alias("hub"), count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    islands = connected_components(
        join_lookup(prefixes, hubs, "shingle", "inner").select("node", "hub")
    )
    return candidates.join(islands.toDF("node", "island"), "node")


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate identical texts within each batch to reduce shuffle volume."""
    for batch in batches:
        keys = pa.table(batch.select(["fingerprint", "doc_id"]))
        indexed = keys.append_column("row", pa.array(np.arange(len(batch))))
        groups = indexed.group_by("fingerprint", use_threads=False).aggregate(
            [("doc_id", "min"), ("row", "min"), ("row", "count")]
        )
        deduplicated = {
            "fingerprint": groups["fingerprint"],
            "first_id": groups["doc_id_min"],
            "copies": groups["row_count"],
            "text": batch["text"].take(groups["row_min"]),
        }
        yield from pa.table(deduplicated).to_batches()


def _hash_shingles(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingle hashes and its (text index, hash index) pairs."""
    words = split_words(texts, WHITE_SPACE)
    # Pad short, non-empty texts to one full shingle with a sentinel that represents no word.
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    word_hashes = np.insert(
        words.hashes(), np.repeat(np.cumsum(words.counts), padding), 0
    )
    text_indices = arrays.lengths_to_parent_indices(words.counts + padding)
    starts, shingles = window_hashes(word_hashes, text_indices, shingle_words)
    distinct_hashes, hash_indices = np.unique(shingles, return_inverse=True)
    return distinct_hashes, *arrays.distinct_pairs(text_indices[starts], hash_indices)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split an array at ``offsets`` and pack each slice into a binary value."""
    buffers = [(offsets * values.itemsize).astype(np.int32), values]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _unpack_binary(values: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype)


def _clip_to_uint16(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, _MAX_DOC_FREQUENCY).astype(np.uint16)


def _count_block_frequencies(
    block: pa.Table, shingle_words: int, n_buckets: int
) -> pa.Table:
    """Count each shingle's document frequency within a block, bucketed by the upper hash bits.

    Only the lower 32 bits are shuffled, as a tag. Collisions on bucket and tag overestimate
    frequencies, which retains a few extra shingles but never drops one.
    """
    distinct_hashes, _, hash_indices = _hash_shingles(block["text"], shingle_words)
    buckets = ((distinct_hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
    bucket_starts = np.flatnonzero(arrays.run_start_mask(buckets))
    offsets = np.append(bucket_starts, len(buckets))
    return pa.table(
        {
            "sender": pa.repeat(block["block"][0], len(bucket_starts)),
            "bucket": buckets[bucket_starts],
            "tags": _pack_binary(distinct_hashes.astype(np.uint32), offsets),
            "uses": _pack_binary(_clip_to_uint16(np.bincount(hash_indices)), offsets),
        }
    )


def _sum_corpus_frequencies(bucket: pa.Table) -> pa.Table:
    _, tag_indices = np.unique(
        _unpack_binary(bucket["tags"], np.uint32), return_inverse=True
    )
    totals = _clip_to_uint16(
        np.bincount(tag_indices, _unpack_binary(bucket["uses"], np.uint16))
    )
    lengths = [len(packed) // totals.itemsize for packed in bucket["uses"].to_pylist()]
    packed_totals = _pack_binary(
        totals[tag_indices], arrays.lengths_to_offsets(lengths)
    )
    return bucket.select(["sender", "bucket"]).append_column("uses", packed_totals)


def _select_shared_shingles(
    block: pa.Table, counts: pa.Table, shingle_words: int, threshold: Fraction
) -> pa.Table:
    block = block.sort_by("fingerprint")
    distinct_hashes, text_indices, hash_indices = _hash_shingles(
        block["text"], shingle_words
    )
    frequencies = _unpack_binary(counts.sort_by("bucket")["uses"], np.uint16)[
        hash_indices
    ]
    sizes = np.bincount(text_indices, minlength=len(block))
    n_shared = np.bincount(text_indices[frequencies > 1], minlength=len(block))
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    n_rare = np.maximum(n_shared - min_overlap + 1, 0)

    selected = np.flatnonzero((frequencies > 1) & (n_rare > 0)[text_indices])
    # The sort is stable, so shingles with equal frequency stay in hash order in every text.
    selected = selected[np.lexsort((frequencies[selected], text_indices[selected]))]
    shingles = distinct_hashes[hash_indices[selected]].view(np.int64)
    return pa.table(
        {
            "fingerprint": block["fingerprint"],
            "node": (block["block"].to_numpy() << 32) + np.arange(len(block)),
            "first_id": block["first_id"],
            "copies": block["copies"],
            "size": sizes,
            "shingles": arrays.to_list_array(
                shingles, np.where(n_rare > 0, n_shared, 0)
            ),
            "n_rare": n_rare.astype(np.int32),
        }
    )
