"""Byte-level BPE encoding and decoding with a given rank table.

Merging is a fold over a word's bytes using Spark's higher-order functions, with the ranks passed as
a scalar subquery. The corpus's most frequent words are encoded once each and broadcast as a cache.
Any other word is encoded once per document that contains it. As a result, only word counts are
shuffled, never texts or tokens.
"""

import base64
import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_insert,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    flatten,
    floor,
    get,
    length,
    lit,
    log2,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    sorted_distinct,
    iter_text_slices,
    limit_arrow_batch_size,
)
from tallyhouse.llm.bpe_split import build_char_class_table, split_texts
from tallyhouse.llm.columns import (
    unused_column_name,
    let,
    nested_literal,
    sanitize_text,
)
from tallyhouse.llm.words import word_hashes
from tallyhouse.session import materialize_to_parquet, scratch_space

BROADCAST_BYTES = 64 << 20

# The fold is quadratic in a word's byte length. Longer words use an equivalent heap-based merge.
_MAX_FOLD_BYTES = 128

# The fold bit-packs each token into one integer. From high bits to low: the rank of its merge with
# the next token, its offset in the word, and its id. A word's minimum is therefore its next merge.
_ID_BITS, _RANK_SHIFT = 24, 32
_ID_MASK = (1 << _ID_BITS) - 1
_NO_MERGE = _ID_MASK << _RANK_SHIFT

_ID_BYTES = 4

# Per-word overhead in the broadcast cache: one hash and two offsets.
_BYTES_PER_WORD = 16
_WORD_CACHE_SCHEMA = pa.schema(
    {"hash": pa.uint64(), "word": pa.binary(), "ids": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge ranks, which also serve as token ids."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([code]) not in self.ranks for code in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if self.size >= _ID_MASK:
            raise ValueError(f"ranks must fit {_ID_BITS} bits")

    @cached_property
    def size(self) -> int:
        return max(self.ranks.values()) + 1

    @cached_property
    def merge_maps(self) -> list[dict[int, int]]:
        """The merge rank of each pair of token ids, indexed as ``merge_maps[left ^ right][left]``.

        Spark map lookups are linear scans, so a single map of all merges would be far too slow.
        """
        buckets = [{} for _ in range(1 << self.size.bit_length())]
        for token, rank in self.ranks.items():
            for split in range(1, len(token)):
                left = self.ranks.get(token[:split])
                right = self.ranks.get(token[split:])
                if left is not None and right is not None:
                    buckets[left ^ right][left] = rank
        return buckets


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the token ids of each full text as ``output_col``, replacing any column of that name.

    Texts are pre-tokenized into words matching ``bpe_split.SPLIT_PATTERN``. A word in the
    vocabulary maps directly to its id. Otherwise, the lowest-ranked adjacent pair is merged
    repeatedly, leftmost first, until no merge applies. There are no special tokens. Null and empty
    texts produce no ids, and duplicate rows are each encoded. ``broadcast_bytes`` limits the size
    of the broadcast frequent words and does not affect the result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    sc = documents.sparkSession.sparkContext
    char_classes_bc = sc.broadcast(build_char_class_table())
    merges_df = _build_merge_table(documents.sparkSession, vocabulary)
    with scratch_space(documents.sparkSession):
        frequent_df = _find_frequent_words(
            documents.select(sanitize_text(text_col)), char_classes_bc, broadcast_bytes
        )
        cache_chunks_bc = sc.broadcast(
            _build_word_cache_chunks(frequent_df, merges_df, vocabulary)
        )
    ranks_bc = sc.broadcast(vocabulary.ranks)

    @arrow_udf("runs array<array<int>>, rare_words array<binary>, gaps array<int>")
    def look_up_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _load_word_cache(cache_chunks_bc.value)
        for texts in (texts for batch in batches for texts in iter_text_slices(batch)):
            yield _encode_known_words(
                *split_texts(texts, char_classes_bc.value), cache, ranks_bc.value
            )

    def resolve_cache_misses(lookup: Column, maps: Column) -> Column:
        def fill_placeholders(rare_ids: Column) -> Column:
            runs, gaps = lookup["runs"], lookup["gaps"]
            return zip_with(runs, gaps, lambda run, gap: coalesce(rare_ids[gap], run))

        encoded = transform(
            lookup["rare_words"], lambda word: _encode_word(word, maps, vocabulary)
        )
        return flatten(let(encoded, fill_placeholders))

    return _with_fold_result(
        documents,
        output_col,
        look_up_words(sanitize_text(text_col)),
        merges_df,
        resolve_cache_misses,
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null or unknown id becomes U+FFFD."""
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    return _concat_tokens(
        ids, [id_to_token.get(rank) for rank in range(vocabulary.size)]
    )


def pack_token_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Pack the ids from ``encode`` as little-endian 32-bit integers, the format trainers read."""
    return _concat_tokens(
        ids, [rank.to_bytes(_ID_BYTES, "little") for rank in range(vocabulary.size)]
    )


def _build_merge_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Build a single-row, single-column DataFrame containing the merge maps.

    A literal would add megabytes to every query plan description that Spark builds and retains.
    """
    buckets = [bucket or None for bucket in vocabulary.merge_maps]
    maps = pa.array([buckets], pa.list_(pa.map_(pa.int32(), pa.int64())))
    return spark.createDataFrame(pa.table({"merge_maps": maps}))


def _with_fold_result(
    df: DataFrame,
    output_col: str,
    value: Column,
    merges_df: DataFrame,
    fold: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply ``fold`` to ``value`` and the merge maps, and add the result as ``output_col``."""
    # Higher-order functions can only access a subquery through a column. Reference that column
    # exactly once so that Spark inlines it instead of copying the maps into every row.
    temp_col = unused_column_name(df.withColumn(output_col, lit(None)), "fold_input")
    input_df = df.withColumn(
        temp_col, struct(value.alias("value"), merges_df.scalar().alias("maps"))
    )
    result = let(col(temp_col), lambda pair: fold(pair["value"], pair["maps"]))
    return input_df.withColumn(output_col, result).drop(temp_col)


def _concat_tokens(ids: Column, tokens: list[bytes | None]) -> Column:
    encoded = [token and base64.b64encode(token).decode() for token in tokens]
    # Casts between binary and string are lossless, even for tokens containing partial characters.
    lookup_table = nested_literal(encoded, "array<binary>").cast("array<string>")
    token_strings = transform(ids, lambda token_id: get(lookup_table, token_id))
    return array_join(token_strings, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


def _encode_word(word: Column, merge_maps: Column, vocabulary: Vocabulary) -> Column:
    """Encode a non-empty word as token ids by applying BPE merges to its bytes."""
    byte_ids = [vocabulary.ranks[bytes([code])] for code in range(256)]
    byte_to_id = nested_literal(byte_ids, "array<int>")
    ids = transform(
        F.split(F.decode(word, "ISO-8859-1"), ""),
        lambda byte: byte_to_id[F.ascii(byte)],
    )
    # Pad both ends with a sentinel id that never merges, so that every token has two neighbours.
    ids = array_append(array_prepend(ids, vocabulary.size), vocabulary.size)
    merged = let(ids, lambda ids: _apply_merges(ids, merge_maps))
    return array_remove(merged, vocabulary.size)


def _apply_merges(ids: Column, merge_maps: Column) -> Column:
    """Apply the lowest-ranked remaining merge, if any, in one step per adjacent byte pair."""

    def packed_rank(left: Column, right: Column) -> Column:
        rank = merge_maps[left.bitwiseXOR(right)][left]
        return coalesce(shiftleft(rank, _RANK_SHIFT), lit(_NO_MERGE))

    def unpack_id(token: Column) -> Column:
        return token.bitwiseAND(_ID_MASK).cast("int")

    def merge_at(tokens: Column, pos: Column) -> Column:
        # ``pos`` is 1-based. Only the merged token and its predecessor need new ranks.
        before, left, right, after = (tokens[pos + delta] for delta in (-2, -1, 0, 1))
        merged_id = shiftright(left, _RANK_SHIFT).cast("int")
        low_mask = (1 << _RANK_SHIFT) - 1
        updated = array_remove(array_remove(array_remove(tokens, before), left), right)
        for token in (
            packed_rank(merged_id, unpack_id(after))
            + left.bitwiseAND(low_mask - _ID_MASK)
            + merged_id,
            packed_rank(unpack_id(before), merged_id) + before.bitwiseAND(low_mask),
        ):
            updated = array_insert(updated, pos - 1, token)
        return when(left < _NO_MERGE, updated).otherwise(tokens)

    def merge_best_pair(tokens: Column, _: Column) -> Column:
        best_pos = array_position(tokens, array_min(tokens)).cast("int")
        # A single-element fold binds the value like ``let``, but without copying the result.
        return aggregate(array_repeat(best_pos, 1), tokens, merge_at)

    def pack_byte_token(token_id: Column, index: Column) -> Column:
        offset = shiftleft(index.cast("bigint"), _ID_BITS)
        return packed_rank(token_id, get(ids, index + 1)) + offset + token_id

    steps = F.slice(ids, 4, _MAX_FOLD_BYTES)
    return transform(
        aggregate(steps, transform(ids, pack_byte_token), merge_best_pair), unpack_id
    )


def _find_frequent_words(
    texts_df: DataFrame, char_classes_bc, byte_budget: int
) -> DataFrame:
    """Return the most frequent repeated words that fit in ``byte_budget`` along with their ids."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            texts for batch in batches for texts in iter_text_slices(batch.column(0))
        ):
            words, _ = split_texts(texts, char_classes_bc.value)
            counts = np.bincount(words.indices.to_numpy())
            yield pa.record_batch(
                {"word": words.dictionary.cast(pa.binary()), "uses": counts}
            )

    repeated_df = materialize_to_parquet(
        texts_df.mapInArrow(count_words, "word binary, uses bigint")
        .filter(length("word") <= _MAX_FOLD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    # Counts within a log-scale bucket differ by less than 20%, giving at most 256 buckets.
    bucket = floor(4 * log2("uses"))
    max_bytes = F.sum(length("word") * (1 + _ID_BYTES) + _BYTES_PER_WORD)
    selected_buckets = []
    for bucket_id, size in sorted(
        repeated_df.groupBy(bucket).agg(max_bytes).collect(), reverse=True
    ):
        if (byte_budget := byte_budget - size) >= 0:
            selected_buckets.append(bucket_id)
    return repeated_df.filter(bucket.isin(selected_buckets))


def _build_word_cache_chunks(
    frequent_df: DataFrame, merges_df: DataFrame, vocabulary: Vocabulary
) -> list[bytes]:
    """Build serialized cache chunks: all vocabulary tokens first, then the frequent words.

    Frequent words are serialized by the same tasks that encode them.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"parcel": [_serialize_cache_chunk(*batch.columns)]})
            for batch in batches
        )

    words_df = frequent_df.repartition(
        frequent_df.sparkSession.sparkContext.defaultParallelism, "word"
    )
    fold = partial(_encode_word, vocabulary=vocabulary)
    chunks_df = (
        _with_fold_result(words_df, "ids", col("word"), merges_df, fold)
        .select("word", "ids")
        .mapInArrow(serialize_batches, "parcel binary")
    )
    ranks = vocabulary.ranks
    vocab_chunk = _serialize_cache_chunk(
        pa.array(list(ranks)), pa.array([[rank] for rank in ranks.values()])
    )
    return [vocab_chunk, *(row.parcel for row in chunks_df.collect())]


def _serialize_cache_chunk(words: pa.Array, ids: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, _WORD_CACHE_SCHEMA, options=options) as stream:
        stream.write(
            pa.record_batch([word_hashes(words), words, ids], _WORD_CACHE_SCHEMA)
        )
    return sink.getvalue().to_pybytes()


def _load_word_cache(chunks: list[bytes]) -> pa.RecordBatch:
    """Load the chunks sorted by hash. The sort is stable, so vocabulary tokens take precedence."""
    cache = pa.concat_batches([next(pa.ipc.open_stream(chunk)) for chunk in chunks])
    # Arrow's memory pool would otherwise retain each copy for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    cache = cache.sort_by("hash")
    pa.default_memory_pool().release_unused()
    return cache


def _resolve_token_ids(
    words: pa.Array, cache: pa.RecordBatch, ranks: dict[bytes, int]
) -> pa.ListArray:
    """Return the token ids of distinct words, with null for cache misses deferred to the fold."""
    indices = (
        cache["hash"]
        .to_numpy()
        .searchsorted(word_hashes(words))
        .clip(max=len(cache) - 1)
    )
    is_cached = pc.equal(cache["word"].take(indices), words)
    cached_ids = cache["ids"].take(pc.if_else(is_cached, indices, None))

    is_long = pc.binary_length(words).to_numpy() > _MAX_FOLD_BYTES
    long_word_ids = [
        _merge_by_heap(word, ranks) for word in words.filter(is_long).to_pylist()
    ]
    order = np.where(is_long, len(words) + is_long.cumsum() - 1, np.arange(len(words)))
    return pa.concat_arrays(
        [cached_ids, pa.array(long_word_ids, cached_ids.type)]
    ).take(order)


def _encode_known_words(
    words: pa.DictionaryArray,
    counts: np.ndarray,
    cache: pa.RecordBatch,
    ranks: dict[bytes, int],
) -> pa.StructArray:
    """Encode each text as ``runs`` of resolved ids, with an empty placeholder run per rare word.

    ``gaps`` maps each placeholder to an index into the text's distinct ``rare_words``.
    """
    ids = _resolve_token_ids(words.dictionary, cache, ranks).take(words.indices)
    misses = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
    run_bounds = sorted_distinct(
        np.concatenate([lengths_to_offsets(counts), misses, misses + 1])
    )
    runs = pa.ListArray.from_arrays(ids.offsets.to_numpy()[run_bounds], ids.values)
    n_runs = np.diff(run_bounds.searchsorted(lengths_to_offsets(counts)))

    text_indices = lengths_to_parent_indices(counts)[misses]
    pairs, inverse = np.unique(
        text_indices << 32 | words.indices.to_numpy()[misses], return_inverse=True
    )
    n_rare = np.bincount(pairs >> 32, minlength=len(counts))
    gaps = np.full(len(runs), -1, np.int32)
    gaps[run_bounds.searchsorted(misses)] = (
        inverse - lengths_to_offsets(n_rare)[text_indices]
    )
    fields = {
        "runs": to_list_array(runs, n_runs),
        "rare_words": to_list_array(
            words.dictionary.take(pairs & 0xFFFFFFFF).cast(pa.binary()), n_rare
        ),
        "gaps": to_list_array(pa.array(gaps, mask=gaps < 0), n_runs),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word of any length in near-linear time using a min-heap of candidate merges."""
    if word in ranks:
        return [ranks[word]]
    # Doubly linked list of token boundaries. The last boundary and removed ones have no successor.
    prev_pos = list(range(-1, len(word)))
    next_pos = [*range(1, len(word) + 1), None]
    candidates = []

    def push_candidate(pos: int) -> None:
        if (
            0 < pos < len(word)
            and (token := word[prev_pos[pos] : next_pos[pos]]) in ranks
        ):
            heapq.heappush(
                candidates, (ranks[token], pos, prev_pos[pos], next_pos[pos])
            )

    for pos in range(1, len(word)):
        push_candidate(pos)
    while candidates:
        _, pos, start, end = heapq.heappop(candidates)
        if (prev_pos[pos], next_pos[pos]) == (start, end):
            next_pos[start], prev_pos[end], next_pos[pos] = end, start, None
            push_candidate(start)
            push_candidate(end)
    return [
        ranks[word[start:end]] for start, end in enumerate(next_pos) if end is not None
    ]
