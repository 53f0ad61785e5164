"""Detect and remove benchmark contamination in training documents.

The hashes of the benchmark's word windows (n-grams) are broadcast. Tasks hash every window of their
documents, look up the hashes and verify each match word by word, so the corpus is never shuffled
and hash collisions cannot cause false positives. Words are split on non-alphanumeric ASCII
characters, and matching is case-insensitive for A to Z.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    lit,
    size,
    substring,
    when,
    zip_with,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import unused_column_name, let, with_struct_fields
from tallyhouse.llm.words import NOT_ALPHANUMERIC, Words, split_words, window_hashes
from tallyhouse.session import materialize_to_parquet

WINDOW_WORDS = 10
BROADCAST_BYTES = 16 << 20

_CONTAMINATION_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,"
    " spans: array<struct<start: bigint, end: bigint>>>"
)
_BYTES_PER_ITEM = 32

# Number of leading hash bits used to index the prefilter, which is checked before any search.
_PREFILTER_BITS = 22


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a ``benchmark`` of ``item_id`` and ``text``.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. The new
    columns replace any of the same name: ``n_words``; ``n_hit``, the number of words inside a
    matched window; ``item_ids``, distinct and sorted as strings; and ``spans``, the half-open
    UTF-8 byte ranges covered by the matched words.

    Null and empty texts have no words and no windows. Duplicate documents are each reported. Items
    with the same id count as one, and an item with a null id can match but is not listed. A
    benchmark larger than ``broadcast_bytes`` is processed in chunks of that size, one pass per
    chunk, with results materialized between passes.
    """
    scanned, result_col = _scan(documents, benchmark, window, text, broadcast_bytes)
    return with_struct_fields(scanned, col(result_col)).drop(result_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = WINDOW_WORDS,
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the contaminated ``"documents"``, or only the contaminated ``"spans"`` of their texts.

    Clean rows (including those with null text) and all other columns are unchanged.
    See ``find_contamination`` for what counts as contaminated.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove 'documents' or 'spans', not {remove!r}")
    scanned, result_col = _scan(documents, benchmark, window, text, broadcast_bytes)
    if remove == "documents":
        return scanned.filter(col(result_col)["n_hit"] == 0).drop(result_col)
    return scanned.withColumn(
        text, _remove_spans(col(text), col(result_col)["spans"])
    ).drop(result_col)


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_clean_segments(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"].cast("array<int>"), 0)
        ends = array_append(spans["start"].cast("array<int>"), F.length(text_bytes))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start),
        )

    segments = let(text.cast("binary"), extract_clean_segments).cast("array<string>")
    return when(size(spans) > 0, array_join(segments, "")).otherwise(text)


def _scan(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    text: str,
    broadcast_bytes: int,
) -> tuple[DataFrame, str]:
    """Return the documents with a struct column of contamination results, and its name."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    arrays.limit_arrow_batch_size(documents.sparkSession)
    result_col = unused_column_name(documents, "findings")
    scanned = documents.withColumn(result_col, lit(None).cast(_CONTAMINATION_SCHEMA))
    for chunk_idx, chunk in enumerate(_shares(benchmark, broadcast_bytes)):
        index = documents.sparkSession.sparkContext.broadcast(
            _build_window_index(chunk, window)
        )
        scanned = materialize_to_parquet(scanned) if chunk_idx else scanned
        scanned = scanned.withColumn(result_col, _make_scanner(index)(text, result_col))
    return scanned, result_col


def _shares(benchmark: DataFrame, max_bytes: int) -> Iterator[list]:
    """Yield the items in chunks of at most ``max_bytes``; an oversized item gets its own chunk."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    chunk, chunk_bytes = [], 0
    for item in items.filter(F.length("text") > 0).toLocalIterator():
        item_bytes = len(item.text) + len(item.item_id or "") + _BYTES_PER_ITEM
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += item_bytes
    yield chunk


def _build_window_index(items: list, window: int) -> dict:
    """Index the distinct windows by length, sorted by hash, with the items that contain each."""
    texts = pa.array([bytes(item.text) for item in items], pa.large_binary())
    words = split_words(texts, NOT_ALPHANUMERIC)
    item_indices = words.owners()
    hashes = words.hashes()
    lengths = np.minimum(words.counts, window)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    windows = {}
    for length in arrays.sorted_distinct(lengths[lengths > 0]).tolist():
        starts, keys = window_hashes(hashes, item_indices, length)
        selected = np.flatnonzero(lengths[item_indices[starts]] == length)
        order = selected[keys[selected].argsort()]
        starts, keys = starts[order], keys[order]
        is_new = arrays.run_start_mask(keys)
        for offset in range(length):
            is_new |= arrays.run_start_mask(words.ids[starts + offset])
        postings = arrays.distinct_pairs(np.cumsum(is_new) - 1, item_indices[starts])
        windows[length] = (
            keys[is_new],
            starts[is_new].astype(np.int32),
            np.int32(postings),
        )
        prefilter[_prefilter_indices(keys)] = True
    return {
        "flags": prefilter,
        "windows": windows,
        "words": pa.DictionaryArray.from_arrays(words.ids, words.vocabulary),
        "item_ids": [item.item_id for item in items],
    }


def _prefilter_indices(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _make_scanner(index):
    @arrow_udf(_CONTAMINATION_SCHEMA)
    def scan(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        results, offset = [], 0
        for batch in arrays.iter_text_slices(texts):
            words = split_words(batch, NOT_ALPHANUMERIC)
            results.append(
                _scan_slice(words, index.value, prior_results.slice(offset, len(batch)))
            )
            offset += len(batch)
        return pa.concat_arrays(results)

    return scan


def _scan_slice(
    words: Words, index: dict, prior_results: pa.StructArray
) -> pa.StructArray:
    """Scan a slice of texts and merge the matches with results from earlier benchmark chunks."""
    doc_indices = words.owners()
    hashes = words.hashes()
    is_hit = _words_in_spans_mask(words, pc.struct_field(prior_results, "spans"))
    item_ids = [
        set(ids or ()) for ids in pc.struct_field(prior_results, "item_ids").to_pylist()
    ]

    for length, (keys, item_starts, postings) in index["windows"].items():
        starts, probe_keys = window_hashes(hashes, doc_indices, length)
        is_candidate = index["flags"][_prefilter_indices(probe_keys)]
        matches, window_ids = arrays.find_all(keys, probe_keys[is_candidate])
        starts = starts[is_candidate][matches]
        for offset in range(length):
            doc_words = words.vocabulary.take(words.ids[starts + offset])
            item_words = (
                index["words"]
                .take(item_starts[window_ids] + offset)
                .dictionary_decode()
            )
            is_equal = pc.equal(doc_words, item_words).to_numpy(zero_copy_only=False)
            starts = starts[is_equal]
            window_ids = window_ids[is_equal]
        for offset in range(length):
            is_hit[starts + offset] = True
        hit_docs, window_ids = arrays.distinct_pairs(doc_indices[starts], window_ids)
        matches, entries = arrays.find_all(postings[0], window_ids.astype(np.int32))
        for doc, item in zip(
            *arrays.distinct_pairs(hit_docs[matches], postings[1][entries])
        ):
            item_ids[doc].add(index["item_ids"][item])

    fields = {
        "n_words": words.counts,
        "n_hit": np.bincount(doc_indices[is_hit], minlength=len(words.counts)),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        "spans": _hits_to_spans(words, doc_indices, np.flatnonzero(is_hit)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _hits_to_spans(
    words: Words, doc_indices: np.ndarray, hits: np.ndarray
) -> pa.ListArray:
    """Return the byte range of each run of consecutive matched words, grouped by document."""
    # This sum is constant within a run and increases at a gap or a document boundary.
    is_run_start = arrays.run_start_mask(
        hits - np.arange(len(hits)) + doc_indices[hits]
    )
    first = hits[is_run_start]
    last = hits[np.roll(is_run_start, -1)]
    spans = pa.StructArray.from_arrays(
        [words.starts[first], words.ends[last]], ["start", "end"]
    )
    return arrays.to_list_array(
        spans, np.bincount(doc_indices[first], minlength=len(words.counts))
    )


def _words_in_spans_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    mask = np.zeros(len(words.ids), bool)
    offsets = arrays.lengths_to_offsets(words.counts)
    for first, last, doc_spans in zip(offsets, offsets[1:], spans.to_pylist()):
        for span in doc_spans or ():
            start, end = first + words.starts[first:last].searchsorted(
                [span["start"], span["end"]]
            )
            mask[start:end] = True
    return mask
