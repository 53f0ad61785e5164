"""Word-based language identification with character n-gram back-off (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, using the longest n-gram length
with a match. Words are lowercased runs of Unicode letters and marks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, lit, struct

from tallyhouse.llm import arrays
from tallyhouse.llm.columns import sanitize_text, with_struct_fields
from tallyhouse.llm.words import (
    NOT_ALPHABETIC,
    Words,
    split_words,
    window_hashes,
    word_hashes,
)
from tallyhouse.session import materialize_to_parquet, scratch_space

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Sentinel n-gram length for whole-word features.
_WHOLE_WORD = 0

# A feature unseen in a language counts as this many times rarer than the rarest retained feature.
_UNSEEN_PENALTY = 10


@dataclass(frozen=True)
class LanguageModel:
    """Languages, most frequent first, and a table per back-off level, keyed by n-gram length.

    Each table has three aligned arrays: sorted feature hashes, language indices, and the log ratio
    of the feature's frequency in that language to the frequency of an unseen feature.
    """

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    longest_ngram: int = 4,
    max_features: int = 4_000_000,
) -> LanguageModel:
    """Train a model on the word and n-gram counts of all rows with both a text and a label.

    ``max_features`` caps the model size. Each language and n-gram length gets an equal budget ``p``
    and retains features with a relative frequency of at least ``1 / p``, so at most ``p`` of them.
    Rarer words are scored by their n-grams. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` distinct labels.
    """
    arrays.limit_arrow_batch_size(labelled.sparkSession)
    lengths = [_WHOLE_WORD, *range(longest_ngram, 0, -1)]
    counts = (
        labelled.select(
            col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
        )
        .filter("lang IS NOT NULL")
        .mapInArrow(_count_words, "lang string, word string, uses bigint")
        .groupBy("lang", "word")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(
            lambda batches: _count_features(batches, lengths),
            "lang string, length bigint, feature bigint, uses bigint",
        )
        .groupBy("lang", "length", "feature")
        .agg(F.sum("uses").alias("uses"))
    )
    with scratch_space(labelled.sparkSession):
        languages, features = _select_frequent_features(
            materialize_to_parquet(counts), max_features / len(lengths)
        )
    tables = {
        size: _build_feature_table(
            features.filter(pc.field("length") == size), languages
        )
        for size in lengths
    }
    return LanguageModel(languages, tables)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, predicted from each full text.

    The score is the predicted language's posterior, using the square root of the word count as the
    temperature. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    the model is empty. Ties, such as for an unknown script, resolve to the most frequent language.
    Duplicate rows are scored independently.
    """
    return with_struct_fields(documents, _prediction_column(documents, model, text))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with a score above ``min_score``.

    Texts without letters are always dropped. An empty model has no basis for rejecting other texts,
    so it keeps them unless specific languages are requested.
    """
    if not model.languages and languages is None:
        return documents.filter(sanitize_text(text).rlike(r"\p{L}"))
    prediction = _prediction_column(documents, model, text)
    allowed = model.languages if languages is None else languages
    return documents.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] > min_score)
    )


def _select_frequent_features(
    counts: DataFrame, max_per_length: float
) -> tuple[list[str], pa.Table]:
    """Return the languages, most frequent first, and the retained features with their ``share``."""
    totals = counts.groupBy("lang", "length").agg(F.sum("uses").alias("total"))
    word_totals = totals.filter(col("length") == _WHOLE_WORD).orderBy(
        desc("total"), "lang"
    )
    languages = [row.lang for row in word_totals.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    frequent_features = (
        counts.join(broadcast(totals), ["lang", "length"])
        .select(
            "lang", "length", "feature", (col("uses") / col("total")).alias("share")
        )
        .filter(col("share") >= len(languages) / max_per_length)
    )
    return languages, frequent_features.toArrow()


def _prediction_column(documents: DataFrame, model: LanguageModel, text: str) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    arrays.limit_arrow_batch_size(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.languages, model.tables)
    )

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        parts = arrays.iter_text_slices(texts)
        return pa.concat_arrays(
            [_predict(part, *broadcast_model.value) for part in parts]
        )

    return predict(sanitize_text(text))


def _split_alphabetic_words(texts: pa.Array) -> Words:
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}]+", " ")
    return split_words(pc.utf8_lower(cleaned), NOT_ALPHABETIC)


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each feature of the given n-gram length."""
    if length == _WHOLE_WORD:
        return np.arange(len(words)), word_hashes(words).view(np.int64)
    padding = " " if length > 1 else ""
    padded = [
        padding + word + padding for word in words.cast(pa.large_string()).to_pylist()
    ]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    word_indices = arrays.lengths_to_parent_indices(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )
    starts, hashes = window_hashes(characters, word_indices, length)
    return word_indices[starts], hashes.view(np.int64)


def _sum_counts(rows: pa.Table) -> list[pa.RecordBatch]:
    """Sum ``uses``, grouped by all preceding columns."""
    keys = rows.column_names[:-1]
    totals = rows.group_by(keys, use_threads=False).aggregate([("uses", "sum")])
    return (
        totals.select([*keys, "uses_sum"])
        .rename_columns(rows.column_names)
        .to_batches()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for words in map(_split_alphabetic_words, arrays.iter_text_slices(texts)):
                counts = {
                    "lang": pa.repeat(language, len(words.vocabulary)),
                    "word": words.vocabulary.cast(pa.string()),
                    "uses": np.bincount(words.ids),
                }
                yield pa.record_batch(counts)


def _count_features(
    batches: Iterator[pa.RecordBatch], lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for length in lengths:
            word_indices, features = _extract_features(batch["word"], length)
            counts = {
                "lang": batch["lang"].take(word_indices),
                "length": np.full(len(word_indices), length),
                "feature": features,
                "uses": batch["uses"].take(word_indices),
            }
            yield from _sum_counts(pa.table(counts))


def _build_feature_table(
    rows: pa.Table, languages: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = rows.sort_by("feature")
    frequencies = rows["share"].to_numpy()
    log_ratios = np.log(frequencies * _UNSEEN_PENALTY / frequencies.min(initial=1))
    language_ids = pc.index_in(
        rows["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    return (
        rows["feature"].to_numpy(),
        language_ids.astype(np.int16),
        log_ratios.astype(np.float32),
    )


def _score_words(words: pa.Array, n_languages: int, tables: dict) -> np.ndarray:
    """Score each word per language, using the first table that contains one of its features."""
    scores = np.zeros((n_languages, len(words)), np.float32)
    unscored = np.arange(len(words))
    for length, (keys, language_ids, log_ratios) in tables.items():
        word_indices, features = _extract_features(words.take(unscored), length)
        order = features.argsort()
        matches, entries = arrays.find_all(keys, features[order])
        matched_words = word_indices[order][matches]
        n_known = np.bincount(
            matched_words[arrays.run_start_mask(matches)], minlength=len(unscored)
        )
        contributions = (log_ratios[entries] / n_known[matched_words]).astype(
            np.float32
        )
        flat_indices = (
            language_ids[entries].astype(np.int64) * len(words)
            + unscored[matched_words]
        )
        np.add.at(scores.reshape(-1), flat_indices, contributions)
        unscored = unscored[n_known == 0]
    return scores


def _predict(texts: pa.Array, languages: list[str], tables: dict) -> pa.StructArray:
    words = _split_alphabetic_words(texts)
    text_indices = words.owners()
    scores = _score_words(words.vocabulary, len(languages), tables)
    totals = np.array(
        [np.bincount(text_indices, row[words.ids], len(texts)) for row in scores]
    )
    logits = totals / np.sqrt(np.maximum(words.counts, 1))
    posterior = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)

    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    predicted = pa.array(languages).take(logits.argmax(axis=0))
    fields = [
        pc.if_else(has_letter, predicted, UNDETERMINED),
        pc.if_else(has_letter, posterior, 0.0),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])
