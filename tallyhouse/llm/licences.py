"""Detect licence names and notices using a positional inverted index of their rarest words.

Each template is indexed by its words with the highest inverse document frequency (IDF) in the
corpus, along with their offsets. Each occurrence of an indexed word votes for a template and its
implied start position. Where two postings agree, the key phrases are verified and the rest of the
template is scored. Matching uses only row-level Spark expressions: only the counts of template
words are shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_remove,
    arrays_overlap,
    coalesce,
    exists,
    explode,
    flatten,
    forall,
    get,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyhouse.llm.columns import let, nested_literal, with_struct_fields
from tallyhouse.llm.licence_templates import TEMPLATES, Template

# Word separators, and a translation map that replaces them with spaces and lowercases A-Z.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_MAP = (
    ascii_uppercase + _SEPARATORS,
    ascii_lowercase + " " * len(_SEPARATORS),
)

# Number of postings that must agree. A template's first key phrase always supplies enough postings,
# so no match is missed.
_MIN_VOTES = 2
_RARE_WORDS_PER_TEMPLATE = 3

_ENTRIES_SCHEMA = (
    "array<struct<label: string,"
    " words: array<struct<word: string, offsets: array<int>, idf: double>>, total_idf: double,"
    " phrases: array<struct<words: array<string>, offsets: array<int>>>>>"
)
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"


def scan_licences(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text: str = "text",
    min_score: float = 0.75,
    slack: int = 3,
) -> DataFrame:
    """Add or replace ``n_words`` and ``licences``, the word count and matches of each full text.

    Each match has a ``label``, a ``template`` index, the zero-based ``word`` position of the first
    key phrase, and a ``score``: the IDF-weighted fraction of template words found within ``slack``
    words of their expected position. A match must reach ``min_score`` and contain every key phrase.
    Matches are sorted by position and may overlap. Words are split on non-alphanumeric ASCII
    characters. Null and empty texts have no words, and duplicate rows are scanned independently.
    """
    vocabulary = sorted(
        {word for template in templates for word in _split(template.text)}
    )
    idf = _compute_idf(files.select(_tokenize(text).alias("words")), vocabulary)
    entries = [_build_template_entry(template, idf, slack) for template in templates]

    def scan(words: Column) -> Column:
        scored = transform(
            _find_candidates(words, templates, idf),
            lambda candidate: _verify_candidate(words, candidate, entries),
        )
        matches = F.filter(scored, lambda match: match["score"] >= min_score)
        return struct(
            size(words).cast("bigint").alias("n_words"), matches.alias("licences")
        )

    return with_struct_fields(files, let(_tokenize(text), scan))


def _tokenize(text: str) -> Column:
    normalized = translate(coalesce(text, lit("")), *_NORMALIZATION_MAP)
    return array_remove(split(normalized, " "), "")


def _split(text: str) -> list[str]:
    return [
        word
        for word in text.translate(str.maketrans(*_NORMALIZATION_MAP)).split(" ")
        if word
    ]


def _compute_idf(files: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute the IDF of each template word over all files."""
    present_words = array_intersect(
        "words", nested_literal(vocabulary, "array<string>")
    )
    # The empty string is never a token, so it serves as a sentinel for counting the files.
    exploded = files.select(explode(array_append(present_words, "")).alias("word"))
    doc_counts = defaultdict(int, exploded.groupBy("word").count().collect())
    return {
        word: math.log(1 + (doc_counts[""] + 1) / (doc_counts[word] + 1))
        for word in vocabulary
    }


def _compute_template_offsets(
    template: Template,
) -> tuple[list[tuple[int, str]], list[tuple[int, list[str]]]]:
    """Return a template's words and key phrases with their offsets from the first key phrase."""
    words, phrases = _split(template.text), []
    for phrase in map(_split, template.key_phrases or [template.text]):
        starts = [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]
        if not phrase or not starts:
            raise ValueError(
                f"a key phrase of {template.label} is empty or not in its text"
            )
        phrases.append((starts[0], phrase))
    origin = phrases[0][0]
    return list(enumerate(words, -origin)), [
        (pos - origin, phrase) for pos, phrase in phrases
    ]


def _build_template_entry(
    template: Template, idf: dict[str, float], slack: int
) -> dict:
    """Build a template's verification entry, with the allowed offsets of its words and phrases."""

    def expand_offset(offset: int) -> list[int]:
        return list(range(offset - slack, offset + slack + 1))

    words, ((_, first_phrase), *other_phrases) = _compute_template_offsets(template)
    return {
        "label": template.label,
        "words": [
            {"word": word, "offsets": expand_offset(pos), "idf": idf[word]}
            for pos, word in words
        ],
        "total_idf": sum(idf[word] for _, word in words),
        "phrases": [
            {"words": first_phrase, "offsets": [0]},
            *(
                {"words": phrase, "offsets": expand_offset(pos)}
                for pos, phrase in other_phrases
            ),
        ],
    }


def _build_inverted_index(
    templates: Sequence[Template], idf: dict[str, float]
) -> tuple[dict, list, list]:
    """Return rare-word postings, plus each template's rarest required word and minimum votes."""
    postings = defaultdict(list)
    required = []
    min_votes = []
    for template_id, template in enumerate(templates):
        words, ((_, first_phrase), *_) = _compute_template_offsets(template)
        ranked = sorted(words, key=lambda item: -idf[item[1]])
        mandatory = [
            (pos, word) for pos, word in ranked if 0 <= pos < len(first_phrase)
        ][:_MIN_VOTES]
        for pos, word in sorted({*mandatory, *ranked[:_RARE_WORDS_PER_TEMPLATE]}):
            postings[word].append({"template": template_id, "offset": pos})
        required.append(mandatory[0][1])
        min_votes.append(len(mandatory))
    return postings, required, min_votes


def _find_candidates(
    words: Column, templates: Sequence[Template], idf: dict[str, float]
) -> Column:
    """Return the distinct (``word``, ``template``) candidates that receive enough votes."""
    postings, required, min_votes = _build_inverted_index(templates, idf)
    vote_thresholds = nested_literal(min_votes, "array<int>")

    def get_word_votes(word: Column, pos: Column) -> Column:
        def build_vote(posting: Column) -> Column:
            start = pos - posting["offset"]
            return struct(start.alias("word"), posting["template"].alias("template"))

        return transform(nested_literal(postings, _POSTINGS_SCHEMA)[word], build_vote)

    def collect_votes(rare_words: Column) -> Column:
        votes_per_word = transform(
            words,
            lambda word, pos: when(
                array_contains(rare_words, word), get_word_votes(word, pos)
            ),
        )
        return sort_array(flatten(array_compact(votes_per_word)))

    def filter_by_vote_count(votes: Column) -> Column:
        def starts_qualifying_run(vote: Column, pos: Column) -> Column:
            last = get(votes, pos + vote_thresholds[vote["template"]] - 1)
            return vote.eqNullSafe(last) & ~vote.eqNullSafe(get(votes, pos - 1))

        return F.filter(votes, starts_qualifying_run)

    rare_words = array_intersect(words, nested_literal(list(postings), "array<string>"))
    has_required_word = arrays_overlap(words, nested_literal(required, "array<string>"))
    return when(
        has_required_word, let(let(rare_words, collect_votes), filter_by_vote_count)
    ).otherwise(array())


def _verify_candidate(words: Column, candidate: Column, entries: list[dict]) -> Column:
    """Build the scored match for a candidate. The score is null if a key phrase is missing."""
    entry = nested_literal(entries, _ENTRIES_SCHEMA)[candidate["template"]]
    start = candidate["word"]

    def contains_phrase(phrase: Column) -> Column:
        def matches_at(offset: Column) -> Column:
            span = F.slice(words, start + offset + 1, size(phrase["words"]))
            return when(start + offset >= 0, span == phrase["words"])

        return exists(phrase["offsets"], matches_at)

    def add_missing_idf(acc: Column, expected: Column) -> Column:
        found = exists(
            expected["offsets"],
            lambda offset: get(words, start + offset) == expected["word"],
        )
        return when(found, acc).otherwise(acc + expected["idf"])

    score = (
        1 - aggregate(entry["words"], lit(0.0), add_missing_idf) / entry["total_idf"]
    )
    return struct(
        entry["label"].alias("label"),
        candidate["template"].alias("template"),
        start.cast("bigint").alias("word"),
        when(forall(entry["phrases"], contains_phrase), score).alias("score"),
    )
