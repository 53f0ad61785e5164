import random

import pytest

from tallyhouse.llm.licence_templates import FAMILY_NAMES, TEMPLATES, Template
from tallyhouse.llm.licences import scan_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

BSD_TEXT = next(template.text for template in TEMPLATES if template.label == "bsd")


def collect_licence_matches(texts: list, **options) -> list[list]:
    return [row[-1] for row in rows(scan_licences(make_documents_df(texts), **options))]


def test_finds_every_occurrence_of_licence_names(spark):
    rng = random.Random(2)
    fragments = "GNU general public,License apache MIT license cc-BY by cc general public é".split()
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by",
        "by cc",
        "license",
        " ".join(generate_words(1, 100_000)) + " MIT License",
    ]
    corpus = with_conflicting_columns(make_documents_df(texts), "words", "n_words")
    scanned_df = scan_licences(corpus.union(corpus), FAMILY_NAMES)
    assert "Python" not in get_physical_plan(
        scanned_df
    ) and "Exchange" not in get_physical_plan(scanned_df)

    names = [
        (template.label, alphanumeric_words(template.text)) for template in FAMILY_NAMES
    ]
    actual = scanned_df.collect()
    assert len(actual) == 2 * len(texts)
    for row in actual:
        words = alphanumeric_words(row.text)
        assert (row.n_words, row.words) == (len(words), "mine")
        assert [(match.word, match.label, match.score) for match in row.licences] == [
            (start, label, 1.0)
            for start in range(len(words))
            for label, name in names
            if words[start : start + len(name)] == name
        ]


def test_each_template_fully_matches_its_own_text(spark):
    for index, matches in enumerate(
        collect_licence_matches([template.text for template in TEMPLATES])
    ):
        assert [match.score for match in matches if match.template == index] == [1.0]


def test_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    # The altered notices are synthetic test data.
    shifted, reworded, negated, phrases_only = collect_licence_matches(
        [
            BSD_TEXT.replace("modification", "any further modification"),
            BSD_TEXT.replace("following", "next"),
            BSD_TEXT.replace("are permitted", "are not permitted"),
            "source and binary forms a b c d are permitted",
        ]
    )
    assert [(match.label, match.word, match.score) for match in shifted] == [
        ("bsd", 4, 1.0)
    ]
    assert [0.75 < match.score < 1 for match in reworded] == [True]
    assert negated == phrases_only == []


def test_single_word_template_matches_each_occurrence(spark):
    (matches,) = collect_licence_matches(
        ["wtfpl, WTFPL"], templates=[Template("wtfpl", "WTFPL")]
    )
    assert [match.word for match in matches] == [0, 1]


def test_handles_empty_input_and_rejects_key_phrases_missing_from_template(spark):
    assert collect_licence_matches([]) == []
    with pytest.raises(ValueError, match="not in its text"):
        collect_licence_matches(
            [], templates=[Template("odd", "some words", ("others",))]
        )
