import pytest
from pyspark.sql.functions import count, count_if, expr

from tallyhouse.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tallyhouse.llm.queries import language_predictions, read_table
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.support import make_df, rows

# Two synthetic languages. "zuzu" is spelled like a "zz" word but is in the "aa" vocabulary.
LABELLED_TEXTS = [
    ("kala mana laka nama kala, zuzu " * 3, "aa"),
    ("zuzö tuzu uzut özuz zuzuz", "zz"),
    ("qqq", None),
    (None, "nn"),
    ("123", "nn"),
]


def make_labelled_df(values=LABELLED_TEXTS):
    return make_df("text string, lang string", values)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(make_labelled_df(), "word", "uses")
    )


def test_known_words_take_precedence_and_unseen_words_back_off_to_shorter_ngrams(model):
    expected = {
        "KALA—mana": "aa",
        "zuzu": "aa",
        "zuzuzu": "zz",
        "xtux": "zz",
        "xÖx": "zz",
        "kala " * 1000 + "tuzu " * 100_000: "zz",
        "u" * 100_000: "zz",
    }
    corpus = with_conflicting_columns(make_documents_df([*expected] * 2), "score")
    actual = identify_languages(corpus, model).collect()
    assert model.languages == ["aa", "zz"] and len(actual) == 2 * len(expected)
    assert {row.text: row.lang_pred for row in actual} == expected
    assert all(0.5 < row.score <= 1 and row.result == "mine" for row in actual)


def test_rejects_texts_without_letters_or_known_features(model):
    corpus = make_documents_df(
        [None, "", "12 ?! — 😀 \u0301", "日本語", "kala", "tuzu"]
    )
    actual = rows(identify_languages(corpus, model))
    assert [row[2:] for row in actual[:4]] == [("und", 0.0)] * 3 + [("aa", 0.5)]
    assert rows(filter_by_language(corpus, model)) == [(4, "kala"), (5, "tuzu")]
    assert rows(filter_by_language(corpus, model, ["zz"])) == [(5, "tuzu")]
    assert rows(identify_languages(make_documents_df([]), model)) == []


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    model = train_language_model(make_labelled_df([]))
    corpus = make_documents_df(["kala", "12"])
    assert [row[2:] for row in rows(identify_languages(corpus, model))] == [
        ("und", 0.0)
    ] * 2
    assert rows(filter_by_language(corpus, model)) == [(0, "kala")]


def test_model_respects_max_features(spark, sample_dir):
    model = train_language_model(
        read_table(spark, sample_dir, "documents"), max_features=2000
    )
    assert 0 < sum(len(features) for features, _, _ in model.tables.values()) <= 2000


def test_accuracy_on_held_out_documents(spark, larger_sample_dir):
    labelled_df = read_table(spark, larger_sample_dir, "documents")
    predictions_df = language_predictions(spark, larger_sample_dir)
    held_out_df = predictions_df.filter("held_out").join(labelled_df, "doc_id")
    correct, total = held_out_df.agg(
        count_if(expr("lang = lang_pred")), count("*")
    ).first()
    assert total > 150 and correct >= 0.98 * total
