import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm import decontamination, words
from tallyhouse.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, rows

PASSAGE = generate_words(1, 30)
BENCHMARK_ITEMS = [
    (2, " ".join(PASSAGE)),
    (10, ", ".join(PASSAGE[15:]).upper()),
    (10, "Short item"),
    (10, "Short item"),
    (None, "nameless"),
    (7, "ÉA Ünï"),
    (8, "la " * 40),
    (3, None),
    (4, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(PASSAGE[:9]),
    " ".join(PASSAGE[9:18]),
    " ".join(["before", *PASSAGE[:10], "between", *PASSAGE[18:]]),
    "a SHORT-item, short item; short",
    "item nameless",
    "éa ünï",
    "la " * 500,
    " ".join(generate_words(2, 100_000) + PASSAGE),
]


def make_benchmark_df(items=BENCHMARK_ITEMS):
    return make_df("item_id bigint, text string", items)


def brute_force_contamination(text: str | None) -> tuple[int, int, list[str]]:
    doc_words = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = alphanumeric_words(item)
        size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 250])
def test_contamination_matches_brute_force_across_broadcast_sizes(
    spark, broadcast_bytes
):
    corpus = with_conflicting_columns(make_documents_df(TEXTS), "findings", "n_hit")
    actual_df = find_contamination(
        corpus.union(corpus), make_benchmark_df(), broadcast_bytes=broadcast_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text), "mine")
        for doc_id, text in enumerate(TEXTS)
    ]
    assert rows(
        actual_df.select("doc_id", "n_words", "n_hit", "item_ids", "findings")
    ) == rows(expected * 2)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        words, "word_hashes", lambda tokens: np.zeros(len(tokens), np.uint64)
    )
    items = [Row(item_id="1", text=b"a b c"), Row(item_id="2", text=b"x y z")]
    tokenized = words.split_words(
        pa.array(["a b x", "q x y z"]), words.NOT_ALPHANUMERIC
    )
    null_findings = pa.nulls(
        2, to_arrow_type(DataType.fromDDL(decontamination._CONTAMINATION_SCHEMA))
    )
    actual = decontamination._scan_slice(
        tokenized, decontamination._build_window_index(items, 3), null_findings
    )
    assert [(row["n_hit"], row["item_ids"]) for row in actual.to_pylist()] == [
        (0, []),
        (3, ["2"]),
    ]


def test_removes_contaminated_spans_or_documents_and_preserves_clean_rows(spark):
    corpus = make_documents_df(
        [None, "clean  text.", "é Short, item! ü nameless", "nameless"]
    )
    assert rows(decontaminate(corpus, make_benchmark_df())) == [
        (0, None),
        (1, "clean  text."),
    ]
    cleaned_df = decontaminate(corpus, make_benchmark_df(), remove="spans")
    assert rows(cleaned_df) == [(0, None), (1, "clean  text."), (2, "é ! ü "), (3, "")]
    assert "Exchange" not in get_physical_plan(cleaned_df)


def test_empty_corpus_or_benchmark_yields_no_contamination(spark):
    assert rows(find_contamination(make_documents_df([]), make_benchmark_df())) == []
    actual_df = find_contamination(
        make_documents_df(["two words"]), make_benchmark_df([])
    )
    assert rows(actual_df) == [(0, "two words", 2, 0, [], [])]
