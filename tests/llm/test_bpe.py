import random
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import bpe
from tallyhouse.llm.bpe_split import SPLIT_PATTERN, build_char_class_table, split_texts
from tallyhouse.llm.queries import load_multilingual_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, rows

RNG = random.Random(3)
CHARACTER_CLASSES = build_char_class_table()
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"])
TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's what they'll say:  don't <|endoftext|> 12345 \r\n\n  end ",
    "aaaaaaa aaaaaaa bananana bananana",
    "a\x1c\x1d b\x85 \u2003c\u200b \u180e d\ufeff",
    "a" * 128 + "!" + "a" * 129,
    " " * 5000 + "=" * 20_000,
    "".join(RNG.choices("abcdeéß", k=20_000)),
    "".join(chr(RNG.randrange(0x500)) for _ in range(3000)),
    " ".join(generate_words(4, 50_000)),
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("broadcast_bytes", [bpe.BROADCAST_BYTES, 100])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, vocabulary, library, broadcast_bytes
):
    corpus = with_conflicting_columns(make_documents_df(TEXTS), "token_ids", "word")
    encoded_df = bpe.encode(
        corpus.union(corpus), vocabulary, broadcast_bytes=broadcast_bytes
    )
    token_ids = col("token_ids")
    binary_columns = [
        bpe.decode(token_ids, vocabulary),
        bpe.pack_token_ids(token_ids, vocabulary),
    ]
    actual_df = encoded_df.select("doc_id", token_ids, *binary_columns, "word")
    expected = []
    for doc_id, text in enumerate(TEXTS):
        tokens = library.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(tokens)}I", *tokens)
        expected.append((doc_id, tokens, (text or "").encode(), packed, "mine"))
    assert rows(actual_df) == rows(expected * 2)
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_ranks_are_not_inlined_in_plan_or_copied_into_rows(spark, vocabulary):
    plan = get_physical_plan(
        bpe.encode(make_documents_df(["bananana bananana split"]), vocabulary)
    )
    assert len(plan) < vocabulary.size
    assert "fold_input" not in plan


@pytest.mark.parametrize(
    "pattern, example", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " ")]
)
def test_character_classes_match_tiktoken(pattern, example):
    ranks = {bytes([code]): code for code in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    characters = [
        chr(code)
        for code in range(len(CHARACTER_CLASSES))
        if not 0xD800 <= code < 0xE000
    ]
    actual = "".join(
        char
        for char in characters
        if CHARACTER_CLASSES[ord(char)] == CHARACTER_CLASSES[ord(example)]
    )
    assert set(actual) == set(
        encoding.decode(encoding.encode_ordinary("".join(characters)))
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text(ASSIGNED_CHARACTERS) | st.text("''  strevmld1é²!—\n\x1c\x85\u2003"),
        max_size=20,
    )
)
def test_split_texts_matches_regex(texts):
    words, counts = split_texts(pa.array(texts, pa.string()), CHARACTER_CLASSES)
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert list(counts) == [len(matches) for matches in expected]
    assert words.to_pylist() == [
        word.encode() for matches in expected for word in matches
    ]


@settings(deadline=None)
@given(st.text("abehnstéü日", min_size=1, max_size=300))
def test_heap_merge_matches_tiktoken(vocabulary, library, word):
    assert bpe._merge_by_heap(
        word.encode(), vocabulary.ranks
    ) == library.encode_ordinary(word)


def test_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    df = make_df("ids array<int>", [([vocabulary.ranks[b"a"], -1, None, 10**6],)])
    assert (
        df.select(bpe.decode(df.ids, vocabulary)).first()[0].decode()
        == "a" + "\ufffd" * 3
    )


def test_encode_handles_empty_input(spark, vocabulary):
    assert rows(bpe.encode(make_documents_df([]), vocabulary)) == []


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
