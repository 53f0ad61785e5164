"""Synthetic texts and helpers for testing the training-data operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

# Null, blank and non-alphabetic texts, plus unusual casing, scripts and whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?! ...",
    "1234",
    "ÉA Ünï İK",
    "日本語 テキスト 😀",
    "a\x00b\u00a0c\x0bd",
]


def make_documents_df(texts: Iterable[str | None]) -> DataFrame:
    return make_df("doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's, and one that needs quoting."""
    return df.withColumns(
        {name: lit("mine") for name in ("result", "odd.name", *names)}
    )


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
