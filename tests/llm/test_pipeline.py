from pyspark.sql.functions import col

import corpus_pipeline
from tallyhouse.llm import bpe
from tallyhouse.llm.queries import load_multilingual_vocabulary
from tests.llm.corpus import generate_words, with_conflicting_columns
from tests.support import make_df, rows, run_concurrently

CLEAN, COPIED, LEAKED, VERY_LONG = (
    " ".join(generate_words(seed, n_words))
    for seed, n_words in enumerate([80, 80, 12, 50_000])
)
RETAINED_DOCUMENTS = [(1, CLEAN, "en"), (2, COPIED, None), (3, VERY_LONG, "en")]
DROPPED_DOCUMENTS = [
    (1, CLEAN, "en"),
    (4, COPIED + " and a little more", "en"),
    (5, f"the answer is {LEAKED.upper()}", "en"),
    (6, "123 456", "en"),
    (7, "", None),
    (None, None, None),
]


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    def check(case: str):
        input_rows, expected = (
            (RETAINED_DOCUMENTS + DROPPED_DOCUMENTS, RETAINED_DOCUMENTS)
            if case == "filled"
            else ([], [])
        )
        input_dir = str(tmp_path / case)
        documents_df = make_df("doc_id bigint, text string, lang string", input_rows)
        documents_df = with_conflicting_columns(
            documents_df, "score", "fingerprint", "n_tokens"
        )
        documents_df.write.parquet(f"{input_dir}/documents.parquet")
        benchmark_df = make_df("item_id bigint, text string", [(1, LEAKED)])
        benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")

        decoded_text = bpe.decode(
            col("token_ids"), load_multilingual_vocabulary()
        ).cast("string")
        actual_df = corpus_pipeline.run(spark, input_dir).select(
            "doc_id", decoded_text, "lang", "fingerprint"
        )
        assert rows(actual_df) == [(*row, "mine") for row in expected]

    run_concurrently(check, ["filled", "empty"])
