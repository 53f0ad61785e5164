"""Corpus preprocessing pipeline: language ID, deduplication, decontamination and tokenization.

Each stage consumes the full output of the previous stage. ``sf_dir`` is a directory containing the
Parquet tables ``documents`` and ``benchmark``. Empty input produces an empty result, and extra
columns are passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyhouse.llm import bpe, language
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.queries import load_multilingual_vocabulary, read_table
from tallyhouse.session import materialize_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not clearly match a labelled language."""
    return language.filter_by_language(docs, language.train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Documents are clustered at a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), remove="documents"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded_df = bpe.encode(docs, load_multilingual_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each to Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
