"""Report queries for each operator over a directory of Parquet tables named ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Large outputs are reported as
digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
)

from tallyhouse.llm import bpe, language, neighbours, warc
from tallyhouse.llm.columns import nested_literal
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard import jaccard_groups
from tallyhouse.llm.licence_templates import FAMILY_NAMES, TEMPLATES
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.main_text import extract_main_text
from tallyhouse.llm.sharding import ShardTree, assign_shards
from tallyhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tallyhouse.session import get_shared_dir
from tallyhouse.sources.locations import Location

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = [
    {"host": "com", "path": "/", "action": ALLOW},
    {"host": "example.com", "path": "/en/", "action": BLOCK},
    {"host": "www.example.com", "path": "/en/", "action": ALLOW},
    {"host": "net", "path": "/es/", "action": BLOCK},
    {"host": "net", "path": "/fr/", "action": BLOCK},
]

SHARD_TREE = ShardTree.regular(regions=2, racks_per_region=4, shards_per_rack=5)

# Storage overhead per document in bytes, in addition to its text.
_RECORD_OVERHEAD = 16


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def load_multilingual_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual BPE ranks from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_vocabulary(Path(folder or os.environ["TOKENIZER_DIR"]) / RANK_FILE)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matched items."""
    documents_df = read_table(spark, sf_dir, "documents")
    return find_contamination(
        documents_df, read_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    token_ids = col("token_ids")
    return bpe.encode(read_table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(bpe.pack_token_ids(token_ids, vocabulary), 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's ``URL_RULES`` verdict, matched directly or inherited from an alias."""
    rules_array = nested_literal(
        URL_RULES, "array<struct<host: string, path: string, action: string>>"
    )
    rules_df = spark.range(1, numPartitions=1).select(inline(rules_array))
    verdicts_df = apply_url_rules(read_table(spark, sf_dir, "pages"), rules_df)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence labels, top score and licence family match positions."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    family_matches = F.filter(
        "licences", lambda match: match["template"].isin(family_indices)
    )
    return scan_licences(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("bigint").alias("n_base"),
        array_min(family_matches["word"]).alias("first_word"),
        array_max(family_matches["word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("licences")).alias("labels"),
        coalesce(array_max("licences.score"), lit(0.0)).alias("score"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    documents_df = read_table(spark, sf_dir, "documents")
    model = language.train_language_model(documents_df.filter(~is_held_out))
    return language.identify_languages(documents_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=4, threshold=0.85
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors_df = neighbours.select_valid_vectors(
        read_table(spark, sf_dir, "embeddings")
    )
    index = neighbours.build_index(vectors_df)
    neighbours_df = neighbours.nearest_neighbours(
        index, vectors_df.filter(col("id") % 20 == 0), k=20
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages to a new ``folder`` (in shared storage by default) and read them back."""
    folder = (
        folder
        or Location(spark, get_shared_dir(spark)).new_child("tallyhouse-archive-").uri
    )
    warc.write_archive(
        warc.build_warc_records(read_table(spark, sf_dir, "pages")), folder
    )
    head = col("head")
    return warc.read_archive(spark, folder).select(
        warc.header_field(head, "Page-ID").cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc.header_field(head, "WARC-Type").alias("record_type"),
        warc.header_field(head, "Refers-To-Page-ID").cast("bigint").alias("refers_to"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shards by id, and report their shard after adding a 41st."""
    text = coalesce("text", lit(""))
    documents_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + _RECORD_OVERHEAD).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    grown_shard = SHARD_TREE.grown().shard_of(col("doc_id")).alias("grown_shard")
    return assign_shards(documents_df, SHARD_TREE).select(
        *documents_df.columns, "shard", "slot", grown_shard
    )
