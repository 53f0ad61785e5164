"""Group and deduplicate documents by the connected components of their similarity graph."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import unused_column_name
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.jaccard.islands import assign_islands, build_shingle_sets
from tallyhouse.llm.jaccard.regions import find_linked_members
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import keeps_only_result, materialize_to_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MAX_TASK_LOAD = 2_000_000

_BYTES_PER_ROW = 64

# Maximum size of the broadcast bitmap in 64-bit words, regardless of the number of linked texts.
_PREFILTER_WORDS = 1 << 20


def jaccard_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    key: str = "doc_id",
    text: str = "text",
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Return each row's integer ``key``, ``n_shingles``, ``component_id`` and ``n_links``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text's shingles are its distinct
    runs of ``shingle_words`` words, compared by 64-bit hash; a shorter text is one shingle. Two
    rows are linked if their Jaccard similarity is at least ``threshold``, using exact arithmetic.
    ``component_id`` is the smallest key in the row's connected component, including its own.

    A null or blank text has no shingles and no links. Every row is a separate document, even if its
    key or text is duplicated, and a null key is never the smallest. ``task_load``, roughly the
    number of shingles that a task joins at once, does not affect the result.
    """
    texts, keys = _fingerprint_documents(documents, key, text)
    groups = _find_duplicate_groups(
        texts, keys, shingle_words, threshold, task_load, count_links=True
    )
    group_lookup = groups.select("fingerprint", "size", "leader_id", "n_links")
    component_id = when(col("n_links") > 0, col("leader_id")).otherwise(col("doc_id"))
    return join_lookup(keys, group_lookup, "fingerprint", stored=True).select(
        col("doc_id").alias(key),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    key: str = "doc_id",
    text: str = "text",
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Keep exactly one row, with the smallest key, from each group found by ``jaccard_groups``.

    Rows without words are singleton groups and are all kept. Columns are unchanged.
    """
    texts, keys = _fingerprint_documents(documents, key, text)
    groups = _find_duplicate_groups(
        texts, keys, shingle_words, threshold, task_load, count_links=False
    )
    linked = groups.filter("n_links > 0")
    duplicate_keys = keys.groupBy(
        "fingerprint", col("doc_id").alias("repeated_id")
    ).count()
    duplicate_keys = duplicate_keys.filter("count > 1").withColumnRenamed(
        "fingerprint", "repeated"
    )
    is_duplicate_leader = (col("repeated") == col("fingerprint")) & col(
        "leader_id"
    ).eqNullSafe(col("repeated_id"))
    temp_cols = [
        unused_column_name(documents, name)
        for name in ("fingerprint", "leads", "leader_id", "tied")
    ]
    fingerprint_col, is_leader_col, leader_id_col, is_tied_col = temp_cols
    leader_lookup = linked.join(duplicate_keys, is_duplicate_leader, "left").select(
        "fingerprint", "leads", "leader_id", isnotnull("repeated")
    )

    fingerprinted = documents.withColumn(fingerprint_col, _fingerprint(text))
    unlinked, candidates = _split_by_prefilter(fingerprinted, fingerprint_col, linked)
    joined = join_lookup(candidates, leader_lookup.toDF(*temp_cols), fingerprint_col)
    deduplicated = joined.filter(
        isnull(is_leader_col)
        | col(is_leader_col) & col(key).eqNullSafe(col(leader_id_col))
    )
    if not duplicate_keys.isEmpty():
        is_tied = col(is_tied_col).eqNullSafe(True)
        deduplicated = deduplicated.filter(~is_tied).union(
            deduplicated.filter(is_tied).dropDuplicates([fingerprint_col])
        )
    return unlinked.drop(fingerprint_col).union(deduplicated.drop(*temp_cols))


def _split_by_prefilter(
    df: DataFrame, fingerprint_col: str, linked: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those definitely not in ``linked``, which skip the shuffle, and the rest."""
    word_col, bits_col = (unused_column_name(df, name) for name in ("word", "bits"))

    def get_bitmap_position(col_name: str) -> tuple[Column, Column]:
        position = pmod(xxhash64(col_name), lit(64 * _PREFILTER_WORDS))
        return shiftright(position, 6), (position % 64).cast("int")

    word_idx, bit_idx = get_bitmap_position("fingerprint")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
    bitmap = linked.groupBy(word_idx.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    word_idx, bit_idx = get_bitmap_position(fingerprint_col)
    joined = df.join(broadcast(bitmap), word_idx == col(word_col), "left")
    is_set = getbit(coalesce(bits_col, lit(0)), bit_idx) == 1
    return joined.filter(~is_set).drop(word_col, bits_col), joined.filter(is_set).drop(
        word_col, bits_col
    )


def _fingerprint(text: str) -> Column:
    return unhex(sha2(coalesce(col(text), lit("")), 256))


def _fingerprint_documents(
    documents: DataFrame, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of each row's ``doc_id`` and ``fingerprint``.

    The first includes ``text``. The second is materialized and has a ``bytes`` estimate instead.
    """
    columns = [col(key).cast("bigint"), _fingerprint(text), col(text).cast("string")]
    texts = documents.select(columns).toDF("doc_id", "fingerprint", "text")
    row_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW
    return texts, materialize_to_parquet(
        texts.withColumn("bytes", row_bytes).drop("text")
    )


@keeps_only_result
def _find_duplicate_groups(
    texts: DataFrame,
    keys: DataFrame,
    shingle_words: int,
    threshold: float,
    task_load: int,
    count_links: bool,
) -> DataFrame:
    """Return one row per distinct text with its link count and group leader.

    ``leader_id`` is the group's smallest document id, and ``leads`` flags the text with that id.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must lie above 0 and up to 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    total_bytes = keys.agg(F.sum("bytes")).first()[0] or 0
    shingle_sets = build_shingle_sets(
        texts, total_bytes, shingle_words, exact_threshold
    )
    matches = find_linked_members(
        assign_islands(shingle_sets), exact_threshold, task_load, count_links
    )

    linked = materialize_to_parquet(
        matches.groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("first_id").alias("first_id"))
        .join(connected_components(matches.select("node", "root")), "node")
    )
    leaders = linked.groupBy("component").agg(
        F.min("first_id").alias("leader_id"),
        min_by("node", struct(isnull("first_id"), "first_id", "node")).alias("leader"),
    )
    with_leaders = join_lookup(linked.drop("first_id"), leaders, "component")
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return shingle_sets.join(with_leaders, "node", "left").select(
        "fingerprint",
        "size",
        coalesce("leader_id", "first_id").alias("leader_id"),
        (coalesce("leader", "node") == col("node")).alias("leads"),
        when(col("size") > 0, n_links).otherwise(0).alias("n_links"),
    )
