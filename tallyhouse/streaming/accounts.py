"""Account totals from a ledger stream with at-least-once delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tallyhouse.operators.joins import filter_by_id_ranges
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.batches import MicroBatch
from tallyhouse.streaming.replay import replay_input

SEEN_POSTINGS = TableSpec(
    "seen_postings",
    "trans_id bigint, account_id bigint, amount decimal(18,2), trans_date date",
    partition_by="trans_date",
)
LIVE_ACCOUNT_SUMMARY = TableSpec(
    "live_account_summary",
    "account_id bigint, total_transactions bigint, total_amount decimal(28,2),"
    " repeats_dropped bigint",
    key=("account_id",),
)


def take_postings(batch: MicroBatch) -> None:
    """Add unseen postings to the account totals. Rows with a null id are never deduplicated.

    A duplicate has the same date as its original, so only the batch's dates and ids are scanned.
    """
    postings_df = batch.rows.filter(isnotnull("account_id"))
    keyed_df = postings_df.filter(isnotnull("trans_id")).select(
        SEEN_POSTINGS.schema.names
    )
    existing_df = find_duplicate_candidates(batch.store.ensure(SEEN_POSTINGS), keyed_df)
    new_df = batch.append_to(
        SEEN_POSTINGS, _deduplicate_new_postings(keyed_df, existing_df)
    ).read_last_write()
    # Count every row with an id as a duplicate, then subtract one for each new posting.
    has_id = isnotnull("trans_id")
    delta_df = _to_summary_deltas(postings_df, ~has_id, has_id.cast("int")).union(
        _to_summary_deltas(new_df, lit(True), lit(-1))
    )
    batch.add_to(LIVE_ACCOUNT_SUMMARY, delta_df)


def find_duplicate_candidates(seen_table: Table, postings_df: DataFrame) -> DataFrame:
    """Return stored postings within the dates (including null) and id ranges of ``postings_df``."""
    dates = seen_table.partitions() and seen_table.partitions() & {
        *seen_table.partitions_of(postings_df)
    }
    candidates_df = seen_table.read_partitions(dates)
    return (
        filter_by_id_ranges(candidates_df, postings_df.select("trans_id"))
        if dates
        else candidates_df
    )


def _to_summary_deltas(
    postings_df: DataFrame, is_counted: Column, duplicate_delta: Column
) -> DataFrame:
    return postings_df.select(
        "account_id",
        is_counted.cast("int").alias("total_transactions"),
        when(is_counted, col("amount")).alias("total_amount"),
        duplicate_delta.alias("repeats_dropped"),
    )


def _deduplicate_new_postings(
    postings_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Like ``subtract``, but combines any number of duplicates map-side before a single shuffle."""
    combined_df = existing_df.withColumn("seen", lit(True)).union(
        postings_df.withColumn("seen", lit(False))
    )
    return (
        combined_df.groupBy(*postings_df.columns)
        .agg(F.max("seen").alias("seen"))
        .filter(~col("seen"))
    )


def stream_account_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain account totals from a ledger stream, deduplicating across its full history."""
    store = Store(spark, output_dir)
    stream_name = "stream_account_summary"
    replay_input(
        data_dir, "account_trans", take_postings, store, stream_name, deliveries
    )
    return store.ensure(LIVE_ACCOUNT_SUMMARY).read()
