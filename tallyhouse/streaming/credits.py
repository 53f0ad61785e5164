"""The top occupations from a stream of credit records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.credits.reports import (
    count_occupations,
    rank_top_occupations,
    write_occupations_report,
)
from tallyhouse.sources.locations import Location
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tallyhouse.streaming.batches import MicroBatch
from tallyhouse.streaming.replay import replay_input

LIVE_OCCUPATION_COUNTS = TableSpec(
    "live_occupation_counts",
    "category string, count bigint, first_seen bigint",
    key=("category",),
)


def take_credits(batch: MicroBatch, report_folder: Location | None = None) -> None:
    """Update all occupation counts, as any may reach the top ten, and overwrite the report."""
    report_folder = report_folder or batch.store.root / "reports"
    counts_table = batch.add_to(
        LIVE_OCCUPATION_COUNTS, count_occupations(batch.rows), _merge_measure
    )
    write_occupations_report(rank_top_occupations(counts_table.read()), report_folder)


def _merge_measure(measure: str) -> Column:
    return F.min(measure) if measure == "first_seen" else F.sum(measure)


def stream_top_occupations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain a report of the ten most frequent occupations from a stream of credits."""
    store = Store(spark, output_dir)
    stream_name = "stream_top_occupations"
    replay_input(
        data_dir,
        "title_principals",
        take_credits,
        store,
        stream_name,
        deliveries,
        "record_no",
    )
    return rank_top_occupations(store.ensure(LIVE_OCCUPATION_COUNTS).read())
