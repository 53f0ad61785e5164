"""Totals per rep and region from a stream of transactions."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.sales.matching import SalesTeam
from tallyhouse.plans.sales.summary import SALES_SUMMARY, aggregate_sales
from tallyhouse.sources.store import Store
from tallyhouse.streaming.batches import MicroBatch
from tallyhouse.streaming.replay import replay_input

LIVE_SALES_SUMMARY = replace(SALES_SUMMARY, name="live_sales_summary")


def take_transactions(batch: MicroBatch, team: SalesTeam) -> None:
    """Join a batch to reps and regions and merge it into the summary, regardless of date."""
    batch.add_to(LIVE_SALES_SUMMARY, aggregate_sales(batch.rows, team))


def stream_sales_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain totals per rep and region from a stream of transactions."""
    store = Store(spark, output_dir)
    handler = partial(take_transactions, team=SalesTeam.read(spark, data_dir))
    replay_input(
        data_dir, "rep_transactions", handler, store, "stream_sales_summary", deliveries
    )
    return store.ensure(LIVE_SALES_SUMMARY).read()
