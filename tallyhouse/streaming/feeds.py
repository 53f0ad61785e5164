"""Incremental ingestion of files as they land in an input directory, without copying them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.sales.matching import SalesTeam
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.store import Store
from tallyhouse.streaming.accounts import take_postings
from tallyhouse.streaming.batches import MicroBatch, start
from tallyhouse.streaming.credits import take_credits
from tallyhouse.streaming.orders import take_orders, take_orders_until_closing
from tallyhouse.streaming.products import take_sales
from tallyhouse.streaming.replay import release_next_chunk, open_replay_stream
from tallyhouse.streaming.sales import take_transactions
from tallyhouse.streaming.visits import take_visit_lines, take_visits

# Maps each streaming job to its input table and micro-batch handler.
FEEDS: dict[str, tuple[str, Callable[..., None]]] = {
    "stream_orders_summary": ("customer_orders", take_orders),
    "stream_orders_closed_days": ("customer_orders", take_orders_until_closing),
    "stream_sales_summary": ("rep_transactions", take_transactions),
    "stream_product_windows": ("product_sales", take_sales),
    "stream_store_latest_day": ("daily_visits", take_visits),
    "stream_visit_lines_ingest": ("visit_lines", take_visit_lines),
    "stream_account_summary": ("account_trans", take_postings),
    "stream_top_occupations": ("title_principals", take_credits),
}


def start_feed(
    spark: SparkSession,
    job_name: str,
    data_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start one of the ``FEEDS`` jobs on its unprocessed input files.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query keeps running; otherwise it
    stops once caught up. ``files_per_batch`` splits a backlog into separately committed batches.
    """
    table_name, _ = FEEDS[job_name]
    # Validate the schema first: a streaming read would silently fill missing columns with nulls.
    read_input(spark, data_dir, table_name)
    store = Store(spark, output_dir)
    while release_next_chunk(store, job_name):
        continue
    stream_df = open_replay_stream(
        data_dir, table_name, store, job_name, files_per_batch
    )
    return start(
        stream_df,
        _make_batch_handler(spark, job_name, data_dir),
        store,
        job_name,
        trigger_interval,
    )


def _make_batch_handler(
    spark: SparkSession, job_name: str, data_dir: str
) -> Callable[[MicroBatch], None]:
    _, handler = FEEDS[job_name]
    if handler is take_transactions:
        return partial(handler, team=SalesTeam.read(spark, data_dir))
    return handler
