"""Order totals from a stream of orders."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions.dates import days_late
from tallyhouse.operators.merge import aggregate_totals
from tallyhouse.plans.orders.summary import ORDERS_SUMMARY, aggregate_orders_by_date
from tallyhouse.sources.inputs import INPUT_COLUMNS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tallyhouse.streaming.batches import MicroBatch
from tallyhouse.streaming.replay import replay_input

LIVE_ORDERS_SUMMARY = replace(ORDERS_SUMMARY, name="live_orders_summary")
ON_TIME_ORDERS_SUMMARY = replace(ORDERS_SUMMARY, name="on_time_orders_summary")
LATE_ORDERS = TableSpec("late_orders", INPUT_COLUMNS["customer_orders"])


def take_orders(batch: MicroBatch) -> None:
    """Add every order with a non-null date to the daily totals, regardless of lateness."""
    batch.add_to(LIVE_ORDERS_SUMMARY, aggregate_orders_by_date(batch.rows))


def take_orders_until_closing(batch: MicroBatch, days_open: int = 1) -> None:
    """Aggregate orders at most ``days_open`` days late and route the rest to ``LATE_ORDERS``.

    Lateness is based on each order's own arrival time rather than a watermark, so the result does
    not depend on row order or batch boundaries.
    """
    is_on_time = coalesce(days_late("order_date") <= days_open, lit(False))
    batch.append_to(LATE_ORDERS, batch.rows.filter(~is_on_time))
    batch.add_to(
        ON_TIME_ORDERS_SUMMARY, aggregate_orders_by_date(batch.rows.filter(is_on_time))
    )


def stream_orders_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain the order summary from a stream, counting each order exactly once."""
    store = Store(spark, output_dir)
    stream_name = "stream_orders_summary"
    replay_input(
        data_dir, "customer_orders", take_orders, store, stream_name, deliveries
    )
    return store.ensure(LIVE_ORDERS_SUMMARY).read()


def stream_orders_closed_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain daily totals with one day of allowed lateness, reporting late orders separately."""
    store = Store(spark, output_dir)
    stream_name = "stream_orders_closed_days"
    replay_input(
        data_dir,
        "customer_orders",
        take_orders_until_closing,
        store,
        stream_name,
        deliveries,
    )
    late_totals_df = (
        store.ensure(LATE_ORDERS)
        .read()
        .groupBy(col("order_date").alias("summary_date"))
        .agg(
            count("*").alias("late_orders"), F.sum("total_amount").alias("late_revenue")
        )
    )
    combined_df = (
        store.ensure(ON_TIME_ORDERS_SUMMARY)
        .read()
        .unionByName(late_totals_df, allowMissingColumns=True)
    )
    return aggregate_totals(combined_df, ["summary_date"], F.max).fillna(0)
