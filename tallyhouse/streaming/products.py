"""Quantities per product over sliding two-day windows, from a stream of sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tallyhouse.operators.runs import with_run_dates
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tallyhouse.streaming.batches import MicroBatch
from tallyhouse.streaming.replay import replay_input

PRODUCT_WINDOWS = TableSpec(
    "product_windows",
    "run_date date, product_id bigint, sale_count bigint, total_quantity bigint",
    key=("run_date", "product_id"),
    partition_by="run_date",
)


def take_sales(batch: MicroBatch) -> None:
    """Add each sale to both of its windows, rewriting only the affected date partitions."""
    sales_df = batch.rows.filter(isnotnull("product_id"))
    delta_df = with_run_dates(sales_df, "sale_date").select(
        "run_date",
        "product_id",
        lit(1).alias("sale_count"),
        col("quantity").alias("total_quantity"),
    )
    batch.add_to(PRODUCT_WINDOWS, delta_df)


def stream_product_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain product totals for each run date's window, including late-arriving sales."""
    store = Store(spark, output_dir)
    stream_name = "stream_product_windows"
    replay_input(data_dir, "product_sales", take_sales, store, stream_name, deliveries)
    return store.ensure(PRODUCT_WINDOWS).read()
