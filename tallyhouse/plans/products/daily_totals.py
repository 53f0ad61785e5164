"""Maintain daily product totals by overwriting partitions affected by late-arriving sales."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.dates import is_in_dates
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.arrivals import IngestionCheckpoint, IncrementalBatch
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table

PRODUCT_DAYS = TableSpec(
    "product_days",
    "sale_date date, product_id bigint, sale_count bigint, total_quantity bigint,"
    " rewritten boolean",
    key=("sale_date", "product_id"),
    partition_by="sale_date",
)


def aggregate_daily_product_sales(sales: DataFrame) -> DataFrame:
    """Return ``sale_count`` and ``total_quantity`` for each non-null date and product."""
    return (
        sales.filter(all_not_null("sale_date", "product_id"))
        .groupBy("sale_date", "product_id")
        .agg(count("*").alias("sale_count"), F.sum("quantity").alias("total_quantity"))
    )


def build_daily_product_totals(table: Table, initial_batch: IncrementalBatch) -> None:
    """Build the table from the initial batch of sales."""
    table.rebuild(
        aggregate_daily_product_sales(initial_batch.rows).withColumn(
            "rewritten", lit(False)
        ),
        initial_batch.note,
    )


def refresh_daily_product_totals(
    table: Table, sales: DataFrame, batch: IncrementalBatch
) -> list[date]:
    """Recompute the partitions affected by ``batch`` from all ``sales`` and return their dates.

    A batch that was already applied is skipped.
    """
    if table.has_run(batch.id):
        return []
    batch_dates = (
        batch.rows.filter(all_not_null("sale_date", "product_id"))
        .select("sale_date")
        .distinct()
    )
    affected_dates = sorted(row.sale_date for row in batch_dates.collect())
    totals = aggregate_daily_product_sales(
        sales.filter(is_in_dates(col("sale_date"), affected_dates))
    )
    metadata = table.run_note(batch.id, batch.note)
    table.replace_partitions(
        totals.withColumn("rewritten", lit(True)), affected_dates, metadata
    )
    return affected_dates


def product_days_late_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = datetime(2023, 6, 16),
) -> DataFrame:
    """Refresh the daily product totals, overwriting only the partitions with new sales.

    A missing table is first built from the sales that arrived before ``built_at``.
    """
    store = Store(spark, output_dir)
    table = store.table(PRODUCT_DAYS)
    checkpoint = IngestionCheckpoint(
        store, PRODUCT_DAYS.name, data_dir, "product_sales"
    )
    for batch in checkpoint.loads([built_at]):
        if batch.is_first:
            build_daily_product_totals(table, batch)
        else:
            refresh_daily_product_totals(table, checkpoint.rows, batch)
    return table.read()
