"""Daily metrics across all lines of business."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from tallyhouse.operators.merge import aggregate_totals
from tallyhouse.sources.inputs import FACT_DATE_COLUMNS, read_input


def daily_business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day with orders, rep sales, units sold and store visitors."""

    def aggregate_by_date(table_name: str, **measures: Column) -> DataFrame:
        return (
            read_input(spark, data_dir, table_name)
            .filter(isnotnull(FACT_DATE_COLUMNS[table_name]))
            .groupBy(col(FACT_DATE_COLUMNS[table_name]).alias("business_date"))
            .agg(*(measure.alias(name) for name, measure in measures.items()))
        )

    daily_aggregates = [
        aggregate_by_date(
            "customer_orders",
            total_orders=count("*"),
            order_revenue=F.sum("total_amount"),
        ),
        aggregate_by_date(
            "rep_transactions",
            rep_sales=F.sum("amount"),
            active_reps=count_distinct("sales_rep_id"),
        ),
        aggregate_by_date("product_sales", units_sold=F.sum("quantity")),
        aggregate_by_date(
            "daily_visits",
            visitors=F.sum("visitor_count"),
            open_stores=count_distinct("store_id"),
        ),
    ]
    # Each measure comes from a single fact table, so ``max`` just selects its non-null value.
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), daily_aggregates
    )
    overview = aggregate_totals(unioned, ["business_date"], F.max)
    return overview.fillna(0, ["total_orders", "active_reps", "open_stores"])
