"""Rankings, trends and audits of product sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, when

from tallyhouse.functions.dates import DateRange, days_late
from tallyhouse.functions.measures import count_distinct_days, sum_or_zero
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.ranking import rank_all, top_per_group
from tallyhouse.plans.defaults import REPORTING_PERIOD
from tallyhouse.plans.products.summary import product_totals
from tallyhouse.sources.inputs import read_input


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue (quantity sold times price).

    Ties share the same rank and cumulative revenue. Both are null for products without a price.
    """
    products = read_input(spark, data_dir, "products").withColumnRenamed(
        "id", "product_id"
    )
    sales_totals = product_totals(read_input(spark, data_dir, "product_sales"))
    product_revenue = (
        products.join(sales_totals, "product_id", "left")
        .fillna({"total_quantity": 0})
        .withColumn("revenue", col("total_quantity") * col("price"))
        .drop("price")
    )
    return rank_all(product_revenue, "revenue", "product_id").withColumnsRenamed(
        {"rank": "revenue_rank", "running_total": "cumulative_revenue"}
    )


def top_products_per_day(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top N products per day by quantity, breaking ties by lowest sale id."""
    totals = (
        read_input(spark, data_dir, "product_sales")
        .filter(all_not_null("sale_date", "product_id", "quantity"))
        .groupBy("sale_date", "product_id")
        .agg(
            F.sum("quantity").alias("total_quantity"),
            count("*").alias("sale_count"),
            F.min("id").alias("first_sale"),
        )
    )
    order = [desc("total_quantity"), asc("first_sale")]
    top_products = top_per_group(totals, ["sale_date"], order, top_n)
    return top_products.select(
        "sale_date", "rank", "product_id", "total_quantity", "sale_count"
    )


def product_demand_trend(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Fit a least-squares line to each product's daily quantity, treating days without sales as 0.

    All products share the same date range, so the fit has a closed form based on two sums and
    does not need zero-filled rows for missing days.
    """
    num_days = len(period)
    if num_days < 2:
        raise ValueError("a trend needs at least two days")
    # Offset from the period midpoint, doubled so that it is an integer and the sum stays exact.
    centered_day = 2 * period.day_number("sale_date").cast("bigint") - (num_days - 1)
    sums = (
        read_input(spark, data_dir, "product_sales")
        .filter(period.holds("sale_date") & all_not_null("product_id", "quantity"))
        .groupBy("product_id")
        .agg(
            count_distinct_days("sale_date", period).alias("days_sold"),
            F.sum("quantity").cast("double").alias("total"),
            F.sum(centered_day * col("quantity")).cast("double").alias("tilt"),
        )
    )
    total = col("total")
    weighted_sum = col("tilt")
    return sums.select(
        "product_id",
        "days_sold",
        (6 * weighted_sum / (num_days * (num_days**2 - 1))).alias("slope"),
        (
            ((num_days + 1) * total - 3 * weighted_sum) / (num_days * (num_days + 1))
        ).alias("intercept"),
        (
            ((num_days - 1) * total + 3 * weighted_sum) / (num_days * (num_days - 1))
        ).alias("next_day_quantity"),
    )


def product_double_count_audit(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Measure the error in each product's total from overlapping windows and late-arriving rows.

    A sale is counted twice if it arrives by its sale date, once if a day late, and otherwise never.
    """
    delay_days = days_late("sale_date")
    times_counted = (
        when(delay_days <= 0, 2).when(delay_days == 1, 1).otherwise(0).cast("bigint")
    )
    return (
        read_input(spark, data_dir, "product_sales")
        .filter(period.holds("sale_date"))
        .groupBy("product_id")
        .agg(
            count_if(times_counted == 2).alias("rows_twice"),
            count_if(times_counted == 1).alias("rows_once"),
            count_if(times_counted == 0).alias("rows_never"),
            sum_or_zero("quantity").alias("true_quantity"),
            sum_or_zero(times_counted * col("quantity")).alias("counted_quantity"),
        )
        .withColumn("excess", col("counted_quantity") - col("true_quantity"))
    )
