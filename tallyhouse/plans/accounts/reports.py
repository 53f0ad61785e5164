"""Reports on account activity over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.measures import cast_money_total, sum_or_zero
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store

DAILY_ACCOUNT_SKETCHES = TableSpec(
    "daily_account_sketches",
    "trans_date date, total_transactions bigint, accounts binary",
    key=("trans_date",),
)

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def build_daily_sketches(postings: DataFrame) -> DataFrame:
    """Return each day's posting count and a mergeable HyperLogLog sketch of its ``accounts``."""
    return (
        postings.filter(all_not_null("account_id", "trans_date"))
        .groupBy("trans_date")
        .agg(
            count("*").alias("total_transactions"),
            hll_sketch_agg("account_id", _SKETCH_BITS).alias("accounts"),
        )
    )


def estimate_active_accounts(
    daily_sketches: DataFrame, *period_cols: Column
) -> DataFrame:
    """Roll up ``build_daily_sketches`` output by period, or into one row if no period is given."""
    return daily_sketches.groupBy(*period_cols).agg(
        sum_or_zero("total_transactions").alias("total_transactions"),
        hll_sketch_estimate(hll_union_agg("accounts", True)).alias("active_accounts"),
    )


def active_accounts_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct active accounts per day, per month and overall from stored sketches."""
    sketch_table = Store(spark, output_dir).table(DAILY_ACCOUNT_SKETCHES)
    sketch_table.rebuild(
        build_daily_sketches(read_input(spark, data_dir, "account_trans"))
    )
    daily_sketches = sketch_table.read()

    def estimate_at_grain(grain: str, *period_cols: Column) -> DataFrame:
        return estimate_active_accounts(daily_sketches, *period_cols).select(
            lit(grain).alias("grain"), "*"
        )

    return (
        estimate_at_grain("day", col("trans_date").alias("period_start"))
        .union(estimate_at_grain("month", month_start("trans_date")))
        .unionByName(estimate_at_grain("total"), allowMissingColumns=True)
    )


def account_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly credits, debits and running total."""
    amount = col("amount")
    monthly_totals = (
        read_input(spark, data_dir, "account_trans")
        .filter(all_not_null("account_id", "trans_date"))
        .groupBy("account_id", month_start("trans_date").alias("month_start"))
        .agg(
            count("*").alias("total_transactions"),
            sum_or_zero(when(amount > 0, amount)).alias("credits"),
            sum_or_zero(when(amount < 0, amount)).alias("debits"),
        )
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("month_start")
    balance = F.sum(col("credits") + col("debits")).over(cumulative_window)
    return monthly_totals.withColumn("running_total", cast_money_total(balance))
