"""Audits of the sales summaries for dropped rows, join fan-out, null totals and stale data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from tallyhouse.functions.dates import DateRange, arrived_before, month_start
from tallyhouse.functions.measures import cast_money_total, sum_or_zero
from tallyhouse.operators.reconcile import find_mismatches
from tallyhouse.plans.defaults import REPORTING_PERIOD
from tallyhouse.plans.sales.matching import SalesTeam
from tallyhouse.plans.sales.reports import SALES_REP_REPORT, aggregate_rep_totals
from tallyhouse.plans.sales.summary import assign_transactions_to_runs
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.store import Store


def sales_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw transactions with the summaries, by month and join outcome."""
    monthly_totals = (
        read_input(spark, data_dir, "rep_transactions")
        .groupBy("sales_rep_id", month_start("transaction_date").alias("sales_month"))
        .agg(
            count("*").alias("row_count"),
            count("id").alias("id_count"),
            count("amount").alias("amount_count"),
            F.sum("amount").alias("amount"),
        )
    )
    match_count = col("matches")
    outcome = (
        when(isnull("sales_rep_id"), "null_rep")
        .when(match_count.isNull(), "unknown_rep")
        .when(match_count == 0, "no_region")
        .when(match_count == 1, "counted_once")
        .otherwise("multiplied")
    )
    return (
        monthly_totals.join(
            SalesTeam.read(spark, data_dir).rep_matches(), "sales_rep_id", "left"
        )
        .groupBy("sales_month", outcome.alias("outcome"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "id_count", "amount_count")
            ),
            cast_money_total(sum_or_zero("amount")).alias("total_amount"),
            cast_money_total(sum_or_zero(col("amount") * match_count)).alias(
                "reported_amount"
            ),
        )
    )


def reps_missing_from_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reps omitted from the all-time report for having no region or no transactions."""
    rep_totals = (
        read_input(spark, data_dir, "rep_transactions")
        .groupBy("sales_rep_id")
        .agg(
            count("*").alias("transaction_rows"),
            F.sum("amount").alias("unreported_amount"),
        )
    )
    reps = SalesTeam.read(spark, data_dir).rep_matches()
    return (
        reps.select("sales_rep_id", (col("matches") > 0).alias("has_region"))
        .join(rep_totals, "sales_rep_id", "left")
        .fillna(0, ["transaction_rows", "unreported_amount"])
        .filter(~col("has_region") | (col("transaction_rows") == 0))
    )


def sales_rep_report_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = datetime(2023, 6, 1),
) -> DataFrame:
    """Return reps whose totals are stale in the report, which is built only once.

    Nothing is written. If the report does not exist, the baseline is computed from transactions
    that arrived before ``built_at``.
    """
    transactions = read_input(spark, data_dir, "rep_transactions")
    reps_with_region = SalesTeam.read(spark, data_dir).region_matches()

    def compute_totals(df: DataFrame) -> DataFrame:
        return aggregate_rep_totals(df).join(
            reps_with_region, "sales_rep_id", "left_semi"
        )

    current = compute_totals(transactions)
    report = Store(spark, output_dir).table(SALES_REP_REPORT)
    if report.exists:
        reported = report.read().select(current.columns).distinct()
    else:
        reported = compute_totals(transactions.filter(arrived_before(built_at)))
    return find_mismatches(reported, current, ["sales_rep_id"])


def sales_null_totals_audit(
    spark: SparkSession, data_dir: str, runs: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Return reps whose running total became null, along with the amount that the null hides.

    A total becomes null when all of a rep's amounts in a single run are null.
    """
    null_run_date = when(isnull("total_amount"), col("run_date"))
    null_stats = (
        assign_transactions_to_runs(
            read_input(spark, data_dir, "rep_transactions"), runs
        )
        .groupBy("sales_rep_id", "run_date")
        .agg(F.sum("amount").alias("total_amount"))
        .groupBy("sales_rep_id")
        .agg(
            F.min(null_run_date).alias("null_since"),
            count(null_run_date).alias("null_runs"),
            cast_money_total(sum_or_zero("total_amount")).alias("hidden_amount"),
        )
    )
    reps_with_region = SalesTeam.read(spark, data_dir).region_matches()
    return null_stats.filter(col("null_runs") > 0).join(
        reps_with_region, "sales_rep_id", "left_semi"
    )
