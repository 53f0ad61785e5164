"""The order summary: order count and revenue per order date."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tallyhouse.functions.dates import (
    DateRange,
    arrived_before,
    date_literal,
    run_window,
    build_run_windows,
)
from tallyhouse.operators.merge import merge_daily_run, aggregate_totals
from tallyhouse.operators.reconcile import find_mismatches
from tallyhouse.operators.runs import with_run_dates
from tallyhouse.plans.defaults import INITIAL_RUN_DATES, REPORTING_PERIOD
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.run_ids import build_backfill_metadata
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import AnyTable, Store
from tallyhouse.sources.tables import Table

ORDERS_SUMMARY = TableSpec(
    "orders_summary",
    "summary_date date, total_orders bigint, total_revenue decimal(28,2)",
    key=("summary_date",),
)
ORDERS_BY_DAY = replace(
    ORDERS_SUMMARY, name="orders_by_day", partition_by="summary_date"
)


def aggregate_orders_by_date(orders: DataFrame) -> DataFrame:
    """Return order count and revenue per non-null order date, without deduplicating."""
    return (
        orders.filter(isnotnull("order_date"))
        .groupBy(col("order_date").alias("summary_date"))
        .agg(
            count("*").alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )


def add_orders_run(
    summary: AnyTable,
    orders: DataFrame,
    run_date: date,
    previous_run_date: date | None = None,
    run_id: str | None = None,
) -> None:
    """Add the orders in one run window to the summary."""
    window = run_window(run_date, previous_run_date)
    merge_daily_run(
        summary,
        aggregate_orders_by_date(orders.filter(window.holds("order_date"))),
        run_id,
    )


def backfill_orders(summary: AnyTable, orders: DataFrame, runs: DateRange) -> None:
    """Rebuild the summary as if the daily ``runs`` had executed, so later runs can resume from it."""
    deltas = with_run_dates(
        aggregate_orders_by_date(orders), "summary_date", runs
    ).drop("run_date")
    summary.rebuild(
        aggregate_totals(deltas, ORDERS_SUMMARY.key), build_backfill_metadata(runs)
    )


def refresh_order_day(summary: Table, orders: DataFrame, order_date: date) -> None:
    """Recompute one date partition of ``ORDERS_BY_DAY``, clearing it if there are no orders."""
    totals = aggregate_orders_by_date(
        orders.filter(col("order_date") == date_literal(order_date))
    )
    summary.replace_partitions(totals, [order_date])


def orders_summary_daily(
    spark: SparkSession,
    data_dir: str | Database,
    output_dir: str | None = None,
    runs: DateRange = INITIAL_RUN_DATES,
    previous_run_date: date | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load historical orders, then merge each daily run into the stored order summary.

    Consecutive windows overlap by one day, so that day's orders are counted twice. Run dates that
    were already applied are skipped. If ``database`` is given, the summary is stored there.
    """
    orders = read_input(spark, data_dir, "customer_orders")
    summary = Store(spark, output_dir, database=database).table(ORDERS_SUMMARY)
    windows = build_run_windows(runs, previous_run_date)
    summary.create_as(
        aggregate_orders_by_date(
            orders.filter(col("order_date") <= date_literal(windows[0].first))
        )
    )
    for window in windows:
        add_orders_run(
            summary, orders, window.last, window.first, window.last.isoformat()
        )
    return summary.read()


def orders_summary_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: DateRange = REPORTING_PERIOD,
) -> DataFrame:
    """Backfill the order summary in one scan, matching the result of consecutive daily runs."""
    summary = Store(spark, output_dir).table(ORDERS_SUMMARY)
    backfill_orders(summary, read_input(spark, data_dir, "customer_orders"), runs)
    return summary.read()


def orders_day_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = datetime(2023, 5, 1),
    refresh_dates: tuple[date, ...] = (
        date(2023, 4, 28),
        date(2023, 4, 30),
        date(2023, 4, 28),
    ),
) -> DataFrame:
    """Refresh summary partitions to include late-arriving orders without double counting.

    A missing summary is first built from the orders that arrived before ``built_at``.
    """
    orders = read_input(spark, data_dir, "customer_orders")
    summary = Store(spark, output_dir).table(ORDERS_BY_DAY)
    summary.create_as(aggregate_orders_by_date(orders.filter(arrived_before(built_at))))
    for order_date in refresh_dates:
        refresh_order_day(summary, orders, order_date)
    return summary.read()


def orders_stale_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    built_at: datetime = datetime(2023, 5, 1),
) -> DataFrame:
    """Reconcile the stored summary with the orders and return the dates that need a refresh.

    Nothing is written. If the summary does not exist, the orders that arrived before ``built_at``
    are used as the baseline.
    """
    orders = read_input(spark, data_dir, "customer_orders")
    summary = Store(spark, output_dir).table(ORDERS_BY_DAY)
    initial_totals = aggregate_orders_by_date(orders.filter(arrived_before(built_at)))
    baseline = summary.read() if summary.exists else initial_totals
    return find_mismatches(
        baseline, aggregate_orders_by_date(orders), ORDERS_BY_DAY.key
    )
