"""Build and backfill the store summary, a snapshot of a single day's visits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    isnull,
    last,
    struct,
    when,
)

from tallyhouse.functions.casts import is_uncastable
from tallyhouse.functions.dates import DateRange, is_in_dates, date_literal
from tallyhouse.plans.defaults import INITIAL_RUN_DATES, REPORTING_PERIOD
from tallyhouse.session import checkpoint_dataframe
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.journal import REFUSED
from tallyhouse.sources.run_ids import build_backfill_metadata
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import AnyTable, Store

DAILY_VISITS = TableSpec(
    "daily_visits",
    "visit_id bigint, store_id bigint, visit_date date, visitor_count int",
    key=("visit_id",),
    enforced=True,
)
STORE_VISITS_SUMMARY = TableSpec(
    "store_visits_summary",
    "store_id bigint, total_visits int, store_visitor_count int",
    key=("store_id",),
    enforced=True,
)
STORE_VISITS_HISTORY = TableSpec(
    "store_visits_history",
    f"visit_date date, {STORE_VISITS_SUMMARY.columns}",
    key=("visit_date", "store_id"),
    partition_by="visit_date",
)


def aggregate_daily_store_visits(visits_df: DataFrame) -> DataFrame:
    """Count readings (``total_visits``) and people (``store_visitor_count``) per store and date."""
    return visits_df.groupBy("store_id", "visit_date").agg(
        count("*").alias("total_visits"),
        F.sum("visitor_count").alias("store_visitor_count"),
    )


def replace_store_summary(
    summary_table: AnyTable,
    visits_df: DataFrame,
    run_date: date,
    run_id: str | None = None,
) -> None:
    """Overwrite the summary with one day's totals; a day without visits leaves it empty.

    Raises ``ConstraintViolation`` if a visit has a null ``store_id`` or a total overflows a 32-bit
    integer. A run with a ``run_id`` overwrites the summary at most once.
    """
    if run_id is None or not summary_table.has_run(run_id):
        totals_df = aggregate_daily_store_visits(
            visits_df.filter(col("visit_date") == date_literal(run_date))
        )
        summary_table.replace(
            totals_df, None if run_id is None else summary_table.run_note(run_id)
        )


def backfill_store_summary(
    store: Store, visits_df: DataFrame, run_dates: DateRange
) -> None:
    """Rebuild the summary as of the last accepted run, and record rejected runs in the journal."""
    daily_df = _validate_daily_totals(
        aggregate_daily_store_visits(visits_df.filter(run_dates.holds("visit_date")))
    )
    rejected_dates = {row.visit_date for row in daily_df.filter("refused").collect()}
    for run_date in sorted(rejected_dates):
        cause = "null store_id, or a total does not fit int"
        store.journal.record(STORE_VISITS_SUMMARY.name, run_date, REFUSED, cause=cause)
    accepted_dates = [
        run_date for run_date in run_dates if run_date not in rejected_dates
    ]
    latest_visits_df = visits_df.filter(
        is_in_dates(col("visit_date"), accepted_dates[-1:])
    )
    store.table(STORE_VISITS_SUMMARY).rebuild(
        aggregate_daily_store_visits(latest_visits_df),
        build_backfill_metadata(accepted_dates),
    )


def reset_visit_tables(store: Store, visits_df: DataFrame) -> None:
    """Drop the summary and visits tables if they exist, recreate both, and load the visits."""
    for spec in (STORE_VISITS_SUMMARY, DAILY_VISITS):
        store.table(spec).drop(if_exists=True)
    visits_table, _ = store.create_all(DAILY_VISITS, STORE_VISITS_SUMMARY)
    visits_table.append(visits_df)


def store_visits_summary_daily(
    spark: SparkSession,
    data_dir: str | Database,
    output_dir: str | None = None,
    run_dates: DateRange = INITIAL_RUN_DATES,
    database: Database | None = None,
) -> DataFrame:
    """Overwrite the store summary for each run date, and return the last accepted day's totals.

    Rejected runs are recorded in the journal with their cause. If ``database`` is given, the
    summary is stored there.
    """
    visits_df = read_input(spark, data_dir, "daily_visits")
    store = Store(spark, output_dir, database=database)
    summary_table = store.ensure(STORE_VISITS_SUMMARY)
    for run_date in run_dates:
        with store.journal.reporting_refusal(summary_table.spec.name, run_date):
            replace_store_summary(summary_table, visits_df, run_date)
    return summary_table.read()


def visit_tables_reset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_resets: int = 2,
) -> DataFrame:
    """Reset the visit tables and return the stored visits. Resetting is idempotent."""
    visits_df = read_input(spark, data_dir, "daily_visits")
    store = Store(spark, output_dir)
    for _ in range(num_resets):
        reset_visit_tables(store, visits_df)
    return store.table(DAILY_VISITS).read()


def store_visits_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: DateRange = REPORTING_PERIOD,
) -> DataFrame:
    """Backfill the daily summary history, and return the summary's state after each run.

    Each run's status is ``replaced``, ``emptied`` or ``refused``. A ``refused`` run leaves the
    snapshot from the earlier ``shown_date`` in place.
    """
    visits_df = read_input(spark, data_dir, "daily_visits").filter(
        run_dates.holds("visit_date")
    )
    store = Store(spark, output_dir)
    with store.staged(aggregate_daily_store_visits(visits_df)) as totals_df:
        daily_df = checkpoint_dataframe(_validate_daily_totals(totals_df))
        # Safe to broadcast: there is at most one row per run.
        valid_df = totals_df.join(
            broadcast(daily_df.filter("refused")), "visit_date", "left_anti"
        )
        store.table(STORE_VISITS_HISTORY).rebuild(valid_df)
    calendar_df = run_dates.calendar(spark, "visit_date")
    return _forward_fill_summary(calendar_df.join(daily_df, "visit_date", "left"))


def _validate_daily_totals(totals_df: DataFrame) -> DataFrame:
    violates_constraints = (
        isnull("store_id")
        | is_uncastable(col("total_visits"), "int")
        | is_uncastable(col("store_visitor_count"), "int")
    )
    return totals_df.groupBy("visit_date").agg(
        bool_or(violates_constraints).alias("refused"),
        count("*").alias("store_count"),
        F.sum("total_visits").alias("total_visits"),
        F.sum("store_visitor_count").alias("visitors"),
    )


def _forward_fill_summary(daily_df: DataFrame) -> DataFrame:
    """Forward-fill the last accepted day's totals over a calendar with one row per run."""
    run_date = col("visit_date")
    is_rejected = col("refused")
    metric_columns = ["store_count", "total_visits", "visitors"]
    status = (
        when(is_rejected.isNull(), "emptied")
        .when(is_rejected, "refused")
        .otherwise("replaced")
    )
    snapshot = when(
        status != "refused", struct(run_date.alias("shown_date"), *metric_columns)
    )
    latest_snapshot = last(snapshot, ignorenulls=True).over(Window.orderBy(run_date))
    return (
        daily_df.select(
            run_date.alias("run_date"),
            status.alias("status"),
            latest_snapshot.alias("shown"),
        )
        .select("run_date", "status", "shown.*")
        .fillna(0, metric_columns)
    )
