"""The sales summary: transaction count and total amount per rep and region."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tallyhouse.functions.dates import (
    DateRange,
    date_literal,
    run_window,
    build_run_windows,
    to_contiguous_ranges,
)
from tallyhouse.functions.measures import count_distinct_days
from tallyhouse.operators.merge import merge_daily_run, add_totals
from tallyhouse.operators.runs import with_run_dates
from tallyhouse.plans.defaults import INITIAL_RUN_DATES, REPORTING_PERIOD
from tallyhouse.plans.sales.matching import (
    SalesTeam,
    sales_measures,
    weight_by_match_count,
)
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.run_ids import build_backfill_metadata
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import AnyTable, Store
from tallyhouse.sources.tables import Table

SALES_SUMMARY = TableSpec(
    "sales_summary",
    "sales_rep_id bigint, region_id bigint, num_transactions bigint, total_amount decimal(28,2)",
    key=("sales_rep_id", "region_id"),
)
SALES_COUNTED_ONCE = TableSpec(
    "sales_counted_once",
    f"{SALES_SUMMARY.columns}, active_days int",
    key=SALES_SUMMARY.key,
)

# The historical load, one day that ran during an outage, and a wide range covering the outage.
CATCH_UP_RANGES = (
    DateRange(date(2023, 3, 1), date(2023, 4, 27)),
    DateRange(date(2023, 5, 3), date(2023, 5, 3)),
    DateRange(date(2023, 4, 20), date(2023, 6, 30)),
)


def aggregate_sales(transactions: DataFrame, team: SalesTeam) -> DataFrame:
    """Aggregate transactions by rep and region, excluding null or unknown reps and regions."""
    rep_totals = transactions.groupBy("sales_rep_id").agg(*sales_measures())
    return weight_by_match_count(rep_totals, team.region_matches()).select(
        SALES_SUMMARY.schema.names
    )


def compute_run_totals(
    transactions: DataFrame,
    team: SalesTeam,
    run_date: date,
    previous_run_date: date | None = None,
) -> DataFrame:
    """Compute the incremental totals that one run adds to the summary."""
    window = run_window(run_date, previous_run_date)
    return aggregate_sales(transactions.filter(window.holds("transaction_date")), team)


def assign_transactions_to_runs(transactions: DataFrame, runs: DateRange) -> DataFrame:
    """Return one row per transaction and covering ``run_date``, if it had arrived by that date."""
    run_transactions = with_run_dates(transactions, "transaction_date", runs)
    return run_transactions.filter(col("arrived_at").cast("date") <= col("run_date"))


def add_sales_run(
    summary: AnyTable,
    transactions: DataFrame,
    team: SalesTeam,
    run_date: date,
    previous_run_date: date | None = None,
    run_id: str | None = None,
) -> None:
    """Merge the totals for one run's window into the summary, creating the table if needed."""
    summary.create(if_absent=True)
    merge_daily_run(
        summary,
        compute_run_totals(transactions, team, run_date, previous_run_date),
        run_id,
    )


def backfill_sales(
    summary: AnyTable, run_transactions: DataFrame, team: SalesTeam, runs: DateRange
) -> None:
    """Rebuild the summary from transactions tagged with ``run_date``, so daily runs can resume."""
    # A rep's total is null if all of their amounts in any single run are null.
    runs_with_amount = count_distinct_days(
        when(isnotnull("amount"), col("run_date")), runs
    )
    all_runs_have_amount = runs_with_amount == count_distinct_days("run_date", runs)
    num_transactions, total_amount = sales_measures()
    rep_totals = run_transactions.groupBy("sales_rep_id").agg(
        num_transactions, when(all_runs_have_amount, total_amount).alias("total_amount")
    )
    summary.rebuild(
        weight_by_match_count(rep_totals, team.region_matches()),
        build_backfill_metadata(runs),
    )


def add_missing_days(
    summary: Table, transactions: DataFrame, team: SalesTeam, date_range: DateRange
) -> None:
    """Load the dates in ``date_range`` that are not yet in ``SALES_COUNTED_ONCE``.

    Loaded dates are tracked in the table metadata, so they are committed atomically with the data.
    """
    loaded_dates = set(map(date.fromisoformat, summary.notes.get("days_added", ())))
    gaps = to_contiguous_ranges(set(date_range) - loaded_dates)
    if not gaps:
        return
    gap_filter = reduce(operator.or_, (gap.holds("transaction_date") for gap in gaps))
    active_days = count_distinct_days(
        "transaction_date", DateRange(gaps[0].first, gaps[-1].last)
    )
    rep_totals = (
        transactions.filter(gap_filter)
        .groupBy("sales_rep_id")
        .agg(*sales_measures(), active_days.alias("active_days"))
    )
    days_added = sorted(day.isoformat() for day in loaded_dates.union(date_range))
    add_totals(
        summary,
        weight_by_match_count(rep_totals, team.region_matches()),
        notes={"days_added": days_added},
    )


def sales_window_totals(
    spark: SparkSession, data_dir: str, run_date: date = INITIAL_RUN_DATES.last
) -> DataFrame:
    """Preview the totals that the run for ``run_date`` would add, without writing anything."""
    transactions = read_input(spark, data_dir, "rep_transactions")
    return compute_run_totals(transactions, SalesTeam.read(spark, data_dir), run_date)


def sales_summary_daily(
    spark: SparkSession,
    data_dir: str | Database,
    output_dir: str | None = None,
    runs: DateRange = INITIAL_RUN_DATES,
    previous_run_date: date | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load historical transactions, then merge each daily run into the stored sales summary.

    Consecutive windows overlap by one day, so that day's transactions are counted twice. Run dates
    that are already merged are skipped. If ``database`` is given, the summary is stored there.
    """
    transactions = read_input(spark, data_dir, "rep_transactions")
    team = SalesTeam.read(spark, data_dir)
    summary = Store(spark, output_dir, database=database).table(SALES_SUMMARY)
    windows = build_run_windows(runs, previous_run_date)
    history = transactions.filter(
        col("transaction_date") <= date_literal(windows[0].first)
    )
    summary.create_as(aggregate_sales(history, team))
    for window in windows:
        run_id = window.last.isoformat()
        add_sales_run(summary, transactions, team, window.last, window.first, run_id)
    return summary.read()


def sales_summary_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: DateRange = REPORTING_PERIOD,
) -> DataFrame:
    """Rebuild the sales summary by replaying daily runs with the data available on each date."""
    run_transactions = assign_transactions_to_runs(
        read_input(spark, data_dir, "rep_transactions"), runs
    )
    summary = Store(spark, output_dir).table(SALES_SUMMARY)
    backfill_sales(summary, run_transactions, SalesTeam.read(spark, data_dir), runs)
    return summary.read()


def sales_summary_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_ranges: tuple[DateRange, ...] = CATCH_UP_RANGES,
) -> DataFrame:
    """Backfill missed runs into the sales summary, loading each day once even if ranges overlap."""
    transactions = read_input(spark, data_dir, "rep_transactions")
    team = SalesTeam.read(spark, data_dir)
    summary = Store(spark, output_dir).ensure(SALES_COUNTED_ONCE)
    for date_range in date_ranges:
        add_missing_days(summary, transactions, team, date_range)
    return summary.read()
