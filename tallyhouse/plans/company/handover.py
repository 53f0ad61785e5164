"""Incremental updates of the order, sales and store summaries on any schedule, after a backfill."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import DateRange, run_window
from tallyhouse.functions.measures import cast_money_total
from tallyhouse.operators.runs import with_run_dates
from tallyhouse.plans.company.nightly import DAILY_JOBS, run_jobs
from tallyhouse.plans.orders.summary import ORDERS_SUMMARY, backfill_orders
from tallyhouse.plans.sales.matching import SalesTeam
from tallyhouse.plans.sales.summary import SALES_SUMMARY, backfill_sales
from tallyhouse.plans.visits.summary import STORE_VISITS_SUMMARY, backfill_store_summary
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.store import Store

BACKFILLED_RUNS = DateRange(date(2023, 3, 1), date(2023, 4, 28))
LATER_RUN_DATES = (
    date(2023, 4, 28),
    date(2023, 4, 29),
    date(2023, 5, 6),
    date(2023, 5, 9),
)

_SUMMARIES = {
    "orders": ORDERS_SUMMARY,
    "sales": SALES_SUMMARY,
    "stores": STORE_VISITS_SUMMARY,
}
_JOBS = [job for job in DAILY_JOBS if job.target in _SUMMARIES.values()]


def nightly_schedule_handover(
    spark: SparkSession,
    data_dir: str | Database,
    output_dir: str | None = None,
    run_date: date | None = None,
    previous_run_date: date | None = None,
    runs: DateRange = BACKFILLED_RUNS,
    database: Database | None = None,
) -> DataFrame:
    """Backfill three summaries, then update them incrementally on a schedule that may have gaps.

    A summary with no recorded runs is first backfilled with the daily ``runs``. The jobs then run
    for ``run_date``, or by default for each of ``LATER_RUN_DATES``. Each run's window starts at the
    summary's most recent earlier run, so no day is skipped; ``previous_run_date`` overrides that
    start for the first run. Dates already covered are no-ops, and constraint violations are logged
    to the journal. Inputs are read from a directory or a database. If ``database`` is given, the
    summaries are stored there.
    """
    store = Store(spark, output_dir, database=database)
    inputs = {
        name: read_input(spark, data_dir, name) for job in _JOBS for name in job.inputs
    }
    _backfill(store, inputs, runs)
    for current_run_date in LATER_RUN_DATES if run_date is None else [run_date]:
        windows = {}
        for job in _JOBS:
            start_date = previous_run_date or store.table(job.target).last_run_before(
                current_run_date
            )
            windows[job] = run_window(current_run_date, start_date)
        run_jobs(store, inputs.get, windows)
        previous_run_date = None
    return _union_summaries(store)


def _backfill(store: Store, inputs: dict[str, DataFrame], runs: DateRange) -> None:
    orders_table, sales_table, visits_table = map(store.table, _SUMMARIES.values())
    if not orders_table.run_ids:
        backfill_orders(orders_table, inputs["customer_orders"], runs)
    if not sales_table.run_ids:
        transactions = with_run_dates(
            inputs["rep_transactions"], "transaction_date", runs
        )
        backfill_sales(
            sales_table,
            transactions,
            SalesTeam(inputs["sales_reps"], inputs["sales_regions"]),
            runs,
        )
    if not visits_table.run_ids:
        backfill_store_summary(store, inputs["daily_visits"], runs)


def _union_summaries(store: Store) -> DataFrame:
    """Union the three summaries, each with its own key columns, a ``row_count`` and a ``total``."""
    summary_dfs = []
    for name, spec in _SUMMARIES.items():
        count_col, total_col = spec.measures
        measures = [
            col(count_col).alias("row_count"),
            cast_money_total(col(total_col)).alias("total"),
        ]
        label = lit(name).alias("summary_name")
        summary_dfs.append(store.table(spec).read().select(label, *spec.key, *measures))
    key_cols = [key for spec in _SUMMARIES.values() for key in spec.key]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs
    )
    return combined.select(
        "summary_name", *key_cols, "row_count", "total"
    ).withColumnRenamed("summary_date", "order_date")
