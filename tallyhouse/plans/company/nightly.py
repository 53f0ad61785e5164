"""Scheduler entry point that runs all daily summary jobs for one date."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.dates import DateRange, run_window
from tallyhouse.plans.accounts.summary import ACCOUNT_SUMMARY, rebuild_account_summary
from tallyhouse.plans.defaults import INITIAL_RUN_DATES
from tallyhouse.plans.orders.summary import ORDERS_SUMMARY, add_orders_run
from tallyhouse.plans.products.summary import add_product_run
from tallyhouse.plans.products.tables import PRODUCT_SALES_SUMMARY
from tallyhouse.plans.sales.matching import SalesTeam
from tallyhouse.plans.sales.reports import SALES_REP_REPORT, create_rep_report
from tallyhouse.plans.sales.summary import SALES_SUMMARY, add_sales_run
from tallyhouse.plans.visits.summary import STORE_VISITS_SUMMARY, replace_store_summary
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.journal import FAILED, OK, REFUSED
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyJob:
    """A daily job, named after its target table.

    ``run`` takes the store, the run window and the ``inputs``. It must be idempotent per run date.
    """

    target: TableSpec
    inputs: tuple[str, ...]
    run: Callable[..., None]

    @property
    def name(self) -> str:
        return self.target.name


def _run_orders_job(store, window, orders):
    summary = store.ensure(ORDERS_SUMMARY)
    add_orders_run(summary, orders, window.last, window.first, window.last.isoformat())


def _run_sales_job(store, window, transactions, reps, regions):
    summary = store.table(SALES_SUMMARY)
    team = SalesTeam(reps, regions)
    add_sales_run(
        summary, transactions, team, window.last, window.first, window.last.isoformat()
    )


def _run_products_job(store, window, sales, products):
    summary = store.ensure(PRODUCT_SALES_SUMMARY)
    add_product_run(
        summary, sales, products, window.last, window.first, window.last.isoformat()
    )


def _run_rep_report_job(store, window, transactions, reps, regions):
    create_rep_report(store, transactions, SalesTeam(reps, regions))


def _run_visits_job(store, window, visits):
    summary = store.ensure(STORE_VISITS_SUMMARY)
    replace_store_summary(summary, visits, window.last, window.last.isoformat())


def _run_accounts_job(store, window, postings):
    rebuild_account_summary(store, postings)


DAILY_JOBS = (
    DailyJob(ORDERS_SUMMARY, ("customer_orders",), _run_orders_job),
    DailyJob(
        SALES_SUMMARY,
        ("rep_transactions", "sales_reps", "sales_regions"),
        _run_sales_job,
    ),
    DailyJob(PRODUCT_SALES_SUMMARY, ("product_sales", "products"), _run_products_job),
    DailyJob(
        SALES_REP_REPORT,
        ("rep_transactions", "sales_reps", "sales_regions"),
        _run_rep_report_job,
    ),
    DailyJob(STORE_VISITS_SUMMARY, ("daily_visits",), _run_visits_job),
    DailyJob(ACCOUNT_SUMMARY, ("account_trans",), _run_accounts_job),
)


def nightly_run(
    spark: SparkSession,
    data_dir: str | Database,
    output_dir: str | None = None,
    run_date: date = INITIAL_RUN_DATES.last,
    jobs: tuple[DailyJob, ...] = DAILY_JOBS,
    rerun_refused: bool = False,
    previous_run_date: date | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Run the daily summary jobs for one date concurrently and return each job's status.

    Additive jobs read from ``previous_run_date``, which defaults to the day before ``run_date``.
    Inputs come from a directory or a database. If ``database`` is given, summaries are stored there.

    Jobs that the journal records as successful for this date are skipped. So are refused jobs,
    unless ``rerun_refused`` is set after fixing their input. A failed job is retried once. If it
    fails again, or an input has a schema mismatch, the remaining jobs still finish and the failures
    are then raised as an ``ExceptionGroup``.
    """
    store = Store(spark, output_dir, database=database)
    windows = dict.fromkeys(jobs, run_window(run_date, previous_run_date))
    run_jobs(store, partial(read_input, spark, data_dir), windows, rerun_refused)
    outcomes = store.journal.read(run_date).filter(
        col("job").isin([job.name for job in jobs])
    )
    return outcomes.select("job", "status", "row_count")


def run_jobs(
    store: Store,
    read_table: Callable[[str], DataFrame],
    windows: Mapping[DailyJob, DateRange],
    rerun_refused: bool = False,
) -> None:
    """Run incomplete jobs concurrently on their windows and record the outcomes in the journal."""
    journal = store.journal

    def run_job(job: DailyJob) -> None:
        run_date = windows[job].last
        if _is_job_complete(job, store, run_date, rerun_refused):
            return
        try:
            _run_with_retry(
                job, store, windows[job], [read_table(name) for name in job.inputs]
            )
            journal.record(
                job.name, run_date, OK, store.table(job.target).read().count()
            )
        except ConstraintViolation as violation:
            journal.record(job.name, run_date, REFUSED, cause=violation.cause)
        except Exception as error:
            journal.record(job.name, run_date, FAILED, cause=str(error))
            raise

    with ThreadPoolExecutor(len(windows)) as pool:
        wrap_target = inheritable_thread_target(store.root.spark)
        futures = [pool.submit(wrap_target(run_job), job) for job in windows]
    if failures := [error for future in futures if (error := future.exception())]:
        raise ExceptionGroup("daily jobs failed", failures)


def _is_job_complete(
    job: DailyJob, store: Store, run_date: date, rerun_refused: bool
) -> bool:
    status = store.journal.status(job.name, run_date)
    if status != OK:
        return status == REFUSED and not rerun_refused
    # A later backfill may have rebuilt the summary without this run.
    run_ids = store.table(job.target).run_ids
    return not run_ids or run_date.isoformat() in run_ids


def _run_with_retry(
    job: DailyJob, store: Store, window: DateRange, inputs: list[DataFrame]
) -> None:
    try:
        job.run(store, window, *inputs)
    except ConstraintViolation:
        raise
    except Exception:
        log.exception("%s failed on %s and is retried", job.name, window.last)
        job.run(store, window, *inputs)
