"""The daily sales job as stage, publish and cleanup steps, restartable after any of them."""

import logging
from datetime import date
from functools import reduce
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DateRange, date_literal
from tallyhouse.operators.merge import merge_daily_run
from tallyhouse.plans.defaults import INITIAL_RUN_DATES
from tallyhouse.plans.sales.matching import SalesTeam
from tallyhouse.plans.sales.summary import SALES_SUMMARY, compute_run_totals
from tallyhouse.session import materialize_to_parquet
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.store import Store

log = logging.getLogger(__name__)


class SalesRun:
    """A single attempt at a daily run. All state from earlier attempts is read from the store."""

    def __init__(
        self, store: Store, run_date: date, previous_run_date: date | None = None
    ):
        self._dates = (run_date, previous_run_date)
        self._run_id = run_date.isoformat()
        self._summary = store.ensure(SALES_SUMMARY)
        self._staging = store.staging
        self._staging_prefix = f"{SALES_SUMMARY.name}-{self._run_id}-"

    def run(self, transactions: DataFrame, team: SalesTeam) -> None:
        """Stage and publish the run unless it is already committed, and always clean up."""
        try:
            if not self._summary.has_run(self._run_id):
                self.publish(self.stage(transactions, team))
        finally:
            self.clean_up()

    def stage(self, transactions: DataFrame, team: SalesTeam) -> DataFrame:
        """Write the run's totals to a unique staging path, so stale output is never reused."""
        totals = compute_run_totals(transactions, team, *self._dates)
        return materialize_to_parquet(
            totals, self._staging.new_child(self._staging_prefix)
        )

    def publish(self, totals: DataFrame) -> None:
        """Commit the updated summary together with the metadata that records this run."""
        merge_daily_run(self._summary, totals, self._run_id)

    def clean_up(self) -> None:
        """Delete the staging directories created by attempts at this run."""
        for staging_dir in self._staging.children(f"{self._staging_prefix}*"):
            if not staging_dir.discard():
                log.warning(
                    "%s was staged by another process and can be deleted",
                    staging_dir.uri,
                )


def sales_summary_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: DateRange = INITIAL_RUN_DATES,
    stops_after: tuple[str | None, ...] = (None, "stage", "publish"),
) -> DataFrame:
    """Simulate recovery by interrupting and retrying runs, and return the summary after each run.

    ``stops_after`` lists, for each run, the last step completed by its first attempt.
    """
    transactions = read_input(spark, data_dir, "rep_transactions")
    team = SalesTeam.read(spark, data_dir)
    store = Store(spark, output_dir, kept_versions=len(runs))
    snapshots = []
    for run_date, last_step in zip(runs, chain(stops_after, repeat(None))):
        if last_step is not None:
            interrupted_run = SalesRun(store, run_date)
            totals = interrupted_run.stage(transactions, team)
            if last_step == "publish":
                interrupted_run.publish(totals)
        SalesRun(store, run_date).run(transactions, team)
        summary = store.table(SALES_SUMMARY).read()
        snapshots.append(summary.select(date_literal(run_date).alias("run_date"), "*"))
    return reduce(DataFrame.union, snapshots)
