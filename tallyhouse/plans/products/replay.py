"""Backfill the product summary, where rejecting one run affects which later runs are rejected."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.casts import is_uncastable
from tallyhouse.functions.dates import DateRange, is_in_dates
from tallyhouse.operators.constraints import ForeignKey
from tallyhouse.operators.runs import with_run_dates
from tallyhouse.plans.defaults import REPORTING_PERIOD
from tallyhouse.plans.products.summary import product_totals
from tallyhouse.plans.products.tables import PRODUCT_SALES_SUMMARY
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.journal import REFUSED
from tallyhouse.sources.run_ids import build_backfill_metadata
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store

REPLAYED_PRODUCT_SUMMARY = TableSpec(
    "replayed_product_summary",
    "product_id bigint, total_quantity int, runs_applied int",
    key=("product_id",),
)

_OVERFLOW_CAUSE = "total_quantity does not fit int"


def replay_product_runs(
    store: Store, sales: DataFrame, products: DataFrame, runs: DateRange
) -> dict[date, str]:
    """Replay ``runs``, store the resulting summary and return the cause of each rejected run.

    Rejections are recorded in the journal and the ``refused_runs`` table metadata. The totals and
    accepted run dates are also written to the daily job's table, so later runs can resume from it.
    """
    with store.staged(_build_product_histories(sales, products, runs)) as histories:
        rejected_runs = _find_invalid_runs(histories)
        rejected_runs |= dict.fromkeys(
            _find_overflowing_runs(histories, rejected_runs), _OVERFLOW_CAUSE
        )
        accepted = histories.select(
            "product_id", _exclude_run_deltas(rejected_runs).alias("deltas")
        )
        totals = accepted.filter(size("deltas") > 0).select(
            "product_id",
            _sum_array(col("deltas.quantity")).alias("total_quantity"),
            size("deltas").alias("runs_applied"),
        )
        causes = {
            run_date.isoformat(): cause
            for run_date, cause in sorted(rejected_runs.items())
        }
        replayed = store.table(REPLAYED_PRODUCT_SUMMARY)
        replayed.rebuild(totals, {"refused_runs": causes})
    for run_date, cause in sorted(rejected_runs.items()):
        store.journal.record(PRODUCT_SALES_SUMMARY.name, run_date, REFUSED, cause=cause)
    metadata = build_backfill_metadata(
        run_date for run_date in runs if run_date not in rejected_runs
    )
    store.ensure(PRODUCT_SALES_SUMMARY).replace(replayed.read(), metadata)
    return rejected_runs


def _build_product_histories(
    sales: DataFrame, products: DataFrame, runs: DateRange
) -> DataFrame:
    """Return one row per product with its ``deltas`` in date order, at most one per run.

    ``key_fault`` describes the product's key constraint violation, if any. Only ``at_risk``
    products have deltas large enough that some subset of runs could overflow the total.
    """
    delta = struct("run_date", col("total_quantity").alias("quantity"))
    histories = (
        product_totals(with_run_dates(sales, "sale_date", runs), "run_date")
        .groupBy("product_id")
        .agg(
            sort_array(collect_list(delta)).alias("deltas"),
            is_uncastable(F.sum(F.abs("total_quantity")), "int").alias("at_risk"),
        )
    )
    known_ids = (
        ForeignKey("product_id", products).known_values().withColumn("known", lit(True))
    )
    key_violation = when(isnull("product_id"), "null product_id").when(
        isnull("known"), "unknown product_id"
    )
    return histories.join(known_ids, "product_id", "left").withColumn(
        "key_fault", key_violation
    )


def _find_invalid_runs(histories: DataFrame) -> dict[date, str]:
    """Return the cause for each run that violates a constraint regardless of the summary's state."""
    candidates = histories.filter(col("at_risk") | isnotnull("key_fault"))
    cause = coalesce(
        "key_fault", when(is_uncastable(col("quantity"), "int"), _OVERFLOW_CAUSE)
    )
    causes_by_run = (
        candidates.select("key_fault", inline("deltas"))
        .filter(cause.isNotNull())
        .groupBy("run_date")
        .agg(array_join(sort_array(collect_set(cause)), "; "))
    )
    return dict(causes_by_run.collect())


def _find_overflowing_runs(
    histories: DataFrame, rejected_runs: Collection[date]
) -> set[date]:
    """Find the additional runs that would overflow any product's 32-bit running total.

    Uses fixed-point iteration. Each pass replays every product independently, skipping the runs
    currently assumed rejected, and the runs that overflow become the next estimate. Each estimate
    is correct for at least one more run than the last, so this converges to the exact result,
    usually in two passes.
    """
    at_risk = histories.filter("at_risk").select(
        _exclude_run_deltas(rejected_runs).alias("deltas")
    )
    assumed_rejected: set[date] = set()
    while True:
        overflow_df = at_risk.select(
            explode(_overflow_run_dates(assumed_rejected))
        ).distinct()
        overflow_dates = {row[0] for row in overflow_df.collect()}
        if overflow_dates == assumed_rejected:
            return assumed_rejected
        assumed_rejected = overflow_dates


def _overflow_run_dates(rejected_runs: Collection[date]) -> Column:
    def apply_run(state: Column, delta: Column) -> Column:
        total = state.total + delta.quantity
        overflows = is_uncastable(total, "int")
        is_skipped = overflows | is_in_dates(delta.run_date, rejected_runs)
        overflow_dates = when(
            overflows, array_append(state.runs, delta.run_date)
        ).otherwise(state.runs)
        return struct(
            when(is_skipped, state.total).otherwise(total).alias("total"),
            overflow_dates.alias("runs"),
        )

    initial_state = struct(lit(0), array()).cast(
        "struct<total: bigint, runs: array<date>>"
    )
    return aggregate("deltas", initial_state, apply_run).runs


def _exclude_run_deltas(run_dates: Collection[date]) -> Column:
    return F.filter("deltas", lambda delta: ~is_in_dates(delta.run_date, run_dates))


def _sum_array(quantities: Column) -> Column:
    return aggregate(quantities, lit(0).cast("bigint"), lambda acc, x: acc + x)


def product_sales_summary_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: DateRange = REPORTING_PERIOD,
) -> DataFrame:
    """Backfill the product summary to match the result of daily runs, excluding rejected runs."""
    store = Store(spark, output_dir)
    sales = read_input(spark, data_dir, "product_sales")
    replay_product_runs(store, sales, read_input(spark, data_dir, "products"), runs)
    return store.table(REPLAYED_PRODUCT_SUMMARY).read()
