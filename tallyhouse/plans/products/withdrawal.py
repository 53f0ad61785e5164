"""A product summary that supports rolling back individual runs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tallyhouse.functions.dates import date_literal, run_window
from tallyhouse.operators.merge import upsert_totals
from tallyhouse.plans.products.summary import product_totals
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store

PRODUCT_RUNS = TableSpec(
    "product_runs",
    "run_no int, run_date date, product_id bigint, total_quantity bigint",
    key=("run_no", "product_id"),
    partition_by="run_no",
    coarse=True,
)
REVERSIBLE_SUMMARY = TableSpec(
    "reversible_product_summary",
    "product_id bigint, total_quantity bigint, known_quantity bigint, null_runs int, runs int",
    key=("product_id",),
)

# The first run was started twice.
APPLIED_RUN_DATES = (
    date(2023, 4, 28),
    date(2023, 4, 28),
    date(2023, 4, 29),
    date(2023, 4, 30),
)


class ReversibleSummary:
    """Running product totals, with a log of each run's deltas.

    Adding a null cannot be undone by subtraction, so the table also tracks the sum of non-null
    quantities and the number of runs with a null total. A rollback then reads only the runs it
    reverts.
    """

    def __init__(self, store: Store):
        self._record = store.ensure(PRODUCT_RUNS)
        self._summary = store.ensure(REVERSIBLE_SUMMARY)

    @property
    def active_runs(self) -> set[int]:
        """The run numbers currently included in the totals."""
        return set(self._summary.notes.get("active_runs", ()))

    def totals(self) -> DataFrame:
        return self._summary.read().select("product_id", "total_quantity")

    def apply(self, sales: DataFrame, run_date: date) -> int:
        """Apply a run and return its number, overwriting any deltas left by an incomplete run."""
        run_no = self._summary.notes.get("last_run_no", 0) + 1
        run_sales = sales.filter(
            run_window(run_date).holds("sale_date") & isnotnull("product_id")
        )
        run_cols = {"run_no": lit(run_no), "run_date": date_literal(run_date)}
        self._record.replace_partitions(
            product_totals(run_sales).withColumns(run_cols), [run_no]
        )
        self._shift(
            {run_no}, 1, active_runs=[*self.active_runs, run_no], last_run_no=run_no
        )
        return run_no

    def withdraw(self, run_nos: Iterable[int]) -> None:
        """Roll back runs atomically, removing products that appear in no remaining run."""
        if runs_to_revert := self.active_runs.intersection(run_nos):
            self._shift(
                runs_to_revert,
                -1,
                active_runs=sorted(self.active_runs - runs_to_revert),
            )

    def _shift(self, run_nos: set[int], sign: int, **metadata) -> None:
        delta = self._record.read_partitions(run_nos).select(
            "product_id",
            (sign * coalesce("total_quantity", lit(0))).alias("known_quantity"),
            (sign * isnull("total_quantity").cast("int")).alias("null_runs"),
            lit(sign).alias("runs"),
        )
        existing = self._summary.read().drop("total_quantity")
        merged = upsert_totals(existing, delta, ["product_id"], F.sum).filter(
            col("runs") > 0
        )
        total = when(col("null_runs") == 0, col("known_quantity"))
        self._summary.replace(merged.withColumn("total_quantity", total), metadata)


def product_run_withdrawal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: tuple[date, ...] = APPLIED_RUN_DATES,
    runs_to_revert: tuple[int, ...] = (2, 4),
) -> DataFrame:
    """Apply runs, roll back some by number, and return each product's total before and after."""
    sales = read_input(spark, data_dir, "product_sales")
    summary = ReversibleSummary(Store(spark, output_dir))
    for run_date in run_dates:
        summary.apply(sales, run_date)
    before = summary.totals().withColumnRenamed("total_quantity", "quantity_before")
    summary.withdraw(runs_to_revert)
    after = summary.totals().select(
        "product_id",
        lit(True).alias("kept"),
        col("total_quantity").alias("quantity_after"),
    )
    return before.join(after, "product_id", "left").fillna(False)
