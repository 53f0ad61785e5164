"""Rep region history (SCD Type 2) and point-in-time attribution of sales to regions.

A validity period runs from ``valid_from`` to ``valid_to``, inclusive. Null bounds are open-ended.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tallyhouse.functions.dates import ONE_DAY, date_literal
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.merge import aggregate_totals
from tallyhouse.plans.sales.matching import sales_measures
from tallyhouse.plans.sales.summary import SALES_SUMMARY
from tallyhouse.sources.inputs import INPUT_COLUMNS, read_input
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table

# ``opened_on`` and ``closed_on`` are the dates of the snapshots that opened and closed the period.
REGION_HISTORY = TableSpec(
    "rep_region_history",
    f"{INPUT_COLUMNS['rep_region_history']}, opened_on date, closed_on date",
    key=("assignment_id",),
)
SALES_BY_REGION_THEN = replace(SALES_SUMMARY, name="sales_summary_as_of_region")


def merge_rep_snapshot(history: Table, reps: DataFrame, as_of: date) -> None:
    """Merge the rep snapshot for ``as_of`` into the region history in a single commit.

    Each rep's region is their lowest region id in the snapshot. Active periods that do not match
    it end the day before ``as_of``, and a new period is opened if none matches. Earlier dates,
    future periods and periods with a null rep id are unchanged. The merge is idempotent.
    """
    periods = history.read()
    snapshot = (
        reps.filter(all_not_null("id", "region_id"))
        .groupBy(col("id").alias("sales_rep_id"))
        .agg(F.min("region_id").alias("region_id"))
    )
    is_active = _in_validity_period(date_literal(as_of))
    matches_snapshot = coalesce(col("region_id") == col("current_region"), lit(False))
    should_close = is_active & isnotnull("sales_rep_id") & ~matches_snapshot
    joined = join_lookup(
        periods, snapshot.toDF("sales_rep_id", "current_region"), "sales_rep_id"
    )
    updated_periods = joined.withColumns(
        {
            "valid_to": when(should_close, date_literal(as_of - ONE_DAY)).otherwise(
                col("valid_to")
            ),
            "closed_on": when(should_close, date_literal(as_of)).otherwise(
                col("closed_on")
            ),
        }
    )
    active_assignments = periods.filter(is_active).select(snapshot.columns).distinct()
    new_periods = snapshot.join(
        active_assignments, snapshot.columns, "left_anti"
    ).withColumns(
        {
            "assignment_id": _generate_surrogate_keys(periods),
            "valid_from": date_literal(as_of),
            "opened_on": date_literal(as_of),
        }
    )
    history.replace(updated_periods.unionByName(new_periods, allowMissingColumns=True))


def rep_region_history_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2023, 7, 1),
) -> DataFrame:
    """Merge a rep snapshot into the region history and return each period with its change type.

    If the history table does not exist, it is initialized from the input history.
    """
    source_history = read_input(spark, data_dir, "rep_region_history")
    reps = read_input(spark, data_dir, "sales_reps")
    history = Store(spark, output_dir).table(REGION_HISTORY)
    history.create_as(
        source_history.withColumns({"opened_on": lit(None), "closed_on": lit(None)})
    )
    merge_rep_snapshot(history, reps, run_date)

    is_new = col("opened_on").eqNullSafe(date_literal(run_date))
    change_kind = when(col("closed_on") == date_literal(run_date), "closed").when(
        is_new, "opened"
    )
    return history.read().select(
        when(~is_new, col("assignment_id")).alias("source_assignment_id"),
        *source_history.columns[1:],
        change_kind.otherwise("kept").alias("change_kind"),
    )


def sales_summary_as_of_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by rep and by the rep's region as of each transaction date.

    Where periods overlap, the highest assignment id takes precedence. A sale is dropped if no
    period covers it or that period's region is unknown. Sales are pre-aggregated by rep and day,
    and overlaps are resolved beforehand, so both sides of the join have at most one row per rep
    and date.
    """
    daily_totals = (
        read_input(spark, data_dir, "rep_transactions")
        .filter(all_not_null("sales_rep_id", "transaction_date"))
        .groupBy("sales_rep_id", "transaction_date")
        .agg(*sales_measures())
    )
    intervals = _build_region_intervals(
        read_input(spark, data_dir, "rep_region_history")
    )
    # Intervals grow with the number of reps, so use a shuffle hash join: each task holds only its
    # own partition. The daily totals need no sort and end up partitioned by rep for aggregation.
    attributed_sales = (
        daily_totals.join(intervals.hint("shuffle_hash"), "sales_rep_id")
        .filter(isnull("since") | (col("transaction_date") >= col("since")))
        .filter(isnull("until") | (col("transaction_date") < col("until")))
        .drop("since", "until")
    )
    totals = aggregate_totals(
        attributed_sales.drop("transaction_date"), SALES_BY_REGION_THEN.key, F.sum
    )
    region_ids = read_input(spark, data_dir, "sales_regions").select(
        col("id").alias("region_id")
    )
    summary = Store(spark, output_dir).table(SALES_BY_REGION_THEN)
    summary.rebuild(totals.join(region_ids.distinct(), "region_id"))
    return summary.read()


def _build_region_intervals(periods: DataFrame) -> DataFrame:
    """Split each rep's periods into non-overlapping intervals, each with its effective region.

    Intervals are half-open, ``[since, until)``, and null bounds are open-ended. The region can
    change only when a period starts or the day after one ends, so only those dates are evaluated.
    """
    day_after_end = coalesce(date_add("valid_to", 1), "valid_from")
    boundaries = (
        periods.filter(all_not_null("sales_rep_id"))
        .select(
            "sales_rep_id", explode(array("valid_from", day_after_end)).alias("since")
        )
        .distinct()
    )
    is_active = when(isnull("since"), isnull("valid_from")).otherwise(
        _in_validity_period(col("since"))
    )
    next_start = lead("since").over(Window.partitionBy("sales_rep_id").orderBy("since"))
    # Filter out null-region intervals last, since they still mark the end of the previous interval.
    return (
        join_lookup(periods, boundaries, "sales_rep_id", "inner")
        .groupBy(boundaries.columns)
        .agg(
            max_by("region_id", when(is_active, col("assignment_id"))).alias(
                "region_id"
            )
        )
        .withColumn("until", next_start)
        .filter(all_not_null("region_id"))
    )


def _in_validity_period(date_col: Column) -> Column:
    return date_col.between(
        coalesce("valid_from", date_col), coalesce("valid_to", date_col)
    )


def _generate_surrogate_keys(periods: DataFrame) -> Column:
    """Generate a unique id per rep, greater than every existing assignment id.

    Hash buckets are numbered in parallel, and their ids are interleaved to avoid collisions.
    """
    num_buckets = int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64("sales_rep_id"), lit(num_buckets))
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy("sales_rep_id"))
        .cast("bigint")
        - 1
    )
    max_id = periods.agg(F.max("assignment_id")).first()[0] or 0
    return max_id + 1 + bucket + num_buckets * row_index
