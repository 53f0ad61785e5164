"""Per-store totals from streams of visitor counter readings."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, struct, when

from tallyhouse.functions.dates import days_late
from tallyhouse.operators.merge import upsert_totals
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.plans.visits.lines import BAD_VISIT_LINES, parse_visit_lines
from tallyhouse.plans.visits.summary import DAILY_VISITS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tallyhouse.streaming.batches import MicroBatch
from tallyhouse.streaming.replay import replay_input

LATEST_STORE_DAY = TableSpec(
    "latest_store_day",
    "store_id bigint, visit_date date, total_visits bigint, store_visitor_count bigint",
    key=("store_id",),
)
INGESTED_STORE_DAYS = TableSpec(
    "ingested_store_days",
    f"{LATEST_STORE_DAY.columns}, visits_with_count bigint",
    key=("store_id", "visit_date"),
    partition_by="visit_date",
)
# Change log of lines that had their visit's lowest line_no on arrival, with the replaced reading.
INGESTED_VISITS = TableSpec(
    "ingested_visits",
    f"line_no bigint, {DAILY_VISITS.columns},"
    " replaced struct<store_id: bigint, visit_date: date, visitor_count: int>",
    key=("line_no",),
)
REJECTED_VISIT_LINES = replace(BAD_VISIT_LINES, name="uningested_visit_lines")


def take_visits(batch: MicroBatch) -> None:
    """Upsert the totals for each store's latest visit date.

    A newer date replaces the totals, the same date adds to them, and an older date is ignored.
    Readings dated after their arrival are dropped as clock errors that would mask all valid dates.
    """
    valid_df = batch.rows.filter(isnotnull("store_id") & (days_late("visit_date") >= 0))
    existing_df = batch.store.ensure(LATEST_STORE_DAY).read()
    daily_totals_df = upsert_totals(
        existing_df, _to_summary_deltas(valid_df), ["store_id", "visit_date"], F.sum
    )
    batch.replace(
        LATEST_STORE_DAY,
        first_per_group(daily_totals_df, ["store_id"], [desc("visit_date")]),
    )


def take_visit_lines(batch: MicroBatch) -> None:
    """Quarantine invalid lines, deduplicate visits, and aggregate by store and date.

    Each visit keeps its lowest ``line_no``. If a lower one arrives later, it replaces the stored
    line and the totals for both lines' dates are corrected.
    """
    lines_df = parse_visit_lines(
        batch.rows, required=("visit_id", "store_id", "visit_date")
    )
    with batch.store.staged(lines_df) as parsed_df:
        batch.append_to(REJECTED_VISIT_LINES, parsed_df.filter(isnotnull("cause")))
        valid_df = parsed_df.filter(isnull("cause"))
        existing_df = batch.store.ensure(INGESTED_VISITS).read_near(
            valid_df.select("visit_id")
        )
        inserted_df = batch.append_to(
            INGESTED_VISITS, _get_earliest_new_lines(valid_df, existing_df)
        ).read_last_write()
    replaced_df = inserted_df.filter(isnotnull("replaced")).select("replaced.*")
    delta_df = _to_signed_deltas(inserted_df, 1).union(
        _to_signed_deltas(replaced_df, -1)
    )
    batch.add_to(
        INGESTED_STORE_DAYS, delta_df, _net_total, kept=col("total_visits") > 0
    )


def _get_earliest_new_lines(lines_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each visit's lowest-numbered line, unless an equal or lower one is already stored.

    Duplicates are combined map-side before the shuffle.
    """
    reading = struct("store_id", "visit_date", "visitor_count")
    line = struct("line_no", reading.alias("reading"))
    candidates_df = lines_df.select("visit_id", line.alias("new"))
    return (
        candidates_df.unionByName(
            existing_df.select("visit_id", line.alias("old")), allowMissingColumns=True
        )
        .groupBy("visit_id")
        .agg(F.min("new").alias("new"), F.min("old").alias("old"))
        .filter(isnull("old") | (col("new.line_no") < col("old.line_no")))
        .select(
            "visit_id",
            "new.line_no",
            "new.reading.*",
            col("old.reading").alias("replaced"),
        )
    )


def _to_signed_deltas(visits_df: DataFrame, sign: int) -> DataFrame:
    visitor_count = col("visitor_count").cast("bigint")
    return visits_df.select(
        "store_id",
        "visit_date",
        lit(sign).alias("total_visits"),
        (sign * visitor_count).alias("store_visitor_count"),
        (sign * visitor_count.isNotNull().cast("int")).alias("visits_with_count"),
    )


def _net_total(measure: str) -> Column:
    """Sum a measure. The visitor total reverts to null once all non-null counts are retracted."""
    has_value = (
        F.sum("visits_with_count") > 0
        if measure == "store_visitor_count"
        else lit(True)
    )
    return when(has_value, F.sum(measure))


def _to_summary_deltas(visits_df: DataFrame) -> DataFrame:
    """Convert each visit to a delta for its store's daily totals."""
    return visits_df.select(
        "store_id",
        "visit_date",
        lit(1).alias("total_visits"),
        col("visitor_count").alias("store_visitor_count"),
    )


def stream_store_latest_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Maintain the totals for each store's latest date from a stream of visits."""
    store = Store(spark, output_dir)
    stream_name = "stream_store_latest_day"
    replay_input(data_dir, "daily_visits", take_visits, store, stream_name, deliveries)
    return store.ensure(LATEST_STORE_DAY).read()


def stream_visit_lines_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Ingest raw CSV lines continuously into totals per store and day, counting each visit once."""
    store = Store(spark, output_dir)
    stream_name = "stream_visit_lines_ingest"
    replay_input(
        data_dir,
        "visit_lines",
        take_visit_lines,
        store,
        stream_name,
        deliveries,
        "line_no",
    )
    return store.ensure(INGESTED_STORE_DAYS).read().drop("visits_with_count")
