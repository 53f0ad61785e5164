"""Reports on weekly visits and reporting gaps per store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    lag,
    lead,
    size,
    when,
)

from tallyhouse.functions.dates import ONE_DAY, DateRange, date_literal
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.plans.defaults import REPORTING_PERIOD
from tallyhouse.sources.inputs import read_input


def store_weekly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors, busiest day and week-over-week change per store and Monday-based week."""
    weekday = F.weekday("visit_date")
    week_start = col("week_start")
    day_totals = [
        F.sum(when(weekday == index, col("visitor_count"))) for index in range(7)
    ]
    weekly_df = (
        read_input(spark, data_dir, "daily_visits")
        .filter(all_not_null("store_id", "visit_date", "visitor_count"))
        .groupBy("store_id", date_sub("visit_date", weekday).alias("week_start"))
        .agg(
            count("*").alias("total_visits"),
            F.sum("visitor_count").alias("visitors"),
            array(*day_totals).alias("days"),
        )
    )
    busiest_weekday = array_position("days", array_max("days")).cast("int") - 1
    store_window = Window.partitionBy("store_id").orderBy(week_start)
    is_consecutive = lag(week_start).over(store_window) == date_sub(week_start, 7)
    change = when(is_consecutive, col("visitors") - lag("visitors").over(store_window))
    return weekly_df.select(
        "store_id",
        week_start,
        size(array_compact("days")).alias("days_reported"),
        "total_visits",
        "visitors",
        date_add(week_start, busiest_weekday).alias("busiest_date"),
        change.alias("change_on_week"),
    )


def store_reporting_gaps(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Find date ranges with no visit rows after each store's first report in ``period``."""
    reports_df = (
        read_input(spark, data_dir, "daily_visits")
        .filter(period.holds("visit_date") & isnotnull("store_id"))
        .select("store_id", "visit_date")
        .distinct()
    )
    store_window = Window.partitionBy("store_id").orderBy("visit_date")
    next_report_date = coalesce(
        lead("visit_date").over(store_window), date_literal(period.last + ONE_DAY)
    )
    gaps_df = reports_df.select(
        "store_id",
        date_add("visit_date", 1).alias("gap_start"),
        date_sub(next_report_date, 1).alias("gap_end"),
    )
    return gaps_df.filter(col("gap_start") <= col("gap_end")).withColumns(
        {
            "missing_days": datediff("gap_end", "gap_start") + 1,
            "still_open": col("gap_end") == date_literal(period.last),
        }
    )
