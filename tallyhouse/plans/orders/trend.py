"""Daily revenue trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from tallyhouse.functions.dates import DateRange, month_start
from tallyhouse.functions.measures import cast_money_total
from tallyhouse.plans.defaults import REPORTING_PERIOD
from tallyhouse.plans.orders.summary import aggregate_orders_by_date
from tallyhouse.sources.inputs import read_input


def orders_revenue_trend(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_PERIOD
) -> DataFrame:
    """Return rolling 7-day, month-to-date and week-on-week revenue for every day in ``period``."""
    orders = read_input(spark, data_dir, "customer_orders").filter(
        period.holds("order_date")
    )
    daily_totals = (
        period.calendar(spark, "summary_date")
        .join(aggregate_orders_by_date(orders), "summary_date", "left")
        .fillna(0)
    )
    # The window functions process only one row per day, regardless of order volume.
    date_window = Window.orderBy("summary_date")
    month_window = date_window.partitionBy(month_start("summary_date"))
    revenue = col("total_revenue")
    return daily_totals.withColumns(
        {
            "revenue_7d": cast_money_total(
                F.sum(revenue).over(date_window.rowsBetween(-6, 0))
            ),
            "revenue_month_to_date": cast_money_total(
                F.sum(revenue).over(month_window)
            ),
            "change_on_week": cast_money_total(
                revenue - lag(revenue, 7).over(date_window)
            ),
        }
    )
