"""Forecast daily visitors per store and cluster stores by weekly seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    try_divide,
    unix_date,
    when,
)

from tallyhouse.functions.dates import DateRange
from tallyhouse.operators.clustering import assign_clusters
from tallyhouse.plans.defaults import REPORTING_PERIOD
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

CLUSTER_PROFILES = TableSpec(
    "cluster_profiles",
    "cluster_no int, store_count bigint, "
    + ", ".join(f"{name} double" for name in WEEKDAYS),
    key=("cluster_no",),
)

# Readings that are negative or above this limit come from faulty counters.
MAX_PLAUSIBLE_COUNT = 100_000

# Cap training values at this multiple of the weekday median to limit the influence of outliers.
_SPIKE_LIMIT = 2.0
# Ignore trends within this many standard errors of zero; shrinkage decreases gradually beyond that.
_TREND_SIGNIFICANCE_THRESHOLD = 2.0
# Minimum number of training days a store needs before a trend is fitted.
_MIN_TREND_DAYS = 21


def aggregate_daily_visitors(visits_df: DataFrame, period: DateRange) -> DataFrame:
    """Sum the plausible readings in ``period`` into ``visitors`` per store and date."""
    is_plausible = col("visitor_count").between(0, MAX_PLAUSIBLE_COUNT)
    return (
        visits_df.filter(
            period.holds("visit_date") & isnotnull("store_id") & is_plausible
        )
        .groupBy("store_id", "visit_date")
        .agg(F.sum("visitor_count").alias("visitors"))
    )


def with_forecast(daily_df: DataFrame, is_training: Column) -> DataFrame:
    """Add a ``forecast`` column to the output of ``aggregate_daily_visitors``.

    The model is fitted only on rows where ``is_training`` is true. Each forecast is the store's
    weekday mean, adjusted by the store's relative trend. The trend is fitted by least squares and
    shrunk according to its uncertainty, so stores with noisy or short histories fall back to their
    weekday means. Windows contain one row per day, regardless of the number of readings.
    """
    store_window = Window.partitionBy("store_id")
    weekday_window = Window.partitionBy("store_id", F.weekday("visit_date"))
    outlier_cap = _SPIKE_LIMIT * median(when(is_training, col("visitors"))).over(
        weekday_window
    )
    capped_df = daily_df.repartition("store_id").withColumn(
        "learnt", when(is_training, least("visitors", outlier_cap))
    )
    epoch_day = unix_date("visit_date")
    target = col("learnt")
    centered_df = capped_df.withColumns(
        {
            "level": avg(target).over(weekday_window),
            "age": epoch_day - avg(when(is_training, epoch_day)).over(weekday_window),
        }
    )
    level = col("level")
    regressor = level * col("age")
    residual = target - level
    fitted_df = centered_df.withColumns(
        {
            "days": count(target).over(store_window),
            "store_mean": avg(target).over(store_window),
            "xx": F.sum(when(is_training, regressor * regressor)).over(store_window),
            "xy": F.sum(regressor * residual).over(store_window),
            "yy": F.sum(residual * residual).over(store_window),
        }
    )
    slope = try_divide("xy", "xx")
    explained_ss = slope * col("xy")
    residual_variance = try_divide(
        col("yy") - explained_ss, col("days") - len(WEEKDAYS) - 1
    )
    shrinkage_factor = greatest(
        1
        - try_divide(
            _TREND_SIGNIFICANCE_THRESHOLD**2 * residual_variance, explained_ss
        ),
        lit(0.0),
    )
    trend = coalesce(
        when(col("days") >= _MIN_TREND_DAYS, shrinkage_factor * slope), lit(0.0)
    )
    forecast = greatest(coalesce(level + trend * regressor, "store_mean"), lit(0.0))
    return fitted_df.filter(col("days") > 0).select(
        *daily_df.columns, forecast.alias("forecast")
    )


def build_weekday_profiles(daily_df: DataFrame) -> DataFrame:
    """Return mean visitors per weekday, normalized to sum to 1, for stores with all seven days."""
    weekday = F.weekday("visit_date")
    means_df = daily_df.groupBy("store_id").agg(
        *(
            avg(when(weekday == index, col("visitors"))).alias(name)
            for index, name in enumerate(WEEKDAYS)
        )
    )
    weekly_total = sum(map(col, WEEKDAYS))
    return means_df.filter(weekly_total > 0).withColumns(
        {name: col(name) / weekly_total for name in WEEKDAYS}
    )


def store_visitors_forecast(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = REPORTING_PERIOD,
    horizon: int = 14,
) -> DataFrame:
    """Return forecasts and actuals for a period's last ``horizon`` days, trained on prior days."""
    daily_df = aggregate_daily_visitors(
        read_input(spark, data_dir, "daily_visits"), period
    )
    is_training = period.day_number("visit_date") < len(period) - horizon
    return (
        with_forecast(daily_df, is_training)
        .filter(~is_training)
        .withColumnRenamed("visitors", "actual")
    )


def store_weekday_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: DateRange = REPORTING_PERIOD,
    num_clusters: int = 4,
) -> DataFrame:
    """Cluster stores by normalized weekday profile, and save each cluster's mean profile."""
    profiles_df = build_weekday_profiles(
        aggregate_daily_visitors(read_input(spark, data_dir, "daily_visits"), period)
    )
    clustered_df = assign_clusters(profiles_df, WEEKDAYS, num_clusters)
    centroids_df = clustered_df.groupBy("cluster_no").agg(
        count("*").alias("store_count"), *(avg(name).alias(name) for name in WEEKDAYS)
    )
    Store(spark, output_dir).table(CLUSTER_PROFILES).rebuild(centroids_df)
    weekend_share = col("saturday") + col("sunday")
    return clustered_df.select(
        "store_id", weekend_share.alias("weekend_share"), "cluster_no", "distance"
    )
