"""Assignment of rows to daily runs, using a two-day window that slides by one day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, date_add, explode, isnotnull

from tallyhouse.functions.dates import ONE_DAY, DateRange


def with_run_dates(
    df: DataFrame, date_col: str, runs: DateRange | None = None
) -> DataFrame:
    """Explode each row into one row per ``run_date`` that reads it: its own date and the next day.

    Rows with a null date are dropped. Grouping the result by ``run_date`` gives the deltas of all
    ``runs`` in a single scan.
    """
    run_dates = explode(array(date_col, date_add(date_col, 1)))
    if runs is None:
        return df.filter(isnotnull(date_col)).withColumn("run_date", run_dates)
    filtered = df.filter(DateRange(runs.first - ONE_DAY, runs.last).holds(date_col))
    return filtered.withColumn("run_date", run_dates).filter(runs.holds("run_date"))
