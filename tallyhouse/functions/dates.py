"""Date ranges, run windows and arrival times."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, lit, trunc

ONE_DAY = timedelta(days=1)


def date_literal(value: date) -> Column:
    """Return a date literal."""
    return lit(value.isoformat()).cast("date")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class DateRange:
    """A range of dates from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"the range ends on {self.last}, before its start on {self.first}"
            )

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + offset * ONE_DAY for offset in range(len(self)))

    def holds(self, column: str) -> Column:
        """Check whether a date is within the range. Null dates never match."""
        return col(column).between(date_literal(self.first), date_literal(self.last))

    def day_number(self, column: Column | str) -> Column:
        """Return a date's zero-based offset in days from the start of the range."""
        return datediff(column, date_literal(self.first))

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Build a date spine with one row per day in the range."""
        offsets_df = spark.range(len(self), numPartitions=1)
        return offsets_df.select(
            date_add(date_literal(self.first), col("id").cast("int")).alias(column)
        )


def run_window(run_date: date, previous_run_date: date | None = None) -> DateRange:
    """Return the dates a run reads, from the previous run (default: the day before) to its own.

    Both bounds are inclusive, so consecutive runs overlap by one day.
    """
    return DateRange(previous_run_date or run_date - ONE_DAY, run_date)


def build_run_windows(
    run_dates: DateRange, previous_run_date: date | None = None
) -> list[DateRange]:
    """Build one window per daily run, with the first run following ``previous_run_date``."""
    first_date, *remaining_dates = run_dates
    return [
        run_window(first_date, previous_run_date),
        *map(run_window, remaining_dates),
    ]


def to_contiguous_ranges(dates: Iterable[date]) -> list[DateRange]:
    """Collapse dates into the fewest ranges that cover them exactly, in ascending order."""
    date_set = set(dates)
    starts = sorted(day for day in date_set if day - ONE_DAY not in date_set)
    ends = sorted(day for day in date_set if day + ONE_DAY not in date_set)
    return [DateRange(first, last) for first, last in zip(starts, ends)]


def is_in_dates(value: Column, dates: Iterable[date]) -> Column:
    """Check whether a date is in ``dates``."""
    return value.isin([date_literal(day) for day in dates])


def month_start(column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def arrived_before(cutoff: datetime) -> Column:
    """Check whether a row's arrival time is before ``cutoff``."""
    return col("arrived_at") < timestamp_ntz_literal(cutoff)


def arrived_between(start: datetime | None, end: datetime | None) -> Column:
    """Check whether a row's arrival time is in ``[start, end)``. ``None`` means unbounded."""
    after_start = lit(True) if start is None else ~arrived_before(start)
    return after_start if end is None else after_start & arrived_before(end)


def days_late(date_column: str) -> Column:
    """Return calendar days from a row's event date to its arrival; negative if future-dated."""
    return datediff(col("arrived_at").cast("date"), date_column)
