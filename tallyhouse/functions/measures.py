"""Aggregates and monetary arithmetic shared by the summary tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    count,
    floor,
    lit,
    pmod,
    when,
)

from tallyhouse.functions.dates import DateRange

_WORD_BITS = 64


def cast_money_total(amount: Column) -> Column:
    """Cast an amount widened by arithmetic back to the decimal type used for stored totals."""
    return amount.cast("decimal(28,2)")


def strict_sum(column: str) -> Column:
    """Sum a column, returning null if any value is null. The built-in ``sum`` skips nulls."""
    return when(count(column) == count("*"), F.sum(column))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def count_distinct_days(column: Column | str, date_range: DateRange) -> Column:
    """Return the exact count of distinct dates, all of which must be within ``date_range``.

    Each day is one bit in a fixed-size bitmap. Unlike ``count_distinct``, this needs no extra
    shuffle, so each task emits a single partial aggregate per group.
    """
    day_offset = date_range.day_number(column)
    word_index = floor(day_offset / _WORD_BITS)
    day_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(day_offset, _WORD_BITS)
    )
    masks = [
        bit_or(when(word_index == index, day_bit).otherwise(0))
        for index in range((len(date_range) - 1) // _WORD_BITS + 1)
    ]
    return sum(bit_count(mask) for mask in masks)
