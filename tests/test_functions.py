import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.casts import parse_date, parse_integer
from tallyhouse.functions.dates import (
    DateRange,
    arrived_between,
    days_late,
    run_window,
    to_contiguous_ranges,
)
from tallyhouse.functions.measures import count_distinct_days
from tests.support import INT_MAX, april, make_df, rows


def test_run_window_includes_both_bounds_and_excludes_nulls(spark):
    dates_df = make_df("d date", [(april(n),) for n in range(26, 30)] + [(None,)])
    assert rows(dates_df.filter(run_window(april(28)).holds("d"))) == [
        (april(27),),
        (april(28),),
    ]


def test_run_window_starts_at_previous_run_date():
    assert list(run_window(april(28), april(26))) == [april(26), april(27), april(28)]


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError):
        DateRange(april(2), april(1))


def test_groups_dates_into_contiguous_ranges():
    assert to_contiguous_ranges(map(april, [9, 1, 2, 3, 2, 5, 8])) == [
        DateRange(april(1), april(3)),
        DateRange(april(5), april(5)),
        DateRange(april(8), april(9)),
    ]


def test_midnight_belongs_to_the_new_day(spark):
    midnight = datetime(2023, 4, 29)
    arrivals_df = make_df(
        "d date, arrived_at timestamp_ntz",
        [(april(28), datetime(2023, 4, 28, 23, 59, 59, 999999)), (april(28), midnight)],
    )
    result_df = arrivals_df.select(
        days_late("d"), arrived_between(None, midnight), arrived_between(midnight, None)
    )
    assert rows(result_df) == [(0, True, False), (1, False, True)]


@pytest.mark.parametrize("length", [1, 64, 65, 200])
def test_distinct_day_count_is_exact_across_bitmask_words(spark, length):
    period = DateRange(april(1), date.fromordinal(april(1).toordinal() + length - 1))
    rng = random.Random(length)
    days_by_group = {
        0: [*period] * 2,
        1: [period.last],
        2: rng.choices([*period], k=50),
        3: [None],
    }
    input_df = make_df(
        "g int, d date", [(g, day) for g, days in days_by_group.items() for day in days]
    )
    result_df = input_df.groupBy("g").agg(count_distinct_days("d", period))
    assert rows(result_df) == [
        (g, len(set(days) - {None})) for g, days in days_by_group.items()
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_integers_are_parsed_strictly(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    expected = {
        "7": 7,
        "+007": 7,
        "-0": 0,
        str(INT_MAX): INT_MAX,
        str(-INT_MAX - 1): -INT_MAX - 1,
    }
    expected |= dict.fromkeys(
        ["", "+", " 7", "7\n", "7.0", "1e2", "7L", "٧", str(INT_MAX + 1)]
    )
    input_df = make_df("text string", [(text,) for text in expected])
    assert (
        dict(input_df.select("text", parse_integer(col("text"), "int")).collect())
        == expected
    )


def test_dates_are_parsed_strictly(spark):
    valid_dates = ["0001-01-01", "1582-10-10", "2024-02-29"]
    invalid_dates = [
        "0000-01-01",
        "2023-02-29",
        "2023-04",
        "2023-4-1",
        "2023-04-01\n",
        "",
    ]
    expected = {text: date.fromisoformat(text) for text in valid_dates} | dict.fromkeys(
        invalid_dates
    )
    input_df = make_df("text string", [(text,) for text in expected])
    assert dict(input_df.select("text", parse_date(col("text"))).collect()) == expected
