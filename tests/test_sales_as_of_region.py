"""Tests for attributing sales to the rep's region as of the transaction date."""

from datetime import date, datetime

import pytest

from tallyhouse.plans.sales import sales_summary_as_of_region
from tallyhouse.sources.tables import Table
from tests.support import INT_MAX, april, money, get_physical_plan, rows, write_inputs

NOW = datetime(2023, 4, 28)
REGIONS = [(10, "North"), (10, "North"), (20, None), (None, "no id")]


@pytest.fixture(params=["10m", -1], ids=["broadcast", "salted"])
def summarize(request, spark, setting, tmp_path):
    setting("spark.sql.autoBroadcastJoinThreshold", request.param)

    def run(periods: list[tuple], sales: list[tuple]) -> list[tuple]:
        data_dir = write_inputs(
            tmp_path,
            rep_region_history=periods,
            rep_transactions=[(*sale, NOW) for sale in sales],
            sales_regions=REGIONS,
        )
        return rows(sales_summary_as_of_region(spark, data_dir))

    return run


def test_latest_entry_takes_precedence_when_periods_overlap(summarize):
    periods = [
        (1, 1, 10, april(2), april(9)),
        (2, 1, 20, april(3), april(5)),
        (3, 1, None, april(5), april(5)),
        (4, 1, 99, april(7), april(7)),
        (5, 1, 20, april(9), april(8)),
        (0, 1, 20, april(11), None),
    ]
    # Each day's amount is a distinct power of two, so a total identifies the days it includes.
    sales = [(n, 1, money(2**n), april(n)) for n in range(1, 13)]
    assert summarize(periods, sales) == [
        (1, 10, 4, money(2**2 + 2**6 + 2**8 + 2**9)),
        (1, 20, 4, money(2**3 + 2**4 + 2**11 + 2**12)),
    ]


def test_handles_open_ended_periods_and_extreme_dates(summarize):
    # Some databases export an infinite date as the maximum epoch day.
    periods = [
        (1, 1, 10, None, None),
        (2, 1, 20, april(2), date.max),
        (3, 2, 10, None, INT_MAX),
        (4, 2, 20, None, april(1)),
    ]
    dates = (-INT_MAX, date.min, april(1), date.max, INT_MAX)
    sales = [(1, rep, money(1), sale_date) for rep in (1, 2) for sale_date in dates]
    assert summarize(periods, sales) == [
        (1, 10, 4, money(4)),
        (1, 20, 1, money(1)),
        (2, 10, 2, money(2)),
        (2, 20, 3, money(3)),
    ]


def test_handles_nulls_and_duplicate_rows(summarize):
    periods = [
        (1, 1, 10, None, None),
        (2, 2, 20, None, None),
        (3, None, 10, None, None),
    ]
    null_id_periods = [(None, 1, 20, april(1), None), (None, 3, 20, None, None)]
    sales = [
        (1, 1, money(1), april(1)),
        (None, 1, money(2), april(1)),
        (2, 1, money(4), None),
        (3, None, money(8), april(1)),
        (None, 2, None, april(1)),
        (4, 3, money(16), april(1)),
        (5, 4, money(32), april(1)),
    ]
    expected = [(1, 10, 2, money(6)), (2, 20, 0, None)]
    assert summarize(2 * periods + null_id_periods, 2 * sales) == expected


def test_summary_is_empty_without_periods_or_without_sales(summarize):
    assert summarize([], [(1, 1, money(1), april(1))]) == []
    assert summarize([(1, 1, 10, None, None)], []) == []


def test_daily_totals_are_shuffled_only_twice_and_never_broadcast(
    summarize, setting, monkeypatch
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    original_rebuild, plans = Table.rebuild, []

    def capture_plan(table: Table, summary) -> None:
        plans.append(get_physical_plan(summary))
        original_rebuild(table, summary)

    monkeypatch.setattr(Table, "rebuild", capture_plan)
    summarize([(1, 1, 10, None, None)], [(1, 1, money(1), april(1))])
    final_agg_subplan = plans[0].partition("functions=[sum(num_transactions")[2]
    operators, scan, _ = final_agg_subplan.partition("rep_transactions.parquet")
    assert scan and operators.count("Exchange") == 2
    assert "Broadcast" not in operators
    assert "Aggregate" in operators.rpartition("Exchange")[2]
