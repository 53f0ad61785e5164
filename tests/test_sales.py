from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from tallyhouse.functions.dates import DateRange
from tallyhouse.plans.sales import (
    rep_region_history_update,
    sale_amount_quantiles_approx,
)
from tallyhouse.plans.sales.matching import SalesTeam
from tallyhouse.plans.sales.reports import SALES_REP_REPORT, create_rep_report
from tallyhouse.plans.sales.restart import SalesRun
from tallyhouse.plans.sales.summary import (
    SALES_COUNTED_ONCE,
    SALES_SUMMARY,
    add_sales_run,
    add_missing_days,
)
from tests.support import april, make_df, money, rows, run_sql, write_inputs

NOW = datetime(2023, 4, 28)


def make_sales_team(*reps: tuple) -> SalesTeam:
    return SalesTeam(
        make_df("sales_reps", reps),
        make_df("sales_regions", [(10, "North"), (20, None)]),
    )


@pytest.fixture
def team(spark):
    return make_sales_team((1, "Ann", 10), (2, "no region", None), (3, "no sales", 10))


@pytest.fixture
def transactions(spark):
    sales = [
        (1, 1, money(10)),
        (2, 1, None),
        (3, 2, money(1)),
        (4, 9, money(1)),
        (5, None, None),
    ]
    return make_df("rep_transactions", [(*row, april(28), NOW) for row in sales])


def test_summary_counts_ids_and_report_counts_non_null_amounts(
    store, transactions, team
):
    add_sales_run(store.table(SALES_SUMMARY), transactions, team, april(28))
    create_rep_report(store, transactions, team)
    assert rows(store.table(SALES_SUMMARY).read()) == [(1, 10, 2, money(10))]
    assert rows(store.table(SALES_REP_REPORT).read()) == [
        (1, "Ann", "North", money(10), 1)
    ]
    assert store.staging.children() == []


def test_existing_report_is_not_overwritten(store, transactions, team):
    create_rep_report(store, transactions, team)
    create_rep_report(store, transactions, make_sales_team((1, "renamed", 20)))
    assert store.table(SALES_REP_REPORT).read().first().name == "Ann"


def test_rep_region_change_adds_second_summary_row(store, transactions, team):
    summary = store.table(SALES_SUMMARY)
    add_sales_run(summary, transactions, team, april(28))
    add_sales_run(summary, transactions, make_sales_team((1, "Ann", 20)), april(29))
    assert rows(summary.read()) == [(1, 10, 2, money(10)), (1, 20, 2, money(10))]


def test_retry_ignores_staged_data_from_interrupted_run(store, transactions, team):
    SalesRun(store, april(28)).stage(transactions.union(transactions), team)
    assert store.table(SALES_SUMMARY).read().isEmpty()
    assert store.staging.children()
    SalesRun(store, april(28)).run(transactions, team)
    assert rows(store.table(SALES_SUMMARY).read()) == [(1, 10, 2, money(10))]
    assert store.staging.children() == []


def test_retry_of_published_run_only_cleans_up_its_staged_data(
    store, transactions, team
):
    interrupted_run = SalesRun(store, april(28))
    interrupted_run.publish(interrupted_run.stage(transactions, team))
    other_staged = SalesRun(store, april(29)).stage(transactions, team)
    SalesRun(store, april(28)).run(transactions, team)
    assert rows(store.table(SALES_SUMMARY).read()) == [(1, 10, 2, money(10))]
    assert len(store.staging.children()) == 1 and other_staged.count() == 1


def test_backfill_commits_processed_days_and_totals_atomically(
    store, stop_once, transactions, team
):
    stop_once(SALES_COUNTED_ONCE.name)
    date_range = DateRange(april(27), april(28))
    with pytest.raises(OSError, match="stopped"):
        add_missing_days(
            store.ensure(SALES_COUNTED_ONCE), transactions, team, date_range
        )
    summary = store.table(SALES_COUNTED_ONCE)
    assert summary.notes == {}
    for days in (date_range, date_range, DateRange(april(26), april(29))):
        add_missing_days(summary, transactions, team, days)
    assert rows(summary.read()) == [(1, 10, 2, money(10), 1)]
    assert len(summary.notes["days_added"]) == 4


def test_amount_percentiles_are_within_half_a_percentile(spark, larger_sample_dir):
    reference_sql = """
        SELECT region_id, list(amount ORDER BY amount)
        FROM rep_transactions
        JOIN (SELECT DISTINCT id AS sales_rep_id, region_id FROM sales_reps) USING (sales_rep_id)
        WHERE amount IS NOT NULL AND region_id IN (SELECT id FROM sales_regions)
        GROUP BY region_id
    """
    by_region = dict(run_sql(larger_sample_dir, reference_sql).fetchall())
    actual = rows(sale_amount_quantiles_approx(spark, larger_sample_dir))
    assert [row[:2] for row in actual] == [
        (r, p) for r in sorted(by_region) for p in (50, 90, 99)
    ]
    for region, percentile, count, amount in actual:
        amounts = by_region[region]
        assert count == len(amounts) and amount in amounts
        assert bisect_left(amounts, amount) <= (percentile + 0.5) / 100 * count
        assert bisect_right(amounts, amount) >= (percentile - 0.5) / 100 * count


def test_region_history_update_closes_and_opens_periods_idempotently(
    spark, store, tmp_path
):
    periods = [
        (-4, 1, 10, None, None),
        (7, 2, 10, april(1), None),
        (9, 2, 30, april(20), None),
    ]
    reps = [
        (1, "Ann", 20),
        (1, "Ann", 10),
        (2, "Bo", 20),
        *((n, "new", 10) for n in range(3, 40)),
    ]
    data_dir = write_inputs(
        tmp_path / "in", rep_region_history=periods, sales_reps=reps
    )
    states = []
    for _ in range(2):
        actual = rep_region_history_update(spark, data_dir, store.root.uri, april(10))
        states.append(rows(store.read("rep_region_history")))
    assert rows(actual.filter("sales_rep_id < 3")) == [
        (*periods[0], "kept"),
        (7, 2, 10, april(1), april(9), "closed"),
        (*periods[2], "kept"),
        (None, 2, 20, april(10), None, "opened"),
    ]
    assert (
        states[0] == states[1]
        and len({row[0] for row in states[0] if row[0] > 9}) == 38
    )
