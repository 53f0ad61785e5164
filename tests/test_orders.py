from datetime import datetime

import pytest

from tallyhouse.functions.dates import DateRange
from tallyhouse.plans.orders import corrections, orders_summary_replay
from tallyhouse.plans.orders.summary import (
    ORDERS_BY_DAY,
    ORDERS_SUMMARY,
    add_orders_run,
    aggregate_orders_by_date,
    refresh_order_day,
)
from tests.support import april, make_df, money, rows, write_inputs

EARLY = datetime(2023, 4, 30)
LATE = datetime(2023, 5, 20)
ORDERS = [
    (1, april(26), money(1), EARLY),
    (2, april(27), money(10), EARLY),
    (2, april(27), money(10), EARLY),
    (None, april(28), None, EARLY),
    (4, april(29), money(-5), EARLY),
    (5, None, money(100), EARLY),
]


def test_replay_matches_sequential_daily_runs(spark, store, tmp_path):
    run_dates = DateRange(april(27), april(29))
    summary = store.ensure(ORDERS_SUMMARY)
    for run_date in run_dates:
        add_orders_run(summary, make_df("customer_orders", ORDERS), run_date)
    assert rows(summary.read()) == [
        (april(26), 1, money(1)),
        (april(27), 4, money(40)),
        (april(28), 2, None),
        (april(29), 1, money(-5)),
    ]
    data_dir = write_inputs(tmp_path / "in", customer_orders=ORDERS)
    assert rows(orders_summary_replay(spark, data_dir, runs=run_dates)) == rows(
        summary.read()
    )


def test_rerun_is_idempotent_only_with_run_id(store):
    summary = store.ensure(ORDERS_SUMMARY)
    orders = make_df("customer_orders", ORDERS[:1])
    for run_id in (None, None, "same", "same"):
        add_orders_run(
            summary, orders, april(30), previous_run_date=april(20), run_id=run_id
        )
    assert rows(summary.read()) == [(april(26), 3, money(3))]


def test_refresh_is_idempotent_and_removes_days_without_orders(store):
    summary = store.table(ORDERS_BY_DAY)
    summary.create_as(aggregate_orders_by_date(make_df("customer_orders", ORDERS)))
    latest = make_df(
        "customer_orders",
        [(6, april(26), money(2), LATE), (7, april(29), money(2), LATE)],
    )
    for day in (26, 27, 26):
        refresh_order_day(summary, latest, april(day))
    assert rows(summary.read()) == [
        (april(26), 1, money(2)),
        (april(28), 1, None),
        (april(29), 1, money(-5)),
    ]


MAY_FIRST = datetime(2023, 5, 1).date()
FIRST_LOAD = [
    (1, april(1), money(5), EARLY),
    (2, april(2), money(7), LATE),
    (3, None, None, EARLY),
]
SECOND_LOAD = [
    (1, MAY_FIRST, money(6), LATE),
    (2, MAY_FIRST, money(99), EARLY),
    (3, MAY_FIRST, None, EARLY),
    (None, april(2), money(1), LATE),
]


@pytest.mark.parametrize(
    "stop_before", [None, "current_orders", "current_orders_summary"]
)
def test_upsert_moves_corrected_order_to_new_date_even_on_retry(
    store, stop_once, stop_before
):
    corrections.upsert_orders(store, make_df("customer_orders", FIRST_LOAD), "first")
    updates = make_df("customer_orders", SECOND_LOAD)
    if stop_before:
        stop_once(stop_before)
        with pytest.raises(OSError, match="stopped"):
            corrections.upsert_orders(store, updates, "second")
    corrections.upsert_orders(store, updates, "second")
    assert rows(store.table(corrections.CURRENT_ORDERS_SUMMARY).read()) == [
        (april(2), 1, money(7)),
        (MAY_FIRST, 2, money(6)),
    ]
    assert store.table(corrections.CURRENT_ORDERS).read().count() == 3
    assert rows(store.table(corrections.ORDERS_WITHOUT_ID).read()) == SECOND_LOAD[-1:]
