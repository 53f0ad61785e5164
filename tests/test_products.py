import random
import re
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime

import pytest

from tallyhouse.errors import ConstraintViolation, TableExists
from tallyhouse.functions.dates import DateRange
from tallyhouse.operators.arrivals import IncrementalBatch
from tallyhouse.plans import products
from tallyhouse.plans.products import daily_totals, inserts, replay, tables
from tallyhouse.plans.products.withdrawal import ReversibleSummary
from tests.awkward import generate_edge_case_inputs
from tests.support import (
    INT_MAX,
    april,
    list_parquet_files,
    make_df,
    money,
    rows,
    run_sql,
    write_inputs,
)

NOW = datetime(2023, 4, 30)
LATER = datetime(2023, 5, 30)
CATALOGUE = [(1, "kettle", money(25)), (2, "tray", money(8)), (3, "whisk", None)]


def make_sale_rows(*sales: tuple, arrived_at: datetime = NOW) -> list[tuple]:
    """Build sale rows from ``(product_id, quantity, day of April)`` tuples."""
    return [(n, *sale[:2], april(sale[2]), arrived_at) for n, sale in enumerate(sales)]


def make_sales_df(*sales: tuple, arrived_at: datetime = NOW):
    return make_df("product_sales", make_sale_rows(*sales, arrived_at=arrived_at))


@pytest.fixture
def catalogue(spark):
    return make_df("products", CATALOGUE)


def simulate_sequential_runs(
    sales: list[tuple], days: range
) -> tuple[list[tuple], set[date]]:
    summary, rejected_dates = {}, set()
    for run_day in days:
        window = defaultdict(list)
        for product, quantity, day in sales:
            if day in (run_day - 1, run_day):
                window[product] += [] if quantity is None else [quantity]
        candidate_summary, sums = dict(summary), []
        for product, quantities in window.items():
            total, run_count = summary.get(product, (0, 0))
            total = (
                total + sum(quantities) if quantities and total is not None else None
            )
            candidate_summary[product] = (total, run_count + 1)
            sums += [sum(quantities), total or 0]
        if window.keys() <= {1, 2, 3} and all(
            -INT_MAX - 1 <= n <= INT_MAX for n in sums
        ):
            summary = candidate_summary
        else:
            rejected_dates.add(april(run_day))
    return rows((product, *state) for product, state in summary.items()), rejected_dates


@pytest.mark.parametrize("seed", range(3))
def test_replay_rejects_same_runs_as_sequential_execution(store, catalogue, seed):
    rng = random.Random(seed)
    sales = [
        (rng.randint(1, 3), rng.randint(-4, 6) * 2**28, rng.randint(1, 28))
        for _ in range(50)
    ]
    sales += [(None, 1, 5), (99, 1, 17), (3, None, 30)]
    expected, expected_rejections = simulate_sequential_runs(sales, range(2, 31))
    run_dates = DateRange(april(2), april(30))
    rejections = replay.replay_product_runs(
        store, make_sales_df(*sales), catalogue, run_dates
    )
    summary = store.table(replay.REPLAYED_PRODUCT_SUMMARY)
    assert rejections.keys() == expected_rejections
    assert rows(summary.read()) == expected
    assert "unknown product_id" in summary.notes["refused_runs"]["2023-04-18"]


def test_setup_leaves_sales_table_empty_on_foreign_key_violation(store, catalogue):
    created = tables.set_up_product_tables(
        store, catalogue, make_sales_df((1, 1, 1), (99, 1, 1))
    )
    assert [table.read().count() for table in created] == [3, 0, 0]
    assert store.journal.read().first().cause == "unknown product_id"
    with pytest.raises(TableExists):
        tables.set_up_product_tables(store, catalogue, make_sales_df())


def test_reopened_tables_enforce_key_constraints(store, catalogue):
    tables.set_up_product_tables(store, catalogue, make_sales_df((1, 1, 1)))
    with pytest.raises(ConstraintViolation, match="repeated id; unknown product_id"):
        store.open("product_sales").append(make_sales_df((99, 1, 1)))
    with pytest.raises(ConstraintViolation, match="unknown product_id"):
        store.table(tables.PRODUCT_SALES_SUMMARY).insert_values([(99, 1)])
    with pytest.raises(ConstraintViolation, match="product_sales.product_id refers"):
        store.open("products").delete(make_df("id bigint", [(1,), (2,)]))
    with pytest.raises(ConstraintViolation, match="product_sales refers"):
        store.open("products").drop()
    store.open("products").delete(make_df("id bigint", [(2,)]))
    assert rows(store.read("products")) == [CATALOGUE[0], CATALOGUE[2]]


def test_append_new_sales_deduplicates_by_id_and_partitions_by_date(store):
    landing_table = store.ensure(tables.LANDED_SALES)
    first_load = [(1, 1, 1, april(1), NOW), (2, 1, 1, None, NOW), (2, 1, 1, None, NOW)]
    second_load = [(1, 2, 2, april(2), LATER), (3, 1, 1, april(1), LATER)]
    tables.append_new_sales(landing_table, make_df("product_sales", first_load), 1)
    initial_files = list_parquet_files(store.root)
    tables.append_new_sales(landing_table, make_df("product_sales", second_load), 2)
    assert rows(landing_table.read_partitions([april(1)]).select("id", "load_no")) == [
        (1, 1),
        (3, 2),
    ]
    assert rows(landing_table.read_partitions([None, april(2)]).select("id")) == [(2,)]
    assert initial_files < list_parquet_files(store.root)


def test_late_sale_refresh_is_idempotent_and_rewrites_only_affected_partition(store):
    totals = store.ensure(daily_totals.PRODUCT_DAYS)
    early = make_sales_df((1, 1, 1), (1, 1, 2), (2, 1, 2))
    late = make_sales_df((1, 5, 2), (None, 5, 1))
    sales = early.union(late)
    batch = IncrementalBatch(2, late, LATER)
    daily_totals.build_daily_product_totals(totals, IncrementalBatch(1, early, NOW))
    first_day_files = totals.read_partitions([april(1)]).inputFiles()
    assert daily_totals.refresh_daily_product_totals(totals, sales, batch) == [april(2)]
    assert daily_totals.refresh_daily_product_totals(totals, sales, batch) == []
    assert totals.read_partitions([april(1)]).inputFiles() == first_day_files
    assert rows(totals.read()) == [
        (april(1), 1, 1, 1, False),
        (april(2), 1, 2, 6, True),
        (april(2), 2, 1, 1, True),
    ]


def test_run_rollback_reverts_null_totals_and_is_idempotent(store):
    sales = make_sales_df((1, 5, 1), (1, None, 9), (2, 3, 9))
    summary = ReversibleSummary(store)
    summary.apply(sales, april(1))
    bad_run = summary.apply(sales, april(9))
    assert rows(summary.totals()) == [(1, None), (2, 3)]
    for _ in range(2):
        ReversibleSummary(store).withdraw([bad_run])
        assert rows(ReversibleSummary(store).totals()) == [(1, 5)]


def is_valid_date(text: str) -> bool:
    with suppress(ValueError):
        return bool(
            re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            and date.fromisoformat(text)
        )
    return False


def commit_batches_sequentially(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Simulate sequential commits and return each batch's outcome and the final sales rows."""
    allowed_products = {
        None,
        *(n for (n,) in run_sql(data_dir, "SELECT id FROM products").fetchall()),
    }
    stored = run_sql(
        data_dir, "SELECT * EXCLUDE arrived_at FROM product_sales"
    ).fetchall()
    disallowed_ids, owners, outcomes = {None, *(sale[0] for sale in stored)}, {}, []
    batches = defaultdict(list)
    for _, batch_id, *sale in run_sql(data_dir, "FROM product_sale_inserts").fetchall():
        batches[batch_id].append(sale)
    for batch_id, sales in sorted(batches.items()):
        ids = {sale[0] for sale in sales}
        valid = len(ids - disallowed_ids) == len(sales) and all(
            product in allowed_products
            and -INT_MAX - 1 <= (quantity or 0) <= INT_MAX
            and (day is None or is_valid_date(day))
            for _, product, quantity, day in sales
        )
        blocker = min((owners[n] for n in ids if valid and n in owners), default=None)
        status = (
            "invalid" if not valid else "committed" if blocker is None else "conflict"
        )
        outcomes.append((batch_id, status, len(sales), blocker))
        if status == "committed":
            owners |= dict.fromkeys(ids, batch_id)
            stored += [(*sale, day and date.fromisoformat(day)) for *sale, day in sales]
    return outcomes, rows(stored)


@pytest.mark.parametrize("inputs", ["sample", "awkward, nothing broadcast"])
def test_batch_commits_match_sequential_execution(
    spark, store, setting, tmp_path, larger_sample_dir, inputs
):
    data_dir = larger_sample_dir
    if inputs != "sample":
        data_dir = write_inputs(tmp_path / "in", **generate_edge_case_inputs(seed=2))
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
    expected_outcomes, expected_sales = commit_batches_sequentially(data_dir)
    assert {status for _, status, *_ in expected_outcomes} == {
        "invalid",
        "conflict",
        "committed",
    }
    assert (
        rows(products.sale_batches_commit(spark, data_dir, store.root.uri))
        == expected_outcomes
    )
    assert rows(store.table(inserts.SALES_COPY).read()) == expected_sales


def test_rejected_row_is_quarantined_without_reserving_its_id(store, catalogue):
    input_rows = [
        (1, 1, 7, 99, 1, "2023-04-01"),
        (2, 1, 7, 1, 2, "2023-04-02"),
        (3, 1, 7, 99, 3, None),
        (4, 1, 7, 1, 4, "2023-04-31"),
    ]
    sales = store.ensure(inserts.SALES_COPY)
    quarantine = store.ensure(inserts.REJECTED_SALES)
    inserts.insert_rows(
        sales, quarantine, make_df("product_sale_inserts", input_rows), catalogue
    )
    assert rows(sales.read()) == [(7, 1, 2, april(2))]
    assert rows(quarantine.read()) == [
        (*input_rows[0], "unknown_product"),
        (*input_rows[2], "duplicate_id"),
        (*input_rows[3], "bad_date"),
    ]
