"""Tests for rerunning jobs against the same output after a failure or when new rows arrive."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import streaming
from tallyhouse.errors import SchemaMismatch
from tallyhouse.plans import orders, products, sales, visits
from tallyhouse.plans.orders.corrections import CURRENT_ORDERS, ORDERS_WITHOUT_ID
from tallyhouse.plans.products.inserts import REJECTED_SALES, SALES_COPY
from tallyhouse.plans.visits.lines import BAD_VISIT_LINES, LOADED_VISITS
from tests.support import april, make_df, money, rows, write_inputs

APRIL = datetime(2023, 4, 2)
JUNE = datetime(2023, 6, 2)
JULY = datetime(2023, 7, 2)


@pytest.mark.parametrize(
    "stopped_at", [None, "current_orders", "current_orders_summary"]
)
def test_order_upsert_resumes_interrupted_load_then_processes_new_rows(
    spark, store, tmp_path, stop_once, stopped_at
):
    input_rows = [
        (1, april(1), money(1), APRIL),
        (2, april(1), money(2), JUNE),
        (None, april(1), money(4), JUNE),
    ]
    data_dir = write_inputs(tmp_path / "first", customer_orders=input_rows)
    if stopped_at is None:
        orders.orders_corrections_upsert(spark, data_dir, store.root.uri)
    else:
        stop_once(stopped_at, skip=1)
        with pytest.raises(OSError, match="stopped"):
            orders.orders_corrections_upsert(spark, data_dir, store.root.uri)

    input_rows += [(1, JULY.date(), money(8), JULY), (None, None, None, JULY)]
    data_dir = write_inputs(tmp_path / "second", customer_orders=input_rows)
    summary = orders.orders_corrections_upsert(spark, data_dir, store.root.uri)
    assert rows(summary) == [(april(1), 1, money(2)), (JULY.date(), 1, money(8))]
    assert rows(store.table(ORDERS_WITHOUT_ID).read()) == [input_rows[2], input_rows[4]]


def test_inserts_with_load_id_are_idempotent(spark, store, tmp_path, stop_once):
    input_rows = [
        (1, 1, 7, None, 1, None),
        (2, 1, 7, None, 2, None),
        (3, 1, None, None, 3, None),
    ]
    data_dir = write_inputs(tmp_path / "in", product_sale_inserts=input_rows)
    stop_once(SALES_COPY.name, skip=1)
    with pytest.raises(OSError, match="stopped"):
        products.sale_inserts_validation(
            spark, data_dir, store.root.uri, load_id="monday"
        )
    for _ in range(2):
        actual = products.sale_inserts_validation(
            spark, data_dir, store.root.uri, load_id="monday"
        )
        assert rows(actual) == [
            (1, 7, "accepted"),
            (2, 7, "duplicate_id"),
            (3, None, "null_id"),
        ]
    assert rows(store.table(SALES_COPY).read()) == [(7, None, 1, None)]
    assert rows(store.table(REJECTED_SALES).read().select("row_no")) == [(2,), (3,)]


@pytest.mark.parametrize(
    "job, quarantined", [(visits.visit_lines_conform, 1), (visits.visit_files_load, 0)]
)
def test_visit_loads_with_load_id_are_idempotent(
    spark, store, tmp_path, stop_once, job, quarantined
):
    # The second line is intentionally malformed.
    lines = [(1, "a.csv", "1,2,2023-04-01,3"), (2, "b.csv", "broken")]
    data_dir = write_inputs(tmp_path / "in", visit_lines=lines)
    expected = rows(job(spark, data_dir))
    stop_once(LOADED_VISITS.name)
    with pytest.raises(OSError, match="stopped"):
        job(spark, data_dir, store.root.uri, load_id="monday")
    for _ in range(2):
        assert rows(job(spark, data_dir, store.root.uri, load_id="monday")) == expected
    assert store.table(LOADED_VISITS).read().count() == 1
    assert store.ensure(BAD_VISIT_LINES).read().count() == quarantined


@pytest.fixture
def steady_inputs(spark, tmp_path) -> str:
    """Write one order, transaction and sale per day, with no late-arriving rows."""
    days = range(20, 31)
    return write_inputs(
        tmp_path / "steady",
        customer_orders=[(n, april(n), money(n), APRIL) for n in days],
        rep_transactions=[(n, 1, money(n), april(n), APRIL) for n in days],
        sales_reps=[(1, "Ann", 10)],
        sales_regions=[(10, "North")],
        products=[(1, "tray", None)],
        product_sales=[(n, 1, n, april(n), APRIL) for n in days],
    )


def test_new_file_is_ingested_regardless_of_arrival_time_and_rewrites_only_affected_partitions(
    spark, store, tmp_path
):
    def append_and_upsert(*records: tuple):
        path = str(tmp_path / "my input/customer_orders.parquet")
        make_df("customer_orders", records).write.parquet(
            path, "append", partitionBy="order_date"
        )
        return orders.orders_corrections_upsert(
            spark, str(tmp_path / "my input"), store.root.uri
        )

    append_and_upsert((1, april(1), money(1), JULY), (2, april(2), money(2), APRIL))
    first_day_files = (
        store.table(CURRENT_ORDERS).read_partitions([april(1)]).inputFiles()
    )
    summary = append_and_upsert(
        (2, april(3), money(4), JUNE), (3, april(3), money(8), APRIL)
    )
    assert rows(summary) == [(april(1), 1, money(1)), (april(3), 2, money(12))]
    assert (
        store.table(CURRENT_ORDERS).read_partitions([april(1)]).inputFiles()
        == first_day_files
    )


def test_audits_are_read_only(spark, store, steady_inputs):
    for audit in (sales.sales_rep_report_drift, orders.orders_stale_days):
        assert (
            audit(spark, steady_inputs, store.root.uri, APRIL).first().finding
            == "missing"
        )
    assert store.table_names() == []
    report = sales.sales_rep_report(spark, steady_inputs, store.root.uri)
    assert rows(report) == [(1, "Ann", "North", money(275), 11)]
    assert (
        rows(sales.sales_rep_report_drift(spark, steady_inputs, store.root.uri, APRIL))
        == []
    )


@pytest.mark.parametrize("files", [["b"], ["a", "b"]])
def test_renamed_column_raises_schema_mismatch_before_any_write(
    spark, store, tmp_path, steady_inputs, files
):
    valid_table = pq.read_table(f"{steady_inputs}/customer_orders.parquet")
    tables = {
        "a": valid_table,
        "b": valid_table.rename_columns({"total_amount": "amount"}),
    }
    (orders_dir := tmp_path / "customer_orders.parquet").mkdir()
    for name in files:
        pq.write_table(tables[name], orders_dir / f"{name}.parquet")
    for job in (orders.orders_summary_daily, streaming.stream_orders_summary):
        with pytest.raises(SchemaMismatch, match="total_amount is missing"):
            job(spark, str(tmp_path), store.root.uri)
    assert not Path(store.root.uri).exists()
