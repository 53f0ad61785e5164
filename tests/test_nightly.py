from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.errors import ConstraintViolation
from tallyhouse.plans.company.nightly import DAILY_JOBS, nightly_run
from tests.support import april, money, rows, write_inputs

ORDERS_JOB, *_, VISITS_JOB, ACCOUNTS_JOB = DAILY_JOBS
NOW = datetime(2023, 4, 30)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    return write_inputs(
        tmp_path / "in",
        customer_orders=[(1, april(30), money(5), NOW)],
        rep_transactions=[(1, 1, money(6), april(29), NOW)],
        sales_reps=[(1, "Ann", 10)],
        sales_regions=[(10, "North")],
        products=[(1, "tray", None)],
        product_sales=[(1, 1, 7, april(30), NOW)],
        daily_visits=[(1, None, april(30), 8, NOW)],
        account_trans=[(1, 1, money(9), None, NOW)],
    )


def test_rejected_job_does_not_block_other_jobs(spark, store, data_dir):
    outcomes = nightly_run(spark, data_dir, store.root.uri)
    assert rows(outcomes.filter("status != 'ok'")) == [
        ("store_visits_summary", "refused", 0)
    ]
    assert {job.name: rows(store.table(job.target).read()) for job in DAILY_JOBS} == {
        "orders_summary": [(april(30), 1, money(5))],
        "sales_summary": [(1, 10, 1, money(6))],
        "product_sales_summary": [(1, 7)],
        "sales_rep_report": [(1, "Ann", "North", money(6), 1)],
        "store_visits_summary": [],
        "account_summary": [(1, 1, money(9))],
    }


def test_retry_after_write_does_not_double_count(spark, store, data_dir):
    fail_once = Mock(side_effect=[OSError("lost the connection"), None])
    flaky_job = replace(
        ORDERS_JOB, run=lambda *args: (ORDERS_JOB.run(*args), fail_once())
    )
    assert rows(nightly_run(spark, data_dir, store.root.uri, jobs=(flaky_job,))) == [
        ("orders_summary", "ok", 1)
    ]
    assert rows(store.table(flaky_job.target).read()) == [(april(30), 1, money(5))]


def test_rerun_after_failure_runs_only_unfinished_jobs(spark, store, data_dir):
    finished = replace(ORDERS_JOB, run=Mock(wraps=ORDERS_JOB.run))
    rejected = replace(
        VISITS_JOB, run=Mock(side_effect=ConstraintViolation("table", ["null key"]))
    )
    failing = replace(ACCOUNTS_JOB, run=Mock(side_effect=OSError("disk full")))
    with pytest.raises(ExceptionGroup):
        nightly_run(spark, data_dir, store.root.uri, jobs=(finished, rejected, failing))
    assert store.journal.status(failing.name, april(30)) == "failed"

    outcomes = nightly_run(
        spark, data_dir, store.root.uri, jobs=(finished, rejected, ACCOUNTS_JOB)
    )
    assert [status for _, status, _ in rows(outcomes)] == ["ok", "ok", "refused"]
    assert [job.run.call_count for job in (finished, rejected, failing)] == [1, 1, 2]


def test_rejected_job_can_be_rerun_with_corrected_input(
    spark, store, tmp_path, data_dir
):
    jobs = (ORDERS_JOB, VISITS_JOB)
    nightly_run(spark, data_dir, store.root.uri, jobs=jobs)
    corrected_dir = write_inputs(
        tmp_path / "mended", daily_visits=[(1, 3, april(30), 8, NOW)]
    )
    outcomes = nightly_run(
        spark, corrected_dir, store.root.uri, jobs=jobs, rerun_refused=True
    )
    assert rows(outcomes) == [
        ("orders_summary", "ok", 1),
        ("store_visits_summary", "ok", 1),
    ]


def test_input_schema_mismatch_fails_only_dependent_jobs(spark, store, data_dir):
    pq.write_table(
        pa.table({"order_id": ["one"]}), f"{data_dir}/customer_orders.parquet"
    )
    with pytest.raises(ExceptionGroup):
        nightly_run(spark, data_dir, store.root.uri, jobs=(ORDERS_JOB, ACCOUNTS_JOB))
    accounts, orders = rows(store.journal.read().select("job", "status", "cause"))
    assert accounts == ("account_summary", "ok", None)
    assert (
        "order_id is string, not bigint" in orders[2]
        and "order_date is missing" in orders[2]
    )
    assert not store.table(ORDERS_JOB.target).exists
