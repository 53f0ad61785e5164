from datetime import datetime

import pytest

from tallyhouse.plans import accounts
from tallyhouse.plans.accounts import ledger, reports
from tallyhouse.sources.store import Store
from tests.support import (
    april,
    list_parquet_files,
    make_df,
    money,
    rows,
    run_sql,
    write_inputs,
)

NOW = datetime(2023, 4, 30)
POSTINGS = [
    (1, 1, money("10.55"), april(1), NOW),
    (2, 1, None, april(2), NOW),
    (3, 2, None, april(2), NOW),
    (4, None, money(3), april(2), NOW),
]


def test_active_accounts_are_estimated_within_five_percent(spark, larger_sample_dir):
    exact_counts_sql = """
        WITH dated AS (FROM account_trans WHERE account_id IS NOT NULL AND trans_date IS NOT NULL)
        SELECT grain, period_start, count(*), count(DISTINCT account_id)
        FROM (
            SELECT 'day' AS grain, trans_date AS period_start, account_id FROM dated
            UNION ALL SELECT 'month', date_trunc('month', trans_date)::DATE, account_id FROM dated
            UNION ALL SELECT 'total', NULL, account_id FROM dated
        )
        GROUP BY ALL
    """
    expected = rows(run_sql(larger_sample_dir, exact_counts_sql).fetchall())
    actual = rows(accounts.active_accounts_approx(spark, larger_sample_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_estimates_active_accounts_from_stored_daily_sketches(spark, store, tmp_path):
    data_dir = write_inputs(tmp_path / "in", account_trans=POSTINGS)
    accounts.active_accounts_approx(spark, data_dir, store.root.uri)
    sketches_df = store.table(reports.DAILY_ACCOUNT_SKETCHES).read()
    assert rows(reports.estimate_active_accounts(sketches_df)) == [(3, 2)]


def test_empty_ledger_returns_total_row(spark, tmp_path):
    estimates_df = accounts.active_accounts_approx(spark, write_inputs(tmp_path))
    assert rows(estimates_df) == [("total", None, 0, 0)]


def test_close_ledger_drops_closed_partitions_atomically_and_preserves_later_ones(
    spark, store, stop_once
):
    ledger_table = Store(spark, store.root.uri, kept_versions=1).table(ledger.LEDGER)
    ledger_table.rebuild(
        ledger.to_ledger_rows(
            make_df("account_trans", [*POSTINGS, (5, 1, money(1), None, NOW)])
        )
    )
    files_before = list_parquet_files(store.root)
    stop_once(ledger.LEDGER.name)
    with pytest.raises(OSError, match="stopped"):
        ledger.close_ledger(ledger_table, april(1))
    assert store.read("ledger").filter("trans_id IS NOT NULL").count() == 5

    for _ in range(2):
        ledger.close_ledger(ledger_table, april(1))
    assert len(files_before - list_parquet_files(store.root)) == 1
    assert rows(
        ledger_table.read().filter("account_id = 1").select("trans_id", "amount")
    ) == [
        (2, None),
        (5, money(1)),
        (None, money("10.55")),
    ]
