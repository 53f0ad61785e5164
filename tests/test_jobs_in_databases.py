"""Test daily jobs with database-backed inputs and tables, using Derby embedded in the test JVM."""

from datetime import datetime

import pytest

from tallyhouse.cli import main
from tallyhouse.errors import ConstraintViolation
from tallyhouse.plain_sql import get_job_sql
from tallyhouse.plans import company, products, sales
from tallyhouse.plans.products.tables import PRODUCT_SALES_SUMMARY
from tallyhouse.plans.visits.summary import STORE_VISITS_SUMMARY
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import FACT_DATE_COLUMNS, read_input
from tallyhouse.sources.store import Store
from tests.awkward import generate_edge_case_inputs
from tests.support import (
    INT_MAX,
    april,
    assert_same_rows,
    make_df,
    money,
    get_physical_plan,
    rows,
    run_sql,
    write_inputs,
)

NOW = datetime(2023, 4, 30)


@pytest.fixture
def database(store) -> Database:
    return Database.embedded(store.root / "database")


@pytest.fixture
def tables(spark, store, database) -> Store:
    return Store(spark, store.root.uri, database=database)


def test_weekly_run_reads_window_from_source_database_and_writes_to_target(
    spark, store, tmp_path, setting, database
):
    data_dir = write_inputs(
        tmp_path / "in",
        customer_orders=[(n, april(n), money(n), NOW) for n in (22, 23)],
        rep_transactions=[(1, 1, money(6), april(24), NOW)],
        sales_reps=[(1, "Ann", 10)] * 2,
        sales_regions=[(10, "North")],
        products=[(1, "tray", None)],
        product_sales=[(1, 1, 7, april(25), NOW)],
        daily_visits=[(n, 3, april(n), 8, NOW) for n in (29, 30)],
        account_trans=[(1, 1, money(9), None, NOW)],
    )
    source_db = Database.embedded(store.root / "source")
    for name in [*FACT_DATE_COLUMNS, "sales_reps", "sales_regions", "products"]:
        source_db.fill(read_input(spark, data_dir, name).drop("arrived_at"), name)
    io_args = [
        "--input",
        source_db.url,
        "--database",
        database.url,
        "--output",
        store.root.uri,
    ]
    main(["nightly", "--date", "2023-04-30", "--previous-date", "2023-04-23", *io_args])

    expected = {
        "orders_summary": [(april(23), 1, money(23))],
        "sales_summary": [(1, 10, 2, money(12))],
        "product_sales_summary": [(1, 7)],
        "sales_rep_report": [(1, "Ann", "North", money(6), 1)] * 2,
        "store_visits_summary": [(3, 1, 8)],
        "account_summary": [(1, 1, money(9))],
    }
    assert {name: rows(database.read_table(name)) for name in expected} == expected
    setting("spark.sql.maxMetadataStringLength", 1000)
    window_totals_df = sales.sales_window_totals(spark, source_db)
    assert "*GreaterThanOrEqual(transaction_date,2023-04-29)" in get_physical_plan(
        window_totals_df
    )


def test_database_backed_schedule_matches_reference_sql(spark, tmp_path, database):
    job = company.nightly_schedule_handover
    data_dir = write_inputs(tmp_path, **generate_edge_case_inputs(3))
    result_df = job(spark, data_dir, database=database)
    assert_same_rows(result_df, run_sql(data_dir, get_job_sql(job)).fetchall())
    assert rows(job(spark, data_dir, run_date=april(29), database=database)) == rows(
        run_sql(data_dir, get_job_sql(job)).fetchall()
    )
    table_names = database.read_query("SELECT tablename FROM sys.systables").collect()
    assert not [name for (name,) in table_names if "STAGE" in name]


def test_database_backed_catalogue_preserves_text_and_enforces_key_constraints(
    spark, tmp_path, database, tables
):
    job = products.product_catalogue_purge
    data_dir = write_inputs(tmp_path, **generate_edge_case_inputs(1))
    result_df = job(spark, data_dir, database=database)
    assert_same_rows(result_df, run_sql(data_dir, get_job_sql(job)).fetchall())
    for sale in [(1, 1, 1, None, NOW), (5000, 99, 1, None, NOW)]:
        with pytest.raises(ConstraintViolation, match="key or reference"):
            tables.open("product_sales").append(make_df("product_sales", [sale]))
    with pytest.raises(ConstraintViolation, match="key or reference"):
        tables.open("products").delete(make_df("id bigint", [(1,)]))


def test_replace_rolls_back_on_failure_after_delete(database, tables):
    summary = tables.ensure(STORE_VISITS_SUMMARY)
    summary.replace(make_df(summary.spec.columns, [(1, 1, 1)]), summary.run_note("one"))
    database.execute(f'ALTER TABLE {summary.spec.name} ADD CHECK ("store_id" < 2)')
    with pytest.raises(ConstraintViolation):
        summary.replace(
            make_df(summary.spec.columns, [(2, 2, 2)]), summary.run_note("two")
        )
    assert rows(summary.read()) == [(1, 1, 1)] and summary.run_ids == ["one"]


def test_run_rolls_back_when_total_overflows_in_database(tables):
    summary = tables.ensure(PRODUCT_SALES_SUMMARY)
    summary.add(make_df(summary.spec.columns, [(2, INT_MAX)]), "one", [])
    with pytest.raises(ConstraintViolation, match="does not fit"):
        summary.add(make_df(summary.spec.columns, [(1, 1), (2, 1)]), "two", [])
    assert rows(summary.read()) == [(2, INT_MAX)] and summary.run_ids == ["one"]
