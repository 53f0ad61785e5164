"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from tallyhouse.functions.dates import DateRange
from tallyhouse.jobs import JOBS
from tests.support import april, make_df, money, get_physical_plan, rows

# Maximum number of shuffles for each job that consists of a single lazy query.
SHUFFLE_BUDGETS = {
    "account_monthly_totals": 2,
    "frequent_people_approx": 2,
    "late_rows_audit": 2,
    "occupation_counts": 1,
    "product_demand_trend": 1,
    "product_double_count_audit": 1,
    "store_reporting_gaps": 2,
    "store_visitors_forecast": 2,
    "store_weekly_visits": 2,
    "top_people_per_occupation": 2,
    "top_products_per_day": 2,
}


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_facts_are_aggregated_in_jvm_before_first_shuffle(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert plan.count("Exchange") <= SHUFFLE_BUDGETS[name]
    assert "Aggregate" in plan.rpartition("Exchange")[2]
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop", plan)


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, setting, sample_dir):
    setting("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(JOBS["sales_window_totals"](spark, sample_dir))
    (scan,) = [line for line in plan.splitlines() if "rep_transactions" in line]
    assert "GreaterThanOrEqual(transaction_date,2023-04-29)" in scan
    assert "LessThanOrEqual(transaction_date,2023-04-30)" in scan
    assert "arrived_at" not in scan


def test_partitions_outside_date_range_are_pruned(spark, tmp_path):
    orders = make_df("customer_orders", [(n, april(n), money(n), None) for n in (1, 2)])
    orders.write.partitionBy("order_date").parquet(
        str(tmp_path / "customer_orders.parquet")
    )
    # Corrupt the out-of-range partition so the job fails unless it is pruned.
    for file in tmp_path.glob("*/order_date=2023-04-02/*.parquet"):
        file.write_text("not Parquet")
    trend = JOBS["orders_revenue_trend"](
        spark, str(tmp_path), DateRange(april(1), april(1))
    )
    assert rows(trend.select("summary_date", "total_revenue")) == [(april(1), money(1))]


@pytest.mark.parametrize(
    "name", ["sales_window_totals", "country_sales_rollup", "foreign_key_violations"]
)
def test_broadcast_is_not_forced_for_unbounded_tables(spark, setting, sample_dir, name):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in get_physical_plan(JOBS[name](spark, sample_dir))
