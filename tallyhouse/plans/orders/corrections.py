"""Deduplicate and upsert resent or corrected orders so only the latest version is counted."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnotnull, isnull

from tallyhouse.operators.arrivals import IngestionCheckpoint
from tallyhouse.operators.merge import upsert_totals
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.plans.orders.summary import ORDERS_SUMMARY, aggregate_orders_by_date
from tallyhouse.sources.inputs import INPUT_COLUMNS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table

CURRENT_ORDERS = TableSpec(
    "current_orders",
    INPUT_COLUMNS["customer_orders"],
    key=("order_id",),
    partition_by="order_date",
)
CURRENT_ORDERS_SUMMARY = replace(ORDERS_SUMMARY, name="current_orders_summary")
ORDERS_WITHOUT_ID = TableSpec("orders_without_id", INPUT_COLUMNS["customer_orders"])
_TABLES = (ORDERS_WITHOUT_ID, CURRENT_ORDERS, CURRENT_ORDERS_SUMMARY)


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the last-arriving row per order, breaking ties by larger amount, then later date."""
    order_by = [
        desc_nulls_last(name) for name in ("arrived_at", "total_amount", "order_date")
    ]
    return first_per_group(orders, ["order_id"], order_by)


def upsert_orders(
    store: Store, incoming: DataFrame, load_id: str, metadata: Mapping | None = None
) -> None:
    """Apply a load to the quarantine, current orders and summary tables.

    Writes to each table are idempotent per ``load_id``, so an interrupted load can be resubmitted
    before the next one. ``metadata`` is stored on the quarantine and summary tables.
    """
    quarantine, current, summary = map(store.ensure, _TABLES)
    quarantine.append_once(incoming.filter(isnull("order_id")), load_id, metadata)
    if not current.has_run(load_id):
        _upsert_current_orders(
            store, current, incoming.filter(isnotnull("order_id")), load_id
        )
    if not summary.has_run(load_id):
        # The last write contains all rows of rewritten partitions, and only new orders for the rest.
        is_rewritten = (
            col("summary_date").cast("string").isin(current.notes["rewritten_days"])
        )
        existing_totals = summary.read().filter(~is_rewritten)
        new_totals = aggregate_orders_by_date(current.read_last_write())
        merged = upsert_totals(existing_totals, new_totals, summary.spec.key, F.sum)
        summary.replace(merged, summary.run_note(load_id, metadata))


def _upsert_current_orders(
    store: Store, current: Table, updates: DataFrame, load_id: str
) -> None:
    """Upsert orders, rewriting only the partitions that contain a previous version of one."""
    if not current.partitions():
        current.append(
            get_latest_orders(updates),
            current.run_note(load_id, {"rewritten_days": []}),
        )
        return
    ids = updates.select("order_id")
    with store.staged(
        current.read_near(ids).join(ids.distinct(), "order_id")
    ) as matched:
        affected_dates = current.partitions_of(matched)
        unchanged = current.read_partitions(affected_dates).join(
            matched, "order_id", "left_anti"
        )
        merged = unchanged.union(get_latest_orders(matched.unionByName(updates)))
        metadata = current.run_note(
            load_id, {"rewritten_days": [*filter(None, affected_dates)]}
        )
        current.replace_partitions(merged, affected_dates, metadata, append_others=True)


def orders_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_at: datetime = datetime(2023, 5, 1),
) -> DataFrame:
    """Upsert newly arrived orders and summarise the current version of every order.

    Missing tables are initialised with the orders that arrived before ``split_at``. Subsequent
    calls resume any interrupted load and then ingest new orders incrementally.
    """
    store = Store(spark, output_dir)
    for batch in IngestionCheckpoint(
        store, CURRENT_ORDERS.name, data_dir, "customer_orders"
    ).loads([split_at]):
        if batch.is_first:
            for spec in _TABLES:
                store.table(spec).drop(if_exists=True)
        upsert_orders(store, batch.rows, batch.id, batch.note)
    return store.table(CURRENT_ORDERS_SUMMARY).read()
