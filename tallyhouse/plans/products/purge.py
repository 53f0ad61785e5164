"""Purge inactive products while preserving referential integrity with their sales."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from tallyhouse.functions.dates import date_literal
from tallyhouse.operators.constraints import ForeignKey, find_orphan_keys
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.products.inserts import REJECTED_SALES, insert_rows
from tallyhouse.plans.products.tables import PRODUCT_SALES, PRODUCTS
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import AnyTable, Store
from tallyhouse.sources.tables import Table

QUARANTINED_SALES = TableSpec(
    "sales_set_aside", f"{PRODUCT_SALES.columns}, cause string"
)
PRODUCT_DELETES = TableSpec("product_deletes", "id bigint, cause string")
REJECTED_INSERTS = replace(REJECTED_SALES, name="refused_sale_inserts")


def create_catalogue_tables(
    store: Store, quarantine: Table, products: DataFrame, sales: DataFrame
) -> None:
    """Create the product and sales tables if missing, quarantining sales of unknown products."""
    store.table(PRODUCTS).create_as(products)
    if not store.table(PRODUCT_SALES).exists:
        orphan_keys = find_orphan_keys(
            sales, ForeignKey("product_id", store.read(PRODUCTS.name))
        )
        causes = orphan_keys.select("product_id", lit("unknown_product").alias("cause"))
        validated = join_lookup(sales, causes, "product_id")
        quarantine.rebuild(validated.filter(isnotnull("cause")))
        store.table(PRODUCT_SALES).create_as(validated.filter(isnull("cause")))


def delete_unreferenced_rows(
    table: AnyTable, ids: DataFrame, delete_log: Table, run_id: str
) -> None:
    """Delete each ``id`` that no foreign key references and append the outcomes to ``delete_log``.

    The logged ``cause`` names a column that references the id, or is null if the row was deleted.
    """
    causes = ids.select("id", lit(None).cast("string").alias("cause"))
    for child, foreign_key in table.referrers():
        referenced_ids = (
            child.read().select(col(foreign_key.column).alias("id")).distinct()
        )
        cause = lit(f"{child.spec.name}.{foreign_key.column} refers to it")
        causes = causes.union(
            referenced_ids.join(ids, "id", "left_semi").select("id", cause)
        )
    delete_log.append_once(
        causes.groupBy("id").agg(F.min("cause").alias("cause")), run_id
    )
    table.delete(delete_log.read_load(run_id).filter(isnull("cause")).select("id"))


def purge_inactive_products(store: Store, delete_log: Table, idle_since: date) -> None:
    """Delete products with no sales on or after ``idle_since``, unless a foreign key blocks it."""
    products = store.open(PRODUCTS.name)
    recent_sales = store.read(PRODUCT_SALES.name).filter(
        col("sale_date") >= date_literal(idle_since)
    )
    active_ids = recent_sales.select(col("product_id").alias("id")).distinct()
    inactive_ids = products.read().select("id").join(active_ids, "id", "left_anti")
    delete_unreferenced_rows(products, inactive_ids, delete_log, idle_since.isoformat())


def insert_sales(
    store: Store, quarantine: Table, incoming: DataFrame, load_id: str | None
) -> DataFrame:
    """Insert sales in order, enforcing the table's key constraints, and return per-row verdicts."""
    sales = store.open(PRODUCT_SALES.name)
    (foreign_key,) = sales.spec.references
    return insert_rows(
        sales, quarantine, incoming, store.read(foreign_key.table), load_id
    )


def product_catalogue_purge(
    spark: SparkSession,
    data_dir: str | Database,
    output_dir: str | None = None,
    idle_since: date = date(2023, 6, 1),
    load_id: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Store the catalogue, purge inactive products, insert new sales and return product statuses.

    A product is ``deleted``, ``blocked`` by an older sale, or ``active``. If ``database`` is given,
    the product and sales tables are stored there. Quarantined sales and the outcomes of deletes and
    inserts are written to the output directory with their causes. The purge is idempotent per
    ``idle_since``, and inserts are idempotent per ``load_id``.
    """
    products, sales, incoming = (
        read_input(spark, data_dir, name)
        for name in ("products", "product_sales", "product_sale_inserts")
    )
    store = Store(spark, output_dir, database=database)
    audit_store = Store(spark, store.root.uri)
    create_catalogue_tables(
        store, audit_store.table(QUARANTINED_SALES), products, sales
    )
    delete_log = audit_store.ensure(PRODUCT_DELETES)
    purge_inactive_products(store, delete_log, idle_since)
    insert_results = insert_sales(
        store, audit_store.ensure(REJECTED_INSERTS), incoming, load_id
    )

    def count_by_product(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(col("product_id").alias("id")).agg(
            count("*").alias(count_column)
        )

    status = when(isnull("kept"), "deleted").when(isnotnull("cause"), "blocked")
    return (
        products.select("id")
        .join(store.read(PRODUCTS.name).withColumn("kept", lit(True)), "id", "left")
        .join(delete_log.read_load(idle_since.isoformat()), "id", "left")
        .join(
            count_by_product(store.read(PRODUCT_SALES.name), "stored_sales"),
            "id",
            "left",
        )
        .join(
            count_by_product(
                insert_results.filter("verdict != 'accepted'"), "refused_sales"
            ),
            "id",
            "left",
        )
        .withColumns({"product_id": col("id"), "status": status.otherwise("active")})
        .select(
            "product_id", "status", "name", "price", "stored_sales", "refused_sales"
        )
        .fillna(0, ["stored_sales", "refused_sales"])
    )
