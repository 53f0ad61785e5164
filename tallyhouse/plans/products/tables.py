"""Setup, incremental sales loads and CSV export for the keyed product tables."""

from dataclasses import replace
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, isnull, lit

from tallyhouse.functions.dates import arrived_between
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.profile import profile_columns
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.sources.csv_files import export_csv, load_csv
from tallyhouse.sources.inputs import INPUT_COLUMNS, read_input
from tallyhouse.sources.specs import Reference, TableSpec
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table

PRODUCTS = TableSpec("products", INPUT_COLUMNS["products"], key=("id",), enforced=True)
PRODUCT_SALES = TableSpec(
    "product_sales",
    "id bigint, product_id bigint, quantity int, sale_date date",
    key=("id",),
    enforced=True,
    references=(Reference("product_id", PRODUCTS.name),),
)
PRODUCT_SALES_SUMMARY = TableSpec(
    "product_sales_summary",
    "product_id bigint, total_quantity int",
    key=("product_id",),
    enforced=True,
)
LANDED_SALES = TableSpec(
    "landed_sales",
    f"{INPUT_COLUMNS['product_sales']}, load_no int",
    key=("id",),
    partition_by="sale_date",
)
IMPORTED_PRODUCTS = replace(PRODUCTS, name="imported_products")


def set_up_product_tables(
    store: Store, products: DataFrame, sales: DataFrame
) -> list[Table]:
    """Create the product, sales and summary tables, then load the products and sales.

    The tables must not already exist. A load that violates a key constraint is logged in the
    journal and leaves its table empty. Primary keys and foreign keys to products stay in place.
    """
    summary_spec = replace(PRODUCT_SALES_SUMMARY, references=PRODUCT_SALES.references)
    tables = store.create_all(PRODUCTS, PRODUCT_SALES, summary_spec)
    product_table, sales_table, _ = tables
    with store.journal.reporting_refusal(PRODUCTS.name):
        product_table.append(products)
    with store.journal.reporting_refusal(PRODUCT_SALES.name):
        sales_table.append(sales)
    return tables


def append_new_sales(landing_table: Table, sales: DataFrame, load_no: int) -> None:
    """Deduplicate sales by id and append those not yet stored, partitioned by sale date.

    Duplicates are detected on the id column alone, so other rows are shuffled only once, by date.
    """
    ids = sales.select("id")
    incoming_count = F.sum("offered")
    duplicate_ids = (
        ids.withColumn("offered", lit(1))
        .union(landing_table.read_near(ids).select("id", lit(0)))
        .groupBy("id")
        .agg(
            incoming_count.alias("offers"),
            (count("*") > incoming_count).alias("is_stored"),
        )
        .filter("offers > 1 OR offers = 1 AND is_stored")
    )
    flagged_sales = join_lookup(sales, duplicate_ids, "id")
    order = [asc("arrived_at"), asc("sale_date")]
    deduplicated = first_per_group(flagged_sales.filter("NOT is_stored"), ["id"], order)
    new_sales = flagged_sales.filter(isnull("offers")).union(deduplicated)
    landing_table.append(new_sales.withColumn("load_no", lit(load_no)))


def product_tables_setup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and load the product tables, then profile every stored column."""
    tables = set_up_product_tables(
        Store(spark, output_dir),
        read_input(spark, data_dir, "products"),
        read_input(spark, data_dir, "product_sales"),
    )
    profiles = [
        profile_columns(table.read()).select(
            lit(table.spec.name).alias("table_name"), "*"
        )
        for table in tables
    ]
    return reduce(DataFrame.union, profiles)


def product_sales_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: tuple[datetime, ...] = (datetime(2023, 4, 28), datetime(2023, 4, 29)),
    resubmitted: tuple[int, ...] = (2,),
) -> DataFrame:
    """Ingest sales in loads split by arrival time and return stored totals per load and date.

    The ``resubmitted`` loads are replayed at the end and add no rows, as loading is idempotent.
    """
    sales = read_input(spark, data_dir, "product_sales")
    landing_table = Store(spark, output_dir).ensure(LANDED_SALES)
    windows = dict(enumerate(pairwise([None, *cutoffs, None]), start=1))
    for load_no in [*windows, *resubmitted]:
        append_new_sales(
            landing_table, sales.filter(arrived_between(*windows[load_no])), load_no
        )
    return (
        landing_table.read()
        .groupBy("load_no", "sale_date")
        .agg(count("*").alias("row_count"), F.sum("quantity").alias("total_quantity"))
    )


def products_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the products as headerless CSV and load them back with every value unchanged."""
    store = Store(spark, output_dir)
    export_uri = (store.root / "exports").new_child("products-").uri
    export_csv(read_input(spark, data_dir, "products"), export_uri)
    imported_table = store.table(IMPORTED_PRODUCTS)
    imported_table.rebuild(load_csv(spark, export_uri, IMPORTED_PRODUCTS.schema))
    return imported_table.read()
