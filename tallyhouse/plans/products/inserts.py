"""Insert incoming sales in order, enforcing database-style type and key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.casts import is_uncastable, parse_date
from tallyhouse.operators.claims import losing_claimants
from tallyhouse.operators.constraints import ForeignKey, find_orphan_keys
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.products.tables import PRODUCT_SALES
from tallyhouse.session import (
    checkpoint_dataframe,
    materialize_to_parquet,
    scratch_space,
)
from tallyhouse.sources.inputs import INPUT_COLUMNS, read_input
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import AnyTable, Store
from tallyhouse.sources.tables import Table

# The table does not enforce constraints, since this module validates each row before appending it.
SALES_COPY = TableSpec(
    "product_sales_copy", PRODUCT_SALES.columns, key=PRODUCT_SALES.key
)
REJECTED_SALES = TableSpec(
    "rejected_sales", f"{INPUT_COLUMNS['product_sale_inserts']}, verdict string"
)


def validate_rows(
    incoming: DataFrame, existing: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``fault`` column with each row's first violation, ignoring other incoming rows."""
    flag = lit(True)
    existing_ids = incoming.select("id").distinct().join(existing.select("id"), "id")
    orphan_keys = find_orphan_keys(incoming, ForeignKey("product_id", products)).select(
        "product_id"
    )
    flagged = join_lookup(incoming, existing_ids.withColumn("is_stored", flag), "id")
    flagged = join_lookup(
        flagged, orphan_keys.withColumn("is_unknown", flag), "product_id"
    )
    sale_date = col("sale_date")
    violation = (
        when(sale_date.isNotNull() & parse_date(sale_date).isNull(), "bad_date")
        .when(is_uncastable(col("quantity"), "int"), "quantity_overflow")
        .when(isnull("id"), "null_id")
        .when(col("is_stored"), "duplicate_id")
        .when(col("is_unknown"), "unknown_product")
    )
    return flagged.select(*incoming.columns, violation.alias("fault"))


def insert_rows(
    sales: AnyTable,
    quarantine: Table,
    incoming: DataFrame,
    products: DataFrame,
    load_id: str | None = None,
) -> DataFrame:
    """Insert rows as if one at a time in ``row_no`` order and return them with a ``verdict``.

    Rejected rows do not reserve their id, so the first valid row per id is accepted. Loads with a
    ``load_id`` are idempotent: resubmitting one writes no duplicates and returns the same verdicts.
    """
    if load_id is None or not sales.has_run(load_id):
        with scratch_space(incoming.sparkSession):
            validated = materialize_to_parquet(
                _assign_insert_verdicts(incoming, sales.read(), products)
            )
            is_accepted = col("verdict") == "accepted"
            quarantine.append_once(validated.filter(~is_accepted), load_id)
            sales.append_once(validated.filter(is_accepted), load_id)
    rejected = quarantine.read_load(load_id).select("row_no", "verdict")
    return incoming.join(rejected, "row_no", "left").fillna({"verdict": "accepted"})


def _assign_insert_verdicts(
    incoming: DataFrame, existing: DataFrame, products: DataFrame
) -> DataFrame:
    validated = validate_rows(incoming, existing, products)
    row_no = col("row_no")
    violation = col("fault")
    duplicate_ids = (
        validated.groupBy("id")
        .agg(
            F.min(when(violation.isNull(), row_no)).alias("taken_at"),
            F.max(row_no).alias("last"),
        )
        .filter(col("last") > col("taken_at"))
        .drop("last")
    )
    has_valid_types = violation.isNull() | (violation == "unknown_product")
    verdict = when(
        has_valid_types & (row_no > col("taken_at")), "duplicate_id"
    ).otherwise(coalesce(violation, lit("accepted")))
    return join_lookup(validated, duplicate_ids, "id").select(
        *incoming.columns, verdict.alias("verdict")
    )


def insert_batches(sales: Table, incoming: DataFrame, products: DataFrame) -> DataFrame:
    """Insert each batch atomically in ``batch_id`` order and return its status.

    A batch with an invalid row or a duplicate id is ``invalid``. A batch that shares an id with an
    earlier committed batch is a ``conflict``, and ``blocked_by`` identifies the first such batch.
    All other batches are committed.
    """
    validated = validate_rows(incoming, sales.read(), products)
    counts_by_id = validated.groupBy("batch_id", "id").agg(
        count("*").alias("copies"), count("fault").alias("faults")
    )
    batches = checkpoint_dataframe(
        counts_by_id.groupBy("batch_id").agg(
            F.sum("copies").alias("row_count"),
            bool_or((col("copies") > 1) | (col("faults") > 0)).alias("invalid"),
        )
    )
    valid_rows = _exclude_batches(incoming, batches.filter("invalid"))
    claims = valid_rows.select(
        col("batch_id").alias("claimant"), col("id").alias("item")
    )
    conflicts = losing_claimants(claims).withColumnRenamed("claimant", "batch_id")
    sales.append(_exclude_batches(valid_rows, conflicts))
    status = (
        when(col("invalid"), "invalid")
        .when(isnotnull("blocked_by"), "conflict")
        .otherwise("committed")
    )
    return batches.join(conflicts, "batch_id", "left").select(
        "batch_id", status.alias("status"), "row_count", "blocked_by"
    )


def _exclude_batches(df: DataFrame, materialized_batches: DataFrame) -> DataFrame:
    return join_lookup(
        df,
        materialized_batches.select("batch_id"),
        "batch_id",
        "left_anti",
        stored=True,
    )


def sale_inserts_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Insert incoming sales into a copy of the sales table and return each row's verdict."""
    store = Store(spark, output_dir)
    insert_results = insert_rows(
        _create_sales_copy(store, read_input(spark, data_dir, "product_sales")),
        store.ensure(REJECTED_SALES),
        read_input(spark, data_dir, "product_sale_inserts"),
        read_input(spark, data_dir, "products"),
        load_id,
    )
    return insert_results.select("row_no", "id", "verdict")


def sale_batches_commit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming batches into a copy of the sales table and return each batch's status."""
    return insert_batches(
        _create_sales_copy(
            Store(spark, output_dir), read_input(spark, data_dir, "product_sales")
        ),
        read_input(spark, data_dir, "product_sale_inserts"),
        read_input(spark, data_dir, "products"),
    )


def _create_sales_copy(store: Store, sales: DataFrame) -> Table:
    sales_copy = store.table(SALES_COPY)
    sales_copy.create_as(sales)
    return sales_copy
