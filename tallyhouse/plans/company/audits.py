"""Data quality audits of the raw tables: key violations and late-arriving rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, isnotnull, lit, when

from tallyhouse.functions.dates import days_late
from tallyhouse.operators.constraints import (
    ForeignKey,
    find_key_violations,
    find_orphan_keys,
)
from tallyhouse.sources.inputs import FACT_DATE_COLUMNS, read_input

# Expected primary key column of each table that does not declare one.
EXPECTED_PRIMARY_KEYS = {
    "customer_orders": "order_id",
    "rep_transactions": "id",
    "account_trans": "trans_id",
    "sales_reps": "id",
    "sales_regions": "id",
}

# (child table, foreign key column, parent table). Each column references the parent's id.
EXPECTED_FOREIGN_KEYS = (
    ("rep_transactions", "sales_rep_id", "sales_reps"),
    ("sales_reps", "region_id", "sales_regions"),
    ("product_sales", "product_id", "products"),
    ("product_sale_inserts", "product_id", "products"),
)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys. ``variants`` is 1 for exact duplicates, >1 for conflicts."""

    def find_violations(table: str, key_col: str) -> DataFrame:
        df = read_input(spark, data_dir, table).drop("arrived_at")
        return find_key_violations(df, [key_col]).select(
            lit(table).alias("table_name"),
            col(key_col).alias("key_value"),
            "row_count",
            "variants",
        )

    return reduce(
        DataFrame.union, (find_violations(*pk) for pk in EXPECTED_PRIMARY_KEYS.items())
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key values that reference nonexistent reps, regions or products."""

    def find_violations(child: str, column: str, parent: str) -> DataFrame:
        foreign_key = ForeignKey(column, read_input(spark, data_dir, parent))
        return find_orphan_keys(read_input(spark, data_dir, child), foreign_key).select(
            lit(f"{child}.{column}").alias("child_column"),
            col(column).alias("missing_value"),
            "row_count",
        )

    return reduce(
        DataFrame.union, (find_violations(*fk) for fk in EXPECTED_FOREIGN_KEYS)
    )


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fact table's rows by days late, to help size the refresh lookback window."""
    delay_dfs = [
        read_input(spark, data_dir, table).select(
            lit(table).alias("table_name"), days_late(column).alias("days_late")
        )
        for table, column in FACT_DATE_COLUMNS.items()
    ]
    counts = (
        reduce(DataFrame.union, delay_dfs)
        .groupBy("table_name", "days_late")
        .agg(count("*").alias("row_count"))
    )
    table_window = Window.partitionBy("table_name")
    non_null_count = F.sum(when(isnotnull("days_late"), col("row_count")))
    cumulative_count = non_null_count.over(
        table_window.orderBy(asc_nulls_first("days_late"))
    )
    return counts.withColumn(
        "share_within", cumulative_count / non_null_count.over(table_window)
    )
