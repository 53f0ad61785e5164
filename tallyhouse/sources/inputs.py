"""Readers for raw input tables, stored as ``<data_dir>/<name>.parquet`` or in a database."""

import re
from collections.abc import Iterable
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, struct, unix_millis
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, StructType

from tallyhouse.errors import SchemaMismatch
from tallyhouse.sources.database import Database
from tallyhouse.sources.locations import Location

# ``arrived_at`` is the ingestion timestamp, in the same time zone as the date columns.
INPUT_COLUMNS = {
    "customer_orders": (
        "order_id bigint, order_date date, total_amount decimal(18,2), arrived_at timestamp_ntz"
    ),
    "rep_transactions": (
        "id bigint, sales_rep_id bigint, amount decimal(18,2), transaction_date date,"
        " arrived_at timestamp_ntz"
    ),
    "sales_reps": "id bigint, name string, region_id bigint",
    "sales_regions": "id bigint, name string",
    "rep_region_history": (
        "assignment_id bigint, sales_rep_id bigint, region_id bigint, valid_from date,"
        " valid_to date"
    ),
    "products": "id bigint, name string, price decimal(18,2)",
    "product_sales": (
        "id bigint, product_id bigint, quantity int, sale_date date, arrived_at timestamp_ntz"
    ),
    "product_sale_inserts": (
        "row_no bigint, batch_id bigint, id bigint, product_id bigint, quantity bigint,"
        " sale_date string"
    ),
    "daily_visits": (
        "visit_id bigint, store_id bigint, visit_date date, visitor_count int,"
        " arrived_at timestamp_ntz"
    ),
    "visit_lines": "line_no bigint, file_name string, csv_text string",
    "account_trans": (
        "trans_id bigint, account_id bigint, amount decimal(18,2), trans_date date,"
        " arrived_at timestamp_ntz"
    ),
    "title_principals": "record_no bigint, csv_text string",
}

# The event date column of each fact table.
FACT_DATE_COLUMNS = {
    "customer_orders": "order_date",
    "rep_transactions": "transaction_date",
    "product_sales": "sale_date",
    "daily_visits": "visit_date",
    "account_trans": "trans_date",
}

# Spark formats the URI scheme and authority inconsistently for the same file.
_URI_PREFIX_PATTERN = r"^[^/]*(//[^/]*)?"


def read_input(spark: SparkSession, data_dir: str | Database, name: str) -> DataFrame:
    """Read an input table with its declared schema, ignoring extra columns.

    Raises ``SchemaMismatch`` for a missing table or column, or an incompatible type. Spark would
    otherwise read a missing column as nulls, permanently corrupting additive summaries. For a
    directory, only the oldest and newest files are validated.
    """
    if isinstance(data_dir, Database):
        return _read_from_database(data_dir, name)
    path = _input_path(data_dir, name)
    try:
        df = spark.read.schema(INPUT_COLUMNS[name]).parquet(path)
    except AnalysisException as error:
        raise SchemaMismatch(
            f"{name} cannot be read ({error.getCondition()})"
        ) from None
    files = df.inputFiles()
    if len(files) > 2:
        sort_key = struct("file_time", "file")
        files = (
            list_input_files(spark, data_dir, name)
            .agg(F.min(sort_key).file, F.max(sort_key).file)
            .first()
        )
    for file in (Location.from_encoded(spark, uri) for uri in files):
        _validate_file_schema(spark, name, path, file.uri, file.stamp())
    return df


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest first. Files must be immutable."""
    # By default Spark skips a new file whose modification time is a week behind the others.
    reader = spark.readStream.schema(INPUT_COLUMNS[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark can stream a single file only if its path is a glob pattern.
    is_file = Location(spark, _input_path(data_dir, name)).is_file()
    return reader.parquet(_input_path(data_dir, "{" + name + "}" if is_file else name))


def list_input_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List ``file``, ``file_bytes`` and ``file_time`` for each input file without reading it."""
    files_df = spark.read.format("binaryFile").load(_input_path(data_dir, name))
    return files_df.select(
        col("_metadata.file_path").alias("file"),
        col("length").alias("file_bytes"),
        unix_millis("modificationTime").alias("file_time"),
    )


def is_from_files(files: Iterable[str]) -> Column:
    """Build a predicate matching rows from these files. Other files are pruned from the scan."""
    paths = [re.sub(_URI_PREFIX_PATTERN, "", file) for file in files]
    return regexp_replace("_metadata.file_path", _URI_PREFIX_PATTERN, "").isin(paths)


def _read_from_database(database: Database, name: str) -> DataFrame:
    """Read an input over JDBC, upcasting narrower types and omitting ``arrived_at`` if missing."""
    if not database.has_table(name):
        raise SchemaMismatch(f"{name} is not in the database")
    actual_schema = database.read_table(name).schema
    declared_schema = StructType.fromDDL(INPUT_COLUMNS[name])
    missing_optional = {"arrived_at"} - set(actual_schema.names)
    expected_fields = [
        field for field in declared_schema if field.name not in missing_optional
    ]
    _validate_schema(actual_schema, expected_fields, name)
    df = database.read_table(name, split_by=declared_schema[0].name)
    return df.select(
        [col(field.name).cast(field.dataType) for field in expected_fields]
    )


@lru_cache(maxsize=256)
def _validate_file_schema(
    spark: SparkSession, name: str, table_path: str, file: str, stamp: tuple
) -> None:
    """Validate a file's schema. ``stamp`` is in the cache key so changed files are revalidated."""
    options = {} if Location(spark, table_path).is_file() else {"basePath": table_path}
    try:
        actual_schema = (
            spark.read.options(**options, ignoreCorruptFiles=True).parquet(file).schema
        )
    except AnalysisException:
        # A corrupt file fails the jobs that read it, but should not block jobs that skip it.
        return
    _validate_schema(actual_schema, StructType.fromDDL(INPUT_COLUMNS[name]), name)


def _validate_schema(
    actual_schema: StructType, expected_fields: Iterable, name: str
) -> None:
    errors = []
    for field in expected_fields:
        actual = (
            actual_schema[field.name].dataType
            if field.name in actual_schema.names
            else None
        )
        if not _can_upcast(actual, field.dataType):
            label = actual.simpleString() if actual else "missing"
            errors.append(
                f"{name}.{field.name} is {label}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch("; ".join(errors))


def _can_upcast(source: DataType | None, target: DataType) -> bool:
    """Return whether the source type matches or can be losslessly widened to the target type."""
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return 0 <= target.scale - source.scale <= target.precision - source.precision
    return source == target or (source, target) == (IntegerType(), LongType())


def _input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
