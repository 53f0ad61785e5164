"""Parse, validate and load door counter readings from headerless CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    nullif,
    size,
    trim,
    when,
)
from pyspark.sql.types import DateType, StructField

from tallyhouse.functions.casts import parse_date, parse_integer
from tallyhouse.functions.csv_text import evaluate_once, field_at, split_raw_fields
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.visits.summary import DAILY_VISITS
from tallyhouse.session import checkpoint_dataframe, materialize_to_parquet
from tallyhouse.sources.inputs import INPUT_COLUMNS, read_input
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store

LOADED_VISITS = TableSpec(
    "loaded_visits", f"line_no bigint, file_name string, {DAILY_VISITS.columns}"
)
BAD_VISIT_LINES = TableSpec(
    "bad_visit_lines", f"{INPUT_COLUMNS['visit_lines']}, cause string"
)


def parse_visit_lines(
    lines_df: DataFrame, required: tuple[str, ...] = ("visit_id",)
) -> DataFrame:
    """Parse CSV fields by position into the visit columns, adding a ``cause`` for invalid lines.

    Fields are unquoted, then trimmed, and empty values become null. Parsing is strict: no rounding,
    overflow or inference. The ``required`` columns must not be null. ``csv_text`` is retained only
    for invalid lines.
    """
    schema = DAILY_VISITS.schema
    split_df = lines_df.select(
        "*", evaluate_once(fields=split_raw_fields(col("csv_text")))
    )
    text_columns = {
        f"{name}_text": nullif(trim(field_at("fields", position)), lit(""))
        for position, name in enumerate(schema.names)
    }
    typed_df = split_df.select("*", evaluate_once(**text_columns)).select(
        "*", evaluate_once(**{field.name: _parse_field(field) for field in schema})
    )
    cause = when(size("fields") != len(schema), f"not {len(schema)} fields")
    for name in schema.names:
        cause = cause.when(
            isnotnull(f"{name}_text") & isnull(name), f"malformed {name}"
        )
        if name in required:
            cause = cause.when(isnull(name), f"missing {name}")
    validated_df = typed_df.select(
        *lines_df.columns, *schema.names, cause.alias("cause")
    )
    return validated_df.withColumn(
        "csv_text", when(isnotnull("cause"), col("csv_text"))
    )


def _parse_field(field: StructField) -> Column:
    text = col(f"{field.name}_text")
    if isinstance(field.dataType, DateType):
        return parse_date(text)
    return parse_integer(text, field.dataType)


def load_visit_lines(
    store: Store, lines_df: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Load valid lines, quarantine invalid ones, and return the status of each line.

    The load is idempotent when a ``load_id`` is given.
    """
    visits_table = store.ensure(LOADED_VISITS)
    quarantine_table = store.ensure(BAD_VISIT_LINES)
    with store.staged(parse_visit_lines(lines_df)) as parsed_df:
        quarantine_table.append_once(parsed_df.filter(isnotnull("cause")), load_id)
        visits_table.append_once(parsed_df.filter(isnull("cause")), load_id)
    accepted_df = visits_table.read_load(load_id).select(
        "line_no", lit(True).alias("accepted"), *DAILY_VISITS.schema.names
    )
    rejected_df = quarantine_table.read_load(load_id).select(
        "line_no", lit(False).alias("accepted")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def load_visit_files(
    store: Store, lines_df: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Load only the files with no invalid lines, and return the status of each file.

    The load is idempotent when a ``load_id`` is given.
    """
    visits_table = store.ensure(LOADED_VISITS)
    with store.staged(parse_visit_lines(lines_df).drop("csv_text")) as parsed_df:
        files_df = checkpoint_dataframe(
            parsed_df.groupBy("file_name").agg(
                count("*").alias("line_count"),
                count("cause").alias("bad_lines"),
                F.min(when(isnotnull("cause"), col("line_no"))).alias(
                    "first_bad_line_no"
                ),
                (count("cause") == 0).alias("loaded"),
            )
        )
        rejected_df = files_df.filter(~col("loaded")).select("file_name")
        visits_table.append_once(
            join_lookup(parsed_df, rejected_df, "file_name", "left_anti", stored=True),
            load_id,
        )
    loaded_totals_df = (
        visits_table.read_load(load_id)
        .groupBy("file_name")
        .agg(F.sum("visitor_count").alias("visitors_loaded"))
    )
    return files_df.join(loaded_totals_df, "file_name", "left").fillna(
        {"visitors_loaded": 0}
    )


def visit_lines_conform(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Convert raw CSV lines to typed visits, quarantining invalid lines."""
    lines_df = read_input(spark, data_dir, "visit_lines")
    return load_visit_lines(Store(spark, output_dir), lines_df, load_id)


def visit_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Bulk-load visit CSV files, accepting or rejecting each file as a whole."""
    lines_df = read_input(spark, data_dir, "visit_lines")
    return load_visit_files(Store(spark, output_dir), lines_df, load_id)


def resent_visit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under another name and would be loaded twice.

    Files are duplicates if they contain the same lines, in any order. They are compared by the sums
    of their line hashes, so no single task has to process a whole file.
    """
    line_hash = md5("csv_text")
    hash_halves = [
        conv(line_hash.substr(start, 16), 16, 10).cast("decimal(20,0)")
        for start in (1, 17)
    ]
    files_df = materialize_to_parquet(
        read_input(spark, data_dir, "visit_lines")
        .groupBy("file_name")
        .agg(
            concat_ws(" ", *map(F.sum, hash_halves)).alias("contents"),
            count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
        )
    )
    originals_df = (
        files_df.groupBy("contents")
        .agg(
            min_by("file_name", "first_line_no").alias("original"),
            count("*").alias("files"),
        )
        .filter(col("files") > 1)
    )
    return (
        join_lookup(files_df, originals_df, "contents", "inner")
        .filter(col("file_name") != col("original"))
        .select("file_name", "original", "line_count")
    )
