"""Parse records from the credits CSV file into string columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, size

from tallyhouse.errors import SchemaMismatch
from tallyhouse.functions.csv_text import evaluate_once, field_at, split_raw_fields
from tallyhouse.sources.csv_records import column_names
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store

# The header of the credits file. ``category`` is a person's occupation in a title.
CREDITS_HEADER = "title_id,ordering,person_id,category,job,characters"


def parse_records(
    records: DataFrame, *columns: str, header: str = CREDITS_HEADER
) -> DataFrame:
    """Parse records into ``record_no``, ``columns`` (default: all) and an ``extra_fields`` count.

    Field values are kept as unmodified strings. Empty fields become empty strings, and fields
    missing from a short record become null. Empty records are skipped.
    """
    header_columns = column_names(header)
    if missing := [name for name in columns if name not in header_columns]:
        raise SchemaMismatch(f"the header {header!r} lacks {', '.join(missing)}")
    tokenized = records.filter(col("csv_text") != "").select(
        "record_no", evaluate_once(fields=split_raw_fields(col("csv_text")))
    )
    return tokenized.select(
        "record_no",
        *(
            field_at("fields", header_columns.index(name)).alias(name)
            for name in columns or header_columns
        ),
        greatest(size("fields") - len(header_columns), lit(0)).alias("extra_fields"),
    )


def principals_csv_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header: str = CREDITS_HEADER,
) -> DataFrame:
    """Store the credits as string columns named by the header, including malformed records."""
    parsed = parse_records(
        read_input(spark, data_dir, "title_principals"), header=header
    )
    table = Store(spark, output_dir).table(
        TableSpec("credits", parsed.schema.toNullable().toDDL())
    )
    table.rebuild(parsed)
    return table.read()
