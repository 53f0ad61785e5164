"""Import and export typed CSV data, and write small CSV reports."""

import csv
import io
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.locations import Location

# CSV exchange format: no header, comma-delimited, optional double quotes (escaped by doubling),
# LF line endings and no trimming. Null is an empty field and the empty string is "".
_CSV_EXCHANGE_OPTIONS = {
    "header": False,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAX_REPORT_ROWS = 100_000


def export_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory in the CSV exchange format, one file per task."""
    df.write.options(**_CSV_EXCHANGE_OPTIONS, nullValue="", emptyValue='""').csv(
        output_dir
    )


def load_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read exchange-format CSV into ``schema`` by position. A malformed record fails the job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    # Only string columns can contain line breaks. Without any, files stay splittable across tasks.
    has_string_columns = any(
        field.dataType.simpleString() == "string" for field in schema
    )
    return spark.read.options(
        **_CSV_EXCHANGE_OPTIONS,
        mode="FAILFAST",
        multiLine=has_string_columns,
        enableDateTimeParsingFallback=False,
        # Empty fields are always null. A sentinel that matches no value keeps "" an empty string.
        nullValue=uuid.uuid4().hex,
    ).csv(path, schema)


def write_report(df: DataFrame, output_file: Location) -> None:
    """Write a small, ordered result to one UTF-8 CSV file with a header and CRLF line endings.

    Nulls are written as empty fields. An existing report is replaced atomically. Intended for small
    outputs such as top-N lists; exceeding ``_MAX_REPORT_ROWS`` raises ``ValueError``. Use
    ``export_csv`` for larger results.
    """
    rows = df.take(_MAX_REPORT_ROWS + 1)
    if len(rows) > _MAX_REPORT_ROWS:
        raise ValueError(f"a report holds at most {_MAX_REPORT_ROWS} rows")
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerows([df.columns, *rows])
    output_file.write_text(buffer.getvalue(), replace=True)
