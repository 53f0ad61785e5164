"""WARC records for pages, and a content-addressed archive that deduplicates their payloads.

The archive has two Parquet tables. ``payloads`` holds payload bytes keyed by SHA-256. ``headers``
holds the exact remaining bytes of each record, along with its payload's digest. Joining them
reconstructs the records byte for byte. Both payload and record checksums are verified on read.
"""

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    unhex,
    when,
)

from tallyhouse.functions.csv_text import evaluate_once
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.operators.joins import fits_broadcast, join_lookup
from tallyhouse.session import checkpoint_dataframe
from tallyhouse.sources.locations import Location

REVISIT_BYTES = 1000

# A blank line terminates the WARC header, the HTTP header and the record.
_HEADER_TERMINATOR = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADERS_SCHEMA = (
    "head binary, tail binary, address binary, is_revisit boolean, checksum binary"
)
_PAYLOADS_SCHEMA = "address binary, payload binary"

_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)
_MAX_HEADER_BYTES = 1 << 20
_BATCH_BYTES = 2 << 20


def build_warc_records(
    pages_df: DataFrame,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = REVISIT_BYTES,
) -> DataFrame:
    """Build a binary WARC 1.1 ``record`` for each page (``page_id``, ``url``, ``html``).

    The payload is the UTF-8 HTML, or empty if null. Among duplicate payloads of at least
    ``min_revisit_bytes``, rows with the highest id (including ties) become responses and the rest
    become revisits. Ids are written to ``Page-ID`` and ``Refers-To-Page-ID``, which are omitted for
    null ids. A null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures_df = pages_df.select(
        "page_id", sanitize_text("url").alias("url"), payload.alias("payload")
    )
    captures_df = captures_df.withColumn("digest", sha2("payload", 256))
    originals_df = (
        captures_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.max(struct("page_id", "url")).alias("original"),
        )
        .filter("copies > 1")
        .select("digest", "original.*")
        .toDF("digest", "original_id", "original_url")
    )
    is_revisit = isnotnull("original_id") & ~col("original_id").eqNullSafe(
        col("page_id")
    )
    warc_date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))

    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original_id", "original_url"),
        "WARC-Refers-To-Target-URI": _target_uri("original_url"),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": col("original_id"),
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "Page-ID": col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    record = concat(
        _format_header("WARC/1.1", fields),
        http_header,
        body,
        lit(_HEADER_TERMINATOR.encode()),
    )
    return join_lookup(captures_df, originals_df, "digest").select(
        record.alias("record")
    )


def write_archive(records_df: DataFrame, path: str) -> None:
    """Write each ``record`` to a new archive, preserving duplicate records and dropping nulls.

    Arbitrary bytes round-trip unchanged. The payload is the content after the WARC header and the
    optional HTTP header. ``records_df`` is evaluated more than once, so it must be
    deterministic.
    """
    archive = Location(records_df.sparkSession, path)
    record = col("record")
    parsed_df = (
        records_df.select(record.cast("binary").alias("record"))
        .filter(record.isNotNull())
        .select(record, evaluate_once(head=_head(record)))
        .withColumn(
            "size",
            greatest(length(record) - length("head") - len(_HEADER_TERMINATOR), lit(0)),
        )
        .withColumn("payload", substring(record, length("head") + 1, "size"))
    )
    referenced_digest = regexp_extract(
        header_field(col("head"), "WARC-Payload-Digest"),
        r"^sha256:(\p{XDigit}{64})$",
        1,
    )
    is_revisit = header_field(col("head"), "WARC-Type").eqNullSafe("revisit") & (
        col("size") == 0
    )
    payloads_df = parsed_df.filter(~is_revisit).select(
        _sha256("payload").alias("address"), "payload"
    )
    headers_df = parsed_df.select(
        "head",
        substring(
            record, length("head") + col("size") + 1, len(_HEADER_TERMINATOR)
        ).alias("tail"),
        when(is_revisit, unhex(referenced_digest))
        .otherwise(_sha256("payload"))
        .alias("address"),
        is_revisit.alias("is_revisit"),
        _sha256("record").alias("checksum"),
    )
    headers_df.write.parquet((archive / "headers").uri, compression="zstd")
    payload_counts_df = (
        _read_parquet(archive / "headers", _HEADERS_SCHEMA)
        .filter("NOT is_revisit")
        .groupBy("address")
        .count()
    )
    deduplicated_df = _deduplicate_payloads(
        payloads_df,
        checkpoint_dataframe(payload_counts_df.filter("count > 1").select("address")),
    )
    deduplicated_df.write.parquet((archive / "payloads").uri, compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct each original ``record`` from an archive, with its ``head`` and ``payload``.

    A revisit gets the payload whose SHA-256 it references, or null if that is not in the archive.
    The read fails if any other payload is missing, or on a payload or record checksum mismatch.
    """
    archive = Location(spark, path)
    headers_df = _read_parquet(archive / "headers", _HEADERS_SCHEMA)
    payloads_df = _read_parquet(archive / "payloads", _PAYLOADS_SCHEMA)
    body = when(col("is_revisit"), lit(b"")).otherwise(col("payload"))
    joined_df = join_lookup(headers_df, payloads_df, "address", stored=True)
    record = concat("head", body, "tail")
    is_intact = (_sha256(record) == col("checksum")) & (
        isnull("payload") | (_sha256("payload") == col("address"))
    )
    verified_df = joined_df.filter(
        isnull(assert_true(is_intact, f"the archive {path} is damaged"))
    )
    return verified_df.select(record.alias("record"), "head", "payload")


def export_warc(records_df: DataFrame, path: str) -> None:
    """Write each ``record`` to a new directory of uncompressed WARC files, one file per task."""
    record = col("record")
    # The text writer passes bytes through unchanged and restores the terminator via lineSep.
    unterminated_record = substring(
        record, 1, length(record) - len(_HEADER_TERMINATOR)
    ).cast("string")
    records_df.filter(record.isNotNull()).select(unterminated_record).write.text(
        path, lineSep=_HEADER_TERMINATOR
    )


def import_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` byte for byte from a WARC file or directory, decompressing ``.gz``.

    Tasks stream files through Arrow file systems, so no file has to fit in memory. An empty file
    yields no records. A truncated or malformed file fails the job with an error naming the file.
    """
    files_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return files_df.mapInArrow(_read_warc_files, "record binary")


def header_field(head: Column, name: str) -> Column:
    """Extract a WARC header field from a record or its head. Return null if it is missing."""
    pattern = rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"
    return nullif(regexp_extract(_leading_headers(head, 1), pattern, 1), lit(""))


def _read_parquet(location: Location, schema: str) -> DataFrame:
    return location.spark.read.schema(schema).parquet(location.uri)


def _read_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
        for record in _iter_warc_records(uri):
            records.append(record)
            if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                yield pa.record_batch({"record": records})
                records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch({"record": records})


def _iter_warc_records(uri: str) -> Iterator[bytes]:
    # Unlike Hadoop, Arrow also requires non-ASCII characters to be percent-encoded.
    file_system, path = FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe=punctuation)
    )
    terminator = _HEADER_TERMINATOR.encode()
    with io.BufferedReader(file_system.open_input_stream(path)) as stream:
        while header := stream.readline(_MAX_HEADER_BYTES):
            while not header.endswith(terminator):
                if not (line := stream.readline(_MAX_HEADER_BYTES - len(header))):
                    raise ValueError(f"{uri} has a record whose header does not end")
                header += line
            length_match = _CONTENT_LENGTH.search(header)
            if not header.startswith(b"WARC/") or not length_match:
                raise ValueError(
                    f"{uri} has a record without a WARC version or a length"
                )
            expected_bytes = int(length_match[1]) + len(terminator)
            body = stream.read(expected_bytes)
            if len(body) < expected_bytes or not body.endswith(terminator):
                raise ValueError(
                    f"{uri} has a record that does not end where its length says"
                )
            yield header + body


def _deduplicate_payloads(
    payloads_df: DataFrame, duplicate_keys_df: DataFrame
) -> DataFrame:
    """Deduplicate payloads, shuffling only the duplicates if their keys fit in a broadcast."""
    if not fits_broadcast(duplicate_keys_df):
        return payloads_df.distinct()
    unique_df, duplicates_df = (
        payloads_df.join(broadcast(duplicate_keys_df), "address", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicates_df.distinct())


def _leading_headers(record: Column, count: int) -> Column:
    # substring_index compares bytes, so it is exact even for invalid UTF-8.
    return substring_index(record.cast("string"), _HEADER_TERMINATOR, count)


def _head(record: Column) -> Column:
    has_http = lower(header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    headers = when(has_http, _leading_headers(record, 2)).otherwise(
        _leading_headers(record, 1)
    )
    return substring(record, 1, octet_length(headers) + len(_HEADER_TERMINATOR))


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header to bytes, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(
        concat_ws("\r\n", lit(first_line), *lines), lit(_HEADER_TERMINATOR)
    ).cast("binary")


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Derive a deterministic id from the capture so that a retried task writes the same record."""
    capture_json = to_json(array(col(page_id_col).cast("string"), url_col, "digest"))
    return concat(lit("<urn:sha256:"), sha2(capture_json, 256), lit(">"))


def _target_uri(url_col: str) -> Column:
    escaped_url = regexp_replace(regexp_replace(url_col, "\r", "%0D"), "\n", "%0A")
    return when(col(url_col) == "", "about:blank").otherwise(escaped_url)


def _sha256(data: Column | str) -> Column:
    return unhex(sha2(data, 256))
