import gzip
import hashlib
import io
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import warc
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, rows, run_concurrently

LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    (1, "http://a.test/", LARGE),
    (9, "http://b.test/\r\nWARC-Type: forged", LARGE),
    (9, "http://b.test/\r\nWARC-Type: forged", LARGE),
    (None, None, LARGE),
    (2, "", SMALL),
    (3, "http://c.test/", SMALL),
    (4, "http://d.test/", None),
    (5, "http://e.test/", ""),
    (6, "http://f.test/", "\r\n\r\nWARC/1.1\r\n\r\n\x00" * 50_000),
]


def make_warc_records(pages=PAGES):
    pages_df = make_df("page_id bigint, url string, html string", pages)
    return warc.build_warc_records(
        with_conflicting_columns(pages_df, "payload", "digest")
    )


def parse_warc_records(data: bytes) -> list[tuple[dict, bytes]]:
    """Parse the header fields and HTTP body of each record according to the WARC spec."""
    stream, records = io.BytesIO(data), []
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        fields = dict(
            line.decode()[:-2].split(": ", 1) for line in iter(stream.readline, b"\r\n")
        )
        block = stream.read(int(fields["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"
        records.append((fields, block.partition(b"\r\n\r\n")[2]))
    return records


def test_export_writes_response_and_revisit_records(spark, tmp_path):
    warc.export_warc(make_warc_records(), str(tmp_path / "files"))
    records = parse_warc_records(
        b"".join(map(Path.read_bytes, tmp_path.glob("files/part-*")))
    )
    assert len(records) == len(PAGES)
    records_by_id = {fields.get("Page-ID"): (fields, body) for fields, body in records}
    for page_id, _, html in PAGES:
        fields, body = records_by_id[page_id and str(page_id)]
        payload = (html or "").encode()
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(payload).hexdigest()}"
        )
        if page_id in (1, None):
            assert (fields["WARC-Type"], fields["Refers-To-Page-ID"], body) == (
                "revisit",
                "9",
                b"",
            )
            assert fields["WARC-Refers-To"] == records_by_id["9"][0]["WARC-Record-ID"]
        else:
            assert (fields["WARC-Type"], body) == ("response", payload)


def test_imports_plain_and_gzipped_files_losslessly(spark, tmp_path):
    expected = rows(make_warc_records())
    crawl_dir = tmp_path / "crawl 1"
    warc.export_warc(make_warc_records(), str(crawl_dir))
    (crawl_dir / "empty.warc").touch()
    gzip_members = [gzip.compress(record) for (record,) in expected * 3]
    (crawl_dir / "100% é.warc.gz").write_bytes(b"".join(gzip_members))
    warc.write_archive(
        warc.import_warc(spark, str(crawl_dir)), str(tmp_path / "archive")
    )
    restored_df = warc.read_archive(spark, str(tmp_path / "archive"))
    assert rows(restored_df.select("record")) == rows(expected * 4)


def test_import_raises_on_malformed_file(spark, tmp_path):
    # Synthetic files, each deliberately corrupted after one valid record.
    valid_record = b"WARC/1.1\r\ncontent-length: 2\r\n\r\nok\r\n\r\n"
    malformed_records = {
        "cut_in_header": valid_record[:20],
        "cut_in_block": valid_record[:-5],
        "wrong_length": valid_record.replace(b"2", b"1"),
        "no_version": valid_record[10:],
    }

    def assert_import_fails(name: str):
        (tmp_path / name).write_bytes(valid_record + malformed_records[name])
        with pytest.raises(Exception, match=f"{name} has a record"):
            warc.import_warc(spark, str(tmp_path / name)).count()

    run_concurrently(assert_import_fails, malformed_records)


def test_archive_round_trips_records_and_deduplicates_payloads(spark, tmp_path):
    # Synthetic third-party records: a non-HTTP record, an unresolved revisit, and invalid data.
    external_records = [
        b"WARC/1.0\r\nwarc-type:resource\r\nX: \xff\r\n\r\n"
        + LARGE.encode()
        + b"\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:AB\r\n\r\n\r\n\r\n",
        b"\xfe\xc3\r\n\r\n\xe2\x82",
        b"",
    ]
    records_df = make_warc_records().union(
        make_df("record binary", [(record,) for record in [*external_records, None]])
    )
    warc.write_archive(records_df, str(tmp_path / "archive"))
    restored_df = warc.read_archive(spark, str(tmp_path / "archive"))
    assert rows(restored_df.select("record")) == rows(records_df.dropna())
    revisits_df = restored_df.filter(
        warc.header_field(col("head"), "WARC-Type") == "revisit"
    )
    assert rows(revisits_df.select("payload")) == [(LARGE.encode(),)] * 2 + [(None,)]
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 4


@pytest.mark.parametrize("payload", [b"deliberately corrupted", None])
def test_reading_corrupted_archive_raises(spark, tmp_path, payload):
    warc.write_archive(make_warc_records(PAGES[:1]), str(tmp_path / "good"))
    shutil.copytree(tmp_path / "good/headers", tmp_path / "bad/headers")
    payloads_df = spark.read.parquet(str(tmp_path / "good/payloads"))
    corrupted_df = payloads_df.withColumn("payload", lit(payload).cast("binary"))
    corrupted_df.write.parquet(str(tmp_path / "bad/payloads"))
    with pytest.raises(Exception, match="is damaged"):
        warc.read_archive(spark, str(tmp_path / "bad")).select("head").collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_archive(make_warc_records([]), str(tmp_path / "archive"))
    assert rows(warc.read_archive(spark, str(tmp_path / "archive"))) == []
