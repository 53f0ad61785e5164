"""Test CSV handling against Python's ``csv`` module. All test data is synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, transform

from tallyhouse.errors import SchemaMismatch
from tallyhouse.functions.csv_text import split_raw_fields, unquote
from tallyhouse.sources.csv_files import export_csv, load_csv, write_report
from tallyhouse.sources.csv_records import open_csv
from tallyhouse.sources.locations import Location
from tests.awkward import NAMES
from tests.support import april, make_df, money, get_physical_plan, rows

CONTROL_TEXTS = ["\x00", "a\x00b", "\x1a", "\ufeff", "\r", "a\r", "\x85", "\u2028"]

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
tricky_text = st.text('ab ,"\\\n\r\t#é\U0001f600', max_size=6)
unquoted_field = st.from_regex(r'([ab \\][ab "\\]{0,4})?', fullmatch=True)
quoted_field = tricky_text.map(lambda text: '"' + text.replace('"', '""') + '"')
record_text = st.lists(unquoted_field | quoted_field, min_size=2, max_size=6).map(
    ",".join
)


@few_examples
@given(st.lists(record_text, min_size=20, max_size=40))
def test_field_splitting_matches_python_csv_reader(spark, records):
    parsed_df = make_df("text string", [(text,) for text in records]).select(
        "text", transform(split_raw_fields(col("text")), unquote)
    )
    for text, fields in parsed_df.collect():
        assert fields == next(csv.reader(io.StringIO(text, newline="")))


def generate_csv_records(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)

    def generate_field() -> str:
        if rng.random() < 0.5:
            return rng.choice(["", "plain", '12" reel', 'a""b'])
        fragments = ["\n", "\n", "\r\n", ",", '""', ',""', "text", "line\n" * 40]
        return (
            '"' + "".join(rng.choices(fragments, [9, 9, 3, 5, 5, 5, 5, 1], k=3)) + '"'
        )

    return [
        ",".join(generate_field() for _ in range(rng.randint(1, 4)))
        for _ in range(count)
    ]


def read_records(spark, path: Path) -> tuple[str | None, list[str]]:
    with open_csv(spark, str(path)) as source:
        return source.header, [text for _, text in rows(source.records)]


@pytest.mark.parametrize(
    "block_bytes, line_end", [(61, "\n"), (150, "\r\n"), (10**6, "\n")]
)
def test_records_stay_intact_and_ordered_across_block_boundaries(
    spark, setting, tmp_path, block_bytes, line_end
):
    setting("spark.sql.files.maxPartitionBytes", block_bytes)
    setting("spark.sql.files.openCostInBytes", 0)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    setting("spark.sql.execution.arrow.maxBytesPerBatch", 100)
    parts = [
        generate_csv_records(seed, count)
        for seed, count in [(1, 2), (2, 120), (3, 0), (4, 30)]
    ]
    for file_index, records in enumerate(parts):
        text = "".join(line + line_end for line in ["a,b", *records])
        (tmp_path / f"{file_index}.csv").write_bytes(text.encode())
    assert read_records(spark, tmp_path) == (
        "a,b",
        [text for part in parts for text in part],
    )


def test_single_line_records_are_read_in_parallel_without_shuffle(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", 200)
    (tmp_path / "a.csv").write_text(
        "\ufeffa,b\n" + '1,"x,y"\n' * 200 + "2,z", encoding="utf-8"
    )
    with open_csv(spark, str(tmp_path / "a.csv")) as source:
        assert source.header == "a,b"
        assert source.records.count() == 201
        assert source.records.select(spark_partition_id()).distinct().count() > 5
        assert "hashpartitioning" not in get_physical_plan(source.records)


def test_reads_same_records_when_blocks_exceed_broadcast_threshold(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", 150)
    setting("spark.sql.files.openCostInBytes", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", 100)
    records = generate_csv_records(seed=5, count=120)
    (tmp_path / "a.csv").write_bytes(
        "".join(f"{line}\n" for line in ["a,b", *records]).encode()
    )
    with open_csv(spark, str(tmp_path)) as source:
        assert [text for _, text in rows(source.records)] == records
        assert "Broadcast" not in get_physical_plan(source.records)


def test_unclosed_quote_terminates_at_end_of_file(spark, setting, tmp_path):
    setting("spark.sql.files.minPartitionNum", 1)
    (tmp_path / "1.csv").write_text('a\n"left open\nto the end\n')
    (tmp_path / "2.csv").write_text("a\nnext\n")
    assert read_records(spark, tmp_path) == ("a", ['"left open\nto the end', "next"])


def test_unclosed_quote_raises_when_record_exceeds_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.csv_records._MAX_RECORD_BYTES", 1000)
    # Deliberately corrupted.
    (tmp_path / "open.csv").write_text('a,b\n1,"stray\n' + "2,plain\n" * 30_000)
    with open_csv(spark, str(tmp_path / "open.csv")) as source:
        with pytest.raises(Exception, match='left open in 1,"stray'):
            source.records.collect()


def test_raises_when_block_boundaries_change_between_scans(spark, setting, tmp_path):
    (tmp_path / "a.csv").write_text("a\n" + '"one\nrecord"\n' * 100)
    setting("spark.sql.files.maxPartitionBytes", 200)
    with open_csv(spark, str(tmp_path)) as source:
        setting("spark.sql.files.maxPartitionBytes", 300)
        with pytest.raises(Exception, match="blocks have moved"):
            source.records.count()


def test_files_with_different_headers_are_rejected(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(SchemaMismatch):
        read_records(spark, tmp_path)


def test_empty_file_has_no_header_or_records(spark, tmp_path):
    (tmp_path / "a.csv").touch()
    assert read_records(spark, tmp_path / "a.csv") == (None, [])


@few_examples
@given(st.lists(tricky_text | st.text(max_size=5), min_size=40, max_size=60))
def test_arbitrary_text_round_trips_through_export_and_load(
    spark, tmp_path_factory, texts
):
    schema = "n int, a string, b string"
    data = [(n, text, text) for n, text in enumerate([*NAMES, *CONTROL_TEXTS, *texts])]
    export_dir = str(tmp_path_factory.mktemp("export") / "rows")
    export_csv(make_df(schema, data), export_dir)
    assert rows(load_csv(spark, export_dir, schema)) == data


def test_export_omits_header_and_uses_minimal_quoting_and_lf(spark, tmp_path):
    data = [
        (1, 'a "b", c', money(1.5), april(1)),
        (2, "", None, None),
        (3, None, money(0), None),
    ]
    df = make_df("n int, t string, m decimal(18,2), d date", data).coalesce(1)
    export_csv(df, str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_bytes() == b'1,"a ""b"", c",1.50,2023-04-01\n2,"",,\n3,,0.00,\n'


@pytest.mark.parametrize(
    "line", ["1", "1,2023-04-01,3", "x,2023-04-01", "1,2023-02-30", "n,d"]
)
def test_load_raises_on_malformed_record(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"1,2023-04-01\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_csv(spark, str(tmp_path), "n int, d date").collect()


def test_write_report_overwrites_previous_report_with_single_file(spark, tmp_path):
    report_location = Location(spark, str(tmp_path / "report.csv"))
    write_report(make_df("old int", [(1,)]), report_location)
    write_report(
        make_df("name string, n int", [("é\nb", 3), (None, 2), ('a,"', 1)]),
        report_location,
    )
    assert [file.name for file in tmp_path.glob("[!.]*")] == ["report.csv"]
    assert (tmp_path / "report.csv").read_bytes().decode() == (
        'name,n\r\n"é\nb",3\r\n,2\r\n"a,""",1\r\n'
    )
