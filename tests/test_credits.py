import csv
import io
from collections import Counter

import pytest

from tallyhouse.errors import SchemaMismatch
from tallyhouse.plans.credits import frequent_people_approx
from tallyhouse.plans.credits.records import CREDITS_HEADER
from tallyhouse.plans.credits.reports import publish_top_occupations
from tests.support import rows, run_sql


@pytest.fixture(scope="module")
def credits_text(larger_sample_dir) -> str:
    records = run_sql(
        larger_sample_dir, "SELECT csv_text FROM title_principals ORDER BY record_no"
    )
    return "\r\n".join([CREDITS_HEADER, *(text for (text,) in records.fetchall())])


@pytest.fixture
def publish(spark, tmp_path):
    """Provide a function that publishes a report from CSV text and returns (ranked rows, report text)."""

    def publish_report(csv_text: str) -> tuple[list[tuple], str]:
        (tmp_path / "credits.csv").write_bytes(csv_text.encode())
        ranked_df = publish_top_occupations(
            spark, str(tmp_path / "credits.csv"), str(tmp_path), "a/b"
        )
        return (
            rows(ranked_df),
            (tmp_path / "a/b/top_occupations.csv").read_bytes().decode(),
        )

    return publish_report


def column(csv_text: str, name: str) -> list[str | None]:
    return [
        record[name] for record in csv.DictReader(io.StringIO(csv_text, newline=""))
    ]


def test_report_on_large_file_matches_sequential_count(publish, setting, credits_text):
    setting("spark.sql.files.maxPartitionBytes", 20_000)
    expected = Counter(column(credits_text, "category")).most_common(10)
    ranked_rows, report = publish(credits_text)
    assert ranked_rows == [(rank, *pair) for rank, pair in enumerate(expected, start=1)]
    assert column(report, "occupation") == [name or "" for name, _ in expected]


def test_resolves_category_by_name_and_distinguishes_missing_from_empty(publish):
    ranked_rows, report = publish('id,"category"\n1\n\n2,\n3,""\n4,"a,b",surplus\n')
    assert ranked_rows == [(1, "", 2), (2, None, 1), (3, "a,b", 1)]
    assert report == 'occupation,count\r\n,2\r\n,1\r\n"a,b",1\r\n'


@pytest.mark.parametrize("text", ["", "id,category\n"])
def test_empty_input_overwrites_report_with_header_only(publish, text):
    publish("category\nactor\n")
    assert publish(text) == ([], "occupation,count\r\n")


def test_missing_category_column_raises(publish):
    with pytest.raises(SchemaMismatch, match="category"):
        publish("id,Category\n1,actor\n")


def test_frequent_people_estimates_are_within_error_bound(
    spark, larger_sample_dir, credits_text
):
    counts = Counter(
        p for p in column(credits_text, "person_id") if p not in (None, "", "\\N")
    )
    actual = frequent_people_approx(spark, larger_sample_dir).collect()
    frequent_ids = {
        person_id
        for person_id, count in counts.items()
        if count >= 0.002 * counts.total()
    }
    assert frequent_ids and frequent_ids <= {row.person_id for row in actual}
    for person_id, estimate, total in actual:
        assert total == counts.total()
        assert counts[person_id] >= 0.001 * total
        assert abs(estimate - counts[person_id]) <= 0.001 * total
