import duckdb
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.plain_sql import get_job_sql
from tests.support import assert_same_rows, make_df, rows

QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.archived_pages,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_report_matches_reference_sql(spark, larger_sample_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{larger_sample_dir}/{name}.parquet'"
        )
    expected = connection.execute(get_job_sql(query))
    actual_df = query(spark, larger_sample_dir)
    assert actual_df.columns == [column for column, *_ in expected.description]
    assert_same_rows(actual_df, expected.fetchall())


def test_licence_and_shard_reports_on_known_texts(spark, tmp_path):
    texts = [(1, None), (2, "é CC BY-NC or the MIT license; cc by")]
    make_df("doc_id bigint, text string", texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(queries.licence_findings(spark, str(tmp_path))) == [
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 10, 3, 1, 8, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
    ]
    main(
        [
            "document_shards",
            "--input",
            str(tmp_path),
            "--result",
            str(tmp_path / "shards"),
        ]
    )
    null_row, text_row = rows(spark.read.parquet(str(tmp_path / "shards")))
    assert null_row[:4] == (1, 16, 0, "key") and text_row[1] == 16 + 37
    assert all(
        0 <= row[4] < 40 and row[6] in (row[4], 40) for row in (null_row, text_row)
    )
