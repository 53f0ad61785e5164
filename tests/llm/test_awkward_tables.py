"""Test every report on empty tables, all-null rows, duplicates and conflicting column names."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import REPORTS
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support import make_df, rows, run_concurrently

COLUMNS = {
    "documents": "doc_id bigint, text string, lang string",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
INTERNAL_COLUMN_NAMES = (
    "_hash _salt _salts block count findings fingerprint found head held_out id key lang_pred law"
    " licences n_chars n_words node partition payload position reader record score shard size slot"
    " token_ids vector word"
).split()

TEXTS = [*EDGE_CASE_TEXTS, *[" ".join(generate_words(1, 400))] * 2, "the MIT license"]
POPULATED_TABLES = {
    "documents": [(n, text, "en" if n % 3 else None) for n, text in enumerate(TEXTS)],
    "benchmark": [(1, " ".join(generate_words(1, 12))), (None, "1234"), (2, None)],
    "pages": [
        (n, text and f"http://a.net/es/{n}", text) for n, text in enumerate(TEXTS)
    ],
    "embeddings": [
        (0, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [1.0, None]),
        (3, []),
        (20, [0.0, 0.0]),
    ],
}


def write_tables(output_dir, tables: dict, extra_columns=()) -> str:
    for name, schema in COLUMNS.items():
        df = with_conflicting_columns(make_df(schema, tables[name]), *extra_columns)
        df.coalesce(1).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("n_rows", [0, 2], ids=["empty", "all null"])
def test_report_row_counts_on_empty_and_all_null_tables(spark, tmp_path, n_rows):
    null_tables = {
        name: [(None,) * len(POPULATED_TABLES[name][0])] * n_rows for name in COLUMNS
    }
    input_dir = write_tables(tmp_path, null_tables)

    def check(report):
        expected = 0 if report is queries.nearest_embeddings else n_rows
        assert len(report(spark, input_dir).collect()) == expected

    run_concurrently(check, REPORTS)


def test_extra_columns_and_salted_joins_do_not_change_reports(spark, tmp_path, setting):
    duplicated_tables = {name: values * 2 for name, values in POPULATED_TABLES.items()}
    baseline_dir = write_tables(tmp_path / "plain", duplicated_tables)
    conflicting_dir = write_tables(
        tmp_path / "clashing", duplicated_tables, INTERNAL_COLUMN_NAMES
    )
    expected = {}
    run_concurrently(
        lambda report: expected.update({report: rows(report(spark, baseline_dir))}),
        REPORTS,
    )
    setting("spark.sql.autoBroadcastJoinThreshold", -1)

    def check(report):
        actual = rows(report(spark, conflicting_dir))
        assert actual == expected[report]
        if report is queries.nearest_embeddings:
            assert actual == [(0, 1, 1, 5.0)]
        else:
            assert len(actual) == 2 * len(TEXTS)

    run_concurrently(check, REPORTS)
