"""Test database access against an embedded Derby database in the test JVM."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id, when
from tallyhouse.sources.database import Database
from tallyhouse.sources.specs import TableSpec
from tests.support import april, make_failing_df, make_df, money, rows

TOTALS = TableSpec("totals", "a bigint, b bigint, v bigint", key=("a", "b"))
LEDGER_COLUMNS = (
    "trans_id bigint, account_id bigint, amount decimal(18,2), trans_date date"
)
MAX_AMOUNT = money("9999999999999999.99")
POSTINGS = [
    (-(2**63), 1, MAX_AMOUNT, date(1970, 1, 1)),
    (5, 1, MAX_AMOUNT, april(2)),
    (5, 1, MAX_AMOUNT, april(2)),
    (6, 2, None, None),
    (None, 3, money("-0.01"), date(2032, 4, 28)),
    (None, None, None, None),
    (2**63 - 1, None, money(4), april(1)),
]
ACCOUNT_TOTALS = [(1, 3, 3 * MAX_AMOUNT), (2, 1, None), (3, 1, money("-0.01"))]


@pytest.fixture
def database(store):
    return Database.embedded(store.root / "database")


@pytest.fixture
def ledger(store):
    source_db = Database.embedded(store.root / "ledger")
    source_db.fill(make_df(LEDGER_COLUMNS, POSTINGS), "postings")
    return source_db


def table_names(database: Database) -> set[str]:
    tables_df = database.read_query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    return {name.lower() for (name,) in tables_df.collect()}


def totals(*values: tuple):
    return make_df(TOTALS.columns, values)


def test_read_partitions_are_balanced_despite_outliers_and_gaps(database):
    ids = [5, *range(3 * 10**9, 3 * 10**9 + 300), *range(10**15, 10**15 + 100)]
    database.fill(totals(*((n, 0, 0) for n in ids)), "loose")
    partition_ids_df = database.read_table("loose", split_by="a").select(
        spark_partition_id()
    )
    partition_sizes = Counter(partition_ids_df.collect()).values()
    assert sum(partition_sizes) == len(ids)
    assert max(partition_sizes) < 1.5 * len(ids) / database.connections


def test_skewed_key_does_not_inflate_partition_count(spark, database):
    skewed_df = spark.range(6000).select(
        when(col("id") < 3000, col("id")).otherwise(77).alias("a")
    )
    database.fill(skewed_df, "loose")
    partition_sizes = Counter(
        database.read_table("loose", "a").select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 6000
    assert len(partition_sizes) <= database.connections + 1


@pytest.mark.parametrize("values", [[], [(None, 1, 1)], [(7, 1, 1), (7, 1, 1)]])
def test_reads_table_without_splittable_range(database, values):
    database.append(totals(*values), "loose")
    assert rows(database.read_table("loose", split_by="a")) == values


def test_add_totals_upserts_deltas_on_composite_key_idempotently(database):
    assert database.add_totals(
        TOTALS, totals((1, 1, 1), (1, 2, 2), (2, 1, None), (3, 1, 4)), "one"
    )
    second_delta_df = totals((1, 2, 5), (2, 1, 3), (3, 1, None), (4, 1, 6))
    assert database.add_totals(TOTALS, second_delta_df, "two")
    assert not database.add_totals(TOTALS, second_delta_df, "two")
    expected = [(1, 1, 1), (1, 2, 7), (2, 1, None), (3, 1, None), (4, 1, 6)]
    assert rows(database.read_table("totals")) == expected
    assert table_names(database) == {"totals", "totals_deltas"}


def test_deduplicates_rows_staged_twice_by_task_retry(database, monkeypatch):
    original_insert = Database._insert
    monkeypatch.setattr(
        Database,
        "_insert",
        lambda db, df, table: original_insert(db, df.union(df), table),
    )
    database.rebuild(TOTALS, totals((1, 1, 1)))
    database.add_totals(TOTALS, totals((1, 1, 2), (2, 2, 5)), "one")
    assert rows(database.read_table("totals")) == [(1, 1, 3), (2, 2, 5)]


def test_appends_unkeyed_rows_exactly_once_despite_task_retry(database, monkeypatch):
    database.append(totals((1, 1, 1)), "loose")
    original_insert = Database._insert
    duplicates = iter([totals((1, 1, 1))])
    monkeypatch.setattr(
        Database,
        "_insert",
        lambda db, df, table: original_insert(
            db, df.union(next(duplicates, totals())), table
        ),
    )
    database.append(totals((1, 1, 1), (None, None, None)), "loose")
    assert rows(database.read_table("loose")) == [
        (1, 1, 1),
        (1, 1, 1),
        (None, None, None),
    ]
    assert table_names(database) == {"loose"}


def test_append_is_atomic_on_task_failure(database):
    database.append(totals((1, 1, 1)), "loose")
    with pytest.raises(Exception, match="the source broke"):
        database.append(
            totals((2, 2, 2)).union(make_failing_df(totals((3, 3, 3)).repartition(1))),
            "loose",
        )
    with pytest.raises(ValueError, match="not empty"):
        database.fill(totals(), "loose")
    assert rows(database.read_table("loose")) == [(1, 1, 1)]


@pytest.mark.parametrize("breaks", ["while staging", "inside the transaction"])
def test_failed_delta_rolls_back_and_can_be_retried(database, breaks):
    database.add_totals(TOTALS, totals((1, 1, 1)), "one")
    valid_df = totals((1, 1, 1), (2, 2, 2))
    with pytest.raises(Exception, match="the source broke|duplicate key"):
        failing_df = (
            make_failing_df(valid_df)
            if breaks == "while staging"
            else valid_df.union(totals((2, 2, 3)))
        )
        database.add_totals(TOTALS, failing_df, "two")
    assert rows(database.read_table("totals")) == [(1, 1, 1)]
    assert table_names(database) == {"totals", "totals_deltas"}
    assert database.add_totals(TOTALS, valid_df, "two")


def test_rejects_sql_injection_in_table_names_and_ids(database):
    # Both injection payloads are synthetic test inputs.
    with pytest.raises(ValueError):
        database.read_table("totals; DROP TABLE totals")
    with pytest.raises(ValueError):
        database.add_totals(TOTALS, totals(), "x' OR '1' = '1")
