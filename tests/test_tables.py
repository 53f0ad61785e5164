import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.errors import (
    ConstraintViolation,
    SchemaMismatch,
    TableExists,
    TableMissing,
)
from tallyhouse.operators.constraints import ForeignKey
from tallyhouse.sources.locations import Location
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tests.support import (
    INT_MAX,
    april,
    list_parquet_files,
    make_failing_df,
    make_df,
    get_physical_plan,
    rows,
)

PLAIN_SPEC = TableSpec("plain", "k bigint, v int")
KEYED_SPEC = TableSpec("keyed", "k bigint, v int", key=("k",), enforced=True)
PARTITIONED_SPEC = TableSpec("by_day", "d date, v int", partition_by="d")


def pairs(*values: tuple):
    return make_df("k bigint, v bigint", values)


def days(*values: tuple):
    return make_df(PARTITIONED_SPEC.columns, values)


def test_empty_table_is_readable_with_its_schema(store):
    store.table(PLAIN_SPEC).create()
    df = store.table(PLAIN_SPEC).read()
    assert df.dtypes == [("k", "bigint"), ("v", "int")]
    assert df.isEmpty()


def test_creating_existing_table_fails_without_if_absent(store):
    table = store.ensure(PLAIN_SPEC)
    table.append(pairs((1, 1)))
    table.create(if_absent=True)
    with pytest.raises(TableExists):
        table.create()
    with pytest.raises(TableExists):
        store.create_all(KEYED_SPEC, PLAIN_SPEC)
    assert rows(table.read()) == [(1, 1)]
    assert not store.table(KEYED_SPEC).exists


def test_loads_are_idempotent_and_readable_until_compaction(store):
    table = store.ensure(PLAIN_SPEC)
    for load_id, key in [("first", 1), ("second", 2), ("first", 3), (None, 4)]:
        table.append_once(pairs((key, 0)), load_id)
    assert rows(table.read()) == [(1, 0), (2, 0), (4, 0)]
    assert [table.read_load(name).first().k for name in ("first", "second", None)] == [
        1,
        2,
        4,
    ]
    with pytest.raises(LookupError, match="has not taken"):
        table.read_load("third")
    table.compact()
    with pytest.raises(LookupError, match="rewritten"):
        table.read_load("first")


def test_create_as_skips_existing_table_without_evaluating_source(store):
    table = store.table(PLAIN_SPEC)
    assert table.create_as(pairs((1, 1)))
    assert not table.create_as(make_failing_df(pairs((2, 2))))
    assert rows(table.read()) == [(1, 1)]


def test_rows_are_appended_by_name_by_position_or_as_values(store):
    table = store.ensure(PLAIN_SPEC)
    table.append(make_df("v int, k bigint", [(10, 1)]))
    table.append_by_position(make_df("v int, k bigint", [(2, 20)]))
    table.insert_values([(3, 30), (4, None)])
    assert rows(table.read()) == [(1, 10), (2, 20), (3, 30), (4, None)]
    assert rows(table.read_last_write()) == [(3, 30), (4, None)]


def test_replace_accepts_self_referencing_query_or_empty_dataframe(store):
    table = store.table(PLAIN_SPEC)
    table.create_as(pairs((1, 1)))
    table.replace(table.read().withColumn("v", col("v") + 1))
    assert rows(table.read()) == [(1, 2)]
    table.replace(pairs())
    assert rows(table.read()) == []


def test_schema_change_requires_rebuild(store):
    store.ensure(PLAIN_SPEC).append(pairs((1, 1)), {"note": 1})
    table = store.table(replace(PLAIN_SPEC, columns="k bigint, v bigint"))
    with pytest.raises(SchemaMismatch):
        table.replace(pairs((2, 2**40)))
    table.rebuild(pairs((2, 2**40)))
    assert rows(table.read()) == [(2, 2**40)]
    assert table.notes == {}


def test_drop_removes_table_data_and_metadata(store):
    table = store.ensure(PLAIN_SPEC)
    table.append(pairs((1, 1)), table.run_note("first"))
    table.drop()
    assert not store.table(PLAIN_SPEC).exists
    assert not list_parquet_files(store.root)
    table.drop(if_exists=True)
    for operation in (table.drop, table.read):
        with pytest.raises(TableMissing):
            operation()
    assert not store.ensure(PLAIN_SPEC).has_run("first")


def test_failed_write_rolls_back_without_orphan_files(store):
    table = store.table(PLAIN_SPEC)
    table.create_as(pairs((1, 1)))
    files_before = list_parquet_files(store.root)
    with pytest.raises(Exception, match="the source broke"):
        table.replace(make_failing_df(pairs((2, 2))), {"note": 1})
    assert rows(store.table(PLAIN_SPEC).read()) == [(1, 1)]
    assert store.table(PLAIN_SPEC).notes == {}
    assert list_parquet_files(store.root) == files_before


@pytest.mark.parametrize("ansi", [True, False])
def test_integer_overflow_raises_regardless_of_ansi_mode(store, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="v does not fit int"):
        store.ensure(PLAIN_SPEC).append(pairs((1, INT_MAX + 1)))


@pytest.mark.parametrize(
    "values, cause",
    [
        ([(2, 1), (None, 1)], "null k"),
        ([(2, 1), (2, 1)], "repeated k"),
        ([(2, 1), (1, 1)], "repeated k"),
        ([(2, 1), (3, INT_MAX + 1)], "v does not fit int"),
        ([(2, None), (3, 99)], "unknown v"),
        ([(None, 99), (1, 1)], "null k; repeated k; unknown v"),
    ],
)
def test_constraint_violation_rejects_entire_write(store, values, cause):
    table = store.table(KEYED_SPEC)
    table.create_as(pairs((1, 1)))
    files_before = list_parquet_files(store.root)
    foreign_key = ForeignKey("v", make_df("id bigint", [(1,), (1,), (None,)]))
    with pytest.raises(ConstraintViolation) as exc_info:
        table.append(pairs(*values), foreign_keys=[foreign_key])
    assert exc_info.value.cause == cause
    assert rows(store.table(KEYED_SPEC).read()) == [(1, 1)]
    assert list_parquet_files(store.root) == files_before


def test_foreign_key_allows_null(store):
    table = store.ensure(KEYED_SPEC)
    table.append(
        pairs((1, None)), foreign_keys=[ForeignKey("v", make_df("id bigint", []))]
    )
    assert rows(table.read()) == [(1, None)]


def test_write_from_stale_snapshot_is_rejected(store):
    writer = store.ensure(PLAIN_SPEC)
    stale_writer = store.table(PLAIN_SPEC)
    writer.append(pairs((1, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.append(pairs((2, 2)))
    assert rows(store.table(PLAIN_SPEC).read()) == [(1, 1)]


def test_previous_version_stays_readable_and_older_versions_are_removed(store):
    table = store.table(PLAIN_SPEC)
    table.create_as(pairs((1, 1)))
    oldest_files = list_parquet_files(store.root)
    table.replace(pairs((2, 2)))
    previous_df = table.read()
    table.replace(pairs((3, 3)))
    assert rows(previous_df) == [(2, 2)]
    assert list_parquet_files(store.root).isdisjoint(oldest_files)
    assert table.unused_folders() == []


def test_replace_partitions_does_not_rewrite_other_partitions(store):
    table = store.table(PARTITIONED_SPEC)
    table.create_as(days((april(1), 1), (april(2), 2), (april(3), 3), (None, 4)))
    files_before = table.read_partitions([april(1)]).inputFiles()
    table.replace_partitions(
        days((april(2), 20), (None, 40)), [april(2), april(3), None]
    )
    assert rows(table.read()) == [(april(1), 1), (april(2), 20), (None, 40)]
    assert table.read_partitions([april(1)]).inputFiles() == files_before
    assert rows(table.read_partitions([None])) == [(None, 40)]


def test_replace_partitions_rejects_rows_outside_target_partitions(store):
    with pytest.raises(ValueError, match="outside"):
        store.ensure(PARTITIONED_SPEC).replace_partitions(
            days((april(2), 1)), [april(1)]
        )


def test_filter_on_partition_column_prunes_partitions(store):
    table = store.table(PARTITIONED_SPEC)
    table.create_as(days((april(1), 1), (april(2), 2)))
    table.append(days((april(1), 3)))
    filtered_df = table.read().filter("d = '2023-04-01'")
    assert "PartitionFilters: [isnotnull(d" in get_physical_plan(filtered_df)
    assert rows(filtered_df) == [(april(1), 1), (april(1), 3)]


def test_compaction_merges_files_and_preserves_rows_and_metadata(store):
    table = store.ensure(PARTITIONED_SPEC)
    for value in range(3):
        table.append(days((april(1), value)), {"last": value})
    table.compact()
    assert rows(table.read()) == [(april(1), value) for value in range(3)]
    assert len(table.read().inputFiles()) == 1
    assert table.notes == {"last": 2}


def test_directory_and_version_file_counts_stay_bounded_after_many_appends(
    spark, store
):
    table = store.ensure(PLAIN_SPEC)
    for key in range(200):
        table.append_once(spark.sql(f"SELECT {key}L AS k, 0 AS v"), f"load {key}")
    table_dir = store.root / PLAIN_SPEC.name
    assert rows(store.read(PLAIN_SPEC.name)) == [(key, 0) for key in range(200)]
    assert (
        len(table_dir.children("write=*")) <= 40
        and len(table_dir.children("_versions/*.json")) <= 40
    )
    assert rows(table.read_load("load 195")) == [(195, 0)]
    with pytest.raises(LookupError, match="rewritten"):
        table.read_load("load 3")


def test_auto_compaction_preserves_partitioning_and_skips_unchanged_partitions(
    store, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.tables._MERGED_AT_ONCE", 2)
    table = store.table(PARTITIONED_SPEC)
    table.create_as(days((april(2), 0)))
    files_before = table.read().inputFiles()
    for value in range(4):
        table.append(days((april(1), value), (None, value)))
    assert rows(table.read_partitions([None])) == [(None, value) for value in range(4)]
    assert len(table.read_partitions([april(1)]).inputFiles()) == 3
    assert table.read_partitions([april(2)]).inputFiles() == files_before


def test_data_from_another_process_is_listed_as_unused_but_not_deleted(
    spark, store, tmp_path
):
    store.table(PLAIN_SPEC).create_as(pairs((1, 1)))
    copied_store = Store(
        spark, str(shutil.copytree(store.root.uri, tmp_path / "inherited"))
    )
    files_before = list_parquet_files(copied_store.root)
    table = copied_store.table(PLAIN_SPEC)
    table.replace(pairs((2, 2)))
    table.drop()
    assert list_parquet_files(copied_store.root) == files_before
    assert {Path(folder.uri) for folder in table.unused_folders()} == {
        f.parent for f in files_before
    }


def test_caller_provided_location_cannot_be_deleted(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    (location / "mine.txt").write_text("kept")
    assert not location.discard()
    assert not (location / "mine.txt").discard()
    assert not (location.new_child("own-") / "../mine.txt").discard()
    assert (tmp_path / "mine.txt").read_text() == "kept"


def test_staged_data_is_cleaned_up_on_error(store):
    with pytest.raises(KeyError), store.staged(pairs((1, 1))) as staged_df:
        assert rows(staged_df) == [(1, 1)]
        raise KeyError
    assert store.staging.children() == []


def test_store_supports_uri_with_spaces(spark, tmp_path):
    store = Store(spark, f"file:{tmp_path}/my store/")
    store.table(PARTITIONED_SPEC).create_as(days((april(1), 1)))
    assert rows(store.table(PARTITIONED_SPEC).read()) == [(april(1), 1)]
