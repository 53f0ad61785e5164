from datetime import datetime

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import JOBS
from tallyhouse.sources.database import Database
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tests.support import april, make_df, money, rows, write_inputs


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()


def test_run_uses_given_date_range(spark, sample_dir, tmp_path):
    result_path = str(tmp_path / "result")
    date_args = ["--dates", "2023-04-01", "2023-04-03"]
    main(
        [
            "run",
            "orders_revenue_trend",
            "--input",
            sample_dir,
            *date_args,
            "--result",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).count() == 3


def test_run_rejects_option_unsupported_by_job(spark, sample_dir, tmp_path):
    with pytest.raises(SystemExit, match="--output"):
        main(
            ["run", "late_rows_audit", "--input", sample_dir, "--output", str(tmp_path)]
        )


@pytest.mark.parametrize(
    "option", [["--size", "0"], ["--dates", "2023-04-03", "2023-04-01"]]
)
def test_invalid_value_error_includes_option_name(spark, sample_dir, capsys, option):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", "top_products_per_day", "--input", sample_dir, *option])
    assert f"{option[0]}:" in str(exc_info.value) + capsys.readouterr().err


def test_dates_option_selects_days_to_refresh(spark, store, tmp_path):
    late_orders = [(n, april(n), money(n), datetime(2023, 6, 1)) for n in (1, 2, 3)]
    io_args = [
        "--input",
        write_inputs(tmp_path, customer_orders=late_orders),
        "--output",
        store.root.uri,
    ]
    main(["run", "orders_day_refresh", *io_args, "--dates", "2023-04-02", "2023-04-03"])
    assert rows(store.read("orders_by_day")) == [
        (april(n), 1, money(n)) for n in (2, 3)
    ]


def test_show_prints_table_written_by_follow(spark, store, tmp_path, capsys):
    orders = [(1, april(1), money("12.34"), datetime(2023, 6, 1))]
    data_dir = write_inputs(tmp_path, customer_orders=orders)
    output_args = ["--output", store.root.uri]
    main(["follow", "stream_orders_summary", "--input", data_dir, *output_args])
    main(["show", "live_orders_summary", *output_args])
    assert "12.34" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="found: live_orders_summary"):
        main(["show", "orders_summary", *output_args])


def test_compact_merges_files_and_preserves_partitions(store):
    spec = TableSpec("parts", "part date, v decimal(28,2)", partition_by="part")
    records = [(april(n % 2 + 1), money(n)) for n in range(4)]
    for record in records:
        store.ensure(spec).insert_values([record])
    main(["compact", spec.name, "--output", store.root.uri])
    assert rows(store.table(spec).read()) == rows(records)
    assert len(store.table(spec).read_partitions([april(1)]).inputFiles()) == 1


def test_nightly_reports_six_jobs(store, sample_dir, capsys):
    main(
        [
            "nightly",
            "--date",
            "2023-05-02",
            "--input",
            sample_dir,
            "--output",
            store.root.uri,
        ]
    )
    assert capsys.readouterr().out.count(" ok|") == store.journal.read().count() == 6


def test_unused_lists_only_data_unreferenced_by_retained_versions(
    spark, tmp_path, capsys
):
    long_retention_store = Store(spark, str(tmp_path), kept_versions=99)
    table = long_retention_store.table(
        TableSpec("parts", "part int, v int", partition_by="part")
    )
    table.create_as(make_df(table.spec.columns, [(1, 0), (2, 0)]))
    (replaced_file,) = table.read_partitions([2]).inputFiles()
    for value in (1, 2):
        table.replace_partitions(make_df(table.spec.columns, [(2, value)]), [2])
    long_retention_store.table(TableSpec("whole", "v int")).create_as(
        make_df("v int", [(1,)])
    )
    main(["unused", "--output", str(tmp_path)])
    (unused_path,) = capsys.readouterr().out.splitlines()
    assert unused_path.endswith("part=2") and unused_path in replaced_file


def test_top_occupations_writes_report(spark, tmp_path):
    (tmp_path / "credits.csv").write_text("category\nactor\n")
    io_args = [
        "--source",
        str(tmp_path / "credits.csv"),
        "--destination",
        str(tmp_path),
    ]
    main(["top-occupations", *io_args, "--prefix", "daily"])
    assert (
        tmp_path / "daily/top_occupations.csv"
    ).read_text() == "occupation,count\nactor,1\n"


def test_database_commands_read_urls_from_args_file(spark, store, tmp_path):
    source_db, target_db = (
        Database.embedded(store.root / name) for name in ("source", "target")
    )
    ledger_df = make_df(
        "trans_id bigint, account_id bigint, amount decimal(18,2)", [(1, 7, money(2))]
    )
    source_db.append(ledger_df, "ledger")
    (tmp_path / "source.args").write_text(
        f"--source\n{source_db.url}\n--table\nledger\n"
    )
    args_file = f"@{tmp_path / 'source.args'}"
    main(["transfer-accounts", args_file, "--target", target_db.url])
    main(
        [
            "extract",
            args_file,
            "--split-by",
            "trans_id",
            "--output",
            str(tmp_path / "copy"),
        ]
    )
    assert rows(target_db.read_table("account_summary")) == [(7, 1, money(2))]
    assert rows(spark.read.parquet(str(tmp_path / "copy"))) == rows(ledger_df)
