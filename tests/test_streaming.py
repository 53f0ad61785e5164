import os
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import streaming
from tallyhouse.sources.inputs import INPUT_COLUMNS
from tallyhouse.sources.store import Store
from tallyhouse.streaming.accounts import (
    LIVE_ACCOUNT_SUMMARY,
    SEEN_POSTINGS,
    find_duplicate_candidates,
    take_postings,
)
from tallyhouse.streaming.batches import MicroBatch, start
from tallyhouse.streaming.credits import take_credits
from tallyhouse.streaming.feeds import FEEDS, start_feed
from tallyhouse.streaming.orders import LIVE_ORDERS_SUMMARY, take_orders
from tallyhouse.streaming.products import PRODUCT_WINDOWS, take_sales
from tallyhouse.streaming.replay import replay_input
from tallyhouse.streaming.visits import (
    INGESTED_STORE_DAYS,
    REJECTED_VISIT_LINES,
    take_visit_lines,
)
from tests.awkward import generate_edge_case_inputs
from tests.support import (
    april,
    assert_same_rows,
    make_df,
    money,
    get_physical_plan,
    rows,
    run_concurrently,
    write_inputs,
)

NOW = datetime(2023, 4, 30)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("streamed"), **generate_edge_case_inputs(seed=4)
    )


# Maps each streaming job to the last table it writes in a micro-batch.
FINAL_TABLE_BY_JOB = {
    streaming.stream_orders_summary: "live_orders_summary",
    streaming.stream_orders_closed_days: "on_time_orders_summary",
    streaming.stream_sales_summary: "live_sales_summary",
    streaming.stream_product_windows: "product_windows",
    streaming.stream_store_latest_day: "latest_store_day",
    streaming.stream_account_summary: "live_account_summary",
    streaming.stream_top_occupations: "live_occupation_counts",
    streaming.stream_visit_lines_ingest: "ingested_store_days",
}


def test_replay_delivers_ordered_batches_and_rerun_is_noop(store, tmp_path):
    def collect_batch(batch: MicroBatch):
        batches.append(rows(batch.rows.select("line_no")))

    batches = []
    input_dir = write_inputs(
        tmp_path / "in", visit_lines=[(n * 7 % 90, "", "") for n in range(90)]
    )
    for _ in range(2):
        replay_input(
            input_dir, "visit_lines", collect_batch, store, "numbers", cut_by="line_no"
        )
    assert len(batches) == 3
    assert [line_no for batch in batches for (line_no,) in batch] == list(range(90))


def test_replay_fails_if_processed_file_has_changed(store, tmp_path):
    input_dir = write_inputs(tmp_path / "in", visit_lines=[(1, "", "")])
    replay_input(
        input_dir, "visit_lines", lambda _: None, store, "lines", cut_by="line_no"
    )
    write_inputs(tmp_path / "in", visit_lines=[(n, "", "") for n in range(9)])
    with pytest.raises(RuntimeError, match="has changed"):
        replay_input(
            input_dir, "visit_lines", lambda _: None, store, "lines", cut_by="line_no"
        )


def test_redelivered_batch_is_not_reprocessed(store):
    lines_df = make_df("visit_lines", [(1, "a.csv", "made up and broken")])
    for _ in range(2):
        take_orders(
            MicroBatch(
                make_df("customer_orders", [(1, april(1), money(5), NOW)]), 0, store
            )
        )
        take_visit_lines(MicroBatch(lines_df, 0, store))
    assert rows(store.table(LIVE_ORDERS_SUMMARY).read()) == [(april(1), 1, money(5))]
    assert rows(store.table(REJECTED_VISIT_LINES).read()) == [
        (*rows(lines_df)[0], "not 4 fields")
    ]


def test_lost_checkpoint_raises_instead_of_skipping_batches(store):
    take_orders(MicroBatch(make_df("customer_orders", []), 5, store))
    with pytest.raises(RuntimeError, match="ahead"):
        take_orders(MicroBatch(make_df("customer_orders", []), 0, store))


def test_occupations_report_is_overwritten_after_each_batch(store):
    report_path = Path(store.root.uri) / "top_occupations.csv"
    take_credits(
        MicroBatch(make_df("title_principals", [(5, ",,,actor")]), 0, store), store.root
    )
    assert report_path.read_bytes() == b"occupation,count\r\nactor,1\r\n"
    take_credits(
        MicroBatch(make_df("title_principals", [(2, ",,,editor")]), 1, store),
        store.root,
    )
    assert report_path.read_bytes() == b"occupation,count\r\neditor,1\r\nactor,1\r\n"


def test_running_query_processes_new_files(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = spark.readStream.schema(INPUT_COLUMNS["customer_orders"]).parquet(
        str(input_dir)
    )
    query = start(stream_df, take_orders, store, "orders", every="100 milliseconds")
    try:
        for amount in (None, money(5)):
            order_df = make_df("customer_orders", [(1, april(1), amount, NOW)])
            order_df.write.parquet(str(input_dir), mode="append")
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.table(LIVE_ORDERS_SUMMARY).read()) == [(april(1), 2, money(5))]


def test_table_rejects_batches_from_another_stream(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    make_df("customer_orders", [(1, april(1), money(5), NOW)]).write.parquet(input_dir)
    stream_df = spark.readStream.schema(INPUT_COLUMNS["customer_orders"]).parquet(
        input_dir
    )
    start(stream_df, take_orders, store, "orders").awaitTermination()
    with pytest.raises(StreamingQueryException, match="another stream"):
        start(stream_df, take_orders, store, "other_orders").awaitTermination()


def test_feed_and_replay_produce_identical_tables(spark, tmp_path, data_dir):
    def check_feed(name: str):
        feed_store, replay_store = (
            Store(spark, str(tmp_path / name / subdir)) for subdir in ("a", "b")
        )
        start_feed(spark, name, data_dir, feed_store.root.uri).awaitTermination()
        getattr(streaming, name)(spark, data_dir, replay_store.root.uri, deliveries=1)
        assert feed_store.table_names() == replay_store.table_names() != []
        for table_name in feed_store.table_names():
            assert_same_rows(feed_store.read(table_name), replay_store.read(table_name))

    assert sorted(FEEDS) == sorted(streaming.__all__)
    run_concurrently(check_feed, FEEDS)


def test_feed_processes_each_partition_file_once_regardless_of_age(
    spark, store, tmp_path
):
    orders_dir = tmp_path / "customer_orders.parquet"
    for day in (1, 2):
        order_df = make_df("customer_orders", [(day, april(day), money(day), NOW)])
        order_df.write.parquet(str(orders_dir), mode="append", partitionBy="order_date")
        for file in orders_dir.glob("order_date=2023-04-02/*.parquet"):
            os.utime(file, (NOW.timestamp(), NOW.timestamp()))
        for _ in range(2):
            start_feed(
                spark, "stream_orders_summary", str(tmp_path), store.root.uri
            ).awaitTermination()
    assert rows(store.read(LIVE_ORDERS_SUMMARY.name)) == [
        (april(n), 1, money(n)) for n in (1, 2)
    ]


def write_round_robin_files(
    data_dir: str, output_dir: Path, parts: range, num_parts: int
) -> str:
    """Split each feed's input round-robin into ``num_parts`` and write ``parts`` as Parquet files."""
    for name, _ in FEEDS.values():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for part in parts:
            pq.write_table(
                table[part::num_parts], output_dir / f"{name}.parquet/{part}.parquet"
            )
    for name in ("sales_reps", "sales_regions"):
        shutil.copy(f"{data_dir}/{name}.parquet", output_dir)
    return str(output_dir)


def test_late_duplicate_with_lower_line_number_replaces_visit(store):
    batches = [
        {7: "1,5,2023-04-01,90", 8: "2,5,2023-04-01,", 9: "3,6,2023-04-01,4"},
        {3: "1,5,2023-04-02,10", 4: "3,5,2023-04-02,1", 10: "2,5,2023-04-03,1"},
        {2: "1,5,2023-04-02,20", 5: "3,5,2023-04-04,1"},
    ]
    for batch_id, lines in enumerate(batches):
        batch_df = make_df(
            "visit_lines", [(line_no, "a.csv", text) for line_no, text in lines.items()]
        )
        take_visit_lines(MicroBatch(batch_df, batch_id, store))
    store_days_df = store.table(INGESTED_STORE_DAYS).read().drop("visits_with_count")
    assert rows(store_days_df) == [(5, april(1), 1, None), (5, april(2), 2, 21)]


def test_batch_rewrites_only_affected_date_partitions(store):
    specs = (PRODUCT_WINDOWS, INGESTED_STORE_DAYS)
    for batch_id, day in enumerate((1, 9)):
        files_before = [store.ensure(spec).read().inputFiles() for spec in specs]
        take_sales(
            MicroBatch(
                make_df("product_sales", [(day, 1, 1, april(day), NOW)]),
                batch_id,
                store,
            )
        )
        lines_df = make_df("visit_lines", [(day, "a.csv", f"{day},1,{april(day)},1")])
        take_visit_lines(MicroBatch(lines_df, batch_id, store))
    for spec, files in zip(specs, files_before):
        assert set() < set(files) < set(store.table(spec).read().inputFiles())


def test_duplicate_lookup_scans_only_batch_dates_and_ids(store, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    postings = [(n, 1, money(n), april(1 + n // 50), NOW) for n in range(100)]
    take_postings(MicroBatch(make_df("account_trans", postings), 0, store))
    batch_df = make_df("account_trans", [postings[50], postings[99]])
    candidates_df = find_duplicate_candidates(store.table(SEEN_POSTINGS), batch_df)
    assert rows(candidates_df.select("trans_id")) == [(50,), (99,)]
    assert all("trans_date=2023-04-02" in file for file in candidates_df.inputFiles())
    assert "GreaterThanOrEqual(trans_id,99)" in get_physical_plan(candidates_df)


def test_compaction_between_failure_and_retry_does_not_double_count(store, stop_once):
    first_df, second_df = (
        make_df("account_trans", [(n, 1, money(n), april(1), NOW)]) for n in (1, 2)
    )
    take_postings(MicroBatch(first_df, 0, store))
    stop_once(LIVE_ACCOUNT_SUMMARY.name)
    with pytest.raises(OSError, match="stopped"):
        take_postings(MicroBatch(second_df, 1, store))
    store.table(SEEN_POSTINGS).compact()
    take_postings(MicroBatch(second_df, 1, store))
    assert rows(store.table(LIVE_ACCOUNT_SUMMARY).read()) == [(1, 2, money(3), 0)]
