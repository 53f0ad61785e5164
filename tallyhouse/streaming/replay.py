"""Replay a table as a multi-batch stream that stops and resumes from its checkpoint.

Source files are streamed in place. Only when a new stream has too few files for the requested
batches are they copied to an initial snapshot, split into chunks. The stream then skips the files
that the snapshot covers and reads all others as they arrive, under one name and one checkpoint.
"""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, percentile_approx

from tallyhouse.sources.inputs import is_from_files, read_input, stream_input
from tallyhouse.sources.locations import Location
from tallyhouse.sources.store import Store
from tallyhouse.streaming.batches import (
    MicroBatch,
    has_checkpoint,
    start,
    process_first_batch,
)

# Records the size of each source file in a snapshot. Written last, so it also marks completion.
_MANIFEST_FILE = "covers.json"


def open_replay_stream(
    data_dir: str,
    table_name: str,
    store: Store,
    stream_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each input row once, from either the initial snapshot or the source files."""
    spark = store.root.spark
    stream_df = stream_input(spark, data_dir, table_name, files_per_batch)
    if (snapshot_dir := _find_initial_snapshot(store, stream_name)) is None:
        return stream_df
    manifest = json.loads((snapshot_dir / _MANIFEST_FILE).read_text())
    for uri, size in manifest.items():
        file = Location.from_encoded(spark, uri)
        if file.is_file() and file.stamp()[0] != size:
            raise RuntimeError(
                f"{uri} has changed since it was streamed: add rows as new files"
            )
    snapshot_df = spark.readStream.schema(stream_df.schema).parquet(
        (snapshot_dir / "inbox/*").uri
    )
    return stream_df.filter(~is_from_files(manifest)).union(snapshot_df)


def release_next_chunk(store: Store, stream_name: str) -> bool:
    """Move the next snapshot chunk into the stream's inbox. Return whether one was pending."""
    snapshot_dir = _find_initial_snapshot(store, stream_name)
    chunks = snapshot_dir.children("delivery=*") if snapshot_dir else []
    pending_chunks = {int(chunk.name.partition("=")[2]): chunk for chunk in chunks}
    if pending_chunks:
        pending_chunks[min(pending_chunks)].move_to(
            snapshot_dir / f"inbox/{min(pending_chunks)}"
        )
    return bool(pending_chunks)


def replay_input(
    data_dir: str,
    table_name: str,
    handler: Callable[[MicroBatch], None],
    store: Store,
    stream_name: str,
    num_batches: int = 3,
    cut_by: str = "arrived_at",
) -> None:
    """Replay the unprocessed rows of an input table through ``handler`` in several micro-batches.

    ``handler`` must not depend on row order. An initial snapshot is range-partitioned on
    ``cut_by``, and the stream restarts from its checkpoint for each chunk, as it would under a
    scheduler. An interrupted replay resumes where it stopped, and later calls pick up new files.
    """
    input_df = read_input(store.root.spark, data_dir, table_name)
    files = input_df.inputFiles()

    def open_stream() -> DataFrame:
        return open_replay_stream(
            data_dir,
            table_name,
            store,
            stream_name,
            math.ceil(len(files) / num_batches) or 1,
        )

    if (
        not has_checkpoint(store, stream_name)
        and _find_initial_snapshot(store, stream_name) is None
    ):
        if len(files) >= num_batches:
            process_first_batch(open_stream(), handler, store, stream_name)
        elif files:
            snapshot_dir = _snapshots_location(store, stream_name).new_child("copy-")
            chunked_df = input_df.withColumn(
                "delivery", _chunk_number(input_df, cut_by, num_batches)
            )
            chunked_df.write.partitionBy("delivery").parquet(snapshot_dir.uri)
            manifest = {
                uri: Location.from_encoded(snapshot_dir.spark, uri).stamp()[0]
                for uri in files
            }
            (snapshot_dir / _MANIFEST_FILE).write_text(json.dumps(manifest))
            release_next_chunk(store, stream_name)

    start(open_stream(), handler, store, stream_name).awaitTermination()
    while release_next_chunk(store, stream_name):
        start(open_stream(), handler, store, stream_name).awaitTermination()
    if snapshot_dir := _find_initial_snapshot(store, stream_name):
        for processed_chunk in (snapshot_dir / "inbox").children():
            processed_chunk.discard()


def _snapshots_location(store: Store, stream_name: str) -> Location:
    return store.root / "replays" / stream_name


def _find_initial_snapshot(store: Store, stream_name: str) -> Location | None:
    snapshot_dirs = _snapshots_location(store, stream_name).children("copy-*")
    return next(
        (path for path in snapshot_dirs if (path / _MANIFEST_FILE).exists()), None
    )


def _chunk_number(df: DataFrame, order_by: str, num_chunks: int) -> Column:
    """Return each row's chunk index, using approximate quantiles as boundaries to avoid a sort."""
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    bounds = df.agg(
        percentile_approx(order_by, probabilities, 100).cast("array<string>")
    ).first()[0]
    data_type = df.schema[order_by].dataType
    above_bound_flags = [
        (col(order_by) > lit(bound).cast(data_type)).cast("int")
        for bound in bounds or ()
    ]
    return coalesce(sum(above_bound_flags, lit(0)), lit(0))
