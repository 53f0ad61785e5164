"""Exactly-once micro-batch writes to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.merge import AggregateFunction, add_totals
from tallyhouse.sources.locations import Location
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table

# Spark local property holding the query id, which is stable for the lifetime of the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class MicroBatch:
    """The ``rows`` of one micro-batch, with idempotent methods for writing its results.

    On restart, Spark replays the unfinished batch. Each table commits the batch id atomically with
    its rows and skips that batch if it is replayed. A job that writes several tables therefore
    resumes at the first one that it had not committed.

    Batch ids start at 0 for every stream, so a table accepts only the stream that first wrote it.
    """

    rows: DataFrame
    number: int
    store: Store
    stream_id: str | None = None

    def add_to(
        self,
        spec: TableSpec,
        delta_df: DataFrame,
        agg_func: AggregateFunction = F.sum,
        kept: Column | None = None,
    ) -> Table:
        """Merge ``delta_df`` into a summary table using ``add_totals``."""
        return self._once(
            spec,
            lambda table, notes: add_totals(table, delta_df, agg_func, notes, kept),
        )

    def append_to(self, spec: TableSpec, df: DataFrame) -> Table:
        """Append rows to a table."""
        return self._once(spec, lambda table, notes: table.append(df, notes))

    def replace(self, spec: TableSpec, df: DataFrame) -> Table:
        """Overwrite all rows of a table."""
        return self._once(spec, lambda table, notes: table.replace(df, notes))

    def _once(
        self, spec: TableSpec, write_func: Callable[[Table, dict], None]
    ) -> Table:
        table = self.store.ensure(spec)
        if table.notes.get("stream_id", self.stream_id) != self.stream_id:
            raise RuntimeError(
                f"{spec.name} belongs to another stream, or the checkpoint was lost"
            )
        last_batch_id = table.notes.get("last_batch", -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{spec.name} is at batch {last_batch_id}, ahead of the stream's checkpoint"
            )
        if last_batch_id < self.number:
            write_func(table, {"stream_id": self.stream_id, "last_batch": self.number})
        return table


def start(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    store: Store,
    stream_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch, resuming from the checkpoint for ``stream_name``.

    If ``every`` sets a trigger interval, such as ``"5 minutes"``, the query keeps running.
    Otherwise it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        handler(MicroBatch(batch_df, batch_id, store, stream_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", _checkpoint_location(store, stream_name).uri)
        .trigger(**trigger)
        .start()
    )


def has_checkpoint(store: Store, stream_name: str) -> bool:
    """Return whether the stream has a checkpoint to resume from."""
    return _checkpoint_location(store, stream_name).exists()


def process_first_batch(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    store: Store,
    stream_name: str,
) -> None:
    """Start a new stream and stop it cleanly after one batch."""
    # The first trigger fires immediately. The long interval keeps the query idle afterwards.
    query = start(stream_df, handler, store, stream_name, every="365000 days")
    try:
        while query.lastProgress is None and not query.awaitTermination(_POLL_SECONDS):
            continue
    finally:
        query.stop()


def _checkpoint_location(store: Store, stream_name: str) -> Location:
    return store.root / "streams" / stream_name
