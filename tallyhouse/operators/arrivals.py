"""Exactly-once incremental ingestion of a growing input table, in numbered batches.

Ingested files are tracked in a state table, so new files are picked up regardless of their arrival
timestamps and old files are not reread. If files have been rewritten, the new rows are those after
the latest known timestamp, plus any rows at that timestamp that have not been ingested yet.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.functions.dates import arrived_between
from tallyhouse.sources.inputs import (
    INPUT_COLUMNS,
    is_from_files,
    list_input_files,
    read_input,
)
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table

_WATERMARK_KEY = "current_until"
_FILE_COLUMNS = ["file", "file_bytes", "file_time"]

# State table partitions: known files, the latest batch, and all rows at the latest timestamp.
_FILES, _LOAD, _NEWEST = range(3)


@dataclass(frozen=True)
class IncrementalBatch:
    """A disjoint batch of rows. With the earlier batches, it covers all rows before ``until``."""

    number: int
    rows: DataFrame
    until: datetime

    @property
    def is_first(self) -> bool:
        return self.number == 1

    @property
    def id(self) -> str:
        return f"load {self.number}"

    @property
    def note(self) -> dict:
        """The table metadata entry that records this batch's arrival-time watermark."""
        return {_WATERMARK_KEY: self.until.isoformat()}


def get_watermark(table: Table) -> datetime | None:
    """Return the table's exclusive arrival-time watermark, or None if nothing was ingested."""
    watermark = table.notes.get(_WATERMARK_KEY)
    return None if watermark is None else datetime.fromisoformat(watermark)


class IngestionCheckpoint:
    """Tracks a job's ingestion progress for one input table in the state table ``<job>_intake``."""

    def __init__(self, store: Store, job: str, data_dir: str, table: str):
        schema = (
            f"{INPUT_COLUMNS[table]}, file string, file_bytes bigint, file_time bigint"
        )
        spec = TableSpec(
            f"{job}_intake", f"{schema}, part int", partition_by="part", coarse=True
        )
        self._state = store.table(spec)
        # List files before reading so that the rows cover every listed file.
        self._files = list_input_files(store.root.spark, data_dir, table)
        self.rows = read_input(store.root.spark, data_dir, table)

    def loads(self, cutoffs: Sequence[datetime]) -> Iterator[IncrementalBatch]:
        """Yield a batch per ascending cutoff past the watermark, then one for any remaining rows.

        The latest batch from a previous call is replayed in case the job stopped midway, so writes
        must be idempotent by batch id. The first batch is reread from the source rather than
        stored, so it must overwrite the target tables.
        """
        if not self._state.exists:
            first_batch = IncrementalBatch(
                1, self.rows.filter(arrived_between(None, cutoffs[0])), cutoffs[0]
            )
            yield first_batch
            self._save(first_batch, complete=False)
        elif not self._latest().is_first:
            yield self._latest()
        for cutoff in [
            *(cutoff for cutoff in cutoffs if cutoff > get_watermark(self._state)),
            None,
        ]:
            if self._advance(cutoff):
                yield self._latest()

    def _advance(self, cutoff: datetime | None) -> bool:
        """Checkpoint the next batch and return whether there was one."""
        latest_batch = self._latest()
        new_df = self._new_rows()
        if new_df is None:
            return False
        new_df = new_df.filter(arrived_between(None, cutoff))
        if (
            cutoff is None
            and (max_arrived_at := new_df.agg(F.max("arrived_at")).first()[0]) is None
        ):
            return False
        watermark = cutoff or max(
            max_arrived_at + datetime.resolution, latest_batch.until
        )
        self._save(
            IncrementalBatch(latest_batch.number + 1, new_df, watermark),
            complete=cutoff is None,
        )
        return True

    def _new_rows(self) -> DataFrame | None:
        known_files_df = self._state.read_partitions([_FILES]).select(
            *_FILE_COLUMNS, lit(-1).alias("change")
        )
        current_files_df = self._files.withColumn("change", lit(1))
        # Only added or removed files are collected, and the driver has the full listing anyway.
        changes_df = (
            known_files_df.union(current_files_df)
            .groupBy(_FILE_COLUMNS)
            .agg(F.sum("change").alias("change"))
        )
        changed_files = changes_df.filter("change != 0").collect()
        watermark = get_watermark(self._state)
        since_watermark_df = self.rows.filter(arrived_between(watermark, None))

        if any(file.change < 0 for file in changed_files):
            boundary_df = self.rows.filter(_arrived_just_before(watermark))
            return since_watermark_df.union(boundary_df.exceptAll(self._part(_NEWEST)))
        added_df = self.rows.filter(is_from_files(file.file for file in changed_files))
        if not self._state.notes["complete"]:
            return since_watermark_df.union(
                added_df.filter(arrived_between(None, watermark))
            )
        return added_df if changed_files else None

    def _latest(self) -> IncrementalBatch:
        return IncrementalBatch(
            self._state.notes["load"], self._part(_LOAD), get_watermark(self._state)
        )

    def _part(self, partition: int) -> DataFrame:
        return self._state.read_partitions([partition]).select(self.rows.columns)

    def _save(self, batch: IncrementalBatch, complete: bool) -> None:
        """Write the checkpoint. ``complete`` means the listed files have no rows left to ingest."""
        ingested_df = (
            batch.rows if batch.is_first else batch.rows.union(self._part(_NEWEST))
        )
        partitions = {
            _FILES: self._files,
            _LOAD: batch.rows.filter(lit(not batch.is_first)),
            _NEWEST: ingested_df.filter(_arrived_just_before(batch.until)),
        }
        partition_dfs = [
            df.withColumn("part", lit(partition))
            for partition, df in partitions.items()
        ]
        state_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partition_dfs
        )
        self._state.rebuild(
            state_df, {**batch.note, "load": batch.number, "complete": complete}
        )


def _arrived_just_before(watermark: datetime) -> Column:
    return arrived_between(watermark - datetime.resolution, watermark)
