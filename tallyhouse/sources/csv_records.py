"""Read large CSV files in parallel, even when quoted fields contain line breaks.

Spark's ``multiLine`` option reads each file in a single task. This module splits files into blocks
of lines instead. An initial scan determines which blocks start inside a quoted field. Each task
then reassembles its own records, and only the lines around such block boundaries are shuffled.
Blocks without multiline records never leave the JVM. If the block metadata is too large to
broadcast, all lines are shuffled by block.
"""

import csv
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    isnotnull,
    last,
    lead,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    row_number,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.errors import SchemaMismatch
from tallyhouse.functions.csv_text import ends_in_quotes
from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.session import checkpoint_dataframe

_BLOCK_KEY_COLUMNS = ["file", "block_start", "block_length"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# A line's position packs its block number above this many bits for its index within the block.
_LINE_BITS = 33

# A record larger than this is assumed to have an unterminated quote, and fails the job.
_MAX_RECORD_BYTES = 128 << 20


@dataclass(frozen=True)
class CsvRecords:
    """A CSV source's header line (``None`` for an empty source) and ``(record_no, csv_text)`` rows.

    ``record_no`` increases by file name, then by record order within a file, but is not contiguous.
    """

    header: str | None
    records: DataFrame


def column_names(header: str) -> list[str]:
    """Parse the column names from a header line."""
    return next(csv.reader([header]))


@contextmanager
def open_csv(spark: SparkSession, path: str) -> Iterator[CsvRecords]:
    """Open a UTF-8 CSV file, or a directory of files with the same header line.

    Lines may end in LF or CRLF. The records can only be used inside the ``with`` statement.
    """
    with _pin_file_splits(spark):
        lines_df = _read_lines(spark, path)
        blocks_df = checkpoint_dataframe(
            _propagate_quote_state(_summarize_blocks(lines_df))
        )
        header, other_header, any_multiline, all_multiline, spans_blocks = (
            blocks_df.agg(
                F.min("header"),
                F.max("header"),
                bool_or("continued"),
                bool_and("continued"),
                bool_or("ends_inside"),
            ).first()
        )
        if header != other_header:
            raise SchemaMismatch(f"the files in {path} have different headers")
        can_broadcast = fits_broadcast(blocks_df)
        assigned_df = _assign_lines_to_blocks(
            lines_df, broadcast(blocks_df) if can_broadcast else blocks_df.hint("merge")
        )
        records_df = assigned_df.filter("NOT continued").select("position", "text")
        if any_multiline:
            fragments_df = assigned_df.filter("continued")
            if not can_broadcast:
                fragments_df = _repartition_by_owner(fragments_df)
            elif spans_blocks:
                fragments_df = fragments_df.filter("NOT at_seam").union(
                    _repartition_by_owner(fragments_df.filter("at_seam"))
                )
            reassembled_df = _join_continued_lines(fragments_df)
            records_df = (
                reassembled_df if all_multiline else records_df.union(reassembled_df)
            )
        stripped_df = records_df.select("position", _strip_trailing_cr(col("text")))
        yield CsvRecords(header, stripped_df.toDF("record_no", "csv_text"))


@contextmanager
def _pin_file_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits stable across scans. By default they vary with the number of executors."""
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is not None:
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_CONF)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block_start"),
        col("_metadata.file_block_length").alias("block_length"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )


def _quote_flags() -> dict[str, Column]:
    """Flag lines that end inside quotes when starting outside (``opens``) or inside (``stays``)."""
    return {
        "opens": ends_in_quotes(col("text"), starts_in_quotes=False),
        "stays": ends_in_quotes(col("text"), starts_in_quotes=True),
    }


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines into one row per block, with block-level ``opens`` and ``stays`` flags."""
    line = col("line")
    opens = col("opens")
    stays = col("stays")
    blocks_df = (
        lines_df.withColumns(_quote_flags())
        .groupBy(*_BLOCK_KEY_COLUMNS)
        .agg(
            F.min(line).alias("first_line"),
            F.max(line).alias("last_line"),
            F.min(when(~stays, line)).alias("first_closing_line"),
            F.max(when(~opens & ~stays, line).otherwise(-1)).alias("last_sure_end"),
            sort_array(collect_list(when(opens, struct(line, stays)))).alias("openers"),
            _strip_trailing_cr(
                min_by("text", when(col("block_start") == 0, line))
            ).alias("header"),
        )
    )

    def block_ends_in_quotes(starts_in_quotes: bool) -> Column:
        # After the last unconditional record end, only lines that open a quote change the state.
        trailing_openers = F.filter(
            "openers", lambda opener: opener.line > col("last_sure_end")
        )
        initial_state = (col("last_sure_end") < 0) & starts_in_quotes
        return aggregate(
            trailing_openers,
            initial_state,
            lambda in_quotes, opener: ~in_quotes | opener.stays,
        )

    flags = {"opens": block_ends_in_quotes(False), "stays": block_ends_in_quotes(True)}
    return blocks_df.withColumns(flags | {"has_openers": size("openers") > 0}).drop(
        "openers"
    )


def _propagate_quote_state(blocks_df: DataFrame) -> DataFrame:
    """Number the blocks, and determine which ones start or end inside a quoted field.

    Each block preserves, toggles or unconditionally sets the quote state. The current state is
    therefore the last value set, combined with the parity of the toggles since then.
    """
    opens = col("opens")
    stays = col("stays")
    toggle_parity = col("flipped")
    starts_in_quotes = col("starts_inside")
    block_no = col("block_no")
    block_window = Window.orderBy("file", "block_start")
    preceding_window = block_window.partitionBy("file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_set_state = last(
        when(opens == stays, opens != toggle_parity), ignorenulls=True
    ).over(preceding_window)
    has_record_start = ~starts_in_quotes | isnotnull("first_closing_line")
    return (
        blocks_df.withColumn("block_no", row_number().over(block_window).cast("bigint"))
        .withColumn(
            "flipped",
            bit_xor((opens & ~stays).cast("int")).over(preceding_window).eqNullSafe(1),
        )
        .withColumn("starts_inside", last_set_state.eqNullSafe(True) != toggle_parity)
        .withColumn("ends_inside", when(starts_in_quotes, stays).otherwise(opens))
        .withColumn("continued", starts_in_quotes | col("has_openers"))
        .withColumn(
            "ends_file", ~lead("file").over(block_window).eqNullSafe(col("file"))
        )
        .withColumn(
            "earlier_owner",
            F.max(when(has_record_start, block_no)).over(preceding_window),
        )
    )


def _assign_lines_to_blocks(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Drop header lines, and add each line's ``position`` and ``owner`` (its record's block)."""
    line = col("line")
    in_head = col("starts_inside") & (
        line <= coalesce("first_closing_line", "last_line")
    )
    in_tail = col("ends_inside") & (line > col("last_sure_end"))
    split_mismatch_error = raise_error(lit("the CSV blocks have moved"))
    first_line = coalesce("first_line", split_mismatch_error)
    joined_df = lines_df.join(blocks_df, _BLOCK_KEY_COLUMNS, "left")
    return joined_df.filter((line != first_line) | (col("block_start") > 0)).select(
        (shiftleft("block_no", _LINE_BITS) + line - first_line).alias("position"),
        "text",
        coalesce("continued", split_mismatch_error).alias("continued"),
        when(in_head, col("earlier_owner")).otherwise(col("block_no")).alias("owner"),
        (in_head | in_tail).alias("at_seam"),
        (col("ends_file") & (line == col("last_line"))).alias("ends_file"),
    )


def _repartition_by_owner(lines_df: DataFrame) -> DataFrame:
    """Co-locate the lines of each record in one partition, sorted by position."""
    return lines_df.repartition("owner").sortWithinPartitions("position")


def _join_continued_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each record, which must be consecutive within one partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def reassemble_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            opens = np.asarray(batch["opens"])
            stays = np.asarray(batch["stays"])
            toggle_parity = np.logical_xor.accumulate(opens & ~stays)
            last_set_index = np.maximum.accumulate(
                np.where(opens == stays, np.arange(len(opens)), -1)
            )
            in_quotes = (
                (last_set_index >= 0) & (opens ^ toggle_parity)[last_set_index]
            ) ^ toggle_parity
            offsets = np.append(0, np.flatnonzero(~in_quotes) + 1)
            record_lines = pa.LargeListArray.from_arrays(offsets, batch["text"])
            records = pc.binary_join(record_lines, pa.scalar("\n", batch["text"].type))
            yield pa.record_batch(
                {"position": batch["position"].take(offsets[:-1]), "text": records}
            )
            pending = [batch.slice(offsets[-1])]
            if pending[0].nbytes > _MAX_RECORD_BYTES:
                raise ValueError(
                    f"a quote is left open in {batch['text'][offsets[-1]]!s:.200}"
                )

    # End of file implicitly closes an unterminated quote.
    flags = [
        (flag & ~col("ends_file")).alias(name) for name, flag in _quote_flags().items()
    ]
    return lines_df.select("position", "text", *flags).mapInArrow(
        reassemble_records, "position bigint, text string"
    )


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
