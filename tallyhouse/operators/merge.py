"""Additive upserts into summary tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.functions.casts import is_uncastable
from tallyhouse.functions.measures import strict_sum
from tallyhouse.operators.constraints import ForeignKey
from tallyhouse.sources.database_tables import DatabaseTable
from tallyhouse.sources.tables import Table

AggregateFunction = Callable[[str], Column]


def aggregate_totals(
    df: DataFrame, key_cols: Sequence[str], agg_func: AggregateFunction = strict_sum
) -> DataFrame:
    """Aggregate partial totals into one row per key, treating all non-key columns as measures.

    With ``strict_sum``, any null input makes the total null. With ``F.sum``, nulls are ignored, so
    the result does not depend on how the facts were batched.
    """
    measures = [name for name in df.columns if name not in key_cols]
    return df.groupBy(*key_cols).agg(*(agg_func(name).alias(name) for name in measures))


def upsert_totals(
    summary: DataFrame,
    delta: DataFrame,
    key_cols: Sequence[str],
    agg_func: AggregateFunction = strict_sum,
) -> DataFrame:
    """Upsert ``delta`` into ``summary``: insert new keys and add to the totals of matching keys."""
    return aggregate_totals(summary.unionByName(delta), key_cols, agg_func)


def add_totals(
    table: Table,
    delta: DataFrame,
    agg_func: AggregateFunction = F.sum,
    notes: Mapping | None = None,
    keep_condition: Column | None = None,
) -> None:
    """Merge a delta into a summary table, rewriting only the affected partitions.

    The delta may contain duplicate keys, so facts can be merged without a separate shuffle.
    Merged rows that do not satisfy ``keep_condition`` are deleted from the summary.
    """
    affected_partitions = (
        table.partitions_of(delta)
        if table.spec.partition_by and table.partitions()
        else None
    )
    existing = (
        table.read()
        if affected_partitions is None
        else table.read_partitions(affected_partitions)
    )
    merged = upsert_totals(existing, delta, table.spec.key, agg_func)
    merged = merged if keep_condition is None else merged.filter(keep_condition)
    if affected_partitions is None:
        table.replace(merged, notes)
    else:
        table.replace_partitions(merged, affected_partitions, notes)


def merge_daily_run(
    table: Table | DatabaseTable,
    delta: DataFrame,
    run_id: str | None = None,
    foreign_keys: Sequence[ForeignKey] = (),
) -> None:
    """Atomically merge one daily run into a summary table.

    The merge is additive: a null on either side makes that total null from then on, and a rerun is
    counted again. Passing a ``run_id`` makes it idempotent. Both the delta's values and the new
    totals must fit the table's column types.
    """
    if run_id is not None and table.has_run(run_id):
        return
    if isinstance(table, DatabaseTable):
        table.add(delta, run_id, foreign_keys)
        return

    def checked_sum(name: str) -> Column:
        # Return any uncastable input in place of the sum, so that the table rejects the write.
        uncastable = when(
            is_uncastable(col(name), table.spec.schema[name].dataType), col(name)
        )
        return coalesce(F.max(uncastable), strict_sum(name))

    notes = None if run_id is None else table.run_note(run_id)
    table.replace(
        upsert_totals(table.read(), delta, table.spec.key, checked_sum),
        notes,
        foreign_keys,
    )
