"""First-come, first-served allocation, where a claimant gets all of its items or none.

Claimants are processed in order. A claimant wins unless an earlier winner holds one of its items.
Losers hold no items, so outcomes can form dependency chains of any length.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lead, lit, spark_partition_id

from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import (
    keeps_only_result,
    materialize_to_parquet,
    create_working_dir,
)

# Ordered so that a claimant's overall verdict is the maximum of its partial verdicts.
_WINS, _WAITS, _LOSES = 0, 1, 2


@keeps_only_result
def losing_claimants(claims: DataFrame, slice_size: int = 200_000) -> DataFrame:
    """Return each losing ``claimant`` with ``blocked_by``, the earliest conflicting winner.

    ``claims`` must contain distinct (``claimant``, ``item``) pairs of non-null bigints. Only items
    with multiple claimants are considered. Their claims are range-partitioned into slices of about
    ``slice_size`` rows, and tasks resolve in parallel whatever can be decided within one slice.
    These passes repeat as long as each halves the unresolved claims. Any remaining claims form long
    dependency chains, so they are sorted once and resolved sequentially, slice by slice. Total work
    is therefore linear in the number of claims.
    """
    contested = materialize_to_parquet(_find_contested_claims(claims))
    unresolved = contested
    loser_dfs = [contested.select("claimant").filter(lit(False))]
    previous_count = math.inf
    while True:
        unresolved_count, min_claimant = unresolved.agg(
            count("*"), F.min("claimant")
        ).first()
        if unresolved_count == 0:
            break
        slices = math.ceil(unresolved_count / slice_size)
        if slices > 1 and unresolved_count > previous_count / 2:
            loser_dfs.append(_resolve_claims_by_slice(unresolved, slices))
            break
        previous_count = unresolved_count
        verdicts = materialize_to_parquet(
            _judge_slices(unresolved, min_claimant, slices)
        )
        loser_dfs.append(verdicts.filter(col("verdict") == _LOSES).select("claimant"))
        if slices == 1:
            break
        evaluated = join_lookup(unresolved, verdicts, "claimant", "inner", stored=True)
        won_items = evaluated.filter(col("verdict") == _WINS).select("item")
        pending = evaluated.filter(col("verdict") == _WAITS).select("claimant", "item")
        blocked = (
            join_lookup(pending, won_items, "item", "left_semi")
            .select("claimant")
            .distinct()
        )
        loser_dfs.append(materialize_to_parquet(blocked))
        unblocked = join_lookup(
            pending, loser_dfs[-1], "claimant", "left_anti", stored=True
        )
        unresolved = materialize_to_parquet(_find_contested_claims(unblocked))

    losers = reduce(DataFrame.union, loser_dfs).withColumn("lost", lit(True))
    outcomes = join_lookup(contested, losers, "claimant", stored=True)
    holders = outcomes.filter(isnull("lost")).select(
        "item", col("claimant").alias("holder")
    )
    return (
        join_lookup(outcomes.filter("lost"), holders, "item", "inner")
        .groupBy("claimant")
        .agg(F.min("holder").alias("blocked_by"))
    )


def _resolve_claims_by_slice(claims: DataFrame, slices: int) -> DataFrame:
    """Return the losers by range-partitioning on claimant and resolving each slice once, in order.

    A held item is propagated only to the next slice that claims it.
    """
    spark = claims.sparkSession
    working_dir = create_working_dir(spark)

    def append_by_slice(df: DataFrame, name: str) -> None:
        df.write.partitionBy("slice").parquet((working_dir / name).uri, mode="append")

    def read_or_empty(path: str, schema: str) -> DataFrame:
        if not (working_dir / path).exists():
            return spark.createDataFrame([], schema).limit(0)
        return spark.read.schema(schema).parquet((working_dir / path).uri)

    partitioned = claims.select("claimant", "item").repartitionByRange(
        slices, "claimant"
    )
    append_by_slice(partitioned.withColumn("slice", spark_partition_id()), "claims")
    item_slices = read_or_empty("claims", "item bigint, slice int").distinct()
    next_slice = lead("slice").over(Window.partitionBy("item").orderBy("slice"))
    append_by_slice(item_slices.withColumn("next_slice", next_slice).dropna(), "routes")

    for partition in (f"slice={slice_id}" for slice_id in range(slices)):
        slice_claims = read_or_empty(
            f"claims/{partition}", "claimant bigint, item bigint"
        )
        held = read_or_empty(f"held/{partition}", "item bigint")
        blocked = (
            slice_claims.join(held, "item", "left_semi").select("claimant").distinct()
        )
        contested = _find_contested_claims(
            slice_claims.join(blocked, "claimant", "left_anti")
        )
        local_losers = _judge_slices(contested, None, 1).filter(
            col("verdict") == _LOSES
        )
        losers = materialize_to_parquet(
            blocked.union(local_losers.select("claimant")),
            working_dir / f"lost/{partition}",
        )
        held = held.union(
            slice_claims.join(losers, "claimant", "left_anti").select("item")
        )
        routes = read_or_empty(f"routes/{partition}", "item bigint, next_slice int")
        append_by_slice(
            routes.join(held, "item", "left_semi").toDF("item", "slice"), "held"
        )
    return read_or_empty("lost", "claimant bigint").select("claimant")


def _find_contested_claims(claims: DataFrame) -> DataFrame:
    """Return claims on items with multiple claimants, adding each item's ``first_claimant``."""
    item_stats = claims.groupBy("item").agg(
        F.min("claimant").alias("first_claimant"), count("*").alias("claimants")
    )
    contested = item_stats.filter(col("claimants") > 1).drop("claimants")
    return join_lookup(claims, contested, "item", "inner").select(
        "claimant", "item", "first_claimant"
    )


def _judge_slices(claims: DataFrame, very_first: int | None, slices: int) -> DataFrame:
    """Evaluate each slice in claimant order and return one ``verdict`` per claimant."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        # ``item_verdicts`` maps each item to the verdict that applies to its next claimant.
        item_verdicts, claimants, verdicts = {}, [], []
        for claimant, claimant_rows in groupby(rows, key=lambda row: row[0]):
            items = []
            for _, item, first_claimant in claimant_rows:
                item_verdicts.setdefault(
                    item, _WINS if first_claimant == claimant else _WAITS
                )
                items.append(item)
            verdict = max(item_verdicts[item] for item in items)
            if verdict != _LOSES:
                # The first claimant in a slice may have more claims in the previous slice.
                is_final = verdict == _WINS and (
                    claimants or slices == 1 or claimant == very_first
                )
                item_verdicts.update(
                    dict.fromkeys(items, _LOSES if is_final else _WAITS)
                )
            claimants.append(claimant)
            verdicts.append(verdict)
        if claimants:
            yield pa.RecordBatch.from_pydict(
                {"claimant": claimants, "verdict": verdicts}
            )

    partial_verdicts = (
        claims.repartitionByRange(slices, "claimant", "item")
        .sortWithinPartitions("claimant")
        .mapInArrow(evaluate_partition, "claimant bigint, verdict bigint")
    )
    return partial_verdicts.groupBy("claimant").agg(F.max("verdict").alias("verdict"))
