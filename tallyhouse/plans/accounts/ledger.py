"""A ledger that stays small by rolling up closed periods into carry-forward totals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, when

from tallyhouse.functions.measures import cast_money_total, sum_or_zero
from tallyhouse.operators.arrivals import IngestionCheckpoint
from tallyhouse.operators.merge import aggregate_totals
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table

# The partition column ``shelf`` holds an open posting's date as days since the Unix epoch.
# Carry-forward totals use a sentinel partition that precedes all dates. Keeping both in one table
# lets them be updated atomically.
LEDGER = TableSpec(
    "ledger",
    "trans_id bigint, account_id bigint, amount decimal(28,2), trans_date date,"
    " arrived_at timestamp_ntz, transactions bigint, shelf int",
    partition_by="shelf",
)
_CARRY_FORWARD_PARTITION = -(2**31)

# Past period closes, as (arrival-time cutoff, inclusive closing date).
CLOSINGS = (
    (datetime(2023, 5, 1), date(2023, 4, 30)),
    (datetime(2023, 6, 1), date(2023, 5, 31)),
    (datetime(2023, 6, 1), date(2023, 5, 31)),
)


def to_ledger_rows(postings: DataFrame) -> DataFrame:
    """Add the ledger's transaction count and partition columns to ``postings``."""
    return postings.withColumns(
        {"transactions": lit(1), "shelf": unix_date("trans_date")}
    )


def close_ledger(ledger: Table, period_end: date) -> None:
    """Roll up postings dated on or before ``period_end`` into the carry-forward totals.

    Postings with a null date stay open. Closed partitions are dropped entirely, and later
    partitions are neither read nor rewritten.
    """
    end_epoch_day = (period_end - date(1970, 1, 1)).days
    closed_partitions = {
        int(partition)
        for partition in ledger.partitions() - {None}
        if int(partition) <= end_epoch_day
    }
    if closed_partitions - {_CARRY_FORWARD_PARTITION}:
        entries = ledger.read_partitions(closed_partitions).select(
            "account_id", "amount", "transactions"
        )
        totals = aggregate_totals(entries, ["account_id"], F.sum).withColumn(
            "shelf", lit(_CARRY_FORWARD_PARTITION)
        )
        null_cols = {
            name: lit(None)
            for name in LEDGER.schema.names
            if name not in totals.columns
        }
        ledger.replace_partitions(
            totals.withColumns(null_cols),
            [*closed_partitions, _CARRY_FORWARD_PARTITION],
        )


def ledger_period_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closing_date: date | None = None,
    closings: tuple[tuple[datetime, date], ...] = CLOSINGS,
) -> DataFrame:
    """Load new postings, close periods, and return each account's carry-forward and open totals.

    A new ledger is loaded in batches, replaying the past ``closings`` between them. Each call then
    loads new postings incrementally, and closes through ``closing_date`` if one is given.
    """
    store = Store(spark, output_dir, kept_versions=1)
    ledger = store.table(LEDGER)
    cutoffs = sorted({closed_at for closed_at, _ in closings}) or [datetime(1970, 1, 1)]
    for batch in IngestionCheckpoint(
        store, LEDGER.name, data_dir, "account_trans"
    ).loads(cutoffs):
        if batch.is_first:
            ledger.rebuild(to_ledger_rows(batch.rows))
        else:
            ledger.append_once(to_ledger_rows(batch.rows), batch.id)
        for period_end in (
            period_end for closed_at, period_end in closings if closed_at == batch.until
        ):
            close_ledger(ledger, period_end)
    if closing_date is not None:
        close_ledger(ledger, closing_date)

    is_carry_forward = col("shelf").eqNullSafe(_CARRY_FORWARD_PARTITION)
    agg_exprs = []
    for prefix, condition in (
        ("carried", is_carry_forward),
        ("open", ~is_carry_forward),
    ):
        agg_exprs += [
            sum_or_zero(when(condition, col("transactions"))).alias(
                f"{prefix}_transactions"
            ),
            cast_money_total(F.sum(when(condition, col("amount")))).alias(
                f"{prefix}_amount"
            ),
        ]
    return ledger.read().groupBy("account_id").agg(*agg_exprs)
