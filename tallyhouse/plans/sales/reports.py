"""All-time reports on reps and countries."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    isnotnull,
    lit,
    when,
)

from tallyhouse.functions.dates import date_literal, month_start
from tallyhouse.functions.measures import cast_money_total
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.sketches import estimate_percentiles
from tallyhouse.plans.sales.matching import (
    SalesTeam,
    sales_measures,
    weight_by_match_count,
)
from tallyhouse.session import checkpoint_dataframe
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.store import Store

REP_TOTALS = TableSpec(
    "rep_totals",
    "sales_rep_id bigint, total_sales decimal(28,2), no_transactions bigint",
)
SALES_REP_REPORT = TableSpec(
    "sales_rep_report",
    "sales_rep_id bigint, name string, country string, total_sales decimal(28,2),"
    " no_transactions bigint",
)
TRANSACTIONS_WITH_COUNTRY = TableSpec(
    "transactions_with_country",
    "id bigint, sales_rep_id bigint, amount decimal(18,2), transaction_date date, rep_name string,"
    " region_id bigint, country string",
)

# One entry per build of the rep totals: (inclusive end date, whether to drop the table first).
REP_TOTALS_BUILDS = (
    (date(2023, 4, 28), False),
    (date(2023, 5, 31), False),
    (date(2023, 6, 30), True),
)


def aggregate_rep_totals(transactions: DataFrame) -> DataFrame:
    """Compute ``total_sales`` and ``no_transactions`` (count of non-null amounts) per rep."""
    return transactions.groupBy("sales_rep_id").agg(
        F.sum("amount").alias("total_sales"), count("amount").alias("no_transactions")
    )


def create_rep_report(store: Store, transactions: DataFrame, team: SalesTeam) -> None:
    """Create the report table if it does not exist. To refresh it, drop the table first."""
    report = store.table(SALES_REP_REPORT)
    if not report.exists:
        # Stage the totals as files so that Spark knows their size and can split a skewed join.
        with store.staged(aggregate_rep_totals(transactions)) as totals:
            report.create_as(team.pairs().join(totals, "sales_rep_id"))


def reps_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rep dimension used by the reports: each rep row joined to its region name."""
    return SalesTeam.read(spark, data_dir).pairs()


def sales_rep_report(
    spark: SparkSession,
    data_dir: str | Database,
    output_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Return the stored all-time report: name, country and totals for each rep with sales."""
    store = Store(spark, output_dir, database=database)
    transactions = read_input(spark, data_dir, "rep_transactions")
    create_rep_report(store, transactions, SalesTeam.read(spark, data_dir))
    return store.table(SALES_REP_REPORT).read()


def rep_totals_create_if_absent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    builds: tuple[tuple[date, bool], ...] = REP_TOTALS_BUILDS,
) -> DataFrame:
    """Return a snapshot of the rep totals table after each create-if-not-exists build."""
    transactions = read_input(spark, data_dir, "rep_transactions")
    totals = Store(spark, output_dir).table(REP_TOTALS)
    snapshots = []
    for build_no, (end_date, drop_first) in enumerate(builds, start=1):
        if drop_first:
            totals.drop(if_exists=True)
        totals.create_as(
            aggregate_rep_totals(
                transactions.filter(col("transaction_date") <= date_literal(end_date))
            )
        )
        snapshot = totals.read().select(lit(build_no).alias("build_no"), "*")
        dropped_later = any(drop for _, drop in builds[build_no:])
        snapshots.append(checkpoint_dataframe(snapshot) if dropped_later else snapshot)
    return reduce(DataFrame.union, snapshots)


def transactions_with_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per transaction, enriched with the rep's name, region and country.

    If a rep has several assignments, use the first by region id, then rep name, then country.
    """
    rep_lookup = (
        SalesTeam.read(spark, data_dir)
        .placements()
        .withColumnRenamed("name", "rep_name")
    )
    transactions = read_input(spark, data_dir, "rep_transactions")
    enriched_table = Store(spark, output_dir).table(TRANSACTIONS_WITH_COUNTRY)
    enriched_table.rebuild(join_lookup(transactions, rep_lookup, "sales_rep_id"))
    return enriched_table.read()


def country_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by country and month, with country subtotals and a grand total."""
    monthly_totals = (
        read_input(spark, data_dir, "rep_transactions")
        .groupBy("sales_rep_id", month_start("transaction_date").alias("sales_month"))
        .agg(*sales_measures())
    )
    weighted = weight_by_match_count(
        monthly_totals, SalesTeam.read(spark, data_dir).country_matches()
    )
    # Spark's rollup emits no grand total for empty input, so add a zero-count placeholder row.
    placeholder = spark.range(1, numPartitions=1).select(
        lit(0).alias("num_transactions")
    )
    grain = (
        when(grouping("country") == 1, "total")
        .when(grouping("sales_month") == 1, "country")
        .otherwise("country_month")
    )
    rolled_up = (
        weighted.unionByName(placeholder, allowMissingColumns=True)
        .rollup("country", "sales_month")
        .agg(
            F.sum("num_transactions").alias("num_transactions"),
            cast_money_total(F.sum("total_amount")).alias("total_amount"),
            count_distinct("sales_rep_id").alias("active_reps"),
            grain.alias("grain"),
        )
        .filter((col("active_reps") > 0) | (col("grain") == "total"))
    )
    return rolled_up.select("grain", *rolled_up.columns[:-1])


def top_reps_per_country(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top N reps per country by all-time sales, breaking ties by lowest rep id."""
    transactions = read_input(spark, data_dir, "rep_transactions")
    totals = aggregate_rep_totals(transactions.filter(isnotnull("amount")))
    countries = SalesTeam.read(spark, data_dir).rep_countries()
    order = [desc("total_sales"), asc("sales_rep_id")]
    top_reps = top_per_group(
        totals.join(countries, "sales_rep_id"), ["country"], order, top_n
    )
    return top_reps.select(
        "country", "rank", "sales_rep_id", "total_sales", "no_transactions"
    )


def sale_amount_quantiles_approx(
    spark: SparkSession, data_dir: str, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate transaction amount percentiles per region, to within 0.5% rank error."""
    amounts_in_cents = (
        read_input(spark, data_dir, "rep_transactions")
        .filter(isnotnull("amount"))
        .select("sales_rep_id", (col("amount") * 100).cast("bigint").alias("cents"))
    )
    regions = SalesTeam.read(spark, data_dir).region_matches().drop("matches")
    amounts_with_region = join_lookup(
        amounts_in_cents, regions, "sales_rep_id", "inner"
    )
    return estimate_percentiles(
        amounts_with_region, "region_id", "cents", percentiles
    ).select(
        "region_id",
        "percentile",
        col("row_count").alias("amount_count"),
        (col("cents").cast("decimal(20,0)") / 100)
        .cast("decimal(18,2)")
        .alias("amount"),
    )
