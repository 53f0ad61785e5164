"""Joins from transactions to reps and from reps to regions.

Neither dimension has a reliably unique join key, so a transaction counts once per matching pair
of rows. To avoid join fan-out, jobs pre-aggregate transactions by rep and multiply the totals by
the match count (``matches``). This prevents join skew from hot keys or heavily duplicated rows.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
)

from tallyhouse.functions.measures import cast_money_total
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.sources.database import Database
from tallyhouse.sources.inputs import read_input


class SalesTeam(NamedTuple):
    """The rep and region dimension tables."""

    reps: DataFrame
    regions: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str | Database) -> "SalesTeam":
        return cls(
            *(
                read_input(spark, data_dir, name)
                for name in ("sales_reps", "sales_regions")
            )
        )

    def pairs(self) -> DataFrame:
        """Inner join reps to regions, returning ``sales_rep_id, name, region_id, country``."""
        reps = self.reps.withColumnRenamed("id", "sales_rep_id")
        return reps.join(self._countries(), "region_id").select(
            *reps.columns, "country"
        )

    def placements(self) -> DataFrame:
        """Return each rep's first ``pairs`` row by region id, name and country, nulls last.

        Regions are deduplicated first to avoid a many-to-many join.
        """
        regions = self.regions.groupBy("id").agg(F.min("name").alias("name"))
        order = [asc("region_id"), asc_nulls_last("name")]
        return first_per_group(
            SalesTeam(self.reps, regions).pairs(), ["sales_rep_id"], order
        )

    def rep_countries(self) -> DataFrame:
        """Return the distinct ``sales_rep_id`` and ``country`` combinations in ``pairs``."""
        pairs = SalesTeam(self.reps, self.regions.distinct()).pairs()
        return pairs.select("sales_rep_id", "country").distinct()

    def region_matches(self) -> DataFrame:
        """Count join ``matches`` per ``sales_rep_id`` and ``region_id``."""
        return self._matches("inner")

    def country_matches(self) -> DataFrame:
        """Count join ``matches`` per ``sales_rep_id``, ``region_id`` and ``country``."""
        return self._matches("inner", "country")

    def rep_matches(self) -> DataFrame:
        """Count join ``matches`` per known ``sales_rep_id``; 0 if no region matches."""
        return (
            self._matches("left")
            .groupBy("sales_rep_id")
            .agg(F.sum("matches").alias("matches"))
        )

    def _matches(self, how: str, *extra_cols: str) -> DataFrame:
        rep_counts = (
            self.reps.filter(isnotnull("id"))
            .groupBy(col("id").alias("sales_rep_id"), "region_id")
            .agg(count("*").alias("rep_rows"))
        )
        region_counts = self._countries().groupBy("region_id", *extra_cols).count()
        match_count = coalesce(col("rep_rows") * col("count"), lit(0))
        return rep_counts.join(region_counts, "region_id", how).select(
            "sales_rep_id", "region_id", *extra_cols, match_count.alias("matches")
        )

    def _countries(self) -> DataFrame:
        return self.regions.select(
            col("id").alias("region_id"), col("name").alias("country")
        )


def sales_measures() -> list[Column]:
    """Return the aggregates ``num_transactions`` (count of non-null ids) and ``total_amount``."""
    return [
        count("id").alias("num_transactions"),
        F.sum("amount").alias("total_amount"),
    ]


def weight_by_match_count(rep_totals: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Multiply each rep's ``sales_measures`` by the join match count."""
    measures = {
        "num_transactions": col("num_transactions") * col("matches"),
        "total_amount": cast_money_total(col("total_amount") * col("matches")),
    }
    return (
        rep_totals.join(match_counts, "sales_rep_id")
        .withColumns(measures)
        .drop("matches")
    )
