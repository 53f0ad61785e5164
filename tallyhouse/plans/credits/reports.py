"""Reports on the most frequent occupations and people in the credits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from tallyhouse.operators.ranking import most_frequent, top_per_group, value_counts
from tallyhouse.operators.sketches import find_frequent_values
from tallyhouse.plans.credits.records import CREDITS_HEADER, parse_records
from tallyhouse.session import checkpoint_dataframe
from tallyhouse.sources.csv_files import write_report
from tallyhouse.sources.csv_records import open_csv
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.locations import Location

REPORT_FILE = "top_occupations.csv"

# Markers for missing values in the credits file.
_UNKNOWN_VALUES = ["", r"\N"]


def count_occupations(records: DataFrame, header: str = CREDITS_HEADER) -> DataFrame:
    """Return ``value_counts`` for ``category``, grouping records too short to have it under null."""
    categories = parse_records(records, "category", header=header)
    return value_counts(categories, ["category"], "record_no")


def rank_top_occupations(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top ``rank``, ``occupation``, ``count`` rows, breaking ties by first occurrence."""
    ranked = most_frequent(counts, top_n)
    return ranked.select("rank", col("category").alias("occupation"), "count")


def write_occupations_report(top_occupations: DataFrame, output_dir: Location) -> None:
    """Write the result of ``rank_top_occupations`` to a directory, overwriting the last report."""
    write_report(top_occupations.orderBy("rank").drop("rank"), output_dir / REPORT_FILE)


def publish_top_occupations(
    spark: SparkSession, source: str, destination: str, prefix: str, top_n: int = 10
) -> DataFrame:
    """Write a report of a CSV source's most frequent occupations to ``<destination>/<prefix>``."""
    with open_csv(spark, source) as credits:
        header = CREDITS_HEADER if credits.header is None else credits.header
        top_occupations = checkpoint_dataframe(
            rank_top_occupations(count_occupations(credits.records, header), top_n)
        )
    write_occupations_report(top_occupations, Location(spark, destination) / prefix)
    return top_occupations


def occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts per occupation, without normalising case, whitespace or Unicode."""
    counts = count_occupations(read_input(spark, data_dir, "title_principals"))
    return counts.withColumnsRenamed(
        {"count": "record_count", "first_seen": "first_record_no"}
    )


def top_people_per_occupation(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the most credited people in each occupation, breaking ties by first occurrence."""
    records = read_input(spark, data_dir, "title_principals")
    valid_credits = parse_records(records, "category", "person_id").filter(
        _is_known("category") & _is_known("person_id")
    )
    counts = value_counts(valid_credits, ["category", "person_id"], "record_no")
    ranked = top_per_group(
        counts, ["category"], [desc("count"), asc("first_seen")], top_n
    )
    return ranked.select(
        "category", "rank", "person_id", col("count").alias("credit_count")
    )


def frequent_people_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find people with at least ``min_share`` of all credits, without counting every person."""
    records = read_input(spark, data_dir, "title_principals")
    valid_credits = parse_records(records, "person_id").filter(_is_known("person_id"))
    people = find_frequent_values(valid_credits, "person_id", min_share)
    return people.withColumnRenamed("total_count", "total_records")


def _is_known(column: str) -> Column:
    return ~col(column).isin(_UNKNOWN_VALUES)
