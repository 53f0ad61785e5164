"""Validation of primary keys, foreign keys and column types, which Parquet does not enforce."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructField, StructType

from tallyhouse.errors import ConstraintViolation
from tallyhouse.functions.casts import is_uncastable, strict_cast
from tallyhouse.functions.nulls import all_not_null
from tallyhouse.sources.specs import TableSpec

CAST_ERROR_COLUMN = "_misfit"


@dataclass(frozen=True)
class ForeignKey:
    """Requires every non-null value of ``column`` to exist as ``parent_key`` in ``parent``."""

    column: str
    parent: DataFrame
    parent_key: str = "id"

    def known_values(self) -> DataFrame:
        """Return the distinct parent keys, aliased to the child column name."""
        return self.parent.select(col(self.parent_key).alias(self.column)).distinct()


def find_key_violations(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys.

    For each key, ``row_count`` counts all rows and ``variants`` counts distinct rows.
    """
    distinct_rows = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    key_counts = distinct_rows.groupBy(*key_cols).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("variants")
    )
    return key_counts.filter((col("row_count") > 1) | ~all_not_null(*key_cols))


def find_orphan_keys(rows: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Return non-null foreign key values missing from the parent, each with its ``row_count``."""
    column = foreign_key.column
    counts = (
        rows.filter(all_not_null(column))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    return counts.join(foreign_key.known_values(), column, "left_anti")


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. An uncastable value fails the job."""
    casts = {
        field.name: strict_cast(
            col(field.name), field.dataType, _cast_error_message(field)
        )
        for field in _fields_needing_cast(rows, schema)
    }
    return rows.withColumns(casts).select(*schema.names)


def conform_and_flag(rows: DataFrame, schema: StructType) -> DataFrame:
    """Like ``conform``, but record each row's first cast error in ``CAST_ERROR_COLUMN``."""
    cast_fields = _fields_needing_cast(rows, schema)
    errors = [
        when(is_uncastable(col(field.name), field.dataType), _cast_error_message(field))
        for field in cast_fields
    ]
    casts = {
        field.name: col(field.name).try_cast(field.dataType) for field in cast_fields
    }
    flagged = rows.withColumn(
        CAST_ERROR_COLUMN, coalesce(*errors, lit(None).cast("string"))
    )
    return flagged.withColumns(casts).select(*schema.names, CAST_ERROR_COLUMN)


def enforce_constraints(
    flagged: DataFrame,
    spec: TableSpec,
    foreign_keys: Sequence[ForeignKey] = (),
    existing: DataFrame | None = None,
) -> None:
    """Validate new rows, raising ``ConstraintViolation`` with every violated constraint.

    ``flagged`` is the output of ``conform_and_flag``. Primary key checks also include the
    ``existing`` rows, if given. All constraints are checked in a single Spark action.
    """
    key_name = ", ".join(spec.key)
    keys = flagged.select(*spec.key, CAST_ERROR_COLUMN)
    if existing is not None:
        keys = keys.unionByName(existing.select(*spec.key), allowMissingColumns=True)
    key_counts = keys.groupBy(*spec.key).agg(count("*").alias("_copies"))
    key_error = when(~all_not_null(*spec.key), f"null {key_name}").when(
        col("_copies") > 1, f"repeated {key_name}"
    )
    violation_dfs = [
        key_counts.select(key_error),
        flagged.select(CAST_ERROR_COLUMN),
        *(
            find_orphan_keys(flagged, fk).select(lit(f"unknown {fk.column}"))
            for fk in foreign_keys
        ),
    ]
    violations = (
        reduce(DataFrame.union, violation_dfs)
        .toDF("cause")
        .dropna()
        .distinct()
        .collect()
    )
    if violations:
        raise ConstraintViolation(spec.name, (row.cause for row in violations))


def _fields_needing_cast(rows: DataFrame, schema: StructType) -> list[StructField]:
    return [
        field for field in schema if rows.schema[field.name].dataType != field.dataType
    ]


def _cast_error_message(field: StructField) -> str:
    return f"{field.name} does not fit {field.dataType.simpleString()}"
