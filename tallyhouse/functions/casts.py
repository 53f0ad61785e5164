"""Strict casts that never overflow silently or parse leniently, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, raise_error, when
from pyspark.sql.types import DataType

# Accepted formats: ASCII digits with an optional sign, and YYYY-MM-DD from year 0001.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse ``text`` as an integer, returning null if it is malformed or overflows the type."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a YYYY-MM-DD date, returning null if it is incomplete or invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def is_uncastable(value: Column, data_type: DataType | str) -> Column:
    """Check whether casting a value to ``data_type`` would fail. Null is always castable."""
    return value.isNotNull() & value.try_cast(data_type).isNull()


def strict_cast(value: Column, data_type: DataType | str, error_message: str) -> Column:
    """Cast a value, failing the job with ``error_message`` if the cast is invalid."""
    error = raise_error(lit(error_message))
    return when(is_uncastable(value, data_type), error).otherwise(
        value.try_cast(data_type)
    )
