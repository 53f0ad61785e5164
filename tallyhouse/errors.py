"""Custom exceptions raised by jobs."""

from collections.abc import Iterable


class ConstraintViolation(Exception):
    """A write violated a table constraint and left the table unchanged. Not retryable."""

    def __init__(self, table: str, causes: Iterable[str]):
        self.table = table
        self.cause = "; ".join(sorted(causes))
        super().__init__(f"{table} refused the rows: {self.cause}")


class SchemaMismatch(Exception):
    """An input or stored table does not match its declared schema."""


class TableExists(Exception):
    """The table to be created already exists."""


class TableMissing(Exception):
    """A required table does not exist."""
