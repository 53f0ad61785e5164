"""Table definitions shared by file-based and database tables."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql.types import StructType


class Reference(NamedTuple):
    """A foreign key: non-null ``column`` values must exist in ``table.key`` in the same store."""

    column: str
    table: str
    key: str = "id"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and primary key columns.

    With ``enforced``, every write is validated against the key, ``references`` and column types,
    and any violation rejects the entire write. This is unnecessary when the key is unique by
    construction. Constraints are persisted with the table and apply whenever it is reopened.
    ``partition_by`` names a date or integer partition column. Set ``coarse`` when each write
    touches only a few partitions, so that rows are written without a shuffle.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    enforced: bool = False
    partition_by: str | None = None
    coarse: bool = False
    references: tuple[Reference, ...] = ()

    def __post_init__(self):
        if self.enforced and not self.key:
            raise ValueError(f"{self.name} is enforced but declares no key")
        if self.references and not self.enforced:
            raise ValueError(
                f"{self.name} is not enforced, so it cannot keep references"
            )

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def measures(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.schema.names if name not in self.key]
