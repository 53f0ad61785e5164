"""Database-backed tables that give the daily jobs the same interface as file-based tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from tallyhouse.errors import ConstraintViolation, TableExists, TableMissing
from tallyhouse.operators.constraints import (
    ForeignKey,
    conform_and_flag,
    enforce_constraints,
)
from tallyhouse.session import materialize_to_parquet, scratch_space
from tallyhouse.sources.database import Database
from tallyhouse.sources.run_ids import RunTrackingMixin
from tallyhouse.sources.specs import Reference, TableSpec

# SQLSTATE prefixes for numeric overflow and integrity constraint violations.
_CAUSES_BY_SQLSTATE = {
    "22003": "a total does not fit its column",
    "23": "a key or reference is broken",
}


class DatabaseTable(RunTrackingMixin):
    """A table with single-transaction writes and database-enforced key constraints.

    It is unpartitioned, and only the run IDs in the commit metadata are persisted.
    """

    def __init__(self, database: Database, spec: TableSpec):
        self.spec = spec
        self._database = database

    @property
    def exists(self) -> bool:
        return self._database.has_table(self.spec.name)

    @property
    def notes(self) -> Mapping:
        return {"runs": self._database.run_ids(self.spec.name) if self.exists else []}

    def stored_spec(self) -> TableSpec:
        """Read the table's actual schema and keys, which may differ from ``spec``."""
        database, name = self._database, self.spec.name
        if not self.exists:
            raise TableMissing(name)
        columns = database.read_table(name).schema.toDDL()
        key = database.primary_key(name)
        references = database.references(name) if key else ()
        return TableSpec(name, columns, key, enforced=bool(key), references=references)

    def referrers(self) -> list[tuple[DatabaseTable, Reference]]:
        """Return a (child table, foreign key) pair for each reference to this table."""
        database, children = self._database, []
        for name in sorted(database.referring_tables(self.spec.name)):
            spec = DatabaseTable(database, TableSpec(name, columns="")).stored_spec()
            references = [
                ref for ref in database.references(name) if ref.table == self.spec.name
            ]
            children += [(DatabaseTable(database, spec), ref) for ref in references]
        return children

    def read(self) -> DataFrame:
        """Read all rows lazily. Results reflect the table's state when an action runs."""
        first_field = self.spec.schema[0]
        split_by = (
            first_field.name if isinstance(first_field.dataType, IntegralType) else None
        )
        return self._database.read_table(self.spec.name, split_by)

    def create(self, if_absent: bool = False) -> None:
        """Create an empty table, clearing any run log left by a dropped table of the same name."""
        if not self.exists:
            self._database.create_table(self.spec)
        elif not if_absent:
            raise TableExists(self.spec.name)

    def create_as(self, df: DataFrame) -> bool:
        """Create the table from ``df`` if it does not exist. Return whether it was created."""
        if self.exists:
            return False
        self.rebuild(df)
        return True

    def rebuild(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        """Drop, recreate and load the table."""
        with self._checked(df) as validated_df:
            self._database.rebuild(
                self.spec, validated_df, (metadata or {}).get("runs", ())
            )

    def replace(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        """Overwrite all rows with ``df``."""
        with self._checked(df) as validated_df:
            self._database.insert(
                self.spec, validated_df, self._new_runs(metadata), replacing=True
            )

    def append(self, df: DataFrame, metadata: Mapping | None = None) -> None:
        with self._checked(df) as validated_df:
            self._database.insert(self.spec, validated_df, self._new_runs(metadata))

    def add(
        self,
        delta_df: DataFrame,
        run_id: str | None,
        foreign_keys: Sequence[ForeignKey],
    ) -> None:
        """Upsert additive totals, one row per key, in the database. Other keys are untouched."""
        with self._checked(delta_df, foreign_keys) as validated_df:
            self._database.add_totals(self.spec, validated_df, run_id)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows by key. Raises ``ConstraintViolation`` if any is still referenced."""
        with self._refusing():
            self._database.delete(self.spec.name, keys_df)

    def _new_runs(self, metadata: Mapping | None) -> list[str]:
        return sorted({*(metadata or {}).get("runs", ())} - {*self.run_ids})

    @contextmanager
    def _checked(
        self, df: DataFrame, foreign_keys: Sequence[ForeignKey] = ()
    ) -> Iterator[DataFrame]:
        """Yield ``df`` after checks that need no existing rows. The database enforces the rest."""
        with scratch_space(df.sparkSession), self._refusing():
            if self.spec.enforced:
                df = materialize_to_parquet(conform_and_flag(df, self.spec.schema))
                enforce_constraints(df, self.spec, foreign_keys)
            yield df

    @contextmanager
    def _refusing(self) -> Iterator[None]:
        try:
            yield
        except Py4JJavaError as error:
            state = self._database.sql_state(error)
            if causes := [
                cause
                for code, cause in _CAUSES_BY_SQLSTATE.items()
                if state.startswith(code)
            ]:
                raise ConstraintViolation(self.spec.name, causes) from error
            raise
