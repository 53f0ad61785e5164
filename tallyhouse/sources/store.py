"""The table store, with its job journal and staging area."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TableExists
from tallyhouse.session import materialize_to_parquet, get_shared_dir
from tallyhouse.sources.database import Database
from tallyhouse.sources.database_tables import DatabaseTable
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.locations import Location
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import Table, list_tables

AnyTable = Table | DatabaseTable


class Store:
    """Tables under ``root``, which defaults to a new directory under ``spark.checkpoint.dir``.

    The latest ``kept_versions`` versions of each table are retained so that a write does not delete
    files that a running query is reading. If ``database`` is given, tables are stored there
    instead, and the directory holds only the journal and staging data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        kept_versions: int = 2,
        database: Database | None = None,
    ):
        if kept_versions < 1:
            raise ValueError("at least the current version of a table must be kept")
        if root is None:
            self.root = Location(spark, get_shared_dir(spark)).new_child("tallyhouse-")
        else:
            self.root = Location(spark, root)
        self.journal = Journal(self.root / "journal")
        self.staging = self.root / "staging"
        self._kept_versions = kept_versions
        self._database = database

    def table(self, spec: TableSpec) -> AnyTable:
        """Open the latest version of a table, which may not exist yet."""
        if self._database is not None:
            return DatabaseTable(self._database, spec)
        return Table(self.root / spec.name, spec, self._kept_versions)

    def ensure(self, spec: TableSpec) -> AnyTable:
        """Open a table, creating an empty one if it does not exist."""
        table = self.table(spec)
        table.create(if_absent=True)
        return table

    def create_all(self, *specs: TableSpec) -> list[AnyTable]:
        """Create empty tables. If any already exists, raise ``TableExists`` and create none."""
        tables = [self.table(spec) for spec in specs]
        if existing := [table.spec.name for table in tables if table.exists]:
            raise TableExists(", ".join(existing))
        for table in tables:
            table.create()
        return tables

    def table_names(self) -> list[str]:
        """List the names of the tables under the root directory."""
        return [table.spec.name for table in list_tables(self.root) if table.exists]

    def open(self, name: str) -> AnyTable:
        """Open a table by name, using its stored schema and keys."""
        return self.table(self.table(TableSpec(name, columns="")).stored_spec())

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.open(name).read()

    def unused_folders(self) -> list[Location]:
        """List staging directories and data directories that no retained version references.

        Delete them only while no job is running.
        """
        tables = list_tables(self.root, self._kept_versions)
        unreferenced_dirs = [
            directory for table in tables for directory in table.unused_folders()
        ]
        return unreferenced_dirs + self.staging.children()

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``df`` to temporary Parquet files that are deleted on exit, even on error."""
        staging_dir = self.staging.new_child("rows-")
        try:
            yield materialize_to_parquet(df, staging_dir)
        finally:
            staging_dir.discard()
