"""JDBC access to relational databases.

Executors read and write the rows. Each task commits independently and may be retried, so writes to
a live table go through a staging table and a single database transaction. That transaction uses a
separate connection, so the database's JDBC driver jar must be on Spark's classpath.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from urllib.parse import urlparse

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from tallyhouse.operators.constraints import conform
from tallyhouse.session import is_local_mode
from tallyhouse.sources.database_shares import build_partition_predicates
from tallyhouse.sources.locations import Location
from tallyhouse.sources.specs import Reference, TableSpec

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)
_JDBC_BATCH_SIZE = "10000"
_MAX_LOAD_ATTEMPTS = 5

# Databases cannot index unbounded text columns.
_TEXT_KEY_TYPE = "VARCHAR(255)"

# SQLSTATE codes for a missing table or schema in PostgreSQL, MariaDB and Derby.
_TABLE_NOT_FOUND_SQLSTATES = {"42P01", "3F000", "42S02", "42X05", "42Y07"}


@dataclass(frozen=True)
class Database:
    """A JDBC client with a URL, properties such as ``user``, and an approximate connection limit.

    Column names are quoted as Spark quotes them. Table names are unquoted and may be
    schema-qualified. Tables created from a ``TableSpec`` use the dialect's column types. Applied
    run IDs are recorded in ``<name>_deltas``, in the same transaction as their rows.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, directory: Location, connections: int = 4) -> Database:
        """Create an embedded Derby database in Spark's JVM, for trying jobs without a server.

        Requires a ``local`` master because no other process can open it. Derby cannot write to a
        remote directory, so an in-memory database is used in that case.
        """
        if not is_local_mode(directory.spark):
            raise ValueError(
                "executors cannot reach an embedded database: give a JDBC URL instead"
            )
        parsed = urlparse(directory.uri)
        db_path = (
            parsed.path if parsed.scheme in ("", "file") else f"memory:{parsed.path}"
        )
        jvm_props = directory.spark._jvm.java.lang.System.getProperties()
        jvm_props.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            directory.spark,
            f"jdbc:derby:{db_path};create=true",
            connections=connections,
        )

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._dialect.quoteIdentifier(column)

    def read_table(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the integer column ``split_by``.

        The column may contain duplicates or nulls: every row belongs to exactly one partition.
        Partitions do not share a snapshot, so the table should not change during the read.
        """
        predicates = self._shares(table, split_by) if split_by else None
        return self.spark.read.jdbc(
            self.url, _checked(table), predicates=predicates, properties=self._options
        )

    def read_query(self, query: str) -> DataFrame:
        """Push a query down to the database and read its result over a single connection."""
        reader = self.spark.read.format("jdbc")
        return reader.options(**self._options, url=self.url, query=query).load()

    def read_partial_totals(
        self, table: str, key: str, measures: Mapping[str, str], split_by: str
    ) -> DataFrame:
        """Push a partial aggregation down to the database, one query per ``split_by`` range.

        ``measures`` maps output columns to SQL aggregates. A key has one row for each range it
        appears in, so the caller must sum the partial results.
        """
        group_key = self.quote(key)
        aggs = ", ".join(
            f"{sql} AS {self.quote(name)}" for name, sql in measures.items()
        )
        queries = [
            f"SELECT {group_key}, {aggs} FROM {_checked(table)} WHERE {pred} GROUP BY {group_key}"
            for pred in self._shares(table, split_by)
        ]
        return reduce(DataFrame.union, map(self.read_query, queries))

    def fill(self, df: DataFrame, table: str) -> None:
        """Load rows exactly once into an empty or missing table. No key is required.

        A task retried after committing inserts duplicates. Without a key, only the row count can
        detect this, so a count mismatch truncates the table and retries the load.
        """
        if self.has_table(table) and self._count(table) > 0:
            raise ValueError(f"{table} is not empty")
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            self._insert(df, table)
            if self._count(table) == expected_count:
                return
            self.execute(f"TRUNCATE TABLE {table}")
        raise RuntimeError(f"{table} did not receive exactly {expected_count} rows")

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows atomically, creating the table if needed. No key is required."""
        staging = _generate_staging_name(table)
        columns = ", ".join(map(self.quote, df.columns))
        try:
            self.fill(df, staging)
            self._insert(df.limit(0), table)
            self.execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
            )
        finally:
            self.drop_table(staging)

    def has_table(self, table: str) -> bool:
        try:
            self._first_row(f"SELECT 1 FROM {_checked(table)} WHERE 1 = 0")
        except Py4JJavaError as error:
            if self.sql_state(error) in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    def sql_state(self, error: Py4JJavaError) -> str:
        """Return the SQLSTATE of a database error, or an empty string if there is none."""
        gateway = self.spark.sparkContext._gateway
        cause = error.java_exception
        return (
            is_instance_of(gateway, cause, "java.sql.SQLException")
            and cause.getSQLState()
            or ""
        )

    def create_table(self, spec: TableSpec) -> None:
        """Create a table with its primary and foreign keys, and clear any stale run log."""
        self.execute(self._create_statement(spec), *self._forgetting(spec.name))

    def ensure_table(self, spec: TableSpec) -> None:
        """Create a table if it does not exist."""
        if not self.has_table(spec.name):
            self.create_table(spec)

    def drop_table(self, table: str) -> None:
        """Drop a table if it exists."""
        if self.has_table(table):
            self.execute(f"DROP TABLE {table}")

    def run_ids(self, table: str) -> list[str]:
        """Return the sorted IDs of the runs applied to a table."""
        log_table = _run_log_spec(table).name
        rows = (
            self._rows(f"SELECT * FROM {log_table}")
            if self.has_table(log_table)
            else []
        )
        return sorted(run_id for (run_id,) in rows)

    def primary_key(self, table: str) -> tuple[str, ...]:
        rows = self._catalogue("getPrimaryKeys", table, "KEY_SEQ", "COLUMN_NAME")
        return tuple(column for _, column in sorted(rows))

    def references(self, table: str) -> tuple[Reference, ...]:
        """Return a table's foreign keys."""
        metadata_columns = ("FKCOLUMN_NAME", "PKTABLE_NAME", "PKCOLUMN_NAME")
        rows = self._catalogue("getImportedKeys", table, *metadata_columns)
        return tuple(
            Reference(column, parent.lower(), key) for column, parent, key in rows
        )

    def referring_tables(self, table: str) -> set[str]:
        rows = self._catalogue("getExportedKeys", table, "FKTABLE_NAME")
        return {name.lower() for (name,) in rows}

    def rebuild(
        self, spec: TableSpec, df: DataFrame, run_ids: Sequence[str] = ()
    ) -> None:
        """Stage all rows in the database, then drop, recreate and load the table.

        With transactional DDL, as in PostgreSQL and Derby, a failure leaves the old table intact.
        """
        log_statements = self._recording(spec.name, run_ids)
        with self._staged(spec, df) as staging:
            self.execute(
                *self._forgetting(spec.name),
                *([f"DROP TABLE {spec.name}"] if self.has_table(spec.name) else []),
                self._create_statement(spec),
                self._insert_statement(spec, staging),
                *log_statements,
            )

    def insert(
        self,
        spec: TableSpec,
        df: DataFrame,
        run_ids: Sequence[str] = (),
        replacing: bool = False,
    ) -> None:
        """Insert rows in one transaction, which first deletes existing rows if ``replacing``."""
        log_statements = self._recording(spec.name, run_ids)
        with self._staged(spec, df) as staging:
            delete_statements = [f"DELETE FROM {spec.name}"] if replacing else []
            self.execute(
                *log_statements,
                *delete_statements,
                self._insert_statement(spec, staging),
            )

    def delete(self, table: str, keys_df: DataFrame) -> None:
        """Delete rows whose key is in the single-column ``keys_df``, in one transaction."""
        (column,) = map(self.quote, keys_df.columns)
        with self._staged(TableSpec(table, keys_df.schema.toDDL()), keys_df) as staging:
            self.execute(
                f"DELETE FROM {table} WHERE {column} IN (SELECT {column} FROM {staging})"
            )

    def add_totals(
        self, spec: TableSpec, delta_df: DataFrame, delta_id: str | None
    ) -> bool:
        """Upsert a delta, inserting new keys and adding to existing totals. Nulls propagate.

        A delta with an ID is committed at most once. Returns whether this call committed it.
        """
        self.ensure_table(spec)
        if delta_id in self.run_ids(spec.name):
            return False
        log_statements = self._recording(
            spec.name, [] if delta_id is None else [delta_id]
        )
        keyed_spec = replace(
            spec, name=_generate_staging_name(spec.name), references=()
        )
        with self._staged(spec, delta_df) as staging, self._temporary(keyed_spec):
            self.execute(self._insert_statement(keyed_spec, staging))
            self.execute(*log_statements, self._upsert_statement(spec, keyed_spec.name))
        return True

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _temporary(self, spec: TableSpec) -> Iterator[str]:
        self.execute(self._create_statement(spec))
        try:
            yield spec.name
        finally:
            self.execute(f"DROP TABLE {spec.name}")

    @contextmanager
    def _staged(self, spec: TableSpec, df: DataFrame) -> Iterator[str]:
        with self._temporary(
            TableSpec(_generate_staging_name(spec.name), spec.columns)
        ) as staging:
            load = self._insert if _can_deduplicate_retries(spec) else self.fill
            load(conform(df, spec.schema), staging)
            yield staging

    def _recording(self, table: str, run_ids: Sequence[str]) -> list[str]:
        """Build the INSERT statements for a table's run log. They fail on a duplicate run ID."""
        values = [_text_literal(run_id) for run_id in run_ids]
        log_spec = _run_log_spec(table)
        if values:
            self.ensure_table(log_spec)
        return [f"INSERT INTO {log_spec.name} VALUES ({value})" for value in values]

    def _forgetting(self, table: str) -> list[str]:
        log_table = _run_log_spec(table).name
        return [f"DELETE FROM {log_table}"] if self.has_table(log_table) else []

    def _insert(self, df: DataFrame, table: str) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, _checked(table), "append", self._options)

    def _count(self, table: str) -> int:
        return self._first_row(f"SELECT COUNT(*) FROM {table}")[0]

    def _create_statement(self, spec: TableSpec) -> str:
        clauses = [
            self._column_definition(col, col.name in spec.key) for col in spec.schema
        ]
        if spec.key:
            clauses.append(f"PRIMARY KEY ({', '.join(map(self.quote, spec.key))})")
        clauses += [
            f"FOREIGN KEY ({self.quote(col)}) REFERENCES {_checked(table)} ({self.quote(key)})"
            for col, table, key in spec.references
        ]
        return f"CREATE TABLE {_checked(spec.name)} ({', '.join(clauses)})"

    def _column_definition(self, column: StructField, is_key: bool) -> str:
        jdbc = getattr(
            self.spark._jvm, "org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils"
        )
        data_type = self.spark._jsparkSession.parseDataType(column.dataType.json())
        sql_type = jdbc.getJdbcType(data_type, self._dialect).databaseTypeDefinition()
        if is_key:
            sql_type = f"{_TEXT_KEY_TYPE if column.dataType == StringType() else sql_type} NOT NULL"
        return f"{self.quote(column.name)} {sql_type}"

    def _insert_statement(self, spec: TableSpec, staging: str) -> str:
        columns = ", ".join(map(self.quote, spec.schema.names))
        select = "SELECT DISTINCT" if _can_deduplicate_retries(spec) else "SELECT"
        return f"INSERT INTO {spec.name} ({columns}) {select} {columns} FROM {staging}"

    def _upsert_statement(self, spec: TableSpec, delta_table: str) -> str:
        """Build a single upsert statement that adds ``delta_table`` to the target's totals."""
        table = spec.name
        columns = [self.quote(name) for name in spec.schema.names]
        column_list = ", ".join(columns)
        values = ", ".join(f"s.{name}" for name in columns)
        updates = [
            f"{name} = {table}.{name} + s.{name}"
            for name in map(self.quote, spec.measures)
        ]
        if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
            return (
                f"INSERT INTO {table} ({column_list}) SELECT {values} FROM {delta_table} s"
                f" ON DUPLICATE KEY UPDATE {', '.join(f'{table}.{update}' for update in updates)}"
            )
        on_clause = " AND ".join(
            f"{table}.{name} = s.{name}" for name in map(self.quote, spec.key)
        )
        return (
            f"MERGE INTO {table} USING {delta_table} s ON {on_clause}"
            f" WHEN MATCHED THEN UPDATE SET {', '.join(updates)}"
            f" WHEN NOT MATCHED THEN INSERT ({column_list}) VALUES ({values})"
        )

    def _shares(self, table: str, column: str) -> list[str]:
        return build_partition_predicates(
            self._first_row, _checked(table), self.quote(column), self.connections
        )

    def _first_row(self, query: str) -> list[int | None] | None:
        """Return the first row, if any, of a query whose columns are all integers."""
        rows = self._rows(query)
        return (
            [None if value is None else int(value) for value in rows[0]]
            if rows
            else None
        )

    def _rows(self, query: str) -> list[list[str | None]]:
        """Run a query and fetch all values as strings. Intended for small result sets."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            result_set = cursor.executeQuery(query)
            return _fetch_rows(
                result_set, range(1, result_set.getMetaData().getColumnCount() + 1)
            )

    def _catalogue(
        self, method_name: str, table: str, *columns: str
    ) -> list[list[str]]:
        """Call a JDBC ``DatabaseMetaData`` method for a table and return the given columns."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                table = table.upper()
            elif metadata.storesLowerCaseIdentifiers():
                table = table.lower()
            schema, _, name = table.rpartition(".")
            return _fetch_rows(
                getattr(metadata, method_name)(None, schema or None, name), columns
            )

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    @property
    def _dialect(self):
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    @property
    def _options(self) -> dict[str, str]:
        batch_options = {"fetchsize": _JDBC_BATCH_SIZE, "batchsize": _JDBC_BATCH_SIZE}
        return {**batch_options, "preferTimestampNTZ": "true", **self.properties}


def _can_deduplicate_retries(spec: TableSpec) -> bool:
    """Return whether DISTINCT can deduplicate task retries: requires a key and no text columns."""
    return bool(spec.key) and all(
        column.dataType != StringType() for column in spec.schema
    )


def _run_log_spec(table: str) -> TableSpec:
    return TableSpec(f"{table}_deltas", "delta_id string", key=("delta_id",))


def _fetch_rows(result_set, columns: Sequence[int | str]) -> list[list[str | None]]:
    return [
        [result_set.getString(col) for col in columns]
        for _ in iter(result_set.next, False)
    ]


def _generate_staging_name(table: str) -> str:
    return f"{table}_stage_{uuid.uuid4().hex[:12]}"


def _checked(table: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def _text_literal(text: str) -> str:
    if not re.fullmatch(r"[\w .:/-]+", text):
        raise ValueError(
            f"an id may hold only letters, digits, spaces and . : / - _, not {text!r}"
        )
    return f"'{text}'"
