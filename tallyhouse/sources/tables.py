"""Parquet tables with atomic commits.

Spark cannot safely overwrite the files that it is reading, and a failed overwrite loses the table.
Every write is therefore staged in a new directory, validated, and only then committed by writing a
small numbered version file that lists the table's data directories::

    <table>/write=<id>/[<column>=<value>/]part-*.parquet
    <table>/_versions/0000000007.json
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.errors import (
    ConstraintViolation,
    SchemaMismatch,
    TableExists,
    TableMissing,
)
from tallyhouse.operators.constraints import (
    ForeignKey,
    conform,
    conform_and_flag,
    enforce_constraints,
    find_orphan_keys,
)
from tallyhouse.operators.joins import filter_by_id_ranges
from tallyhouse.sources.locations import Location
from tallyhouse.sources.run_ids import RunTrackingMixin
from tallyhouse.sources.specs import Reference, TableSpec

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Separator between the schema and the partition column in a version file.
_PARTITION_CLAUSE = " partitioned by "
# When a partition has twice this many directories of one generation, the older half is compacted.
_MERGED_AT_ONCE = 8
# Number of version files retained beyond the readable ones, to look up the rows of recent loads.
_VERSION_HISTORY_SIZE = 32

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Version:
    """Metadata for one table snapshot. ``columns`` is None if the table does not exist.

    ``generations`` maps each auto-compacted directory to the number of times its rows were merged.
    """

    number: int
    columns: str | None = None
    folders: list[str] = field(default_factory=list)
    last_write: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    key: Sequence[str] = ()
    enforced: bool = False
    references: Sequence[Sequence[str]] = ()
    generations: dict[str, int] = field(default_factory=dict)

    @property
    def needed(self) -> set[str]:
        """Directories to retain, including the last write: compaction drops it from ``folders``."""
        return {*self.folders, *self.last_write}


class Table(RunTrackingMixin):
    """A versioned table, pinned to the snapshot that this instance opened or last committed.

    Only one writer at a time is supported: committing from a stale snapshot raises
    ``FileExistsError``. A write's ``notes`` metadata is committed atomically with its rows, which
    lets a job record what it has applied. Input columns are resolved by name.
    """

    def __init__(self, location: Location, spec: TableSpec, kept_versions: int = 2):
        self.spec = spec
        self._folder = location
        self._kept_versions = kept_versions
        self._version = self._load(self._newest_number())

    @property
    def exists(self) -> bool:
        return self._version.columns is not None

    @property
    def notes(self) -> Mapping:
        return self._version.notes

    def stored_spec(self) -> TableSpec:
        """Return the persisted schema, partitioning and keys, which may differ from ``spec``."""
        if not self.exists:
            raise TableMissing(self.spec.name)
        version = self._version
        columns, _, partition_by = version.columns.partition(_PARTITION_CLAUSE)
        return TableSpec(
            self.spec.name,
            columns,
            key=tuple(version.key),
            enforced=version.enforced,
            partition_by=partition_by or None,
            references=tuple(Reference(*parts) for parts in version.references),
        )

    def referrers(self) -> list[tuple[Table, Reference]]:
        """Return a (table, reference) pair for each foreign key in the store to this table."""
        tables = [table for table in list_tables(self._folder.parent) if table.exists]
        return [
            (self._sibling(table.spec.name), reference)
            for table in tables
            for reference in table.stored_spec().references
            if reference.table == self.spec.name
        ]

    def read(self) -> DataFrame:
        """Read all rows. Filters on the partition column benefit from partition pruning."""
        return self._scan(self._current().folders)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions without listing the files of the others."""
        return self._scan(self._split(self._current().folders, values)[0])

    def read_near(self, ids_df: DataFrame) -> DataFrame:
        """Read rows within the id ranges of ``ids_df``, whose only column must be in the table.

        If ids increase over time, Parquet statistics can skip older files before a join.
        """
        return (
            filter_by_id_ranges(self.read(), ids_df)
            if self._current().folders
            else self.read()
        )

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the most recent write."""
        return self._scan(self._current().last_write)

    def read_load(self, run_id: str | None) -> DataFrame:
        """Read the rows that ``append_once`` added for ``run_id``, or the last write if None."""
        version = self._current()
        if run_id is not None:
            if not self.has_run(run_id):
                raise LookupError(f"{self.spec.name} has not taken {run_id}")
            while run_id in (previous := self._load(version.number - 1)).notes.get(
                "runs", ()
            ):
                version = previous
        history_expired = run_id is not None and previous.number == 0
        if history_expired or not set(version.last_write) <= self._version.needed:
            raise LookupError(
                f"the rows of {run_id} in {self.spec.name} have been rewritten"
            )
        return self._scan(version.last_write)

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``df``."""
        values_df = df.select(self.spec.partition_by).distinct()
        return [
            row[0] for row in values_df.select(values_df[0].cast("string")).collect()
        ]

    def partitions(self) -> set[str | None]:
        """Return the values of the non-empty partitions."""
        return {_parse_partition_value(name) for name in self._current().folders}

    def create(self, if_absent: bool = False) -> None:
        """Create an empty table."""
        if not self.exists:
            self._publish(**self._definition(self.spec))
        elif not if_absent:
            raise TableExists(self.spec.name)

    def create_as(self, df: DataFrame) -> bool:
        """Create the table from ``df`` if it does not exist. Return whether it was created."""
        if self.exists:
            return False
        self.rebuild(df)
        return True

    def rebuild(self, df: DataFrame, notes: Mapping | None = None) -> None:
        """Atomically recreate the table from ``df``, resetting its schema, keys and notes."""
        self._change(df, [], dict(notes or {}), rules=self.spec)

    def replace(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        foreign_keys: Sequence[ForeignKey] = (),
    ) -> None:
        """Overwrite all rows, preserving the schema."""
        self._change(df, [], self._notes_with(notes), foreign_keys)

    def append(
        self,
        df: DataFrame,
        notes: Mapping | None = None,
        foreign_keys: Sequence[ForeignKey] = (),
    ) -> None:
        """Append rows. Existing data is rewritten only by auto-compaction after many appends."""
        self._change(df, self._current().folders, self._notes_with(notes), foreign_keys)

    def append_by_position(self, df: DataFrame) -> None:
        """Append rows, resolving columns by position instead of by name."""
        self.append(df.toDF(*self.spec.schema.names))

    def insert_values(
        self, values: Sequence[tuple], foreign_keys: Sequence[ForeignKey] = ()
    ) -> None:
        """Insert a few literal rows, such as seed data."""
        df = self._folder.spark.createDataFrame(values, self.spec.schema)
        self.append(df.coalesce(1), foreign_keys=foreign_keys)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows by key. Raises ``ConstraintViolation`` if any is still referenced."""
        self.replace(self.read().join(keys_df, keys_df.columns, "left_anti"))

    def replace_partitions(
        self,
        df: DataFrame,
        values: Sequence,
        notes: Mapping | None = None,
        append_others: bool = False,
    ) -> None:
        """Overwrite only the given partitions, dropping any that receive no rows.

        Rows in other partitions are appended if ``append_others`` is set, and raise otherwise.
        """
        retained_dirs = self._split(self._current().folders, values)[1]
        self._change(
            df,
            retained_dirs,
            self._notes_with(notes),
            (),
            None if append_others else values,
        )

    def compact(self) -> None:
        """Rewrite the table to compact many small files into a few large ones.

        The last write stays separately readable, since retrying an interrupted job may need it.
        """
        version = self._current()
        df = self._rebalanced(self.read())
        self._change(df, [], version.notes, last_write=version.last_write)

    def drop(self, if_exists: bool = False) -> None:
        """Drop the table, deleting only the data files written by this process.

        Raises ``ConstraintViolation`` if another table references it.
        """
        if self.exists:
            if child_names := {table.spec.name for table, _ in self.referrers()}:
                raise ConstraintViolation(
                    self.spec.name, (f"{name} refers to it" for name in child_names)
                )
            self._publish(columns=None)
            for write_dir in self._folder.children("write=*"):
                write_dir.discard()
        elif not if_exists:
            raise TableMissing(self.spec.name)

    def unused_folders(self) -> list[Location]:
        """List directories that no retained version uses. Delete only while no job is writing."""
        referenced_dirs = self._folders_in_use()
        unused_dirs = []
        for write_dir in self._folder.children("write=*"):
            partition_dirs = write_dir.children("*=*")
            unused_partitions = [
                part
                for part in partition_dirs
                if f"{write_dir.name}/{part.name}" not in referenced_dirs
            ]
            unused_dirs += (
                [write_dir]
                if write_dir.name not in referenced_dirs
                and unused_partitions == partition_dirs
                else unused_partitions
            )
        return unused_dirs

    def _change(
        self,
        df: DataFrame,
        retained_dirs: list[str],
        notes: dict,
        foreign_keys: Sequence[ForeignKey] = (),
        allowed_partitions: Sequence | None = None,
        last_write: list[str] | None = None,
        rules: TableSpec | None = None,
    ) -> None:
        """Stage and validate ``df``, then commit it with ``retained_dirs`` as a new version."""
        spec = rules or (self.stored_spec() if self._version.enforced else self.spec)
        if foreign_keys and not spec.enforced:
            raise ValueError(
                f"{spec.name} is not enforced, so it cannot check foreign keys"
            )
        conformed_df = (conform_and_flag if spec.enforced else conform)(
            df, self.spec.schema
        )
        staging_dir = self._folder.new_child("write=w")
        try:
            written_dirs = self._stage(conformed_df, staging_dir)
            if allowed_partitions is not None and (
                unexpected_dirs := self._split(written_dirs, allowed_partitions)[1]
            ):
                raise ValueError(
                    f"rows fall outside the partitions to replace: {unexpected_dirs}"
                )
            if spec.enforced:
                self._enforce(
                    spec,
                    self._scan(written_dirs, conformed_df.schema),
                    retained_dirs,
                    foreign_keys,
                )
        except BaseException:
            staging_dir.discard()
            raise
        generations = self._version.generations
        self._publish(
            **self._definition(spec),
            folders=retained_dirs + written_dirs,
            last_write=written_dirs if last_write is None else last_write,
            notes=notes,
            generations={
                name: generations[name] for name in generations.keys() & retained_dirs
            },
        )
        if not written_dirs:
            staging_dir.discard()
        self._merge_appends()

    def _enforce(
        self,
        spec: TableSpec,
        staged_df: DataFrame,
        retained_dirs: list[str],
        extra_fks: Sequence[ForeignKey],
    ) -> None:
        """Enforce the table's key constraints and check that no referenced row is removed."""
        declared_fks = [
            ForeignKey(column, self._sibling(table).read(), key)
            for column, table, key in spec.references
        ]
        existing_df = (
            filter_by_id_ranges(
                self._scan(retained_dirs), staged_df.select(spec.key[0])
            )
            if retained_dirs
            else None
        )
        enforce_constraints(staged_df, spec, [*declared_fks, *extra_fks], existing_df)
        for table, (column, _, key) in (
            self.referrers() if retained_dirs != self._version.folders else ()
        ):
            remaining_keys_df = staged_df.select(key).union(
                self._scan(retained_dirs).select(key)
            )
            if not find_orphan_keys(
                table.read(), ForeignKey(column, remaining_keys_df, key)
            ).isEmpty():
                raise ConstraintViolation(
                    spec.name, [f"{table.spec.name}.{column} refers to a removed {key}"]
                )

    def _merge_appends(self) -> None:
        """Auto-compact so directories per partition and rewrites per row are O(log appends)."""
        if not (dirs_to_compact := self._crowded_folders()):
            return
        version = self._version
        staging_dir = self._folder.new_child("write=w")
        try:
            written_dirs = self._stage(
                self._rebalanced(self._scan(dirs_to_compact)), staging_dir
            )
        except Exception:
            # The write itself is already committed, and the next one will retry the compaction.
            log.exception("the appends to %s could not be merged", self.spec.name)
            staging_dir.discard()
            return
        generation = 1 + version.generations.get(dirs_to_compact[0], 0)
        compacted_version = replace(
            version,
            number=version.number + 1,
            folders=[name for name in version.folders if name not in dirs_to_compact]
            + written_dirs,
            generations=version.generations | dict.fromkeys(written_dirs, generation),
        )
        self._commit(compacted_version)

    def _crowded_folders(self) -> list[str]:
        version = self._current()
        dir_groups = defaultdict(list)
        for name in version.folders:
            dir_groups[version.generations.get(name, 0), name.partition("/")[2]].append(
                name
            )
        candidates_by_generation = defaultdict(list)
        for (generation, _), names in dir_groups.items():
            if len(names) >= 2 * _MERGED_AT_ONCE:
                candidates_by_generation[generation] += names[:_MERGED_AT_ONCE]
        return candidates_by_generation[max(candidates_by_generation, default=0)]

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *filter(None, [self.spec.partition_by]))

    def _stage(self, df: DataFrame, staging_dir: Location) -> list[str]:
        partition_col = self.spec.partition_by
        if partition_col is not None and not self.spec.coarse:
            # Rebalance to write one file per small partition and split skewed ones across tasks.
            df = df.hint("rebalance", partition_col)
        df.write.parquet(staging_dir.uri, partitionBy=partition_col)
        return self._folders_of(staging_dir)

    def _publish(self, **version_fields) -> None:
        self._commit(_Version(self._version.number + 1, **version_fields))

    def _commit(self, version: _Version) -> None:
        file = self._version_file(version.number)
        if self._newest_number() >= version.number:
            raise FileExistsError(file.uri)
        file.parent.new_file(file.name, json.dumps(asdict(version)))
        self._version = version
        if expired_dirs := self._load(version.number - self._kept_versions).needed:
            referenced_dirs = self._folders_in_use()
            referenced_writes = {name.partition("/")[0] for name in referenced_dirs}
            for name in expired_dirs - referenced_dirs:
                write_dir = name.partition("/")[0]
                (
                    self._folder
                    / (name if write_dir in referenced_writes else write_dir)
                ).discard()
        self._version_file(
            version.number - self._kept_versions - _VERSION_HISTORY_SIZE
        ).discard()

    def _definition(self, rules: TableSpec) -> dict:
        constraints = {
            "key": rules.key,
            "enforced": rules.enforced,
            "references": rules.references,
        }
        return {"columns": self._columns, **constraints}

    def _sibling(self, name: str) -> Table:
        location = self._folder.parent / name
        return Table(
            location, Table(location, TableSpec(name, columns="")).stored_spec()
        )

    def _scan(self, dirs: Sequence[str], schema: StructType | None = None) -> DataFrame:
        spark, schema = self._folder.spark, schema or self.spec.schema
        if not dirs:
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return spark.range(0).select(*null_cols).filter(lit(False))
        reader = spark.read.schema(schema).option("basePath", self._folder.uri)
        return reader.parquet(*((self._folder / name).uri for name in dirs)).select(
            schema.names
        )

    def _current(self) -> _Version:
        if not self.exists:
            raise TableMissing(self.spec.name)
        if self._version.columns != self._columns:
            raise SchemaMismatch(
                f"{self.spec.name} is stored as {self._version.columns}"
            )
        return self._version

    @property
    def _columns(self) -> str:
        partition_clause = (
            _PARTITION_CLAUSE + self.spec.partition_by if self.spec.partition_by else ""
        )
        return self.spec.schema.simpleString() + partition_clause

    def _notes_with(self, notes: Mapping | None) -> dict:
        return {**self._current().notes, **(notes or {})}

    def _split(
        self, dirs: Sequence[str], values: Iterable
    ) -> tuple[list[str], list[str]]:
        """Split ``dirs`` into those that match the given partition values and the rest."""
        target_values = {None if value is None else str(value) for value in values}
        matched_dirs = [
            name for name in dirs if _parse_partition_value(name) in target_values
        ]
        unmatched_dirs = [
            name for name in dirs if _parse_partition_value(name) not in target_values
        ]
        return matched_dirs, unmatched_dirs

    def _folders_of(self, write_dir: Location) -> list[str]:
        if self.spec.partition_by is None:
            return [write_dir.name]
        return [f"{write_dir.name}/{part.name}" for part in write_dir.children("*=*")]

    def _folders_in_use(self) -> set[str]:
        latest_number = self._version.number
        previous_versions = map(
            self._load, range(latest_number - self._kept_versions + 1, latest_number)
        )
        return {
            name
            for version in (*previous_versions, self._version)
            for name in version.needed
        }

    def _newest_number(self) -> int:
        latest_file = (self._folder / "_versions").last_child("*.json")
        return int(latest_file.name.removesuffix(".json")) if latest_file else 0

    def _load(self, version_number: int) -> _Version:
        """Load a version, falling back to version 0 if it never existed or has expired."""
        file = self._version_file(version_number)
        if version_number < 1 or not file.exists():
            return _Version(0)
        return _Version(**json.loads(file.read_text()))

    def _version_file(self, version_number: int) -> Location:
        return self._folder / f"_versions/{version_number:010d}.json"


def list_tables(root: Location, kept_versions: int = 2) -> list[Table]:
    """List all versioned tables under ``root``, including dropped ones, with schemaless specs."""
    locations = [
        location for location in root.children() if (location / "_versions").exists()
    ]
    return [
        Table(location, TableSpec(location.name, columns=""), kept_versions)
        for location in locations
    ]


def _parse_partition_value(path: str) -> str | None:
    value = path.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value
