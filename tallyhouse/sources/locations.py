"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from functools import cached_property
from itertools import accumulate

from pyspark.sql import SparkSession

# Paths from ``Location.new_child`` and ``new_file``. Nothing outside them is ever deleted.
_created_paths: set[str] = set()


class Location:
    """A path or URI, with the few file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    @classmethod
    def from_encoded(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, as returned by Spark's file listings."""
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            spark._jvm.java.net.URI(uri)
        )
        return cls(spark, path.toString())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name.strip('/')}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def stamp(self) -> tuple[int, int]:
        """Return the file's size and modification time, for change detection."""
        status = self._file_system.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def children(self, pattern: str = "*") -> list[Location]:
        """List the children that match a glob pattern, sorted by name."""
        names = sorted(status.getPath().getName() for status in self._matches(pattern))
        return [self / name for name in names]

    def last_child(self, pattern: str) -> Location | None:
        """Return the last match in ``children`` order, without fetching the other names."""
        matches = self._matches(pattern)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def new_child(self, prefix: str) -> Location:
        """Return a unique child path and register it as deletable by this process."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        _created_paths.add(child.uri)
        return child

    def new_file(self, name: str, text: str) -> None:
        """Write a small file, which must not exist yet, and register it as deletable."""
        child = self / name
        child.write_text(text)
        _created_paths.add(child.uri)

    def discard(self) -> bool:
        """Delete this location only if it is at or under a path that this process created."""
        parts = self.uri.split("/")
        ancestors = accumulate(parts, lambda parent, name: f"{parent}/{name}")
        owned_depths = [
            depth for depth, uri in enumerate(ancestors) if uri in _created_paths
        ]
        if not owned_depths or ".." in parts[owned_depths[-1] :]:
            return False
        self._file_system.delete(self._path, True)
        _created_paths.discard(self.uri)
        return True

    def move_to(self, target: Location) -> None:
        """Rename this location to ``target``, which must not exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str, replace: bool = False) -> None:
        """Write a small UTF-8 file atomically."""
        temp_file = self.parent.new_child(".draft-")
        try:
            stream = self._file_system.create(temp_file._path, False)
            try:
                stream.write(text.encode("utf-8"))
            finally:
                stream.close()
            if replace and self.exists():
                temp_file._move_over(self)
            else:
                temp_file.move_to(self)
        finally:
            temp_file.discard()

    def _move_over(self, target: Location) -> None:
        # A plain rename overwrites the target on local disks. HDFS and others require OVERWRITE.
        if self._file_system.rename(self._path, target._path):
            return
        rename_enum = self._hadoop_class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop_class("FileContext").getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        context.rename(self._path, target._path, options)

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._path) or []

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _path(self):
        return self._hadoop_class("Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
