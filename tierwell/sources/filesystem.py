"""List and move files on any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on HDFS, an object store or a local disk. Transfers only metadata."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = unqualified_path.getFileSystem(self._settings)
        self._path = self._system.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def entries(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it is missing."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def holds(self, pattern: str) -> bool:
        """Check whether any path under this folder matches a relative glob pattern."""
        return bool(self._system.globStatus((self / pattern)._path))

    def parts(self) -> dict[str, tuple[int, int]]:
        """Return size and modification time by name, for this file or this folder's data files."""
        statuses = {
            entry.getPath().getName(): entry
            for entry in self._system.listStatus(self._path)
        }
        return {
            name: (entry.getLen(), entry.getModificationTime())
            for name, entry in sorted(statuses.items())
            if not name.startswith(("_", "."))
        }

    def parquet_schema(self) -> str:
        """Read the Parquet schema string from this file's footer without starting a Spark job."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self._settings, self._path)
        return footer.getFileMetaData().getSchema().toString()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._system.create(self._path, True)) as stream:
            stream.write(text.encode())

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Rename to a path that does not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    @contextmanager
    def temporary_folder(self, keep_on_error: bool = False) -> Iterator[StoragePath]:
        """Create a temporary subfolder, hidden from readers, and delete it on exit."""
        folder = self / f"_temporary-{uuid.uuid4().hex}"
        folder.make_folder()
        skip_cleanup = keep_on_error
        try:
            yield folder
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._system.delete(folder._path, True)
