"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Container

from pyspark.sql import SparkSession


class Folder:
    """A folder on the Hadoop file system resolved from its path. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def require_empty(self) -> None:
        """Raise if the folder is not empty, so a long job fails fast instead of at write time."""
        if self.names():
            raise FileExistsError(f"{self.path} is not empty")

    def rename(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file in the folder."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder. This is the only folder type that supports deletion."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "starlode"
    ) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder now instead of on application exit."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)

    def remove_all_but(self, names_to_keep: Container[str]) -> None:
        """Delete all entries except those in ``names_to_keep``."""
        for name in self.names():
            if name not in names_to_keep:
                self._files.delete((self / name)._location, True)
