"""Directory listings and small metadata file I/O on any file system that Spark can access."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderloom.session import shared_folder


def unique_name(prefix: str) -> str:
    """Add a random suffix to `prefix` to avoid collisions across runs, retries and writers."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


class Folder:
    """A directory path and its Hadoop file system, resolved from the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Folder":
        """Create a temporary folder under the shared folder, deleted on application exit."""
        folder = (cls(spark, shared_folder(spark)) / unique_name("orderloom")).create()
        folder._files.deleteOnExit(folder._location)
        return folder

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")

    def absolute(self) -> "Folder":
        """Return this folder with a fully qualified path."""
        return Folder(self.spark, self._files.makeQualified(self._location).toString())

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._location)

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def _matching(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._child(pattern)) or []

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if the folder is missing."""
        return sorted(entry.getPath().getName() for entry in self._matching(pattern))

    def last_name(self, pattern: str = "*") -> str | None:
        """Fetch only the last matching name, if any. Relies on Hadoop returning sorted matches."""
        matches = self._matching(pattern)
        return matches[-1].getPath().getName() if matches else None

    def count(self, pattern: str = "*") -> int:
        """Return the number of entries matching a glob."""
        return len(self._matching(pattern))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within this folder."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {self.path}/{name}")

    def reveal(self, hidden_name: str) -> None:
        """Make an entry visible to Spark by removing its leading underscore."""
        self.rename(hidden_name, hidden_name.removeprefix("_"))

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._location, True)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. The file must not already exist."""
        target_path = self._child(name)
        temp_path = self._child(unique_name(".draft"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by another run")
