"""Folder metadata on any file system that Spark can read."""

import uuid

from pyspark import SparkContext

# Folders created in this run, which are the only ones the library may delete.
_MADE_IN_THIS_RUN: set[str] = set()


class Folder:
    """A folder on a local disk, HDFS or an object store, accessed through Spark's Hadoop client."""

    def __init__(self, context: SparkContext, path: str):
        self._to_path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(context._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> set[str]:
        """Return the names of the folder's entries, or an empty set if it doesn't exist."""
        if not self._files.exists(self._path):
            return set()
        return {
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        }

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the folder and its parents, if they are missing."""
        if not self._files.exists(self._path):
            self._files.mkdirs(self._path)
            _MADE_IN_THIS_RUN.add(self.uri)

    def remove_if_own(self) -> bool:
        """Delete the folder if this run created it, and return whether it was deleted."""
        is_owned = self.uri in _MADE_IN_THIS_RUN
        if is_owned:
            _MADE_IN_THIS_RUN.remove(self.uri)
            self._files.delete(self._path, True)
        return is_owned

    def mark(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._to_path(self._path, name), False).close()

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._files.makeQualified(
            self._to_path(self._path, prefix + uuid.uuid4().hex)
        )
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return temp_path.toString()
