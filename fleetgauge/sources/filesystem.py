"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._new_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._files.exists(self._at(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._at(name)) if self.exists(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def last_match(self, pattern: str) -> str | None:
        """Return the last file or folder name, in sort order, that matches a glob pattern, or None if none match."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subfolder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, name: str, new_name: str) -> bool:
        """Rename a file unless the destination exists, and return whether it was renamed."""
        return not self.exists(new_name) and self._files.rename(
            self._at(name), self._at(new_name)
        )

    def move(self, name: str, new_name: str) -> None:
        """Move a subfolder, creating parent folders as needed. The destination must not exist."""
        self._files.mkdirs(self._at(new_name).getParent())
        if not self.rename_if_free(name, new_name):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")


class TemporaryFolder(Folder):
    """A uniquely named folder that is deleted on application exit, or earlier by calling ``remove``."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._made = self._new_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
