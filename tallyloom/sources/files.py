"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession

# Folders created by this run that have not been deleted yet.
_own_folders: set[str] = set()


class Location:
    """A file or folder on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which is the same for equivalent paths."""
        return self._system.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def subfolder_sizes(self) -> dict[str, int]:
        entries = self._system.listStatus(self._path)
        folders = [entry.getPath() for entry in entries if entry.isDirectory()]
        return {
            f.getName(): self._system.getContentSummary(f).getLength() for f in folders
        }

    def last_match(self) -> str | None:
        """Expand this path as a glob and return the name of the match that sorts last, if any."""
        matches = self._system.globStatus(self._path)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create the file atomically. If it already exists, leave it unchanged and return False."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.exists() and self._system.rename(temp_path, self._path)
        if not created:
            self._system.delete(temp_path, False)
        return created


class FreshFolder(Location):
    """A uniquely named folder owned by this run. No other kind of location can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)
        _own_folders.add(self.path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
        _own_folders.discard(self.path)


def delete_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder this run created, or a partition of one. Return False for any other path."""
    if is_owned := not _own_folders.isdisjoint([path, path.rpartition("/")[0]]):
        location = Location(spark, path)
        location._system.delete(location._path, True)
        _own_folders.discard(path)
    return is_owned
