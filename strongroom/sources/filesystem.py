"""Directory listing and I/O for small control files on any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves identically in every process."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
        path = self._path(directory)
        if not self._fs.exists(path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match in name order, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_whole(self, directory: str, name: str, text: str) -> None:
        """Atomically create a file containing ``text``, or raise ``FileExistsError``."""
        temp_path = self._path(f"{directory}/_{uuid4().hex}")
        target_path = self._path(f"{directory}/{name}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{directory}/{name}")

    def remove(self, directory: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._fs.delete(self._path(directory), True)
