"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

# Spark ignores files and directories whose names start with an underscore or a dot.
_HIDDEN_PATH_PATTERN = re.compile(r"/[_.]")


class Location:
    """A path on the file system resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location for every reader."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def is_vacant(self) -> bool:
        """Return whether the path does not exist or is an empty directory."""
        return (
            not self.exists()
            or not self._store.listStatusIterator(self._path).hasNext()
        )

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._store.globStatus(self._path) or []
        ]

    def first_bytes(self, n_bytes: int) -> bytes:
        """Read the first ``n_bytes`` of an arbitrary non-hidden file under this path or glob."""
        for match in self._store.globStatus(self._path) or []:
            files = self._store.listFiles(match.getPath(), True)
            while files.hasNext():
                file_path = files.next().getPath()
                if not _HIDDEN_PATH_PATTERN.search(
                    file_path.toString().removeprefix(match.getPath().toString())
                ):
                    with closing(self._store.open(file_path)) as stream:
                        return bytes(stream.readNBytes(n_bytes))
        raise FileNotFoundError(f"There are no data files at {self._path.toString()}")

    def touch(self) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._store.create(self._path).close()

    def read(self) -> bytes:
        """Read the entire contents of a small file."""
        with closing(self._store.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write(self, content: bytes) -> None:
        """Write a new file, creating any missing parent directories."""
        with closing(self._store.create(self._path, False)) as stream:
            stream.write(content)

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that this application wrote."""
        self._store.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the path for deletion when the application exits."""
        self._store.deleteOnExit(self._path)
