"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def size_of_uri(self, uri: str) -> int:
        """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
        fs, path = self._locate(self._jvm.java.net.URI(uri))
        return fs.getFileStatus(path).getLen()

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, which resolves to the same location in every process."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        """Return whether the file or directory exists."""
        fs, path = self._locate(location)
        return fs.exists(path)

    def names_in(self, folder: str) -> list[str]:
        """List the entry names in ``folder``, or return an empty list if it does not exist."""
        fs, path = self._locate(folder)
        return (
            [entry.getPath().getName() for entry in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def read_text(self, location: str) -> str:
        """Read a small text file into a string."""
        fs, path = self._locate(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, location: str, content: bytes) -> None:
        """Create a small file atomically by renaming a temporary file. Raise ``FileExistsError`` if it exists."""
        fs, path = self._locate(location)
        temp_path = self._path(path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(location)

    def temporary_folder(self, parent: str) -> str:
        """Create a subdirectory of ``parent`` that is deleted on application exit, leaving ``parent`` intact."""
        fs, path = self._locate(f"{parent}/opsmetrics-{uuid.uuid4().hex}")
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return path.toString()

    def _locate(self, location):
        path = self._path(location)
        return path.getFileSystem(self._configuration), path
