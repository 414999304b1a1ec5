"""I/O for small files (schemas, scripts and table versions) on any storage accessible to Spark."""

import uuid
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """File operations missing from the DataFrame API, using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, for libraries that do not use Spark's configuration."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def create_folder(self, path: str) -> None:
        """Create a directory, raising FileExistsError if it already exists."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
            raise FileExistsError(path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths of the files matching a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path) or []
        return sorted(
            status.getPath().toString() for status in statuses if status.isFile()
        )

    def publish(self, temp_path: str, path: str) -> None:
        """Atomically rename a completed file to ``path``, unless an earlier attempt already did.

        An existing file is never overwritten. If its size differs, raise FileExistsError.
        """
        fs, hadoop_path = self._locate(path)
        source_path = self._new_path(temp_path)
        if fs.exists(hadoop_path):
            if (
                fs.getFileStatus(hadoop_path).getLen()
                != fs.getFileStatus(source_path).getLen()
            ):
                raise FileExistsError(path)
        elif not fs.rename(source_path, hadoop_path):
            raise OSError(f"Could not move {temp_path} to {path}")

    def read_text(self, path: str) -> str:
        """Read a UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file, raising FileExistsError if it already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._new_path(
            hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)


def packaged_file(relative_path: str) -> str:
    """Return the URI of a resource bundled with this package, such as a schema file."""
    return f"file:{Path(__file__).resolve().parents[1] / relative_path}"
