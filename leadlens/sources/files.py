"""File utilities built on the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store folder. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._path(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of a relative path."""
        return self._files.makeQualified(self._path(name)).toString()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits. Use only for temporary folders created by this run."""
        self._files.deleteOnExit(self._root)
