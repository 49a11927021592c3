"""Small metadata files, stored on the same file system as the Spark tables."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    @property
    def uri(self) -> str:
        """The directory's fully qualified, percent-encoded URI."""
        return self._location.toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def children(self, name: str) -> list[str]:
        """List the file and directory names in a subdirectory, non-recursively."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, never overwriting an existing one."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.put_in_place(temp_name, name)

    def put_in_place(self, temp_name: str, name: str) -> None:
        """Commit a temporary file or directory by renaming it to ``name``, which must not exist."""
        if self.exists(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"Another writer created {self.path}/{name} first.")

    def create_folder(self, name: str) -> None:
        self._files.mkdirs(self._child(name))

    def _child(self, name: str):
        return self._path_class(self._location, name)


class Journal:
    """An append-only log of JSON records, versioned from 1. The latest is the current state."""

    def __init__(self, folder: Folder, name: str):
        self._folder = folder
        self._name = name
        self._newest: tuple[int, dict | None] = (0, None)

    def newest(self) -> tuple[int, dict | None]:
        """Return the latest ``(version, record)``, or ``(0, None)`` if the journal is empty.

        Versions are contiguous, so this uses exponential search instead of a directory listing.
        """
        version, stride = self._newest[0], 1
        while stride:
            if self._folder.exists(self._file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._newest[0]:
            self._newest = (
                version,
                json.loads(self._folder.read_text(self._file(version))),
            )
        return self._newest

    def add(self, version: int, record: dict) -> None:
        """Append the next record. Raises ``FileExistsError`` if the version already exists."""
        self._folder.create_text(self._file(version), json.dumps(record))
        self._newest = (version, record)

    def _file(self, version: int) -> str:
        return f"{self._name}/{version:08d}.json"
