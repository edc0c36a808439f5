"""Small-file operations using the Hadoop FileSystem that Spark resolves for a path."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Optional metadata file in a table's directory that records its sources. Spark readers ignore it.
SOURCES_FILE = "_sources.json"


class FileEntry(NamedTuple):
    """A file's relative path, size in bytes and modification time in epoch milliseconds."""

    name: str
    size: int
    changed_at: int


class Folder:
    """A directory on local disk, HDFS or an object store. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme even if the original path omitted it."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def exists(self, name: str = ".") -> bool:
        """Return whether an entry exists. Defaults to the directory itself."""
        return self._fs.exists(self._at(name))

    def names(self) -> Iterator[str]:
        """Iterate over entry names, yielding nothing if the directory does not exist."""
        statuses = self._fs.listStatus(self._root) if self.exists() else []
        return (status.getPath().getName() for status in statuses)

    def files(self) -> Iterator[FileEntry]:
        """Yield files recursively. The root path may also be a single file or a glob pattern."""
        matches = (
            [self._fs.getFileStatus(self._root)]
            if self.exists()
            else self._fs.globStatus(self._root) or []
        )
        pending = list(matches)
        prefix = f"{self._fs.makeQualified(self._root).toString()}/"
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending.extend(self._fs.listStatus(status.getPath()))
            else:
                name = status.getPath().toString().removeprefix(prefix)
                yield FileEntry(name, status.getLen(), status.getModificationTime())

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a whole file as UTF-8."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new UTF-8 file, creating parent directories. Fail if the file already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename an entry and return whether the operation succeeded."""
        return self._fs.rename(self._at(name), self._at(new_name))

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(self._root, name)


def check_overwritable(spark: SparkSession, path: str, extension: str) -> None:
    """Raise if ``path`` has files that are not part of one Spark-written table, so a typo cannot cause data loss."""
    dir_pattern = (
        r"(?:[^/=]+=[^/]*/)*(?:(?:_temporary|\.spark-staging-[^/]+)/(?:[^/]+/)*)?"
    )
    file_pattern = re.compile(
        rf"{dir_pattern}\.?(?:part-[^/]*\.{extension}|_SUCCESS|{re.escape(SOURCES_FILE)})(?:\.crc)?"
    )
    for file in Folder(spark, path).files():
        if not file_pattern.fullmatch(file.name):
            raise FileExistsError(
                f"not overwriting {path}: {file.name} is no part of a {extension} table"
            )
