"""Basic file operations on any file system that Spark is configured for."""

import uuid
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

_BUFFER_BYTES = 2**20


class NumberedFile(NamedTuple):
    """The sequence number, size in bytes and modification time of a file in a numbered series."""

    number: int
    size: int
    modified: datetime


def format_numbered_name(series: str, number: int) -> str:
    """Return the name of a file in a numbered series, zero-padded so that names sort in numeric order."""
    return f"{series}/{number:010d}.json"


class Folder:
    """A directory accessed through the Hadoop FileSystem API, supporting any URI that Spark can write to."""

    def __init__(self, spark: SparkSession, uri: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils")
        root = self._hadoop_path(str(uri))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(root).toString()

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or ()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the glob ``pattern``."""
        return [
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in self._matches(pattern)
        ]

    def newest(self, series: str) -> NumberedFile | None:
        """Return metadata for the highest-numbered file in a series, if any, without fetching the others."""
        matches = self._matches(f"{series}/*.json")
        if not matches:
            return None
        status = matches[len(matches) - 1]
        modified = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
        return NumberedFile(
            int(status.getPath().getName().removesuffix(".json")),
            status.getLen(),
            modified,
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def touch(self, name: str) -> None:
        """Set the file's modification time to the current time."""
        self._fs.setTimes(
            self._path(name), int(datetime.now(UTC).timestamp() * 1000), -1
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Atomically create a file containing ``text``, unless it already exists. Return whether it was created."""
        temp_path = self._path(f"{name}.draft-{uuid.uuid4().hex}")
        target_path = self._path(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        return False

    def rewrite(
        self, name: str, header: str, parts_folder: "Folder", pattern: str
    ) -> None:
        """Overwrite a file with ``header`` followed by the files in ``parts_folder`` that match ``pattern``."""
        output_stream = self._fs.create(self._path(name), True)
        try:
            output_stream.write(header.encode())
            for part in parts_folder.names(pattern):
                input_stream = parts_folder._fs.open(parts_folder._path(part))
                try:
                    self._streams.copyBytes(input_stream, output_stream, _BUFFER_BYTES)
                finally:
                    input_stream.close()
        finally:
            output_stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file that the caller created in this run. The destination must not exist."""
        if self._fs.exists(self._path(new_name)) or not self._fs.rename(
            self._path(name), self._path(new_name)
        ):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.uri}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory that the caller created in this run."""
        self._fs.delete(self._path(name), True)
