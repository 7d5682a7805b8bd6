"""File system operations that Spark's readers and writers do not provide, for any Hadoop URI."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def count_lines(uri_col: Column) -> Column:
    """Count the lines in the file at each URI on the executors, bypassing Spark's readers."""

    def count_file_lines(uri: str) -> int:
        fs, path = arrow_fs.FileSystem.from_uri(quote(uri, safe="/:@"))
        line_count, last_byte = 0, b"\n"
        with fs.open_input_stream(path) as stream:
            while block := stream.read(1 << 20):
                line_count, last_byte = line_count + block.count(b"\n"), block[-1:]
        return line_count + (last_byte != b"\n")

    def count_lines_batch(uris: pa.Array) -> pa.Array:
        return pa.array(map(count_file_lines, uris.to_pylist()), pa.int64())

    return F.arrow_udf(count_lines_batch, "long")(uri_col)


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._fs.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def entries(self, folder: str) -> dict[str, int | None]:
        """Map each direct child's name to its size in bytes, or to None for a subfolder."""
        statuses = (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return {
            s.getPath().getName(): None if s.isDirectory() else s.getLen()
            for s in statuses
        }

    def glob(self, pattern: str) -> list[str]:
        """Return the absolute paths that match a glob pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder, failing if ``target`` already exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")
        if source in self._own_folders:
            self._own_folders.add(self.qualify(target))

    def remove_own(self, path: str) -> bool:
        """Delete a file only if it was written in one of this instance's working folders."""
        is_owned = any(
            path.startswith(f"{folder}/") for folder in list(self._own_folders)
        )
        return is_owned and self._fs.delete(self._path(path), False)

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))

    @contextmanager
    def working_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique path under ``parent``, and delete it on exit if it still exists."""
        path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._own_folders.add(path)
        try:
            yield path
        finally:
            self._own_folders.discard(path)
            self._fs.delete(self._path(path), True)
