"""File utilities for any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

Lifetime = Literal["block", "exit"] | None


class Folder:
    """A directory accessed with the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = str(path).rstrip("/")
        self._files = self._hadoop_path(self._root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self._root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._locate(name)).getLen()

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._locate(name)) if self.exists(name) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>`` in descending order."""
        parent, _, stem = prefix.rpartition("/")
        suffixes = [
            name[len(stem) :] for name in self.names_in(parent) if name.startswith(stem)
        ]
        return sorted(
            (int(suffix) for suffix in suffixes if suffix.isdigit()), reverse=True
        )

    def data_files(self, name: str) -> list[str]:
        """List the Parquet files in a subdirectory and its partitions, as paths relative to it."""
        paths = []
        for entry in self.names_in(name):
            if "=" in entry:
                paths += [
                    f"{entry}/{file}" for file in self.data_files(f"{name}/{entry}")
                ]
            elif entry.endswith(".parquet"):
                paths.append(entry)
        return paths

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
        with self.new_entry(f"{name}.draft-") as temp_name:
            stream = self._files.create(self._locate(temp_name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.move(temp_name, name)

    def move(self, name: str, new_name: str, into: Folder | None = None) -> None:
        """Rename an entry or move it ``into`` another directory. Raise if the target exists."""
        into = into or self
        if into.exists(new_name):
            raise FileExistsError(into.path(new_name))
        target = into._locate(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._locate(name), target):
            raise OSError(f"Cannot move {self.path(name)} to {into.path(new_name)}.")

    def move_unless_gone(self, name: str, new_name: str) -> None:
        """Rename an entry if it still exists, tolerating a concurrent rename."""
        try:
            if self.exists(name):
                self.move(name, new_name)
        except (OSError, Py4JJavaError):
            if self.exists(name):
                raise

    def remove_own(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass entries they wrote in this run."""
        self._files.delete(self._locate(name), True)

    @contextmanager
    def new_entry(self, prefix: str, until: Lifetime = None) -> Iterator[str]:
        """Yield a unique entry name to write to.

        The entry is deleted if the ``with`` block raises. Otherwise, ``until`` controls cleanup:
        "block" deletes it when the block ends, "exit" on application exit, and None keeps it.
        """
        name = f"{prefix}{uuid.uuid4().hex}"
        try:
            yield name
        except Exception:
            until = "block"
            raise
        finally:
            if until == "block":
                self.remove_own(name)
            elif until == "exit":
                self._files.deleteOnExit(self._locate(name))

    def _locate(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path(name))
