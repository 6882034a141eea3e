"""Path operations and small metadata file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file's relative path, size in bytes and modification time in epoch seconds."""

    name: str
    size: int
    modified: float


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, self.uri.rpartition("/")[0])

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def _new(self, java_class: str, *args: Any) -> Any:
        return getattr(self.spark._jvm, java_class)(*args)

    @cached_property
    def _path(self) -> Any:
        return self._new("org.apache.hadoop.fs.Path", self.uri)

    @cached_property
    def _codec(self) -> Any:
        factory_class = "org.apache.hadoop.io.compress.CompressionCodecFactory"
        return self._new(factory_class, self._system.getConf()).getCodec(self._path)

    @cached_property
    def _system(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_same(self, other: Location) -> bool:
        """Return whether both locations resolve to the same fully qualified path."""
        return self.qualified == other.qualified

    def is_compressed(self) -> bool:
        """Return whether the file extension matches a compression codec."""
        return self._codec is not None

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def files(self) -> list[FileEntry]:
        """List non-hidden files recursively. If this path is a file, list only that file."""

        def walk(path: Any, prefix: str) -> Iterator[FileEntry]:
            for status in self._system.listStatus(path):
                child = status.getPath()
                if (name := child.getName()).startswith((".", "_")):
                    continue
                if status.isDirectory():
                    yield from walk(child, f"{prefix}{name}/")
                else:
                    mtime = status.getModificationTime() / 1000
                    yield FileEntry(prefix + name, status.getLen(), mtime)

        return sorted(walk(self._path, "")) if self.exists() else []

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of the ``column=value`` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def modified(self) -> float:
        """Return the file's modification time in epoch seconds."""
        return self._system.getFileStatus(self._path).getModificationTime() / 1000

    def lines(self) -> Iterator[str]:
        """Read a text file lazily, line by line. Intended for inspecting the first few lines."""
        with closing(self._system.open(self._path)) as stream:
            decompressed = (
                self._codec.createInputStream(stream)
                if self.is_compressed()
                else stream
            )
            stream_reader = self._new(
                "java.io.InputStreamReader", decompressed, "UTF-8"
            )
            with closing(self._new("java.io.BufferedReader", stream_reader)) as reader:
                yield from iter(reader.readLine, None)

    def read_json(self) -> Any:
        """Read a small JSON file."""
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any, *, overwrite: bool = True) -> None:
        """Write a small JSON file in place."""
        self.write_bytes(json.dumps(value, default=str).encode(), overwrite=overwrite)

    def write_bytes(self, content: bytes, *, overwrite: bool = True) -> None:
        """Write a small file in place."""
        stream = self._system.create(self._path, overwrite)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish_json(self, value: Any) -> None:
        """Atomically create a small JSON file, failing if it already exists."""
        temp_file = self.parent / f".{uuid.uuid4().hex}"
        temp_file.write_json(value)
        try:
            temp_file.move_to(self)
        except FileExistsError:
            temp_file.discard()
            raise

    def move_to(self, target: Location) -> None:
        """Atomically rename this path to ``target``, which must not exist."""
        target.parent.make_folder()
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def discard(self) -> None:
        """Delete a marker or scratch directory. Only call this from the code that just made it."""
        self._system.delete(self._path, True)
