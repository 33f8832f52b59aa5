"""Hadoop FileSystem path wrapper for listing, renaming and small metadata files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path)

    @classmethod
    def files_of(cls, df: DataFrame) -> Iterator[Location]:
        """Iterate lazily over a DataFrame's input files, since a large table has millions."""
        return (cls(df.sparkSession, unquote(uri)) for uri in df._jdf.inputFiles())

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.removesuffix('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.removesuffix("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.removesuffix("/").rpartition("/")[0])

    def absolute(self) -> Location:
        return Location(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def stamp(self) -> str:
        """Return a fingerprint that changes when this file is rewritten or entries are added or removed."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{self.absolute()} {modified_at} {summary.getFileCount()} {summary.getLength()}"

    def modification_times(self) -> dict[str, float]:
        """Return each directory entry's modification time, in seconds on the file system clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._fs.listStatus(self._path)
        }

    def entries(self) -> Iterator[Location]:
        """Iterate lazily over the entries visible to Spark; empty if this is not a directory."""
        statuses = self._fs.listStatus(self._path) if self.is_folder() else ()
        names = (status.getPath().getName() for status in statuses)
        return (self / name for name in names if not name.startswith(("_", ".")))

    def children(self) -> list[Location]:
        """Return all :meth:`entries`, sorted by name."""
        return sorted(self.entries(), key=str)

    def first_line(self, encoding: str = "UTF-8") -> str | None:
        """Return the first line of a plain or compressed file, or None if it is empty."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._fs.getConf()).getCodec(self._path)
        with closing(self._fs.open(self._path)) as stream:
            input_stream = stream if codec is None else codec.createInputStream(stream)
            reader = self._java("java.io.InputStreamReader")(input_stream, encoding)
            with closing(
                self._java("java.io.BufferedReader")(reader)
            ) as buffered_reader:
                return buffered_reader.readLine()

    def write_text(self, text: str) -> None:
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(text.encode())

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the Spark application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete a directory from :meth:`make_temporary_folder` early. No-op for other paths."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def move_to(self, target: Location) -> None:
        """Move with a single rename. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove_file(self) -> None:
        self._fs.delete(self._path, False)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
