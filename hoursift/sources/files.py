"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import chain
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PATTERNS_PER_CALL = 256
_THREADS = 8
# File systems where a rename is atomic and fails if the target exists.
_EXCLUSIVE_RENAME_SCHEMES = ("hdfs", "viewfs", "abfs", "abfss")


def parallel_map(func: Callable, items: Collection) -> list:
    """Apply ``func`` to each item, using a thread pool to hide file system latency."""
    with ThreadPoolExecutor(_THREADS) as pool:
        return list((pool.map if len(items) > 1 else map)(func, items))


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = self._java_class("org.apache.hadoop.fs.Path")
        self._root = self._path_class(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = ".") -> bool:
        """Return whether an entry exists. Checks the directory itself by default."""
        return self._fs.exists(self._child(name))

    def make(self) -> str:
        """Create the directory if it does not exist and return its fully qualified path."""
        self._fs.mkdirs(self._root)
        return self.address()

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString().rstrip("/")

    def find(self, *patterns: str) -> list[str]:
        """Return the sorted relative paths of entries that match any of the glob patterns."""
        offsets = range(0, len(patterns), _PATTERNS_PER_CALL)
        batches = [patterns[offset : offset + _PATTERNS_PER_CALL] for offset in offsets]
        return sorted(chain.from_iterable(parallel_map(self._glob, batches)))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Atomically create a small text file. Raises if the file already exists.

        Exactly one concurrent writer succeeds on POSIX file systems, HDFS, Azure Data Lake and
        object stores whose connector supports conditional creates, such as Google Cloud Storage.
        """
        target = self._fs.makeQualified(self._child(name))
        scheme = target.toUri().getScheme()
        temp_name = f".draft-{uuid.uuid4().hex}"
        if scheme == "file":
            _create_via_hard_link(Path(target.toUri().getPath()), temp_name, content)
        elif scheme in _EXCLUSIVE_RENAME_SCHEMES:
            temp_path = self._path_class(target.getParent(), temp_name)
            self._write_new(temp_path, content)
            if not self._fs.rename(temp_path, target):
                self._fs.delete(temp_path, False)
                raise FileExistsError(target.toString())
        else:
            self._write_new(target, content)

    def move(self, name: str, new_name: str) -> None:
        """Move an entry within this directory. The destination must not exist."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def _write_new(self, path, content: str) -> None:
        try:
            stream = self._fs.create(path, False)
            stream.write(content.encode())
            stream.close()
        except Py4JJavaError as error:
            if self._fs.exists(path):
                raise FileExistsError(path.toString()) from error
            raise

    def _glob(self, patterns: Sequence[str]) -> list[str]:
        statuses = self._fs.globStatus(self._child("{" + ",".join(patterns) + "}"))
        if not statuses:
            return []
        # Join the paths in the JVM: one Py4J call per entry would take a minute for a few years of
        # hourly partitions.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            self._java_class("scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\n")
        )
        root = self.address()
        return [path.removeprefix(f"{root}/") for path in joined.split("\n")]

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def _java_class(self, name: str):
        return getattr(self._jvm, name)


def _create_via_hard_link(target: Path, temp_name: str, content: str) -> None:
    """Create a local file atomically via a hard link, which unlike a rename never overwrites."""
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_path = target.with_name(temp_name)
    temp_path.write_text(content, "utf-8")
    try:
        target.hardlink_to(temp_path)
    finally:
        temp_path.unlink()


class OwnedFolder(Folder):
    """A directory created by the current run. The library never deletes any other directory."""

    @classmethod
    def create(cls, spark: SparkSession, parent: str, prefix: str) -> OwnedFolder:
        """Create a directory under ``parent``, named ``prefix`` plus a random suffix."""
        folder = cls(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        folder.make()
        return folder

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)

    def remove_if_holding_only(self, owned_files: Iterable[str]) -> None:
        """Delete the given files of this run, then the directory if nothing else remains in it."""
        for name in owned_files:
            self._fs.delete(self._child(name), False)
        with suppress(Py4JJavaError):
            self._fs.delete(self._root, False)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._fs.deleteOnExit(self._root)
