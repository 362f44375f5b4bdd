"""Small control files on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder of control files. Data files are always read and written by Spark jobs instead."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI of the folder."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path))

    def exists(self) -> bool:
        return self._fs.isDirectory(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def count(self, pattern: str) -> int:
        return len(self._fs.globStatus(self._child(pattern)) or [])

    def names(self, pattern: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or []
        )

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each matching file, keyed by name."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_text(name))

    def write_json(self, name: str, value: Any) -> None:
        self.write_text(name, json.dumps(value, ensure_ascii=False))

    def commit_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_json(temp_name, value)
        self.rename(temp_name, name)

    def remember(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Return the JSON value stored under ``name``, computing and committing it first if it is missing."""
        if not self.has(name):
            self.commit_json(name, default_factory())
        return self.read_json(name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Fails if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name} already exists.")
        self._fs.mkdirs(self._child(new_name).getParent())
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")

    @contextmanager
    def scratch(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new, empty temporary subfolder and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._child(name), True)


class SubfolderManager(Folder):
    """Generates unique subfolder names and restricts deletion to those subfolders."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._prefix = f"{uuid.uuid4().hex}-"
        self._numbers = count()

    def new_name(self) -> str:
        return f"{self._prefix}{next(self._numbers)}"

    def remove_if_own(self, name: str, subpath: str) -> None:
        if name.startswith(self._prefix):
            self._fs.delete(self._child(f"{name}/{subpath}"), True)


class VersionLog:
    """A log of versioned JSON records. The latest is current; older versions are retained as history."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> tuple[int, Any]:
        """Return the latest version number and its record, or ``(0, None)`` before the first commit.

        Versions are contiguous, so a binary search needs only a few lookups, whereas a listing grows without bound.
        """
        upper_bound = 1
        while self._folder.has(f"v{upper_bound}.json"):
            upper_bound *= 16
        version = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda v: not self._folder.has(f"v{v}.json"),
        )
        return version, self.record(version) if version else None

    def record(self, version: int) -> Any:
        return self._folder.read_json(f"v{version}.json")

    def commit(self, version: int, record: Any) -> None:
        """Commit ``record`` as ``version``. Fails if another writer has already committed that version."""
        self._folder.commit_json(f"v{version}.json", record)

    def add(self, record: Any) -> None:
        """Commit ``record`` as the next version. It must not depend on the previous record."""
        version, _ = self.latest()
        self.commit(version + 1, record)


def compute_delivery_id(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the files under ``path`` that changes when one is added, removed or modified."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
    ).first()[0]
