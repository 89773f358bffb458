"""Files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Sequence
from copy import copy
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, file streams skip files much older than the newest one they have seen.
UNLIMITED_FILE_AGE = "3650000d"

# Caps the number of files planned per micro-batch. Remaining files go into the next batch.
FILES_PER_BATCH = 100_000


class Location:
    """A file or folder path. Use ``location / name`` to build a child path."""

    def __init__(self, spark: SparkSession, uri: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._to_path(str(uri))
        self.file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self.file_system.makeQualified(path).toString()

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.uri = f"{self.uri.rstrip('/')}/{name}"
        return child

    def __str__(self) -> str:
        return self.uri

    @property
    def hadoop_path(self):
        return self._to_path(self.uri)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder is missing."""
        statuses = self.file_system.globStatus(
            self._to_path(f"{without_wildcards(self.uri)}/{pattern}")
        )
        return sorted(status.getPath().getName() for status in statuses or [])

    def entries(self) -> int:
        """Return the number of entries in this folder."""
        return (
            len(self.file_system.listStatus(self.hadoop_path)) if self.exists() else 0
        )

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        path = target.hadoop_path
        self.file_system.mkdirs(path.getParent())
        if not self.file_system.rename(self.hadoop_path, path):
            raise OSError(f"cannot rename {self} to {target}")

    def modified(self) -> datetime:
        """Return the last modification time in UTC."""
        millis = self.file_system.getFileStatus(self.hadoop_path).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=millis)

    def set_modified(self, epoch_millis: int) -> None:
        self.file_system.setTimes(self.hadoop_path, epoch_millis, -1)


def read_parquet_folders(
    folders: Sequence[Location], spark: SparkSession, schema: StructType | None
) -> DataFrame:
    """Recursively read the Parquet files currently in ``folders``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(
        *(without_wildcards(folder.uri) for folder in folders), recursiveFileLookup=True
    )


def without_wildcards(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
