"""Small documents (reports, manifests, fitted values) on any file system that Spark can access."""

from __future__ import annotations

import json
import uuid
from datetime import date
from typing import Any

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


class VersionedDocument:
    """A small text document stored as numbered versions in one folder. The highest version is current.

    Each version is written atomically, and earlier versions are immutable.
    """

    def __init__(self, spark: SparkSession, folder: str, extension: str = "json"):
        self._spark = spark
        self._folder = folder
        self._extension = extension
        self._edition = 0

    def edition(self) -> int:
        """Return the current version number, or 0 if nothing has been written."""
        if not self._edition:
            stems = (
                name.partition(".")[0] for name in list_names(self._spark, self._folder)
            )
            self._edition = max(
                (int(stem) for stem in stems if stem.isdigit()), default=0
            )
        while self._edition and exists(self._spark, self._path(self._edition + 1)):
            self._edition += 1
        return self._edition

    def read_text(self) -> str:
        if not self.edition():
            raise FileNotFoundError(f"nothing has been written to {self._folder}")
        fs, hadoop_path = get_fs_and_path(self._spark, self._path(self._edition))
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        fs, temp_path = get_fs_and_path(
            self._spark, f"{self._folder}/_draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        _, final_path = get_fs_and_path(self._spark, self._path(self.edition() + 1))
        if not fs.rename(temp_path, final_path):
            raise OSError(f"could not publish {final_path}")

    def read(self) -> Any:
        return json.loads(self.read_text())

    def write(self, content: Any) -> None:
        self.write_text(
            json.dumps(content, indent=2, ensure_ascii=False, default=_json_default)
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:06d}.{self._extension}"


def _json_default(value: Any) -> str:
    if isinstance(value, date):
        return value.isoformat()
    raise TypeError(f"{type(value).__name__} has no JSON form")
