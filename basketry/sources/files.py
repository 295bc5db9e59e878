"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has already written the same journal entry."""


class Journal:
    """An append-only log stored as a folder of numbered JSON files. Entries are immutable and written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def last(self) -> dict[str, Any] | None:
        """Return the latest entry, with its sequence number under `number`, or None if the journal is empty."""
        return next(iter(self.recent(1)), None)

    def recent(self, count: int) -> list[dict[str, Any]]:
        """Return up to `count` of the latest entries, newest first."""
        fs, journal_path = _get_filesystem_and_path(self._spark, self.folder)
        last_number = self._last_number() if fs.exists(journal_path) else 0
        entries = []
        for number in range(last_number, max(last_number - count, 0), -1):
            stream = fs.open(self._entry(number))
            try:
                entries.append(
                    {**json.loads(bytes(stream.readAllBytes())), "number": number}
                )
            finally:
                stream.close()
        return entries

    def add(self, entry: dict[str, Any], after: dict[str, Any] | None) -> None:
        """Append the entry that follows `after`, or raise `ConcurrentWriteError` if another job already has."""
        final_path = self._entry(after["number"] + 1 if after else 1)
        fs, temp_path = _get_filesystem_and_path(
            self._spark, f"{self.folder}/draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise ConcurrentWriteError(
                f"{final_path.toString()} was written by another job"
            )

    def _entry(self, number: int):
        return _hadoop_path(self._spark, f"{self.folder}/{number:010d}.json")

    def _last_number(self) -> int:
        """Find the last sequence number. Numbers have no gaps, so exponential search avoids listing the folder."""
        fs, _ = _get_filesystem_and_path(self._spark, self.folder)
        last_number, step = 0, 1
        while step:
            if fs.exists(self._entry(last_number + step)):
                last_number, step = last_number + step, step * 2
            else:
                step //= 2
        return last_number


def make_session_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _get_filesystem_and_path(spark, folder)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isDirectory()
    )


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the non-empty files that Spark's readers skip because their names start with `_` or `.`."""
    fs, pattern = _get_filesystem_and_path(spark, f"{folder}/[_.]*")
    statuses = fs.globStatus(pattern) or []
    return sorted(
        status.getPath().getName()
        for status in statuses
        if status.isFile() and status.getLen()
    )


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def size_of(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def _hadoop_path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _hadoop_path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
