"""Numbered marks on shared storage, and tables that are replaced by switching one of them.

A mark is a small file that can be created only once, so two jobs never get the
same number.  A table keeps each of its versions in a folder of its own; a
version exists for readers from the moment its mark is there, which is written
last.  A job that is killed while writing leaves the versions before it as they were.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

#: Local file systems check and create in two steps; shared stores do it in one.
_CREATING = threading.Lock()


class Marks:
    """Files named by ascending numbers, each with a small record."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, number: int):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, f"{number:012d}")

    def create(self, number: int, record: dict) -> bool:
        """Write the record of a number; False if the number is taken."""
        with _CREATING:
            try:
                out = self._files.create(self._file(number), False)
            except Py4JJavaError as error:
                if "AlreadyExists" in error.java_exception.getClass().getName():
                    return False
                raise
        try:
            out.write(bytearray((json.dumps(record) + "\n").encode()))
        finally:
            out.close()
        return True

    def append(self, record: dict, least: int = 1) -> int:
        """Write a record under the next free number, at least ``least``, and return the number."""
        number = max(least, max(self.numbers(), default=0) + 1)
        while not self.create(number, record):
            number += 1
        return number

    def numbers(self) -> list[int]:
        """All numbers taken so far, also those whose record isn't complete yet."""
        if not self._files.exists(self._folder):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(self._folder))
        return sorted(int(name) for name in names if name.isdigit())

    def read(self, number: int) -> dict | None:
        """The record of a number; None while it is being written or if its writer died."""
        stream = self._files.open(self._file(number))
        try:
            text = bytes(self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
        finally:
            stream.close()
        return json.loads(text) if text.endswith("\n") else None

    def latest(self) -> tuple[int, dict] | None:
        """The highest number with a complete record, and that record."""
        for number in reversed(self.numbers()):
            if (record := self.read(number)) is not None:
                return number, record
        return None


def replace_table(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill a new folder under ``path``, then make it the table's current version; returns the folder."""
    folder = f"{path}/data/{uuid.uuid4().hex}"
    write(folder)
    Marks(spark, f"{path}/versions").append({"folder": folder})
    return folder


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder of the table's newest complete version."""
    found = Marks(spark, f"{path}/versions").latest()
    if found is None:
        raise FileNotFoundError(f"no version of a table under {path}")
    return found[1]["folder"]
