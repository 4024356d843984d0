"""Tables that are changed without ever being incomplete.

A table is a folder of numbered versions.  A replacement writes the next version
in full before anything is removed, and an append writes a part of its own beside
the newest version.  Readers take the newest version and those of its parts whose
write was committed.  A job that stops at any moment, also while it commits,
therefore leaves the rows as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadgate.sources.folders import Folder

_PREFIX = "version="
_APPENDED = "appended-"

#: Appended parts that a version has at most before they are merged into the next.
PARTS = 64


class VersionedTable:
    """A table for one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def _committed(self, prefix: str) -> list[str]:
        names = [n for n in self._folder.names() if n.startswith(prefix)]
        return [n for n in names if self._folder.exists(n, "_SUCCESS")]

    def versions(self) -> list[int]:
        """Committed versions, oldest first; none if the table does not exist."""
        return sorted(int(n.removeprefix(_PREFIX)) for n in self._committed(_PREFIX))

    def parts(self) -> list[str]:
        """Names of the folders that hold the newest version's rows.  Rows never
        change in a folder, so one that was read needs no second look."""
        found = self.versions()
        return [f"{_PREFIX}{found[-1]}", *self._parts(found[-1])] if found else []

    def read_parts(self, parts: list[str], schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*map(self._folder.at, parts))

    def _parts(self, version: int) -> list[str]:
        return sorted(self._committed(f"{_APPENDED}{version}-"))

    def read(self, schema: T.StructType | None = None, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest ``before`` a number; None without one."""
        found = [v for v in self.versions() if before is None or v < before]
        if not found:
            return None
        return self.read_parts([f"{_PREFIX}{found[-1]}", *self._parts(found[-1])], schema)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows``, which may be read from this table, as a new version.

        Without a number it is the next one.  A given number, such as that of a
        micro-batch, is written anew when repeated.  The version before stays
        for readers that have begun; those before it are removed.
        """
        found = self.versions()
        new = version if version is not None else (found[-1] + 1 if found else 0)
        rows.write.mode("overwrite").parquet(self._folder.at(f"{_PREFIX}{new}"))
        self._remove_before([v for v in found if v < new])

    def _remove_before(self, found: list[int]) -> None:
        for old in found[:-1]:
            for part in self._parts(old):
                self._folder.remove(part)
            self._folder.remove(f"{_PREFIX}{old}")

    def take_over(self, folder: Folder) -> None:
        """Make a folder of Parquet files, written in full elsewhere in the same file
        system, the next version."""
        found = self.versions()
        folder.put("_SUCCESS")
        folder.move(self._folder, f"{_PREFIX}{found[-1] + 1 if found else 0}")
        self._remove_before(found)

    def append(self, rows: DataFrame) -> None:
        """Add rows to the newest version, all of them or, if the job fails, none.

        Every so many appends the parts are first merged into a new version, so
        small files do not pile up.
        """
        found = self.versions()
        if not found:
            self.replace(rows)
            return
        newest = found[-1]
        if len(self._parts(newest)) >= PARTS:
            self.replace(self.read())
            newest += 1
        rows.write.parquet(self._folder.at(f"{_APPENDED}{newest}-{uuid.uuid4().hex}"))
