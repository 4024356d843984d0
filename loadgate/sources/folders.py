"""Small steps on folders of any file system that Spark reaches."""

from __future__ import annotations

from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """A folder, which need not exist yet, and what lies directly in it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, *names: str):
        path = self._root
        for name in names:
            path = self._new_path(path, name)
        return path

    def folder(self, name: str) -> Folder:
        """A folder in this one."""
        inner = copy(self)
        inner._root = self._child(name)
        inner.path = inner._root.toString()
        return inner

    def at(self, *names: str) -> str:
        return self._child(*names).toString()

    def exists(self, *names: str) -> bool:
        return self._files.exists(self._child(*names))

    def names(self) -> list[str]:
        """What the folder holds; nothing if it does not exist."""
        if not self._files.exists(self._root):
            return []
        return [s.getPath().getName() for s in self._files.listStatus(self._root)]

    def put(self, name: str, text: str = "") -> None:
        """Write a small file that appears whole or not at all."""
        if not text:
            self._files.createNewFile(self._child(name))
            return
        hidden = self._child(f"_{name}.part")
        stream = self._files.create(hidden, True)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not self._files.rename(hidden, self._child(name)):
            raise OSError(f"cannot write {self.at(name)}")

    def move(self, into: Folder, name: str) -> None:
        """Move the whole folder into another one, where it appears under a new name."""
        into._files.mkdirs(into._root)
        if not self._files.rename(self._root, into._child(name)):
            raise OSError(f"cannot write {into.at(name)}")

    def remove(self, name: str) -> None:
        self._files.delete(self._child(name), True)
