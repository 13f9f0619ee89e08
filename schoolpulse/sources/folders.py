"""List and create directories on any Hadoop-compatible file system."""

import re
from collections.abc import Iterable
from functools import partial

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession


def _escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name)


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if there is no scheme."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def names(self, subdir: str | None = None) -> list[str]:
        """Return the sorted entry names in this directory, or in ``subdir`` if given."""
        directory = self._hadoop_path(self / subdir) if subdir else self._root
        if not self._files.exists(directory):
            return []
        paths = self._paths(self._files.listStatus(directory))
        return sorted(path.rpartition("/")[2] for path in paths)

    def names_in_each(
        self, parent: str, subdirs: Iterable[str]
    ) -> dict[str, list[str]]:
        """Map each of ``subdirs`` under ``parent`` to its sorted entry names in one glob call."""
        listings = {name: [] for name in sorted(subdirs)}
        if listings:
            pattern = f"{_escape_glob(self / parent)}/{{{','.join(map(_escape_glob, listings))}}}/*"
            for path in sorted(
                self._paths(self._files.globStatus(self._hadoop_path(pattern)))
            ):
                _, subdir, name = path.rsplit("/", 2)
                listings[subdir].append(name)
        return listings

    def holds(self, name: str) -> bool:
        """Return whether the relative path exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def make(self, name: str) -> None:
        """Create an empty subdirectory."""
        if not self._files.mkdirs(self._hadoop_path(self / name)):
            raise OSError(f"Cannot create {self / name}")

    def _paths(self, file_statuses: JavaArray) -> list[str]:
        # Concatenate paths in the JVM, since one Py4J call per entry is slow for thousands of them.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(file_statuses)
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return joined.split("\0") if joined else []
