"""Directory access through the Hadoop FileSystem API, for local disks, HDFS and object stores."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory that Spark can read and write. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory `name` exists."""
        return self._files.exists(self._inside(name))

    def partitions(self, column: str, subdir: str = ".") -> list[int]:
        """Return the values of the `column=<number>` partitions in `subdir`, in ascending order."""
        if not self.has(subdir):
            return []
        # Fetch the listing as a single string, {first,second}. One JVM round trip per entry
        # would take seconds once a stream has written a few thousand batches.
        paths = self._paths_of(self._files.listStatus(self._inside(subdir)))
        return sorted(
            map(int, re.findall(rf"/{column}=(-?\d+)[,}}]", self._as_text(paths)))
        )

    def add_marker(self, name: str) -> None:
        """Create the empty marker file `name` to record that a step was reached."""
        self._files.create(self._inside(name), True).close()

    def add_subfolder(self, name: str) -> None:
        """Create the subdirectory `name` if it does not exist."""
        self._files.mkdirs(self._inside(name))

    def create_temporary(self) -> Callable[[], None]:
        """Create this directory, which must not exist, and register it for deletion on exit.

        Returns a cleanup function that deletes it immediately.
        """
        if self.has("."):
            raise FileExistsError(self.path)
        self.add_subfolder(".")
        self._files.deleteOnExit(self._inside("."))
        return lambda: self._files.delete(self._inside("."), True)

    @contextmanager
    def interim_subfolder(self, name: str) -> Iterator["Folder"]:
        """Create the subdirectory `name`, which must not exist; delete it if the block succeeds."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        self.add_subfolder(name)
        yield Folder(self._spark, f"{self.path}/{name}")
        self._files.delete(self._inside(name), True)

    def _inside(self, name: str):
        return self._hadoop_path(self.path, name)
