"""Basic file operations on any Hadoop-compatible storage configured for Spark."""

import os
from contextlib import closing, suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible filesystem."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a file in this directory, raising FileExistsError if it exists."""
        temp_file = self / f"_draft-{uuid4().hex}"
        target = self / name
        temp_file._write(content, overwrite=False)
        try:
            if self.uri.startswith("file:"):
                # A local rename would overwrite a concurrent writer's file, but a hard link fails.
                os.link(
                    *(
                        location.uri.removeprefix("file:")
                        for location in (temp_file, target)
                    )
                )
            else:
                temp_file.move_to(target)
        finally:
            self._system.delete(temp_file._path, False)

    def write_hint(self, value: int) -> None:
        """Write a best-effort integer hint. Readers must tolerate a stale or missing value."""
        with suppress(Py4JJavaError):
            self._write(b"%d" % value, overwrite=True)

    def read_hint(self) -> int | None:
        with suppress(Py4JJavaError, ValueError):
            return int(self.read_text()) if self.exists() else None

    def _write(self, content: bytes, overwrite: bool) -> None:
        with closing(self._system.create(self._path, overwrite)) as stream:
            stream.write(content)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target` without overwriting an existing target."""
        if target.exists() or not self._system.rename(self._path, target._path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"cannot move {self.uri} to {target.uri}")


class ManagedFolder(Location):
    """A new, uniquely named directory. These are the only directories this library deletes."""

    def __init__(self, parent: Location, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(parent._spark, f"{parent.uri}/{self.name}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
