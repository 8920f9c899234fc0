"""Small-file I/O and directory listings on any file system that Spark is configured for."""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host."""
        return self._path.toString()

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or host."""
        return self._path.toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def hidden_files(self) -> Iterator[tuple[str, int]]:
        """Yield the relative path and modification time (ms) of each file that Spark ignores.

        Spark ignores a file if its name, or that of a parent folder, starts with `.` or `_`.
        """
        glob_prefix = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.uri)
        queue = []
        while self._files.globStatus(self._new_path(f"{glob_prefix}/*")):
            queue += self._files.globStatus(self._new_path(f"{glob_prefix}/[._]*"))
            glob_prefix += "/[^._]*"
        for status in queue:
            path = (
                status.getPath()
                .toUri()
                .getPath()
                .removeprefix(self.absolute_path)
                .lstrip("/")
            )
            if status.isDirectory():
                queue += self._files.listStatus(status.getPath())
            else:
                yield path, status.getModificationTime()

    def opener(self) -> Callable[[str], pa.NativeFile]:
        """Return a function that tasks can use to open a file by relative path for random access.

        Hadoop mounts and symlinks are resolved first, then Arrow's client for that store is used.
        """
        uri = re.sub(
            "^s3[an]:",
            "s3:",
            self._files.resolvePath(self._path).toUri().toASCIIString(),
        )

        def open_file(path: str) -> pa.NativeFile:
            fs, root = FileSystem.from_uri(uri)
            return fs.open_input_file(f"{root}/{path}" if path else root)

        return open_file

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Create a file atomically by writing it to `temp_name` and renaming it."""
        stream = self._files.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, failing if the target already exists."""
        source = self._new_path(self._path, name)
        target = self._new_path(self._path, new_name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(f"another job has written {target.toString()}")

    def remove_on_exit(self) -> None:
        """Have Hadoop delete this folder on exit. Use for folders created by this application."""
        self._files.deleteOnExit(self._path)
