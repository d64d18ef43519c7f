"""Directory operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any path that Spark can read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark's readers report it."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._hadoop_path(self.path))

    def contains(self, name: str) -> bool:
        """Return whether the directory has an entry with the given name."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return sorted entry names, skipping hidden entries as Spark's readers do."""
        entries = (
            self._files.listStatus(self._hadoop_path(self.path))
            if self.exists()
            else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> str:
        """Create the directory if it does not exist, and return its path."""
        self._files.mkdirs(self._hadoop_path(self.path))
        return self.path

    def make(self, name: str) -> str:
        """Create a subdirectory if it does not exist, and return its path."""
        self._files.mkdirs(self._entry(name))
        return self.path_of(name)

    @contextmanager
    def temporary(self, prefix: str = "_draft") -> Iterator[str]:
        """Yield a randomly named temporary subdirectory and delete it recursively on exit.

        It is hidden by default, so files can be staged there and committed with :meth:`move_in`.
        """
        temp_dir = self.make(f"{prefix}-{uuid4().hex}")
        try:
            yield temp_dir
        finally:
            self._files.delete(self._hadoop_path(temp_dir), True)

    def move_in(self, source_path: str, name: str) -> None:
        """Rename ``source_path`` to the entry ``name``, which must not already exist."""
        target_path = self._entry(name)
        self._files.mkdirs(target_path.getParent())
        if not self.contains(name) and self._files.rename(
            self._hadoop_path(source_path), target_path
        ):
            return
        if self.contains(name):
            raise FileExistsError(self.path_of(name))
        raise OSError(f"Could not move {source_path} to {self.path_of(name)}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, which must not already exist."""
        with self.temporary() as staging_dir:
            stream = self._files.create(
                self._hadoop_path(f"{staging_dir}/{name}"), False
            )
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.move_in(f"{staging_dir}/{name}", name)
