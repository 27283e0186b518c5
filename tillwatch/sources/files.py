"""Path abstraction for any file system Spark supports: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """Hadoop FileSystem wrapper for operations the DataFrame API lacks. It never deletes data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path in the form Spark expects."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI for use with other libraries."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path or glob pattern matches any file or directory."""
        return bool(self._system.globStatus(self._path))

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def numbered(self, prefix: str = "") -> list[int]:
        """Return the numeric suffixes of entries named <prefix><number>, in ascending order."""
        suffixes = (
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        )
        return sorted(
            int(suffix) for suffix in suffixes if suffix.removeprefix("-").isdecimal()
        )

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remember(self, text: str) -> str:
        """Write `text` to a small file if it does not exist, and return the file's contents."""
        if self.exists():
            return self.read_text()
        temp_path = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)
        return text
