"""Path utilities for any file system that Spark can read. This module never deletes files."""

from urllib.parse import quote

from pyspark.sql import SparkSession

# Spark's output committer stages files in `_temporary` and writes `_SUCCESS` when the job succeeds.
UNFINISHED_MARKER = "_temporary"
SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or folder path, which may not exist."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a location is required")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def arrow_uri(self) -> str:
        """Return a PyArrow-compatible URI, for tasks that read or write files directly."""
        return quote(str(self), safe=":/@").replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def require(self) -> "Location":
        """Return this location, or raise FileNotFoundError if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self} does not exist")
        return self

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def modified_millis(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_bytes(self, offset: int, count: int) -> bytes:
        stream = self._fs.open(self._path)
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(count))
        finally:
            stream.close()

    def has(self, name: str) -> bool:
        """Return whether this folder has a child called `name`."""
        return self._fs.exists(self._path_class(self._path, name))

    def covers(self, other: "Location") -> bool:
        """Return whether `other` is this location or one of its descendants."""
        return f"{other}/".startswith(f"{str(self).rstrip('/')}/")

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def touch(self, name: str) -> None:
        """Create an empty file in this folder, creating the folder if needed."""
        self._fs.createNewFile(self._path_class(self._path, name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder."""
        matches = self._fs.globStatus(self._path_class(self._path, pattern)) or []
        prefix_length = len(str(self)) + 1
        return sorted(match.getPath().toString()[prefix_length:] for match in matches)

    def first_file(self) -> str | None:
        """Return the relative path of the first non-hidden file found under this folder, without a full listing."""
        file_path = self._first_file_in(self._path)
        return file_path and file_path[len(str(self)) + 1 :]

    def _first_file_in(self, folder) -> str | None:
        children = self._fs.listStatusIterator(folder)
        while children.hasNext():
            child = children.next()
            path = child.getPath()
            if not path.getName().startswith(("_", ".")):
                file_path = (
                    self._first_file_in(path)
                    if child.isDirectory()
                    else path.toString()
                )
                if file_path:
                    return file_path
        return None
