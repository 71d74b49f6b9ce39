"""File and directory operations on any Hadoop file system that Spark is configured for."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A path or glob pattern on a local, HDFS or object-store file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or network mount, not HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._path.suffix(f"/{name}"))

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent directories."""
        self._files.createNewFile(self._path.suffix(f"/{name}"))

    def write(self, name: str, content: bytes) -> str:
        """Create a small file and any missing parent directories, and return its qualified URI."""
        path = self._files.makeQualified(self._path.suffix(f"/{name}"))
        stream = self._files.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return path.toString()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory under this path. The destination must not exist."""
        src = self._path.suffix(f"/{name}")
        dst = self._path.suffix(f"/{new_name}")
        self._files.mkdirs(dst.getParent())
        if self._files.exists(dst) or not self._files.rename(src, dst):
            raise OSError(f"{self.path}/{name} could not be renamed to {new_name}.")

    def set_time(self, name: str, epoch_seconds: int) -> None:
        """Set a file's modification time. This is a no-op on object stores."""
        self._files.setTimes(self._path.suffix(f"/{name}"), 1000 * epoch_seconds, -1)

    def address(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def last_names(self) -> Iterator[str]:
        """Lazily yield the names of direct children in descending order."""
        statuses = self._files.globStatus(self._path.suffix("/*")) or []
        for index in reversed(range(len(statuses))):
            yield statuses[index].getPath().getName()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        matches = self._files.globStatus(self._path) or []
        return sum(
            self._files.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def holds_parquet(self) -> bool:
        """Return whether the path, or the first data file under it, ends in ``.parquet``."""
        if self.path.endswith(".parquet"):
            return True
        for match in self._files.globStatus(self._path) or []:
            files = self._files.listFiles(match.getPath(), True)
            root = match.getPath().getParent().toString()
            while files.hasNext():
                relative_path = files.next().getPath().toString().removeprefix(root)
                if "/_" not in relative_path and "/." not in relative_path:
                    return relative_path.endswith(".parquet")
        return False
