"""Directory listings and small-file I/O on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop
        self.hadoop_path = self._hadoop.fs.Path(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """List non-hidden entry names in sorted order; empty if the directory doesn't exist."""
        if not self.file_system.exists(self.hadoop_path):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(
            self.file_system.listStatus(self.hadoop_path)
        )
        names = (path.getName() for path in paths)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self.file_system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self.file_system.open(self._child(name))
        try:
            return bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file via a temporary file and a rename, so partial writes are never visible.

        Raises ``FileExistsError`` if the file exists. That check is atomic only on HDFS: on a local
        disk or an object store, two concurrent writers can both succeed, and the last write wins.
        """
        temp_path = self._child(f"_{uuid4().hex}")
        target_path = self._child(name)
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self.file_system.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent directories if the new name is in a subdirectory."""
        target_path = self._child(new_name)
        self.file_system.mkdirs(target_path.getParent())
        if self.has(new_name) or not self.file_system.rename(
            self._child(name), target_path
        ):
            raise FileExistsError(
                f"{self.path}/{name} could not be moved to {new_name}"
            )

    def _child(self, name: str):
        return self._hadoop.fs.Path(self.hadoop_path, name)
