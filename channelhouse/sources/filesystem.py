"""Access folders and small metadata files through Spark's configured Hadoop file systems."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._path).getLength()

    def create(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self.uri}")

    def create_temporary(self, name: str) -> tuple[str, Callable[[], None]]:
        """Create a new subfolder that is deleted on application exit.

        Returns its URI and a cleanup callback that deletes it immediately.
        """
        child_path = self._child(name)
        if self._fs.exists(child_path) or not self._fs.mkdirs(child_path):
            raise OSError(f"could not create {name} as a new folder in {self.uri}")
        self._fs.deleteOnExit(child_path)

        def cleanup() -> None:
            self._fs.delete(child_path, True)
            self._fs.cancelDeleteOnExit(child_path)

        return child_path.toString(), cleanup

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not publish {name} in {self.uri}")

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
