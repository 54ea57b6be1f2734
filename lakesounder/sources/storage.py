"""Access internal metadata files through the Hadoop FileSystem API, so Spark's URI schemes and credentials apply."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = str(uri).rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.uri}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def child_names(self) -> list[str]:
        children = self._file_system.listStatus(self._path) if self.exists() else []
        return [child.getPath().getName() for child in children]

    def size(self) -> int:
        """Return the size in bytes of the file, or the total size of all files under the folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_with_text(self, text: str) -> None:
        self.create_with_bytes(text.encode())

    def create_with_bytes(self, content: bytes) -> None:
        """Create the file atomically. Raises FileExistsError if it already exists."""
        temp_file = StoragePath(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subfolder path."""
        return ManagedFolder(self._spark, self.uri, prefix)


class ManagedFolder(StoragePath):
    """A folder with a unique name generated by this process. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. The folder must already exist."""
        self._file_system.deleteOnExit(self._path)
