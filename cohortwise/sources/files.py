"""Paths on the cluster's file system. All use of the Hadoop FileSystem API is confined to this module."""

import tempfile
import uuid
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files that Spark would read at a path."""
    return spark.read.format("binaryFile").load(path).inputFiles()


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._handle).isDirectory()

    def stamp(self) -> str:
        """Return a fingerprint of the file's name, size and modification time, for change detection."""
        status = self._system.getFileStatus(self._handle)
        return (
            f"{self._handle.getName()} {status.getLen()} {status.getModificationTime()}"
        )

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern, sorted."""
        matches = self._system.globStatus((self / pattern)._handle) or []
        return sorted(match.getPath().getName() for match in matches)

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file in place, overwriting any existing content."""
        stream = self._system.create(self._handle, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Fails if the file exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        if self.exists() or not self._system.rename(temp_file._handle, self._handle):
            raise FileExistsError(f"{self.path} was created by another writer")


class ScratchFolder(Location):
    """A new, uniquely named folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out. It then gets a temporary folder. Scratch folders
    are the only locations that can be removed, and only through the object that named them.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        sc = spark.sparkContext
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortwise-"))
            root = sc.getCheckpointDir()
        super().__init__(spark, f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def prepare_for_table(self) -> None:
        """Pre-create Spark's output and staging directories on a local or mounted disk, using Hadoop's umask.

        Without its native library, Hadoop forks ``chmod`` for each one. The child process initially shares the
        JVM's memory, so a monitor that sums memory across processes sees double the usage and may kill the application.
        """
        if self._system.getUri().getScheme() != "file":
            return
        permissions = getattr(
            self.spark._jvm, "org.apache.hadoop.fs.permission.FsPermission"
        )
        mode = 0o777 & ~permissions.getUMask(self._system.getConf()).toShort()
        local_path = self._handle.toUri().getPath()
        for directory in (
            Path(local_path),
            Path(local_path, "_temporary"),
            Path(local_path, "_temporary", "0"),
        ):
            directory.mkdir(parents=True)
            directory.chmod(mode)

    def discard(self) -> None:
        self._system.delete(self._handle, True)

    def discard_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self._system.deleteOnExit(self._handle)
