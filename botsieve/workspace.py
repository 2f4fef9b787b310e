"""Directories shared by all executors, and intermediate results that survive executor loss."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from botsieve.session import is_local

_log = logging.getLogger(__name__)


def _temporary_folder() -> str:
    """Create a local temporary directory that is removed on process exit."""
    path = tempfile.mkdtemp(prefix="botsieve-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _temporary_folder()
    if checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root, and log it so the output can be found."""
    path = f"{get_shared_root(spark)}/botsieve/{prefix}-{uuid.uuid4().hex}"
    _log.info("writing to %s", path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Round-trip through Parquet at a new path to truncate lineage and reset the size estimate.

    A checkpoint preserves Spark's size estimate. In iterative self-joins, the estimate grows so
    fast that computing it soon takes longer than the joins.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Folder:
    """A directory on any Hadoop-compatible file system. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(name))
        ]

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def rename(self, source: str, target: str) -> None:
        renamed = not self.exists(target) and self._files.rename(
            self._locate(source), self._locate(target)
        )
        if not renamed:
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
