"""Shared storage paths, and helpers that truncate lineage by checkpointing or writing to Parquet."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def is_mounted(self) -> bool:
        """Return whether the path is on the local file system, including network mounts."""
        return self._files.getScheme() == "file"

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since one Py4J call per entry is slow for large directories.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._hadoop_path)
        )
        path_iterator = self._java(
            "org.apache.commons.collections4.iterators.ArrayIterator"
        )(paths)
        listing = self._java("org.apache.commons.lang3.StringUtils").join(
            path_iterator, "\n"
        )
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def make_folder(self) -> Location:
        self._files.mkdirs(self._hadoop_path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fail if the file already exists."""
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def remember(self, default_factory: Callable[[], str]) -> str:
        """Return this file's text, initializing it from ``default_factory`` if the file does not exist."""
        if self.exists():
            return self.read_bytes().decode()
        value = default_factory()
        staging_file = Location(self.spark, f"{self.path}.{unique_name()}")
        staging_file.write_bytes(value.encode())
        staging_file.move_to(self)
        return value


class OwnedFolder(Location):
    """A uniquely named directory owned by the current run. The library never deletes any other directory."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{unique_name()}")

    def publish_as(self, target: Location) -> OwnedFolder:
        """Commit the directory by renaming it to ``target``, which must not already exist."""
        self.move_to(target)
        self.path = target.path
        del self._hadoop_path
        return self

    def discard(self) -> None:
        self._files.delete(self._hadoop_path, True)


class RunFolder(OwnedFolder):
    """A run-scoped directory under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(Location(spark, shared_folder(spark)) / "leadflow", prefix)


def create_staging_folder(table_dir: Location) -> OwnedFolder:
    """Return a new staging directory, hidden from table readers because Spark ignores underscore-prefixed names."""
    return OwnedFolder(table_dir, "_draft")


def output_folder(spark: SparkSession, output_dir: str | None, prefix: str) -> Location:
    """Return ``output_dir`` if set, otherwise a new directory under the shared checkpoint directory."""
    return Location(spark, output_dir) if output_dir else RunFolder(spark, prefix)


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be left unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or current_checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="leadflow-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def pinned(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitioning, so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, output_dir: Location, *partition_cols: str
) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics, which iterative joins need.
    """
    df.write.partitionBy(*partition_cols).parquet(output_dir.path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(output_dir.path)
    return materialized_df.select(*df.columns) if partition_cols else materialized_df
