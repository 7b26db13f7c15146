"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job would
lose the table. Instead, each write goes to a new directory under `data/` and is then committed
by adding a numbered manifest under `versions/` that lists the table's directories. Files are never
deleted. A table supports a single writer and any number of concurrent readers.
"""

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

PARTITION = "part"
DEFAULT_PARTITION = "all"

PartitionDirs = dict[str, list[str]]
Transform = Callable[[DataFrame], DataFrame]


class Table:
    """A Parquet table with a fixed schema, optionally partitioned by a non-null date or number."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._files = _FileStore(spark, self.path)
        self._version = max(map(int, self._files.names("versions")), default=0)

    def partitions(self) -> list[str]:
        """Return the committed partition values as strings, including empty partitions."""
        return sorted(self.folders())

    def folders(self, partitions: Iterable | None = None) -> PartitionDirs:
        """Return the current data directories of each given partition (all by default)."""
        version = self._latest_version()
        manifest = (
            json.loads(self._files.read(f"versions/{version}")) if version else {}
        )
        selected = (
            manifest.keys()
            if partitions is None
            else manifest.keys() & map(str, partitions)
        )
        return {name: manifest[name] for name in selected}

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot; later commits do not affect the result."""
        partition_dirs = self.folders(partitions).values()
        paths = [f"{self.path}/{name}" for names in partition_dirs for name in names]
        if not paths:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_cols).filter(lit(False))
        return self.spark.read.schema(self.schema).parquet(*sorted(paths))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._publish(self._write(df))

    def replace_partitions(self, df: DataFrame, partitions: Iterable) -> None:
        """Overwrite the given partitions with `df`, truncating any that receive no rows."""
        truncated = {str(name): [] for name in partitions}
        written = self._write(df, regroup=len(truncated) > 1)
        if unexpected := written.keys() - truncated.keys():
            raise ValueError(
                f"rows fall outside the partitions to replace: {sorted(unexpected)}"
            )
        self._publish(self.folders() | truncated | written)

    def unused_folders(self) -> list[str]:
        """List directories from superseded or failed writes, safe to delete once no job uses them."""
        referenced = {
            folder.split("/")[1]
            for folders in self.folders().values()
            for folder in folders
        }
        data_dirs = self._files.names("data")
        return [
            f"{self.path}/data/{name}" for name in data_dirs if name not in referenced
        ]

    def _write(self, df: DataFrame, regroup: bool = True) -> PartitionDirs:
        data_dir = f"data/rows.{uuid.uuid4().hex}"
        df = df.select(*(col(field.name).cast(field.dataType) for field in self.schema))
        if self.partition_by is None:
            df.write.parquet(f"{self.path}/{data_dir}")
            return {DEFAULT_PARTITION: [data_dir]}
        df = df.withColumn(PARTITION, self.partition_by)
        if regroup:
            # Rebalance to write small partitions as one file and split large ones across tasks.
            df = df.hint("rebalance", PARTITION)
        df.write.partitionBy(PARTITION).parquet(f"{self.path}/{data_dir}")
        return {
            name.removeprefix(f"{PARTITION}="): [f"{data_dir}/{name}"]
            for name in self._files.names(data_dir)
        }

    def _publish(self, manifest: PartitionDirs) -> None:
        self._files.create(
            "versions", str(self._latest_version() + 1), json.dumps(manifest)
        )

    def _latest_version(self) -> int:
        while self._files.exists(f"versions/{self._version + 1}"):
            self._version += 1
        return self._version


class _FileStore:
    """Reads and writes small files under a root path using the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = lambda name: path_class(f"{root}/{name}")
        self._system = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, folder: str, name: str, text: str) -> None:
        temp_path = self._path(f"{folder}/_{uuid.uuid4().hex}")
        target = self._path(f"{folder}/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise OSError(f"another writer has published {target}")
