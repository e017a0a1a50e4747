"""Job state kept as versioned tables next to a stream's checkpoint.

Structured Streaming replays a micro-batch (same id, same data) after a
failure.  State written by ``foreachBatch`` is therefore versioned by batch
id: batch N reads the newest version older than N and writes version N with
overwrite, so a replay rebuilds exactly the same version and nothing is
counted twice.  A write that was cut off leaves a folder without its success
marker, which no reader looks at.  Listing uses the Hadoop FileSystem of the path, so the same
code works on local disks, HDFS or object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.session import hadoop_path

VERSION_PREFIX = "v="
#: Newest versions of a table that a running job keeps.
KEPT_VERSIONS = 20


def _numbered_folders(spark: SparkSession, root: str, prefix: str) -> tuple[list[int], list[int]]:
    """Numbers of the finished and of the unfinished folders ``<prefix><number>`` under ``root``."""
    fs, path = hadoop_path(spark, root)
    finished, unfinished = [], []
    for status in fs.listStatus(path) if fs.exists(path) else ():
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            (finished if done else unfinished).append(int(name[len(prefix):]))
    return sorted(finished), unfinished


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete versions stored under ``root``."""
    return _numbered_folders(spark, root, VERSION_PREFIX)[0]


def batch_path(root: str, batch_id: int) -> str:
    """The folder of one batch under ``root``."""
    return f"{root.rstrip('/')}/batch_id={batch_id:020d}"


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids whose rows a ``BatchLog`` under ``root`` holds completely."""
    return _numbered_folders(spark, root, "batch_id=")[0]


class VersionedTable:
    """A table rewritten once per micro-batch, readable as of any recent batch.

    While a job runs it removes the oldest versions that it has written itself.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[str] = []

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{batch_id:020d}"

    def latest_before(self, batch_id: int | None = None) -> DataFrame:
        """The newest version with id < ``batch_id`` (any id when None), or empty."""
        versions = [v for v in list_versions(self.spark, self.root)
                    if batch_id is None or v < batch_id]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(versions[-1]))

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write version ``batch_id`` (overwriting a replayed one) and return it."""
        path = self.path(batch_id)
        df.write.mode("overwrite").parquet(path)
        if path not in self._written:
            self._written.append(path)
        while len(self._written) > KEPT_VERSIONS:
            fs, oldest = hadoop_path(self.spark, self._written.pop(0))
            fs.delete(oldest, True)
        return self.spark.read.schema(self.schema).parquet(path)


class BatchLog:
    """Rows appended per micro-batch under ``batch_id=<id>``; replays overwrite.

    An empty ``schema`` is taken from the stored rows.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(batch_path(self.root, batch_id))

    def read(self, before: int | None = None, only: list[int] | None = None) -> DataFrame:
        """Rows of all finished batches, of those before one, or of ``only`` some (the batch id column dropped)."""
        finished, unfinished = _numbered_folders(self.spark, self.root, "batch_id=")
        if not finished:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, batch_id bigint") if self.schema else self.spark.read
        df = reader.parquet(self.root)
        if only is not None:
            df = df.where(F.col("batch_id").isin(only))
        if unfinished:
            df = df.where(~F.col("batch_id").isin(unfinished))
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.drop("batch_id")
