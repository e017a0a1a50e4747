"""Spark session helpers: a tuned session builder and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "connlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession configured for log analytics.

    Adaptive execution is on so shuffle partitions coalesce at runtime and
    skewed join partitions are split; the session zone is UTC because every
    report renders times in UTC.  ``shuffle_partitions`` should be sized so
    that one partition holds roughly 128-256 MB of shuffled data at the
    target scale (AQE then merges small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Render times in UTC: the reports' labels are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, job state and written tables.

    Taken from the cluster's ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  Only when neither is set, as in a local test run,
    a fresh temporary folder is created and registered as the checkpoint
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="connlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared work root (not created)."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    Cuts the lineage: later reads never recompute ``df``, also after an
    executor is lost.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path object."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with ``os``."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


class shuffle_partitions:
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``n``, then restore it.

    Used where the work's size is known up front: an iterative job over a
    small graph, or the first start of a stateful stream (whose state keeps
    the partition count it was created with).
    """

    def __init__(self, spark: SparkSession, n: int | None):
        self.spark = spark
        self.n = n
        self.old = None

    def __enter__(self):
        if self.n:
            self.old = self.spark.conf.get("spark.sql.shuffle.partitions")
            self.spark.conf.set("spark.sql.shuffle.partitions", str(int(self.n)))
        return self

    def __exit__(self, *exc):
        if self.n and self.old is not None:
            self.spark.conf.set("spark.sql.shuffle.partitions", self.old)
        return False


def partitions_for_rows(spark: SparkSession, rows: int, rows_per_partition: int = 2_000_000) -> int:
    """A shuffle width for ``rows`` rows: at least one partition per core."""
    cores = spark.sparkContext.defaultParallelism
    return max(cores, -(-int(rows) // rows_per_partition))


def prepare_session(spark: SparkSession) -> None:
    """What every job needs: UTC rendering and a checkpoint folder.

    The folder is the cluster's ``spark.checkpoint.dir`` when set; see
    ``work_root``.
    """
    ensure_utc(spark)
    work_root(spark)
