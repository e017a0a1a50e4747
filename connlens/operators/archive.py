"""A one-row-per-uid connection archive with an idempotent, order-free merge.

The winning copy of a uid is the one with the greatest ``log_file`` (a
re-shipped file sorts after the original), then the greatest ``ts``; the
remaining columns only break exact ties, so the choice is a total order and
merging is commutative, associative and idempotent: batch order and replays
cannot change the archive.

The archive is stored in hash buckets of uid.  A merge reads only the buckets that the
batch touches, picks winners with one aggregation, and writes these buckets anew in a
folder of its own.  Readers take each bucket from the newest merge that is complete,
so a merge that is cut off changes nothing and loses nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.session import hadoop_path
from connlens.sources.tables import CONN_LOG_SCHEMA
from connlens.streaming.state import batch_path, finished_batches

BUCKET_COL = "uid_bucket"
DEFAULT_BUCKETS = 64
TASKS_PER_BUCKET = 8
#: Rows looked at for each bucket before a batch is searched whole for the buckets it touches.
FIRST_ROWS = 16


def winners_per_uid(rows: DataFrame, placed_by: Sequence[str] = ()) -> DataFrame:
    """Keep one copy per uid: greatest log_file, then ts, then the rest.

    ``placed_by`` names columns that follow from the uid and that the rows are partitioned by
    already, so that they are not shuffled again; they stay in the result.
    """
    cols = [c for c in rows.columns if c != BUCKET_COL and c not in placed_by]
    rest = [c for c in cols if c not in ("log_file", "ts", "uid")]
    best = F.max(F.struct("log_file", "ts", *rest)).alias("_w")
    return (rows.groupBy(*placed_by, "uid").agg(best)
            .select(*placed_by, *[F.col("uid") if c == "uid" else F.col(f"_w.{c}").alias(c) for c in cols]))


def with_bucket(rows: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    return rows.withColumn(BUCKET_COL, F.pmod(F.xxhash64("uid"), F.lit(buckets)).cast("int"))


def _bucket_paths(spark: SparkSession, root: str) -> tuple[dict[int, str], int]:
    """Where the newest complete version of each bucket is, and the number of the next merge."""
    fs, _ = hadoop_path(spark, root)
    merges = finished_batches(spark, root)
    newest = {}
    for merge in merges:
        folder = batch_path(root, merge)
        for status in fs.listStatus(hadoop_path(spark, folder)[1]):
            name = status.getPath().getName()
            if name.startswith(f"{BUCKET_COL}="):
                newest[int(name.split("=")[1])] = f"{folder}/{name}"
    return newest, max(merges, default=-1) + 1


def touched_buckets(incoming: DataFrame, archived: set[int], buckets: int = DEFAULT_BUCKETS) -> set[int]:
    """Those of the archived buckets that hold a uid of ``incoming``.

    All but small batches touch every bucket, and their first rows show it.  A batch is read
    whole only if they leave a bucket open.
    """
    column, most = incoming.select(BUCKET_COL), FIRST_ROWS * buckets
    first = column.take(most)
    touched = {r[0] for r in first}
    if len(first) == most and not archived <= touched:
        touched = {r[0] for r in column.distinct().collect()}
    return archived & touched


def merged_rows(rows: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The winners among ``rows`` with their bucket, shuffled once, several tasks to a bucket."""
    part = F.pmod(F.xxhash64(F.lit(1), "uid"), F.lit(TASKS_PER_BUCKET))
    placed = with_bucket(rows, buckets).withColumn("_part", part).repartition(BUCKET_COL, "_part")
    return winners_per_uid(placed, (BUCKET_COL, "_part")).drop("_part")


def merge_into_archive(spark: SparkSession, archive_path: str, batch: DataFrame,
                       buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert ``batch`` (conn_log-shaped rows) into the archive at ``archive_path``.

    Several tasks write each bucket.  Merges into one archive must not overlap in time.
    """
    incoming = with_bucket(batch, buckets)
    newest, number = _bucket_paths(spark, archive_path)
    if newest:
        paths = [newest[bucket] for bucket in touched_buckets(incoming, set(newest), buckets)]
        if paths:
            incoming = with_bucket(spark.read.schema(batch.schema).parquet(*paths), buckets).unionByName(incoming)
    (merged_rows(incoming, buckets).write.mode("overwrite").partitionBy(BUCKET_COL)
     .parquet(batch_path(archive_path, number)))


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive's rows, one per uid."""
    newest, _ = _bucket_paths(spark, archive_path)
    return spark.read.parquet(*newest.values()) if newest else spark.createDataFrame([], CONN_LOG_SCHEMA)
