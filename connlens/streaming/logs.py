"""Where the line jobs get log lines from, each line of a log once.

Logs land as files and may land again, whole or longer than before, under any name and in
any order.  A source says which lines of a micro-batch are new; what it has taken is kept
beside the job's checkpoint, by micro-batch, so that a replayed batch takes the same lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from connlens.session import stored
from connlens.sources.tables import CONN_LINES_SCHEMA
from connlens.streaming.state import BatchLog, VersionedTable

#: Bytes of files that a micro-batch takes.  Each batch has fixed costs, so small logs are taken together.
BYTES_PER_BATCH = 1 << 30
#: Tasks for each core that list a landing folder.
LISTINGS_PER_CORE = 4
#: Lines of a log in which one task looks for gaps.
LINES_AT_ONCE = 1 << 18


def landing_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """A reader of landed files that takes ``max_files`` at a time, or ``BYTES_PER_BATCH`` when None.

    Spark lists a landing folder with a task for each subfolder or file unless told otherwise, which
    takes longer than reading small logs; here a task lists many.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   str(LISTINGS_PER_CORE * spark.sparkContext.defaultParallelism))
    name, most = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return spark.readStream.option(name, most).option("maxFileAge", "3650d")


class LineTables:
    """Parquet files of (file_id, path, line_no, line) rows, any number of them per log.

    A line is known by its log's path and its number.
    """

    def stream(self, spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
        return landing_reader(spark, max_files_per_trigger).schema(CONN_LINES_SCHEMA).parquet(landing_dir)

    def new_lines(self, spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> DataFrame:
        """The batch's lines minus those taken before.

        The ledger keeps the taken line numbers as runs, a few rows for a log that
        landed whole; each batch adds its own runs and rewrites none.
        """
        ledger = BatchLog(spark, root, "path string, first_line bigint, last_line bigint")
        lines = batch.dropDuplicates(["path", "line_no"])
        seen = (ledger.read(before=batch_id)
                .join(batch.select("path").distinct(), "path", "left_semi").withColumnRenamed("path", "_path"))
        fresh = stored(lines.join(seen, (F.col("path") == F.col("_path")) & F.col("line_no").between(
            F.col("first_line"), F.col("last_line")), "left_anti"), "lines")
        part = F.floor(F.col("line_no") / LINES_AT_ONCE).alias("_part")
        run = F.col("line_no") - F.row_number().over(Window.partitionBy("path", "_part").orderBy("line_no"))
        ledger.write(batch_id, fresh.select("path", "line_no", part).withColumn("_run", run)
                     .groupBy("path", "_part", "_run")
                     .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
                     .drop("_part", "_run"))
        return fresh


def file_name(path: Column) -> Column:
    """The last part of a path without a ``.gz`` ending: what a log is called by default."""
    return F.regexp_replace(F.element_at(F.split(path, "/"), -1), r"\.gz$", "")


class TextLogs:
    """Text logs as the sensor wrote them, plain or gzip (by the ``.gz`` ending), in any subfolder.

    ``name`` turns a file's path into the log's name; files with the same name are the same log.
    A log that lands again begins with the lines it had before, so only those beyond
    them are new.  Files must land complete, as by a rename.
    """

    def __init__(self, name: Callable[[Column], Column] = file_name):
        self.name = name

    def stream(self, spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
        return (landing_reader(spark, max_files_per_trigger).option("lineSep", "\n")
                .option("recursiveFileLookup", "true").text(landing_dir)
                .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                        F.col("value").alias("line")))

    def new_lines(self, spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> DataFrame:
        """The batch's lines beyond those taken before: path (the log's name), line_no, line.

        Tasks count the lines of their splits first; the counts before a split give its
        first line number.  No text is shuffled or stored, and large plain logs are read by many tasks.
        """
        taken = VersionedTable(spark, root, "log string, n_lines bigint")
        lines = batch.withColumn("_id", F.monotonically_increasing_id())
        splits = stored(lines.groupBy("file", "split").agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("n"))
                        .withColumn("log", self.name(F.col("file"))), "splits")
        files = splits.groupBy("log", "file").agg(F.sum("n").alias("n_lines"))
        longest = files.groupBy("log").agg(F.max(F.struct("n_lines", "file")).alias("best")).select("log", "best.*")
        before = taken.latest_before(batch_id)
        taken.write(batch_id, before.unionByName(longest.select("log", "n_lines"))
                    .groupBy("log").agg(F.max("n_lines").alias("n_lines")))
        earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
        starts = (splits.join(longest.select("file"), "file", "left_semi")
                  .join(before.withColumnRenamed("n_lines", "taken"), "log", "left")
                  .select("file", "split", "log", F.coalesce("taken", F.lit(0)).alias("taken"),
                          (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
        return (lines.join(stored(starts, "starts"), ["file", "split"])
                .select(F.col("log").alias("path"), (F.col("_id") + F.col("shift")).alias("line_no"), "line", "taken")
                .where("line_no > taken").drop("taken"))
