"""Whether the logs that a shipper announced are the logs that arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.functions.timefmt import header_time
from connlens.session import prepare_session
from connlens.sources.tables import read_conn_lines, read_log_files


def shipping_audit(log_files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per log that the manifest or the received text knows.

    ``n_missing`` counts gaps in the line numbers.  ``open_agrees`` and ``close_agrees`` compare
    the manifest's times, of a log's first announcement and to the second, with those
    that the text names: its first ``#open`` line, and its last line if that is a ``#close``
    line.  Two missing times agree; both columns are NULL unless the log is on both sides.
    Every log becomes one row before the sides meet, whatever its size.
    """
    value = F.get(F.split(F.rtrim(F.col("line"), F.lit("\r")), "\t"), 1)
    opened, last = F.when(F.col("line").startswith("#open"), F.struct("line_no", value.alias("v"))), F.struct(
        "line_no", F.when(F.col("line").startswith("#close"), value).alias("v"))
    text = lines.groupBy("file_id").agg(
        F.lit(True).alias("received"), F.count(F.lit(1)).alias("n_lines"), F.max("line_no").alias("_end"),
        F.min(opened).alias("_open"), F.max(last).alias("_close"))
    first = F.min(F.struct("arrived_at", "opened_at", F.col("closed_at").isNull().alias("open_yet"), "closed_at"))
    told = log_files.groupBy("file_id").agg(F.lit(True).alias("announced"), first.alias("_told"))

    def agrees(manifest: str, written: str):
        same = F.date_trunc("second", F.col(manifest)).eqNullSafe(header_time(F.col(written)))
        return F.when(F.col("announced") & F.col("received"), same)

    return told.join(text, "file_id", "full").select(
        "file_id", F.coalesce("announced", F.lit(False)).alias("announced"),
        F.coalesce("received", F.lit(False)).alias("received"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.col("_end") - F.col("n_lines"), F.lit(0)).alias("n_missing"),
        agrees("_told.opened_at", "_open.v").alias("open_agrees"),
        agrees("_told.closed_at", "_close.v").alias("close_agrees"))


def shipping_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest against the received log text."""
    prepare_session(spark)
    return shipping_audit(read_log_files(spark, data_dir), read_conn_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests.

SHIPPING_AUDIT_SQL = r"""
WITH t AS (
  SELECT file_id, count(*) AS n, max(line_no) AS m,
         arg_min(line, line_no) FILTER (WHERE starts_with(line, '#open')) AS o, arg_max(line, line_no) AS c
  FROM conn_lines GROUP BY file_id
), x AS (
  SELECT *, try_strptime(rtrim(string_split(o, chr(9))[2], chr(13)), '%Y-%m-%d-%H-%M-%S') AS text_open,
         CASE WHEN starts_with(c, '#close')
              THEN try_strptime(rtrim(string_split(c, chr(9))[2], chr(13)), '%Y-%m-%d-%H-%M-%S') END AS text_close FROM t
), f AS (
  SELECT * FROM log_files
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY arrived_at, opened_at, closed_at NULLS LAST) = 1
)
SELECT coalesce(f.file_id, x.file_id) AS file_id, f.file_id IS NOT NULL AS announced, x.file_id IS NOT NULL AS received,
       coalesce(n, 0) AS n_lines, coalesce(m - n, 0) AS n_missing,
       CASE WHEN f.file_id = x.file_id THEN date_trunc('second', opened_at AT TIME ZONE 'UTC')
            IS NOT DISTINCT FROM text_open END AS open_agrees,
       CASE WHEN f.file_id = x.file_id THEN date_trunc('second', closed_at AT TIME ZONE 'UTC')
            IS NOT DISTINCT FROM text_close END AS close_agrees
FROM f FULL JOIN x ON f.file_id = x.file_id
"""
