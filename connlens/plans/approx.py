"""Approximate dashboards and the uid archive over the typed connection table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.functions import direction as D
from connlens.functions.timefmt import utc_hour
from connlens.operators import archive
from connlens.operators.sketches import heavy_hitters
from connlens.session import fresh_folder, prepare_session
from connlens.sources.tables import read_conn_log

# DataSketches HLL size (log2 of the register count): relative error about
# 0.8% once dense; small groups stay in the sparse list/set modes, which are
# nearly exact, so a handful of distinct values is not thrown off by one
# register collision.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def distinct_estimate(col: str) -> F.Column:
    """Estimated distinct count of ``col`` per group, as a DOUBLE (mergeable sketch)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_distinct_sources_hourly(conn: DataFrame) -> DataFrame:
    """Estimated distinct originating addresses per UTC hour."""
    return (conn.groupBy(utc_hour("ts").alias("hour_start"))
            .agg(distinct_estimate("orig_h").alias("n_sources")))


def approx_duration_quantiles(conn: DataFrame) -> DataFrame:
    """Estimated p50/p90/p99 of TCP duration per service (exact row count)."""
    rows = conn.where(D.is_proto("tcp") & F.col("duration").isNotNull())
    q = F.percentile_approx(F.col("duration").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy("service")
            .agg(F.count(F.lit(1)).alias("n_conn"), q.alias("_q"))
            .select("service", "n_conn", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_sources(conn: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sources holding at least ``min_share`` of all rows, with estimated counts."""
    return heavy_hitters(conn, "orig_h", min_share).withColumnRenamed("orig_h", "ip")


def approx_distinct_ports_per_source(conn: DataFrame) -> DataFrame:
    """Estimated distinct responder ports per TCP source, with exact row counts."""
    return (conn.where(D.is_proto("tcp")).groupBy("orig_h")
            .agg(distinct_estimate("resp_p").alias("n_ports"),
                 F.count(F.lit(1)).alias("n_conn")))


# ---------------------------------------------------------------------------
# Jobs over a data folder (spark, data_dir) -> DataFrame


def _conn(spark, data_dir):
    prepare_session(spark)
    return read_conn_log(spark, data_dir)


def approx_distinct_sources_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct originating addresses per UTC hour."""
    return approx_distinct_sources_hourly(_conn(spark, data_dir))


def approx_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated p50/p90/p99 of TCP duration per service (exact row count)."""
    return approx_duration_quantiles(_conn(spark, data_dir))


def approx_top_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources holding at least 1% of all connection rows, with estimated counts."""
    return approx_top_sources(_conn(spark, data_dir))


def approx_distinct_ports_per_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct responder ports per TCP source, with exact row counts."""
    return approx_distinct_ports_per_source(_conn(spark, data_dir))


def conn_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the connection table into a fresh uid archive and read it back."""
    path = f"{fresh_folder(spark, 'uid-archive')}/archive"
    archive.merge_into_archive(spark, path, _conn(spark, data_dir))
    return archive.read_archive(spark, path)


# ---------------------------------------------------------------------------
# Exact counterparts (DuckDB dialect) that the estimates are checked against.

APPROX_DISTINCT_SOURCES_HOURLY_EXACT_SQL = """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start,
       CAST(count(DISTINCT orig_h) AS DOUBLE) AS n_sources
FROM conn_log GROUP BY ALL
"""

APPROX_DISTINCT_PORTS_PER_SOURCE_EXACT_SQL = """
SELECT orig_h, CAST(count(DISTINCT resp_p) AS DOUBLE) AS n_ports, count(*) AS n_conn
FROM conn_log WHERE proto = 'tcp' GROUP BY orig_h
"""

SOURCE_COUNTS_EXACT_SQL = """
SELECT orig_h AS ip, count(*) AS n_conn, (SELECT count(*) FROM conn_log) AS n_rows
FROM conn_log GROUP BY orig_h
"""

CONN_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY log_file DESC, ts DESC) AS rn FROM conn_log
) WHERE rn = 1
"""
