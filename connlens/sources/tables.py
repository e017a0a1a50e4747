"""Readers for the stored tables: typed connections, raw lines, file manifest, names.

Each reader takes the folder that holds ``<name>.parquet`` and returns a lazy
DataFrame; Catalyst prunes columns and pushes filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONN_LOG_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("uid", T.StringType()),
    T.StructField("orig_h", T.StringType()),
    T.StructField("orig_p", T.IntegerType()),
    T.StructField("resp_h", T.StringType()),
    T.StructField("resp_p", T.IntegerType()),
    T.StructField("proto", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("duration", T.DecimalType(18, 6)),
    T.StructField("orig_bytes", T.LongType()),
    T.StructField("resp_bytes", T.LongType()),
    T.StructField("conn_state", T.StringType()),
    T.StructField("local_orig", T.BooleanType()),
    T.StructField("local_resp", T.BooleanType()),
    T.StructField("missed_bytes", T.LongType()),
    T.StructField("history", T.StringType()),
    T.StructField("orig_pkts", T.LongType()),
    T.StructField("orig_ip_bytes", T.LongType()),
    T.StructField("resp_pkts", T.LongType()),
    T.StructField("resp_ip_bytes", T.LongType()),
    T.StructField("tunnel_parents", T.ArrayType(T.StringType())),
    T.StructField("sensor", T.StringType()),
    T.StructField("log_file", T.StringType()),
])

CONN_LINES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LOG_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

HOST_NAMES_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("hostname", T.StringType()),
])

# The 21 log columns of the typed table, in log order.
CONN_COLUMNS = [f.name for f in CONN_LOG_SCHEMA.fields[:21]]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_conn_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed connection records (one row per shipped connection summary)."""
    return read_table(spark, base_dir, "conn_log")


def read_conn_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw shipped log text, one row per line: file_id, path, line_no, line."""
    return read_table(spark, base_dir, "conn_lines")


def read_log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shipped-file manifest, one row per announcement."""
    return read_table(spark, base_dir, "log_files")


def read_host_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address-to-name lookup rows (may repeat addresses and hold NULL names)."""
    return read_table(spark, base_dir, "host_names")
