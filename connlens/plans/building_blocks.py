"""Each building block of the reports, run on its own over the stored tables.

The reports chain small steps - read lines, skip comments, split, type,
filter by protocol and direction, project, count, sort, limit, number, add
names and time forms, publish.  These jobs expose every step by itself over
the whole tables, so a step can be inspected, timed and checked alone.
Sorted results carry a position column (``pos``) computed with a distributed
sort, because a table's row order is not kept by later steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.config import LOCAL_IP
from connlens.functions import direction as D
from connlens.functions.timefmt import (
    epoch_text_to_timestamp,
    iso_millis,
    stamp_report_time,
    time_label,
)
from connlens.operators import enrich
from connlens.operators.ranking import (
    by_count_then_key,
    global_positions,
    newest_first,
    top_n,
)
from connlens.plans import reports
from connlens.session import fresh_folder, prepare_session
from connlens.sources import ingest
from connlens.sources.tables import read_conn_lines, read_conn_log, read_host_names

NEWEST = ["uid", "orig_h", "orig_p", "resp_h", "resp_p"]


def _lines(spark, data_dir):
    prepare_session(spark)
    return read_conn_lines(spark, data_dir)


def _conn(spark, data_dir):
    prepare_session(spark)
    return read_conn_log(spark, data_dir)


def _tcp(spark, data_dir):
    return D.filter_protocol(_conn(spark, data_dir), "tcp")


def log_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipped line with its file and line number."""
    return _lines(spark, data_dir).select("path", "line_no", "line")


def log_skip_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped lines without the ``#`` comment lines."""
    return ingest.skip_comments(_lines(spark, data_dir)).select("path", "line_no", "line")


def log_split_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-comment lines split on tabs (one trailing CR dropped), untrimmed."""
    lines = ingest.skip_comments(_lines(spark, data_dir))
    return ingest.split_fields(lines).select("path", "line_no", "fields")


def trim_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-comment lines split on tabs with every field stripped of U+0000..U+0020."""
    lines = ingest.skip_comments(_lines(spark, data_dir))
    return ingest.split_fields(lines, trim=True).select("path", "line_no", "fields")


def conn_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the accepted lines (no write)."""
    return ingest.conn_ingest(_lines(spark, data_dir))


def conn_core_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-column rows: numeric time, endpoints and protocol as text."""
    return ingest.conn_core(_lines(spark, data_dir))


def conn_sql_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TCP rows of the six-column view, selected through Spark SQL."""
    ingest.register_conn_view(spark, _lines(spark, data_dir), "curr_conn")
    return spark.sql("SELECT * FROM curr_conn WHERE proto = 'tcp'")


def log_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines with the first reason they fail."""
    return ingest.conn_rejects(_lines(spark, data_dir))


def epoch_to_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 0 of every accepted line and the exact instant it names."""
    classified = ingest.classify_lines(_lines(spark, data_dir)).where(F.col("kind") == "data")
    text = ingest.strip_edges(F.get(F.col("_f"), 0))
    return classified.select("path", "line_no", text.alias("ts_text"),
                             epoch_text_to_timestamp(text).alias("ts"))


def filter_protocol_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection rows whose protocol is exactly ``tcp``."""
    return _tcp(spark, data_dir)


def filter_incoming_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """TCP rows answered by the monitored host."""
    return D.filter_incoming(_tcp(spark, data_dir), LOCAL_IP)


def filter_outgoing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """TCP rows opened by the monitored host."""
    return D.filter_outgoing(_tcp(spark, data_dir), LOCAL_IP)


def filter_others_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """TCP rows where neither end is the monitored host."""
    return D.filter_others(_tcp(spark, data_dir), LOCAL_IP)


def project_endpoints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time, both ends and protocol of every TCP row."""
    return D.project_endpoints(_tcp(spark, data_dir))


def enrich_hostname_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming source with its row count and display name."""
    counts = reports.count_incoming_by_source(_conn(spark, data_dir), LOCAL_IP)
    named = enrich.enrich_hostname(counts, read_host_names(spark, data_dir), "ip", "hostname")
    return named.select("ip", "hostname", "n_conn")


def number_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming TCP rows numbered 1..N newest first (ties by uid, then endpoints)."""
    rows = D.filter_incoming(_tcp(spark, data_dir), LOCAL_IP).select("ts", "uid", *reports.ENDPOINT_COLUMNS)
    return global_positions(rows, newest_first(*NEWEST), "row_no")


def sort_newest_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All TCP rows newest first, with their position."""
    rows = _tcp(spark, data_dir).select("ts", "uid", *reports.ENDPOINT_COLUMNS)
    return global_positions(rows, newest_first(*NEWEST), "pos")


def sort_oldest_first_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-column TCP rows oldest first by numeric time, with their position."""
    core = ingest.conn_core(_lines(spark, data_dir)).where(F.col("proto") == "tcp").drop("path", "line_no")
    rest = [c for c in core.columns if c != "ts"]
    return global_positions(core, ["ts", *rest], "pos")


def sort_by_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming sources by row count descending (ties by address), with positions."""
    counts = reports.count_incoming_by_source(_conn(spark, data_dir), LOCAL_IP)
    return global_positions(counts, by_count_then_key("n_conn", "ip"), "pos")


def latest_n_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest TCP rows of any direction, numbered."""
    rows = _tcp(spark, data_dir).select("ts", "uid", *reports.ENDPOINT_COLUMNS)
    return top_n(rows, newest_first(*NEWEST), 50, "row_no")


def top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest incoming sources, numbered (no names)."""
    counts = reports.count_incoming_by_source(_conn(spark, data_dir), LOCAL_IP)
    return top_n(counts, by_count_then_key("n_conn", "ip"), 10, "row_no")


def format_time_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label of every connection's start time."""
    conn = _conn(spark, data_dir)
    return conn.select("uid", "ts", time_label("ts").alias("time_label"))


def format_time_iso_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO 8601 text (UTC, milliseconds) of every connection's start time."""
    conn = _conn(spark, data_dir)
    return conn.select("uid", "ts", iso_millis("ts").alias("ts_iso"))


def stamp_report_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor direction counts stamped with the newest connection time."""
    from connlens.plans.quality import direction_counts

    conn = _conn(spark, data_dir)
    as_of = conn.agg(F.max("ts")).first()[0]
    return stamp_report_time(direction_counts(conn, LOCAL_IP), as_of)


def report_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-panel report published as JSON (one folder per panel) and read back."""
    conn = _conn(spark, data_dir)
    tcp = D.filter_protocol(conn, "tcp").select("ts", "uid", *reports.ENDPOINT_COLUMNS)
    as_of = tcp.agg(F.max("ts")).first()[0]
    out = f"{fresh_folder(spark, 'report-json')}/report"
    reports.write_report(reports.seven_panel_report(tcp, read_host_names(spark, data_dir),
                                                    LOCAL_IP, as_of), out, "json")
    return reports.read_report(spark, out, "json")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.

def _k():
    from connlens.sources.ingest import CLASSIFIED_LINES_SQL

    return CLASSIFIED_LINES_SQL


LOG_SCAN_SQL = "SELECT path, line_no, line FROM conn_lines"
LOG_SKIP_COMMENTS_SQL = "SELECT path, line_no, line FROM conn_lines WHERE NOT starts_with(line, '#')"
LOG_SPLIT_FIELDS_SQL = f"SELECT path, line_no, f AS fields FROM ({_k()}) WHERE NOT is_comment"
TRIM_FIELDS_SQL = (
    "SELECT path, line_no, list_transform(f, lambda x: regexp_replace(x, "
    "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS fields "
    f"FROM ({_k()}) WHERE NOT is_comment")
CONN_TYPED_SQL = ingest.CONN_INGEST_SQL
CONN_CORE_SQL = ingest.CONN_CORE_VIEW_SQL
CONN_SQL_VIEW_SQL = f"SELECT * FROM ({ingest.CONN_CORE_VIEW_SQL}) WHERE proto = 'tcp'"
LOG_REJECTS_SQL = ingest.CONN_REJECTS_SQL
EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT path, line_no, ts_text,
       to_timestamp(0) + to_microseconds(CAST(CAST(ts_text AS DECIMAL(38,6)) * 1000000 AS BIGINT)) AS ts
FROM ({_k()}) WHERE NOT is_comment AND reason IS NULL
"""
FILTER_PROTOCOL_SQL = "SELECT * FROM conn_log WHERE proto = 'tcp'"
FILTER_INCOMING_SQL = "SELECT * FROM conn_log WHERE proto = 'tcp' AND resp_h = '192.168.0.50'"
FILTER_OUTGOING_SQL = "SELECT * FROM conn_log WHERE proto = 'tcp' AND orig_h = '192.168.0.50'"
FILTER_OTHERS_SQL = ("SELECT * FROM conn_log WHERE proto = 'tcp' AND orig_h <> '192.168.0.50' "
                     "AND resp_h <> '192.168.0.50'")
PROJECT_ENDPOINTS_SQL = "SELECT ts, orig_h, orig_p, resp_h, resp_p, proto FROM conn_log WHERE proto = 'tcp'"
ENRICH_HOSTNAME_SQL = """
WITH c AS (SELECT orig_h AS ip, count(*) AS n_conn FROM conn_log
           WHERE proto = 'tcp' AND resp_h = '192.168.0.50' GROUP BY orig_h),
n AS (SELECT ip, min(hostname) AS hostname FROM host_names WHERE hostname IS NOT NULL GROUP BY ip)
SELECT c.ip, coalesce(n.hostname, c.ip) AS hostname, c.n_conn FROM c LEFT JOIN n USING (ip)
"""
NUMBER_ROWS_SQL = """
SELECT ts, uid, orig_h, orig_p, resp_h, resp_p, proto,
       row_number() OVER (ORDER BY ts DESC, uid, orig_h, orig_p, resp_h, resp_p) AS row_no
FROM conn_log WHERE proto = 'tcp' AND resp_h = '192.168.0.50'
"""
SORT_NEWEST_FIRST_SQL = """
SELECT ts, uid, orig_h, orig_p, resp_h, resp_p, proto,
       row_number() OVER (ORDER BY ts DESC, uid, orig_h, orig_p, resp_h, resp_p) AS pos
FROM conn_log WHERE proto = 'tcp'
"""
SORT_OLDEST_FIRST_SQL = f"""
SELECT ts, orig_h, orig_p, resp_h, resp_p, proto,
       row_number() OVER (ORDER BY ts, orig_h, orig_p, resp_h, resp_p, proto) AS pos
FROM ({ingest.CONN_CORE_VIEW_SQL}) WHERE proto = 'tcp'
"""
SORT_BY_COUNT_SQL = """
WITH c AS (SELECT orig_h AS ip, count(*) AS n_conn FROM conn_log
           WHERE proto = 'tcp' AND resp_h = '192.168.0.50' GROUP BY orig_h)
SELECT ip, n_conn, row_number() OVER (ORDER BY n_conn DESC, ip) AS pos FROM c
"""
LATEST_N_SQL = """
SELECT ts, uid, orig_h, orig_p, resp_h, resp_p, proto,
       row_number() OVER (ORDER BY ts DESC, uid, orig_h, orig_p, resp_h, resp_p) AS row_no
FROM conn_log WHERE proto = 'tcp' ORDER BY row_no LIMIT 50
"""
TOP_K_SQL = """
WITH c AS (SELECT orig_h AS ip, count(*) AS n_conn FROM conn_log
           WHERE proto = 'tcp' AND resp_h = '192.168.0.50' GROUP BY orig_h)
SELECT ip, n_conn, row_number() OVER (ORDER BY n_conn DESC, ip) AS row_no FROM c
ORDER BY row_no LIMIT 10
"""
FORMAT_TIME_LABEL_SQL = """
SELECT uid, ts, strftime(ts AT TIME ZONE 'UTC', '%H:%M:%S.%g %m/%d') AS time_label FROM conn_log
"""
FORMAT_TIME_ISO_SQL = """
SELECT uid, ts, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_iso FROM conn_log
"""
STAMP_REPORT_TIME_SQL = """
WITH d AS (
  SELECT sensor, count(*) AS n_rows,
    count(*) FILTER (WHERE proto = 'tcp') AS n_tcp,
    count(*) FILTER (WHERE proto = 'tcp' AND resp_h = '192.168.0.50') AS n_incoming,
    count(*) FILTER (WHERE proto = 'tcp' AND orig_h = '192.168.0.50') AS n_outgoing,
    count(*) FILTER (WHERE proto = 'tcp' AND orig_h <> '192.168.0.50'
                     AND resp_h <> '192.168.0.50') AS n_others,
    count(*) FILTER (WHERE proto = 'tcp' AND orig_h = '192.168.0.50'
                     AND resp_h = '192.168.0.50') AS n_self
  FROM conn_log GROUP BY sensor
)
SELECT d.*, strftime((SELECT max(ts) FROM conn_log) AT TIME ZONE 'UTC', '%Y/%m/%d %H:%M:%S')
       AS generated_at
FROM d
"""
REPORT_SINK_SQL = reports._report_sql(
    "SELECT ts, uid, orig_h, orig_p, resp_h, resp_p, proto FROM conn_log WHERE proto = 'tcp'",
    "SELECT max(ts) FROM t")
