"""Data-quality views of the logs, the file manifest and the name lookup.

Every query here is a narrow scan plus at most one hash aggregation (or a
window over a manifest that is tiny next to the logs), so each scales with
the data and survives hot keys through map-side partial aggregation.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connlens.config import LOCAL_IP, LOG_FIELD_HEADER_NAMES
from connlens.functions import direction as D
from connlens.functions.pseudonyms import pseudonym
from connlens.functions.timefmt import (
    epoch_millis,
    header_time,
    iso_millis,
    time_label,
    utc_day,
)
from connlens.operators import enrich
from connlens.session import prepare_session
from connlens.sources.ingest import CLASSIFIED_LINES_SQL, strip_edges
from connlens.sources.tables import (
    CONN_COLUMNS,
    read_conn_lines,
    read_conn_log,
    read_host_names,
    read_log_files,
)


# ---------------------------------------------------------------------------
# Connection rows


def conn_time_labels(conn: DataFrame) -> DataFrame:
    """Display forms of every start time: label, ISO text, epoch millis."""
    return conn.select("uid", "ts", time_label("ts").alias("time_label"),
                       iso_millis("ts").alias("ts_iso"),
                       epoch_millis("ts").alias("epoch_ms"))


def direction_counts(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    """Per sensor: all rows, TCP rows, and TCP rows by direction (+ self)."""
    tcp = D.is_proto("tcp")

    def n(pred):
        return F.count(F.when(tcp & pred, F.lit(1))).alias

    return conn.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(tcp, F.lit(1))).alias("n_tcp"),
        n(D.is_incoming(local_ip))("n_incoming"),
        n(D.is_outgoing(local_ip))("n_outgoing"),
        n(D.is_other(local_ip))("n_others"),
        n(D.is_self(local_ip))("n_self"),
    )


def duplicate_uids(conn: DataFrame) -> DataFrame:
    """uids delivered more than once: counts, files, and whether all copies match.

    ``identical`` compares whole rows with NULL matching NULL: the smallest
    and greatest row (as a struct) are equal exactly when all rows are.
    """
    row = F.struct(*[F.col(c) for c in conn.columns])
    return (conn.groupBy("uid")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("log_file").alias("n_files"),
                 F.min("log_file").alias("first_file"),
                 F.max("log_file").alias("last_file"),
                 F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("n_rows") > 1)
            .select("uid", "n_rows", "n_files", "first_file", "last_file",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


_FILE_WINDOW = r"(\d{4}-\d{2}-\d{2})/conn\.(\d{2})(\d{2})"


def file_window_start(log_file) -> F.Column:
    """The UTC hour a shipped file covers, from ``.../yyyy-MM-dd/conn.HHmm...``."""
    lf = F.col(log_file) if isinstance(log_file, str) else log_file
    text = F.concat(F.regexp_extract(lf, _FILE_WINDOW, 1), F.lit(" "),
                    F.regexp_extract(lf, _FILE_WINDOW, 2), F.lit(":"),
                    F.regexp_extract(lf, _FILE_WINDOW, 3))
    return F.when(lf.rlike(_FILE_WINDOW),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm")))


def late_rows(conn: DataFrame) -> DataFrame:
    """Rows shipped in a file whose hour starts >= 1 hour after the connection ended."""
    end_us = F.unix_micros("ts") + (F.coalesce(F.col("duration"), F.lit(0)) * 1000000).cast("bigint")
    lag_us = F.unix_micros("window_start") - F.col("_end_us")
    return (conn.select("uid", "ts", "log_file", "duration")
            .withColumn("window_start", file_window_start("log_file"))
            .where(F.col("window_start").isNotNull())
            .withColumn("_end_us", end_us)
            .where(lag_us >= F.lit(3600 * 1000000))
            .select("uid", "ts", "log_file", "window_start",
                    F.floor(lag_us / F.lit(60 * 1000000)).cast("bigint").alias("lag_minutes")))


def protocol_variants(conn: DataFrame) -> DataFrame:
    """Protocol spellings other than exactly tcp/udp/icmp, per sensor."""
    return (conn.where(~F.col("proto").isin("tcp", "udp", "icmp"))
            .groupBy("sensor", "proto")
            .agg(F.count(F.lit(1)).alias("n_conn"))
            .select("sensor", "proto", strip_edges(F.lower("proto")).alias("normalized"),
                    "n_conn"))


def column_null_profile(conn: DataFrame) -> DataFrame:
    """Per sensor and log column: rows, and rows where the column is NULL.

    One aggregation computes all 21 null counts; a stack turns the wide row
    into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n_{c}") for c in CONN_COLUMNS]
    wide = conn.groupBy("sensor").agg(*aggs)
    pairs = ", ".join(f"'{c}', `_n_{c}`" for c in CONN_COLUMNS)
    return wide.selectExpr("sensor", f"stack({len(CONN_COLUMNS)}, {pairs}) AS (column_name, n_null)",
                           "n_rows").select("sensor", "column_name", "n_rows", "n_null")


def sensor_coverage_daily(conn: DataFrame) -> DataFrame:
    """Per sensor and UTC day: rows, distinct files, first and last time."""
    return (conn.groupBy("sensor", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_conn"),
                 F.count_distinct("log_file").alias("n_files"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def ipv6_share_daily(conn: DataFrame) -> DataFrame:
    """Per UTC day, the share of connections with an IPv6 endpoint."""
    return (conn.groupBy(utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_conn"),
                 F.count(F.when(D.has_ipv6_endpoint(), F.lit(1))).alias("n_ipv6"))
            .withColumn("share", F.col("n_ipv6") / F.col("n_conn")))


def tunnel_connections(conn: DataFrame) -> DataFrame:
    """One row per enclosing tunnel id of each tunnelled connection."""
    return conn.select("uid", F.explode("tunnel_parents").alias("parent_uid"),
                       "ts", "orig_h", "resp_h", "proto")


# ---------------------------------------------------------------------------
# Shipped files


def log_file_headers(lines: DataFrame) -> DataFrame:
    """Per shipped file: line count, header blocks, field list check, open/close."""
    expected = "\t".join(LOG_FIELD_HEADER_NAMES)
    line = F.col("line")
    is_fields = line.startswith("#fields")
    fields_text = F.regexp_replace(line, r"^#fields\t", "")
    value = F.get(F.split(line, "\t"), 1)
    open_v = F.when(line.startswith("#open"), F.struct("line_no", value.alias("v")))
    close_v = F.when(line.startswith("#close"), F.struct("line_no", value.alias("v")))
    agg = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_fields, F.lit(1))).alias("n_header_blocks"),
        F.count(F.when(is_fields & ~(line.startswith("#fields\t") & (fields_text == F.lit(expected))),
                       F.lit(1))).alias("_bad_fields"),
        F.min(open_v).alias("_open"),
        F.max(close_v).alias("_close"),
        F.max(F.struct("line_no", line.startswith("#close").alias("c"))).alias("_last"),
    )
    return agg.select(
        "path", "n_lines", "n_header_blocks",
        ((F.col("n_header_blocks") > 0) & (F.col("_bad_fields") == 0)).alias("fields_ok"),
        header_time(F.col("_open.v")).alias("opened_at"),
        header_time(F.col("_close.v")).alias("closed_at"),
        F.col("_last.c").alias("closed"))


def anonymized_log(conn: DataFrame, key: str) -> DataFrame:
    """A copy of the log to share: both addresses replaced by their pseudonyms under ``key``."""
    return conn.withColumns({end: pseudonym(end, key) for end in ("orig_h", "resp_h")})


def first_announcements(log_files: DataFrame) -> DataFrame:
    """One row per file_id: the announcement with the earliest arrival.

    Also carries ``n_announced``.  The manifest holds one row per shipped
    file (not per line), so this aggregation stays small.
    """
    return (log_files.groupBy("file_id")
            .agg(F.min_by(F.struct("path", "sensor", "opened_at", "closed_at", "arrived_at"),
                          F.struct("arrived_at", "path")).alias("r"),
                 F.count(F.lit(1)).alias("n_announced"))
            .select("file_id", "r.*", "n_announced"))


def file_arrival_gaps(log_files: DataFrame, max_gap_s: float = 300.0) -> DataFrame:
    """Files left open, or followed by a silent gap before the sensor's next file."""
    files = first_announcements(log_files)
    w = Window.partitionBy("sensor").orderBy("opened_at", "path", "file_id")
    nxt = (files.withColumn("next_path", F.lead("path").over(w))
           .withColumn("next_opened_at", F.lead("opened_at").over(w))
           .withColumn("_next_id", F.lead("file_id").over(w))
           .where(F.col("_next_id").isNotNull()))
    gap = (F.unix_micros("next_opened_at") - F.unix_micros("closed_at")) / F.lit(1e6)
    return (nxt.withColumn("gap_s", gap.cast("double"))
            .where(F.col("closed_at").isNull() | (F.col("gap_s") > F.lit(max_gap_s)))
            .select("file_id", "sensor", "path", "next_path", "closed_at",
                    "next_opened_at", "gap_s"))


def arrival_delay_by_sensor(log_files: DataFrame, late_s: float = 3600.0) -> DataFrame:
    """Per sensor: files, open files, re-announced files, late arrivals, worst delay."""
    files = first_announcements(log_files)
    delay = (F.unix_micros("arrived_at") - F.unix_micros("closed_at")) / F.lit(1e6)
    return (files.withColumn("_delay", delay.cast("double"))
            .groupBy("sensor")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count(F.when(F.col("closed_at").isNull(), F.lit(1))).alias("n_open"),
                 F.count(F.when(F.col("n_announced") > 1, F.lit(1))).alias("n_reannounced"),
                 F.count(F.when(F.col("_delay") > F.lit(late_s), F.lit(1))).alias("n_late"),
                 F.max("_delay").alias("max_delay_s")))


def quarantine_rate_by_sensor(lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per sensor: data lines, rejected lines and the rejected share.

    The sensor of a line is that of its file's first announcement; lines of
    files missing from the manifest fall under a NULL sensor.  The manifest
    is one row per file, so it is joined by broadcast only after counting
    lines per file (one small row per file on each side).
    """
    from connlens.sources.ingest import classify_lines

    per_file = (classify_lines(lines).where(F.col("kind") != "comment")
                .groupBy("file_id")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.count(F.when(F.col("kind") == "reject", F.lit(1))).alias("n_rejected")))
    files = first_announcements(log_files).select("file_id", "sensor")
    return (per_file.join(files, "file_id", "left")
            .groupBy("sensor")
            .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.sum("n_rejected").cast("bigint").alias("n_rejected"))
            .withColumn("reject_share", F.col("n_rejected") / F.col("n_lines")))


# ---------------------------------------------------------------------------
# Name lookup


def unresolved_top_sources(conn: DataFrame, host_names: DataFrame,
                           local_ip: str = LOCAL_IP, k: int = 10) -> DataFrame:
    """The ``k`` busiest incoming TCP sources with no host name."""
    from connlens.operators.ranking import by_count_then_key, top_n
    from connlens.plans.reports import count_incoming_by_source

    counts = enrich.unresolved(count_incoming_by_source(conn, local_ip), host_names, "ip")
    return (top_n(counts, by_count_then_key("n_conn", "ip"), k)
            .select("row_no", "ip", "n_conn"))


# ---------------------------------------------------------------------------
# Jobs over a data folder (spark, data_dir) -> DataFrame


def _conn(spark, data_dir):
    prepare_session(spark)
    return read_conn_log(spark, data_dir)


def host_name_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per address (smallest by code point) with its name count."""
    return enrich.host_name_map(read_host_names(spark, data_dir))


def hostname_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that the name lookup gives two or more distinct names."""
    return enrich.hostname_conflicts(read_host_names(spark, data_dir))


def conn_enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every connection row with display names for both ends."""
    return enrich.enrich_both_ends(_conn(spark, data_dir), read_host_names(spark, data_dir))


def anonymized_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connection records under pseudonyms, with a new key for this copy that is not kept."""
    return anonymized_log(_conn(spark, data_dir), secrets.token_hex(32))


def unresolved_top_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` busiest incoming TCP sources with no host name."""
    return unresolved_top_sources(_conn(spark, data_dir), read_host_names(spark, data_dir))


def conn_time_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display forms of every start time: label, ISO text, epoch millis."""
    return conn_time_labels(_conn(spark, data_dir))


def direction_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: all rows, TCP rows, and TCP rows by direction (+ self)."""
    return direction_counts(_conn(spark, data_dir))


def duplicate_uids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """uids delivered more than once: counts, files, and whether all copies match."""
    return duplicate_uids(_conn(spark, data_dir))


def late_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows shipped in a file whose hour starts >= 1 hour after the connection ended."""
    return late_rows(_conn(spark, data_dir))


def protocol_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol spellings other than exactly tcp/udp/icmp, per sensor."""
    return protocol_variants(_conn(spark, data_dir))


def column_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and log column: rows, and rows where the column is NULL."""
    return column_null_profile(_conn(spark, data_dir))


def sensor_coverage_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: rows, distinct files, first and last time."""
    return sensor_coverage_daily(_conn(spark, data_dir))


def ipv6_share_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the share of connections with an IPv6 endpoint."""
    return ipv6_share_daily(_conn(spark, data_dir))


def tunnel_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per enclosing tunnel id of each tunnelled connection."""
    return tunnel_connections(_conn(spark, data_dir))


def log_file_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipped file: line count, header blocks, field list check, open/close."""
    prepare_session(spark)
    return log_file_headers(read_conn_lines(spark, data_dir))


def file_arrival_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files left open, or followed by a silent gap before the sensor's next file."""
    prepare_session(spark)
    return file_arrival_gaps(read_log_files(spark, data_dir))


def quarantine_rate_by_sensor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of malformed lines written by each sensor."""
    prepare_session(spark)
    return quarantine_rate_by_sensor(read_conn_lines(spark, data_dir), read_log_files(spark, data_dir))


def arrival_delay_by_sensor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: files, open files, re-announced files, late arrivals, worst delay."""
    prepare_session(spark)
    return arrival_delay_by_sensor(read_log_files(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.

HOST_NAME_MAP_SQL = """
SELECT ip, min(hostname) AS hostname, count(DISTINCT hostname) AS n_names
FROM host_names WHERE hostname IS NOT NULL GROUP BY ip
"""

HOSTNAME_CONFLICTS_SQL = """
SELECT ip, count(DISTINCT hostname) AS n_names, list_sort(list(DISTINCT hostname)) AS names
FROM host_names WHERE hostname IS NOT NULL GROUP BY ip HAVING count(DISTINCT hostname) >= 2
"""

CONN_TIME_LABELS_SQL = """
SELECT uid, ts,
       strftime(ts AT TIME ZONE 'UTC', '%H:%M:%S.%g %m/%d') AS time_label,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_iso,
       epoch_us(ts) // 1000 AS epoch_ms
FROM conn_log
"""

DIRECTION_COUNTS_SQL = """
SELECT sensor, count(*) AS n_rows,
  count(*) FILTER (WHERE proto = 'tcp') AS n_tcp,
  count(*) FILTER (WHERE proto = 'tcp' AND resp_h = '192.168.0.50') AS n_incoming,
  count(*) FILTER (WHERE proto = 'tcp' AND orig_h = '192.168.0.50') AS n_outgoing,
  count(*) FILTER (WHERE proto = 'tcp' AND orig_h <> '192.168.0.50'
                   AND resp_h <> '192.168.0.50') AS n_others,
  count(*) FILTER (WHERE proto = 'tcp' AND orig_h = '192.168.0.50'
                   AND resp_h = '192.168.0.50') AS n_self
FROM conn_log GROUP BY sensor
"""

DUPLICATE_UIDS_SQL = """
WITH d AS (
  SELECT uid, count(*) AS n_rows, count(DISTINCT log_file) AS n_files,
         min(log_file) AS first_file, max(log_file) AS last_file
  FROM conn_log GROUP BY uid HAVING count(*) > 1
), v AS (
  SELECT uid, count(*) AS n_versions FROM (SELECT DISTINCT * FROM conn_log) GROUP BY uid
)
SELECT d.uid, n_rows, n_files, first_file, last_file, n_versions = 1 AS identical
FROM d JOIN v USING (uid)
"""

LATE_ROWS_SQL = """
WITH w AS (
  SELECT uid, ts, log_file, duration,
    CAST(strptime(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})/conn\\.(\\d{2})(\\d{2})', 1) || ' ' ||
                  regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})/conn\\.(\\d{2})(\\d{2})', 2) || ':' ||
                  regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})/conn\\.(\\d{2})(\\d{2})', 3),
                  '%Y-%m-%d %H:%M') AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start
  FROM conn_log
  WHERE regexp_matches(log_file, '(\\d{4}-\\d{2}-\\d{2})/conn\\.(\\d{2})(\\d{2})')
), e AS (
  SELECT *, epoch_us(window_start) - (epoch_us(ts) + CAST(coalesce(duration, 0) * 1000000 AS BIGINT)) AS lag_us
  FROM w
)
SELECT uid, ts, log_file, window_start, CAST(floor(lag_us / 60000000) AS BIGINT) AS lag_minutes
FROM e WHERE lag_us >= 3600000000
"""

PROTOCOL_VARIANTS_SQL = """
SELECT sensor, proto,
       regexp_replace(lower(proto), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS normalized,
       count(*) AS n_conn
FROM conn_log WHERE proto NOT IN ('tcp', 'udp', 'icmp') GROUP BY sensor, proto
"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT sensor, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM conn_log GROUP BY sensor"
    for c in CONN_COLUMNS)

SENSOR_COVERAGE_DAILY_SQL = """
SELECT sensor, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_conn,
       count(DISTINCT log_file) AS n_files, min(ts) AS first_ts, max(ts) AS last_ts
FROM conn_log GROUP BY ALL
"""

IPV6_SHARE_DAILY_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_conn,
       count(*) FILTER (WHERE contains(orig_h, ':') OR contains(resp_h, ':')) AS n_ipv6,
       n_ipv6 / n_conn AS share
FROM conn_log GROUP BY ALL
"""

TUNNEL_CONNECTIONS_SQL = """
SELECT uid, unnest(tunnel_parents) AS parent_uid, ts, orig_h, resp_h, proto
FROM conn_log WHERE tunnel_parents IS NOT NULL AND len(tunnel_parents) > 0
"""

LOG_FILE_HEADERS_SQL = """
WITH l AS (SELECT path, line_no, line, string_split(line, chr(9)) AS f FROM conn_lines)
SELECT path, count(*) AS n_lines,
  count(*) FILTER (WHERE starts_with(line, '#fields')) AS n_header_blocks,
  n_header_blocks > 0 AND count(*) FILTER (WHERE starts_with(line, '#fields') AND line <>
    '#fields' || chr(9) || 'ts' || chr(9) || 'uid' || chr(9) || 'id.orig_h' || chr(9) || 'id.orig_p'
    || chr(9) || 'id.resp_h' || chr(9) || 'id.resp_p' || chr(9) || 'proto' || chr(9) || 'service'
    || chr(9) || 'duration' || chr(9) || 'orig_bytes' || chr(9) || 'resp_bytes' || chr(9)
    || 'conn_state' || chr(9) || 'local_orig' || chr(9) || 'local_resp' || chr(9) || 'missed_bytes'
    || chr(9) || 'history' || chr(9) || 'orig_pkts' || chr(9) || 'orig_ip_bytes' || chr(9)
    || 'resp_pkts' || chr(9) || 'resp_ip_bytes' || chr(9) || 'tunnel_parents') = 0 AS fields_ok,
  CAST(try_strptime(arg_min(f[2], line_no) FILTER (WHERE starts_with(line, '#open')),
                    '%Y-%m-%d-%H-%M-%S') AS TIMESTAMP) AT TIME ZONE 'UTC' AS opened_at,
  CAST(try_strptime(arg_max(f[2], line_no) FILTER (WHERE starts_with(line, '#close')),
                    '%Y-%m-%d-%H-%M-%S') AS TIMESTAMP) AT TIME ZONE 'UTC' AS closed_at,
  starts_with(arg_max(line, line_no), '#close') AS closed
FROM l GROUP BY path
"""

_FIRST_ANNOUNCEMENTS_SQL = """
SELECT file_id, arg_min(path, (arrived_at, path)) AS path,
       arg_min(sensor, (arrived_at, path)) AS sensor,
       arg_min(opened_at, (arrived_at, path)) AS opened_at,
       arg_min(closed_at, (arrived_at, path)) AS closed_at,
       min(arrived_at) AS arrived_at, count(*) AS n_announced
FROM log_files GROUP BY file_id
"""

FILE_ARRIVAL_GAPS_SQL = f"""
WITH f AS ({_FIRST_ANNOUNCEMENTS_SQL}), n AS (
  SELECT *, lead(path) OVER w AS next_path, lead(opened_at) OVER w AS next_opened_at,
         lead(file_id) OVER w AS next_id
  FROM f WINDOW w AS (PARTITION BY sensor ORDER BY opened_at, path, file_id)
)
SELECT file_id, sensor, path, next_path, closed_at, next_opened_at,
       (epoch_us(next_opened_at) - epoch_us(closed_at)) / 1e6 AS gap_s
FROM n WHERE next_id IS NOT NULL
  AND (closed_at IS NULL OR (epoch_us(next_opened_at) - epoch_us(closed_at)) / 1e6 > 300)
"""

ARRIVAL_DELAY_BY_SENSOR_SQL = f"""
WITH f AS ({_FIRST_ANNOUNCEMENTS_SQL})
SELECT sensor, count(*) AS n_files,
  count(*) FILTER (WHERE closed_at IS NULL) AS n_open,
  count(*) FILTER (WHERE n_announced > 1) AS n_reannounced,
  count(*) FILTER (WHERE (epoch_us(arrived_at) - epoch_us(closed_at)) / 1e6 > 3600) AS n_late,
  max((epoch_us(arrived_at) - epoch_us(closed_at)) / 1e6) AS max_delay_s
FROM f GROUP BY sensor
"""

CONN_ENRICHED_SQL = """
WITH n AS (SELECT ip, min(hostname) AS hostname FROM host_names
           WHERE hostname IS NOT NULL GROUP BY ip)
SELECT c.*, coalesce(o.hostname, c.orig_h) AS orig_name, coalesce(r.hostname, c.resp_h) AS resp_name
FROM conn_log c LEFT JOIN n o ON c.orig_h = o.ip LEFT JOIN n r ON c.resp_h = r.ip
"""

UNRESOLVED_TOP_SOURCES_SQL = """
WITH c AS (
  SELECT orig_h AS ip, count(*) AS n_conn FROM conn_log
  WHERE proto = 'tcp' AND resp_h = '192.168.0.50' AND orig_h NOT IN
    (SELECT ip FROM host_names WHERE hostname IS NOT NULL AND ip IS NOT NULL)
  GROUP BY orig_h
)
SELECT row_number() OVER (ORDER BY n_conn DESC, ip) AS row_no, ip, n_conn FROM c
ORDER BY n_conn DESC, ip LIMIT 10
"""

QUARANTINE_RATE_BY_SENSOR_SQL = f"""
WITH k AS ({CLASSIFIED_LINES_SQL}), l AS (
  SELECT c.file_id, k.reason FROM k JOIN conn_lines c USING (path, line_no) WHERE NOT k.is_comment
), f AS ({_FIRST_ANNOUNCEMENTS_SQL})
SELECT f.sensor, count(*) AS n_lines, count(l.reason) AS n_rejected,
       count(l.reason) / count(*) AS reject_share
FROM l LEFT JOIN f USING (file_id) GROUP BY f.sensor
"""
