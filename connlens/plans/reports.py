"""The TCP traffic reports on the monitored host.

Three "latest" lists (newest connections per direction) and four "top"
counts (busiest sources, destinations and ports), separately or as the
seven-panel report computed from one read of the input.

Plans: each count is one hash aggregation with map-side partial counts (a
scanning source or a hot port collapses to one row per task before the
shuffle); each list is a group-limited window, so no global sort happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from connlens.config import LOCAL_IP
from connlens.functions import direction as D
from connlens.functions.timefmt import report_stamp, time_label
from connlens.operators.enrich import name_small_set
from connlens.operators.ranking import by_count_then_key, newest_first, top_n
from connlens.session import prepare_session
from connlens.sources.tables import read_conn_log, read_host_names

ENDPOINT_COLUMNS = ["orig_h", "orig_p", "resp_h", "resp_p", "proto"]
LATEST_TIE_BREAK = ["uid", "orig_h", "orig_p", "resp_h", "resp_p"]

DIRECTION_PREDICATES = {
    "incoming": D.is_incoming,
    "outgoing": D.is_outgoing,
    "others": D.is_other,
}

# Which rows, and which column, each top panel counts.
TOP_PANEL_SPEC = {
    "top_incoming_sources": ("incoming", "orig_h"),
    "top_outgoing_destinations": ("outgoing", "resp_h"),
    "top_incoming_ports": ("incoming", "resp_p"),
    "top_outgoing_ports": ("outgoing", "resp_p"),
}

REPORT_COLUMNS = [
    ("panel", "string"), ("row_no", "bigint"), ("time_label", "string"),
    ("orig_h", "string"), ("orig_p", "int"), ("resp_h", "string"),
    ("resp_p", "int"), ("proto", "string"), ("ip", "string"),
    ("hostname", "string"), ("port", "int"), ("n_conn", "bigint"),
    ("generated_at", "string"),
]


# ---------------------------------------------------------------------------
# Building blocks


def tcp_rows(conn: DataFrame, proto: str = "tcp") -> DataFrame:
    """Rows of one protocol (exact, case-sensitive match)."""
    return D.filter_protocol(conn, proto)


def latest_connections(conn: DataFrame, local_ip: str = LOCAL_IP,
                       direction: str = "incoming", n: int = 50,
                       proto: str = "tcp") -> DataFrame:
    """The newest ``n`` connections of one direction, numbered from 1.

    Order: ts descending, then uid, orig_h, orig_p, resp_h, resp_p.
    """
    rows = tcp_rows(conn, proto).where(DIRECTION_PREDICATES[direction](local_ip))
    ranked = top_n(rows.select("ts", "uid", *ENDPOINT_COLUMNS),
                   newest_first(*LATEST_TIE_BREAK), n)
    return ranked.select("row_no", time_label("ts").alias("time_label"),
                         *ENDPOINT_COLUMNS)


def count_by(conn: DataFrame, local_ip: str, direction: str, key: str,
             out_key: str, proto: str = "tcp") -> DataFrame:
    """Row count per key over one direction's rows; every group returned."""
    rows = tcp_rows(conn, proto).where(DIRECTION_PREDICATES[direction](local_ip))
    return (rows.groupBy(F.col(key).alias(out_key))
            .agg(F.count(F.lit(1)).alias("n_conn")))


def count_incoming_by_source(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    return count_by(conn, local_ip, "incoming", "orig_h", "ip")


def count_outgoing_by_destination(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    return count_by(conn, local_ip, "outgoing", "resp_h", "ip")


def count_incoming_by_port(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    return count_by(conn, local_ip, "incoming", "resp_p", "port")


def count_outgoing_by_port(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    return count_by(conn, local_ip, "outgoing", "resp_p", "port")


def top_hosts(conn: DataFrame, host_names: DataFrame | None, local_ip: str,
              direction: str, key: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest addresses of one direction, with display names."""
    counts = count_by(conn, local_ip, direction, key, "ip")
    top = top_n(counts, by_count_then_key("n_conn", "ip"), k)
    if host_names is None:
        top = top.withColumn("hostname", F.col("ip"))
    else:
        top = name_small_set(top, host_names, "ip", "hostname")
    return top.select("row_no", "ip", "hostname", "n_conn")


def top_ports(conn: DataFrame, local_ip: str, direction: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest responder ports of one direction."""
    counts = count_by(conn, local_ip, direction, "resp_p", "port")
    return (top_n(counts, by_count_then_key("n_conn", "port"), k)
            .select("row_no", "port", "n_conn"))


def latest_incoming(conn, local_ip=LOCAL_IP, n=50):
    return latest_connections(conn, local_ip, "incoming", n)


def latest_outgoing(conn, local_ip=LOCAL_IP, n=50):
    return latest_connections(conn, local_ip, "outgoing", n)


def latest_others(conn, local_ip=LOCAL_IP, n=50):
    return latest_connections(conn, local_ip, "others", n)


def top_incoming_sources(conn, host_names=None, local_ip=LOCAL_IP, k=10):
    return top_hosts(conn, host_names, local_ip, "incoming", "orig_h", k)


def top_outgoing_destinations(conn, host_names=None, local_ip=LOCAL_IP, k=10):
    return top_hosts(conn, host_names, local_ip, "outgoing", "resp_h", k)


def top_incoming_ports(conn, local_ip=LOCAL_IP, k=10):
    return top_ports(conn, local_ip, "incoming", k)


def top_outgoing_ports(conn, local_ip=LOCAL_IP, k=10):
    return top_ports(conn, local_ip, "outgoing", k)


# ---------------------------------------------------------------------------
# Seven-panel report from one read


def _latest_panels(tcp: DataFrame, local_ip: str, n: int) -> DataFrame:
    tagged = tcp.select("ts", "uid", *ENDPOINT_COLUMNS,
                        F.explode(D.direction_tags(local_ip)).alias("direction"))
    ranked = top_n(tagged, newest_first(*LATEST_TIE_BREAK), n,
                   partition_by=["direction"])
    return ranked.select(F.concat(F.lit("latest_"), "direction").alias("panel"),
                         "row_no", time_label("ts").alias("time_label"),
                         *ENDPOINT_COLUMNS)


def _top_panels(tcp: DataFrame, local_ip: str, k: int) -> DataFrame:
    """All four count panels from one aggregation and one group-limited window.

    Each row emits one (panel, key) pair per panel it belongs to; addresses
    and ports travel in separate key columns so ports order numerically.
    """
    inc, out = D.is_incoming(local_ip), D.is_outgoing(local_ip)
    pairs = F.filter(F.array(
        F.when(inc, F.struct(F.lit("top_incoming_sources").alias("panel"),
                             F.col("orig_h").alias("ip"), F.lit(None).cast("int").alias("port"))),
        F.when(out, F.struct(F.lit("top_outgoing_destinations").alias("panel"),
                             F.col("resp_h").alias("ip"), F.lit(None).cast("int").alias("port"))),
        F.when(inc, F.struct(F.lit("top_incoming_ports").alias("panel"),
                             F.lit(None).cast("string").alias("ip"), F.col("resp_p").alias("port"))),
        F.when(out, F.struct(F.lit("top_outgoing_ports").alias("panel"),
                             F.lit(None).cast("string").alias("ip"), F.col("resp_p").alias("port"))),
    ), lambda x: x.isNotNull())
    keyed = tcp.select(F.explode(pairs).alias("p")).select("p.panel", "p.ip", "p.port")
    counts = keyed.groupBy("panel", "ip", "port").agg(F.count(F.lit(1)).alias("n_conn"))
    return top_n(counts, [F.col("n_conn").desc(), F.col("ip").asc(), F.col("port").asc()],
                 k, partition_by=["panel"])


def _conform(df: DataFrame, generated_at) -> DataFrame:
    present = set(df.columns)
    cols = []
    for name, dtype in REPORT_COLUMNS:
        if name == "generated_at":
            cols.append(generated_at.alias(name))
        elif name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def seven_panel_report(tcp: DataFrame, host_names: DataFrame | None,
                       local_ip: str = LOCAL_IP, as_of=None, n: int = 50,
                       k: int = 10) -> DataFrame:
    """All seven panels as one long table keyed by (panel, row_no).

    ``tcp`` must already hold only the TCP rows (ts, uid, endpoints, proto);
    callers persist it so the input is read once for all panels.
    """
    return assemble_report(_latest_panels(tcp, local_ip, n), _top_panels(tcp, local_ip, k), host_names, as_of)


def assemble_report(latest: DataFrame, tops: DataFrame, host_names: DataFrame | None, as_of=None) -> DataFrame:
    """The report table from its ranked panels: names added, columns aligned, one stamp."""
    stamp = report_stamp(as_of)
    if host_names is not None:
        # at most 4 * k rows, so both sides of the name lookup are bounded;
        # port rows have no address and keep a NULL name
        tops = name_small_set(tops, host_names, "ip", "hostname")
    else:
        tops = tops.withColumn("hostname", F.col("ip"))
    return _conform(latest, stamp).unionByName(_conform(tops, stamp))


def write_report(report: DataFrame, out_path: str, fmt: str = "parquet") -> None:
    """Publish a report as a table with one partition folder per panel."""
    from connlens.sources.sinks import write_partitioned

    write_partitioned(report, out_path, "panel", fmt)


def read_report(spark: SparkSession, out_path: str, fmt: str = "parquet") -> DataFrame:
    """Read a published report back with its column types."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.load(out_path)
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in REPORT_COLUMNS])


def period_traffic_report(conn: DataFrame, host_names: DataFrame | None, out_path: str,
                          period_start, period_end, local_ip: str = LOCAL_IP,
                          as_of=None, n: int = 50, k: int = 10) -> None:
    """Seven-panel report over ``period_start <= ts < period_end`` of the archive.

    The period and protocol filters reach the parquet scan; the narrow TCP
    rows are persisted once for all panels and released after the write.
    """
    start = F.lit(period_start).cast("timestamp")
    end = F.lit(period_end).cast("timestamp")
    tcp = (conn.where((F.col("ts") >= start) & (F.col("ts") < end) & D.is_proto("tcp"))
           .select("ts", "uid", *ENDPOINT_COLUMNS)
           .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        write_report(seven_panel_report(tcp, host_names, local_ip, as_of, n, k), out_path)
    finally:
        tcp.unpersist()


# ---------------------------------------------------------------------------
# Jobs over a data folder (spark, data_dir) -> DataFrame


def _conn(spark, data_dir):
    prepare_session(spark)
    return read_conn_log(spark, data_dir)


def latest_incoming_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 50 TCP connections into the monitored host."""
    return latest_incoming(_conn(spark, data_dir))


def latest_outgoing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 50 TCP connections opened by the monitored host."""
    return latest_outgoing(_conn(spark, data_dir))


def latest_others_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 50 TCP connections between other hosts."""
    return latest_others(_conn(spark, data_dir))


def top_incoming_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest sources connecting to the monitored host, with names."""
    return top_incoming_sources(_conn(spark, data_dir), read_host_names(spark, data_dir))


def top_outgoing_destinations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest destinations of the monitored host, with names."""
    return top_outgoing_destinations(_conn(spark, data_dir), read_host_names(spark, data_dir))


def top_incoming_ports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten local ports that received the most incoming TCP connections."""
    return top_incoming_ports(_conn(spark, data_dir))


def top_outgoing_ports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten remote ports the monitored host connected to most over TCP."""
    return top_outgoing_ports(_conn(spark, data_dir))


def count_incoming_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming TCP connection count for every source address."""
    return count_incoming_by_source(_conn(spark, data_dir))


def count_outgoing_by_destination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing TCP connection count for every destination address."""
    return count_outgoing_by_destination(_conn(spark, data_dir))


def count_incoming_by_port_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming TCP connection count for every local port."""
    return count_incoming_by_port(_conn(spark, data_dir))


def count_outgoing_by_port_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing TCP connection count for every responder port."""
    return count_outgoing_by_port(_conn(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.

_LATEST_SQL = """
SELECT row_number() OVER (ORDER BY ts DESC, uid, orig_h, orig_p, resp_h, resp_p) AS row_no,
       strftime(ts AT TIME ZONE 'UTC', '%H:%M:%S.%g %m/%d') AS time_label,
       orig_h, orig_p, resp_h, resp_p, proto
FROM conn_log WHERE proto = 'tcp' AND {pred}
ORDER BY ts DESC, uid, orig_h, orig_p, resp_h, resp_p LIMIT 50
"""
LATEST_INCOMING_SQL = _LATEST_SQL.format(pred="resp_h = '192.168.0.50'")
LATEST_OUTGOING_SQL = _LATEST_SQL.format(pred="orig_h = '192.168.0.50'")
LATEST_OTHERS_SQL = _LATEST_SQL.format(
    pred="orig_h <> '192.168.0.50' AND resp_h <> '192.168.0.50'")

_COUNT_SQL = """
SELECT {key} AS {alias}, count(*) AS n_conn FROM conn_log
WHERE proto = 'tcp' AND {pred} GROUP BY {key}
"""
COUNT_INCOMING_BY_SOURCE_SQL = _COUNT_SQL.format(key="orig_h", alias="ip",
                                                 pred="resp_h = '192.168.0.50'")
COUNT_OUTGOING_BY_DESTINATION_SQL = _COUNT_SQL.format(key="resp_h", alias="ip",
                                                      pred="orig_h = '192.168.0.50'")
COUNT_INCOMING_BY_PORT_SQL = _COUNT_SQL.format(key="resp_p", alias="port",
                                               pred="resp_h = '192.168.0.50'")
COUNT_OUTGOING_BY_PORT_SQL = _COUNT_SQL.format(key="resp_p", alias="port",
                                               pred="orig_h = '192.168.0.50'")

_TOP_HOSTS_SQL = """
WITH c AS (
  SELECT {key} AS ip, count(*) AS n_conn FROM conn_log
  WHERE proto = 'tcp' AND {pred} GROUP BY {key}
), t AS (
  SELECT row_number() OVER (ORDER BY n_conn DESC, ip) AS row_no, ip, n_conn FROM c
  ORDER BY n_conn DESC, ip LIMIT 10
), n AS (
  SELECT ip, min(hostname) AS hostname FROM host_names
  WHERE hostname IS NOT NULL GROUP BY ip
)
SELECT t.row_no, t.ip, coalesce(n.hostname, t.ip) AS hostname, t.n_conn
FROM t LEFT JOIN n ON t.ip = n.ip ORDER BY t.row_no
"""
TOP_INCOMING_SOURCES_SQL = _TOP_HOSTS_SQL.format(key="orig_h", pred="resp_h = '192.168.0.50'")
TOP_OUTGOING_DESTINATIONS_SQL = _TOP_HOSTS_SQL.format(key="resp_h",
                                                      pred="orig_h = '192.168.0.50'")

_TOP_PORTS_SQL = """
WITH c AS (
  SELECT resp_p AS port, count(*) AS n_conn FROM conn_log
  WHERE proto = 'tcp' AND {pred} GROUP BY resp_p
)
SELECT row_number() OVER (ORDER BY n_conn DESC, port) AS row_no, port, n_conn FROM c
ORDER BY n_conn DESC, port LIMIT 10
"""
TOP_INCOMING_PORTS_SQL = _TOP_PORTS_SQL.format(pred="resp_h = '192.168.0.50'")
TOP_OUTGOING_PORTS_SQL = _TOP_PORTS_SQL.format(pred="orig_h = '192.168.0.50'")


# ---------------------------------------------------------------------------
# Reports straight from shipped log lines


def _data_period(conn: DataFrame):
    """[first day, day after the last) of the rows' times, as UTC instants."""
    row = conn.agg(F.date_trunc("day", F.min("ts")).alias("lo"),
                   (F.date_trunc("day", F.max("ts")) + F.expr("INTERVAL 1 DAY")).alias("hi")
                   ).first()
    return row["lo"], row["hi"]


def traffic_report(spark: SparkSession, lines: DataFrame, host_names: DataFrame | None,
                   out_path: str, quarantine_path: str, local_ip: str = LOCAL_IP,
                   as_of=None, n: int = 50, k: int = 10) -> None:
    """The seven-panel TCP report from shipped log lines.

    The lines are parsed once: rejected lines go to the quarantine table and
    the accepted TCP rows (narrow: time, uid, endpoints, proto) are persisted
    for all seven panels, then released.  The report is written with one
    partition folder per panel.  ``as_of`` defaults to the newest connection
    time, so a rerun over the same files gives the same table.
    """
    from connlens.sources.ingest import classify_lines, typed_columns

    classified = classify_lines(lines)
    is_reject = F.col("kind") == "reject"
    is_tcp = (F.col("kind") == "data") & (F.get(F.col("_f"), 6) == F.lit("tcp"))
    # One parse: each line becomes either a quarantine row or a narrow TCP row.
    parsed = (classified.where(is_reject | is_tcp)
              .select(is_reject.alias("_reject"), "path", "line_no",
                      F.when(is_reject, F.col("line")).alias("line"), "reason",
                      *typed_columns(("ts", "uid") + tuple(ENDPOINT_COLUMNS)))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        (parsed.where("_reject")
         .select(F.col("path").alias("source_file"), "line_no", "line", "reason")
         .write.mode("overwrite").parquet(quarantine_path))
        tcp = parsed.where(~F.col("_reject")).select("ts", "uid", *ENDPOINT_COLUMNS)
        if as_of is None:
            as_of = tcp.agg(F.max("ts")).first()[0]
        write_report(seven_panel_report(tcp, host_names, local_ip, as_of, n, k), out_path)
    finally:
        parsed.unpersist()


#: The instant of the view's epoch seconds, in SQL; NULL beyond the range of timestamps.
_VIEW_TIME = "timestamp_micros(try_cast(try_cast(ts AS DECIMAL(26,6)) * 1000000 AS BIGINT))"


def tcp_timeline(spark: SparkSession, lines: DataFrame, view: str = "curr_conn") -> DataFrame:
    """Time label of every TCP connection, oldest first, selected through SQL.

    ``pos`` is a global position computed with a distributed sort (see
    ``global_positions``); rows with equal ts have equal output.
    """
    from connlens.operators.ranking import global_positions
    from connlens.sources.ingest import register_conn_view

    register_conn_view(spark, lines, view)
    tcp = spark.sql(
        f"SELECT ts, date_format({_VIEW_TIME}, 'HH:mm:ss.SSS MM/dd') AS time_label "
        f"FROM {view} WHERE proto = 'tcp'")
    return global_positions(tcp, ["ts"], "pos").select("pos", "ts", "time_label")


def latest_tcp_sql(spark: SparkSession, lines: DataFrame, n: int = 20,
                   view: str = "curr_conn") -> DataFrame:
    """Newest ``n`` TCP rows in any direction through SQL over the six-column view."""
    from connlens.sources.ingest import register_conn_view

    register_conn_view(spark, lines, view)
    return spark.sql(f"""
        SELECT CAST(row_number() OVER (ORDER BY ts DESC, orig_h, orig_p, resp_h, resp_p) AS BIGINT) AS row_no,
               ts,
               date_format({_VIEW_TIME}, 'HH:mm:ss.SSS MM/dd') AS time_label,
               orig_h, orig_p, resp_h, resp_p, proto
        FROM (SELECT * FROM {view} WHERE proto = 'tcp'
              ORDER BY ts DESC, orig_h, orig_p, resp_h, resp_p LIMIT {int(n)})
    """)


def incoming_detail(lines: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    """Every incoming TCP row with all fields trimmed, newest first, no limit.

    Shows the trimmed raw time, the ISO time (UTC, milliseconds) and uid;
    ``pos`` is a global position from a distributed sort.
    """
    from connlens.functions.timefmt import epoch_text_to_timestamp, iso_millis
    from connlens.operators.ranking import global_positions
    from connlens.sources.ingest import classify_lines

    classified = classify_lines(lines, trim=True).where(F.col("kind") == "data")
    f = F.col("_f")
    rows = classified.select(
        F.get(f, 0).alias("ts_raw"),
        epoch_text_to_timestamp(F.get(f, 0)).alias("_ts"),
        F.get(f, 1).alias("uid"), F.get(f, 2).alias("orig_h"),
        F.get(f, 3).try_cast("int").alias("orig_p"), F.get(f, 4).alias("resp_h"),
        F.get(f, 5).try_cast("int").alias("resp_p"), F.get(f, 6).alias("proto"))
    rows = rows.where(D.is_proto("tcp") & D.is_incoming(local_ip))
    ranked = global_positions(rows, [F.col("_ts").desc(), "uid", "orig_h", "orig_p", "resp_p"])
    return ranked.select("pos", "ts_raw", iso_millis("_ts").alias("ts_iso"), "uid", "orig_h",
                         "orig_p", "resp_h", "resp_p", "proto")


def traffic_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-panel report from the shipped lines, written and read back."""
    from connlens.session import fresh_folder
    from connlens.sources.tables import read_conn_lines

    prepare_session(spark)
    base = fresh_folder(spark, "traffic-report")
    traffic_report(spark, read_conn_lines(spark, data_dir), read_host_names(spark, data_dir),
                   f"{base}/report", f"{base}/quarantine")
    return read_report(spark, f"{base}/report")


def period_traffic_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-panel report over the whole days the archive covers, stamped at the end."""
    from connlens.session import fresh_folder

    conn = _conn(spark, data_dir)
    start, end = _data_period(conn)
    out = f"{fresh_folder(spark, 'period-report')}/report"
    period_traffic_report(conn, read_host_names(spark, data_dir), out, start, end,
                          as_of=end)
    return read_report(spark, out)


def tcp_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time label of every TCP connection, oldest first, selected through SQL."""
    from connlens.sources.tables import read_conn_lines

    prepare_session(spark)
    return tcp_timeline(spark, read_conn_lines(spark, data_dir))


def latest_tcp_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest ``n`` TCP rows in any direction through SQL over the six-column view."""
    from connlens.sources.tables import read_conn_lines

    prepare_session(spark)
    return latest_tcp_sql(spark, read_conn_lines(spark, data_dir))


def incoming_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incoming TCP row with all fields trimmed, newest first, no limit."""
    from connlens.sources.tables import read_conn_lines

    prepare_session(spark)
    return incoming_detail(read_conn_lines(spark, data_dir))


def _report_sql(source: str, stamp: str) -> str:
    """Seven-panel report over the rows of ``source`` (a CTE body)."""
    return f"""
WITH t AS ({source}),
d AS (
  SELECT *, 'latest_incoming' AS panel FROM t WHERE resp_h = '192.168.0.50'
  UNION ALL SELECT *, 'latest_outgoing' FROM t WHERE orig_h = '192.168.0.50'
  UNION ALL SELECT *, 'latest_others' FROM t
    WHERE orig_h <> '192.168.0.50' AND resp_h <> '192.168.0.50'
), l AS (
  SELECT panel, row_number() OVER (PARTITION BY panel
           ORDER BY ts DESC, uid, orig_h, orig_p, resp_h, resp_p) AS row_no,
         strftime(ts AT TIME ZONE 'UTC', '%H:%M:%S.%g %m/%d') AS time_label,
         orig_h, orig_p, resp_h, resp_p, proto
  FROM d QUALIFY row_no <= 50
), k AS (
  SELECT 'top_incoming_sources' AS panel, orig_h AS ip, NULL::INTEGER AS port
    FROM t WHERE resp_h = '192.168.0.50'
  UNION ALL SELECT 'top_outgoing_destinations', resp_h, NULL FROM t WHERE orig_h = '192.168.0.50'
  UNION ALL SELECT 'top_incoming_ports', NULL, resp_p FROM t WHERE resp_h = '192.168.0.50'
  UNION ALL SELECT 'top_outgoing_ports', NULL, resp_p FROM t WHERE orig_h = '192.168.0.50'
), c AS (
  SELECT panel, ip, port, count(*) AS n_conn FROM k GROUP BY ALL
), tp AS (
  SELECT *, row_number() OVER (PARTITION BY panel ORDER BY n_conn DESC, ip, port) AS row_no
  FROM c QUALIFY row_no <= 10
), n AS (
  SELECT ip, min(hostname) AS hostname FROM host_names WHERE hostname IS NOT NULL GROUP BY ip
), s AS (SELECT strftime(({stamp}) AT TIME ZONE 'UTC', '%Y/%m/%d %H:%M:%S') AS generated_at)
SELECT panel, row_no, time_label, orig_h, orig_p, resp_h, resp_p, proto,
       NULL::VARCHAR AS ip, NULL::VARCHAR AS hostname, NULL::INTEGER AS port,
       NULL::BIGINT AS n_conn, generated_at FROM l, s
UNION ALL
SELECT panel, row_no, NULL, NULL, NULL, NULL, NULL, NULL, tp.ip,
       CASE WHEN tp.ip IS NOT NULL THEN coalesce(n.hostname, tp.ip) END, port, n_conn, generated_at
FROM tp LEFT JOIN n ON tp.ip = n.ip, s
"""


def _accepted_tcp_sql() -> str:
    from connlens.sources.ingest import CONN_INGEST_SQL

    return (f"SELECT ts, uid, orig_h, orig_p, resp_h, resp_p, proto "
            f"FROM ({CONN_INGEST_SQL}) WHERE proto = 'tcp'")


TRAFFIC_REPORT_SQL = _report_sql(_accepted_tcp_sql(), "SELECT max(ts) FROM t")

PERIOD_TRAFFIC_REPORT_SQL = _report_sql(
    "SELECT ts, uid, orig_h, orig_p, resp_h, resp_p, proto FROM conn_log WHERE proto = 'tcp'",
    "SELECT date_trunc('day', max(ts) AT TIME ZONE 'UTC') + INTERVAL 1 DAY FROM conn_log")


def _core_tcp_sql() -> str:
    from connlens.sources.ingest import CONN_CORE_VIEW_SQL

    return f"SELECT * FROM ({CONN_CORE_VIEW_SQL}) WHERE proto = 'tcp'"


_MICRO_TIME = ("to_timestamp(0) + to_microseconds(CAST(round(CAST(ts AS DECIMAL(38,6)) * 1000000) "
               "AS BIGINT))")

TCP_TIMELINE_SQL = f"""
SELECT row_number() OVER (ORDER BY ts) AS pos, ts,
       strftime(({_MICRO_TIME}) AT TIME ZONE 'UTC', '%H:%M:%S.%g %m/%d') AS time_label
FROM ({_core_tcp_sql()})
"""

LATEST_TCP_SQL_SQL = f"""
SELECT row_number() OVER (ORDER BY ts DESC, orig_h, orig_p, resp_h, resp_p) AS row_no, ts,
       strftime(({_MICRO_TIME}) AT TIME ZONE 'UTC', '%H:%M:%S.%g %m/%d') AS time_label,
       orig_h, orig_p, resp_h, resp_p, proto
FROM ({_core_tcp_sql()}) ORDER BY ts DESC, orig_h, orig_p, resp_h, resp_p LIMIT 20
"""


def _incoming_detail_sql() -> str:
    strip = "regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return f"""
WITH s AS (
  SELECT line, list_transform(string_split(CASE WHEN suffix(line, chr(13))
           THEN line[1:length(line) - 1] ELSE line END, chr(9)), lambda x: {strip}) AS f
  FROM conn_lines WHERE left(line, 1) <> '#' OR line = ''
), a AS (
  SELECT f FROM s WHERE len(f) >= 7
    AND coalesce(regexp_full_match(f[1], '[0-9]+(\\.[0-9]{{1,6}})?'), false)
    AND coalesce(regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS DECIMAL(38,0)) <= 65535, false)
    AND coalesce(regexp_full_match(f[6], '[0-9]+') AND TRY_CAST(f[6] AS DECIMAL(38,0)) <= 65535, false)
), r AS (
  SELECT f[1] AS ts_raw,
         to_timestamp(0) + to_microseconds(CAST(CAST(f[1] AS DECIMAL(38,6)) * 1000000 AS BIGINT)) AS its,
         f[2] AS uid, f[3] AS orig_h, CAST(f[4] AS INTEGER) AS orig_p, f[5] AS resp_h,
         CAST(f[6] AS INTEGER) AS resp_p, f[7] AS proto
  FROM a WHERE f[7] = 'tcp' AND f[5] = '192.168.0.50'
)
SELECT row_number() OVER (ORDER BY its DESC, uid, orig_h, orig_p, resp_p) AS pos, ts_raw,
       strftime(its AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS ts_iso,
       uid, orig_h, orig_p, resp_h, resp_p, proto
FROM r
"""


INCOMING_DETAIL_SQL = _incoming_detail_sql()
