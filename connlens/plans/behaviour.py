"""Traffic and behaviour analytics over the typed connection archive.

Volumes per hour and direction, how connections end, payload per host,
busiest pairs, duration statistics, failing or scanning sources, first-seen
sources, long connections, regular check-ins, sessions, sliding-window
rates and unusual hours.

Plan notes: direction membership is an exploded tag array so a
self-connection counts in both directions within one aggregation; distinct
counts are grouped by (key, value) first so a hot source spreads across
tasks; the per-key windows run over bucket summaries, never raw rows
(see ``connlens.operators.sessions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connlens.config import FAILED_STATES, LOCAL_IP
from connlens.functions import direction as D
from connlens.functions.timefmt import utc_day, utc_hour
from connlens.operators.enrich import name_small_set
from connlens.operators.ranking import by_count_then_key, top_n
from connlens.operators.sessions import interval_regularity, sessionize
from connlens.operators.stats import lower_median, null_safe_join
from connlens.session import prepare_session
from connlens.sources.tables import read_conn_log, read_host_names


def _tcp(conn: DataFrame) -> DataFrame:
    return conn.where(D.is_proto("tcp"))


def _incoming_tcp(conn: DataFrame, local_ip: str) -> DataFrame:
    return conn.where(D.is_proto("tcp") & D.is_incoming(local_ip))


def hourly_direction_counts(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    """TCP rows per UTC hour and direction (self-connections in both)."""
    return (_tcp(conn)
            .select(utc_hour("ts").alias("hour_start"),
                    F.explode(D.direction_tags(local_ip)).alias("direction"))
            .groupBy("hour_start", "direction").agg(F.count(F.lit(1)).alias("n_conn")))


def conn_state_by_direction(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    """TCP rows per direction and end state."""
    return (_tcp(conn)
            .select(F.explode(D.direction_tags(local_ip)).alias("direction"), "conn_state")
            .groupBy("direction", "conn_state").agg(F.count(F.lit(1)).alias("n_conn")))


def port_service_mix(conn: DataFrame) -> DataFrame:
    """Per (proto, resp_p, service): rows and share of the (proto, resp_p) rows."""
    counts = conn.groupBy("proto", "resp_p", "service").agg(F.count(F.lit(1)).alias("n_conn"))
    total = F.sum("n_conn").over(Window.partitionBy("proto", "resp_p"))
    return counts.withColumn("share", F.col("n_conn") / total)


def bytes_by_remote_host(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    """Payload sent to and received from each destination of outgoing TCP."""
    out = conn.where(D.is_proto("tcp") & D.is_outgoing(local_ip))
    return out.groupBy("resp_h").agg(
        F.count(F.lit(1)).alias("n_conn"),
        F.sum("orig_bytes").alias("sent"),
        F.sum("resp_bytes").alias("received"),
        F.count(F.when(F.col("orig_bytes").isNull() | F.col("resp_bytes").isNull(),
                       F.lit(1))).alias("n_unknown"))


def top_pairs_by_bytes(conn: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` host pairs (any protocol) that moved the most payload."""
    total = F.coalesce("orig_bytes", F.lit(0)) + F.coalesce("resp_bytes", F.lit(0))
    pairs = conn.groupBy("orig_h", "resp_h").agg(
        F.count(F.lit(1)).alias("n_conn"), F.sum(total).alias("total_bytes"))
    return (top_n(pairs, [F.col("total_bytes").desc(), F.col("orig_h"), F.col("resp_h")], k)
            .select("row_no", "orig_h", "resp_h", "n_conn", "total_bytes"))


def host_pair_counts(conn: DataFrame) -> DataFrame:
    """Every TCP host pair: rows, distinct responder ports, first and last time."""
    return _tcp(conn).groupBy("orig_h", "resp_h").agg(
        F.count(F.lit(1)).alias("n_conn"), F.count_distinct("resp_p").alias("n_ports"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def duration_stats_by_service(conn: DataFrame) -> DataFrame:
    """Count, min, max, mean and exact lower median of TCP durations per service."""
    rows = _tcp(conn).where(F.col("duration").isNotNull()).select("service", "duration")
    stats = rows.groupBy("service").agg(
        F.count(F.lit(1)).alias("n_conn"),
        F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"),
        F.avg(F.col("duration").cast("double")).alias("avg_duration"))
    med = lower_median(rows, ["service"], "duration", "median_duration")
    return null_safe_join(stats, med, ["service"], "left").select(
        "service", "n_conn", "min_duration", "max_duration", "avg_duration", "median_duration")


def failed_inbound_sources(conn: DataFrame, local_ip: str = LOCAL_IP,
                           min_conn: int = 20, min_ratio: float = 0.5) -> DataFrame:
    """Sources whose incoming TCP attempts mostly end in S0 or REJ."""
    per = _incoming_tcp(conn, local_ip).groupBy("orig_h").agg(
        F.count(F.lit(1)).alias("n_conn"),
        F.count(F.when(F.col("conn_state").isin(*FAILED_STATES), F.lit(1))).alias("n_failed"))
    return (per.withColumn("fail_ratio", F.col("n_failed") / F.col("n_conn"))
            .where((F.col("n_conn") >= min_conn) & (F.col("fail_ratio") >= min_ratio)))


def port_scan_sources(conn: DataFrame, min_targets: int = 50) -> DataFrame:
    """Sources touching at least ``min_targets`` distinct host:port pairs in a UTC day.

    Pre-aggregated to one row per (source, day, host, port) so a sweeping
    source is spread over tasks before the per-source distinct counts.
    """
    targets = (_tcp(conn).groupBy("orig_h", utc_day("ts").alias("day"), "resp_h", "resp_p")
               .agg(F.count(F.lit(1)).alias("_n")))
    per = targets.groupBy("orig_h", "day").agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.count_distinct("resp_h").alias("n_hosts"),
        F.sum("_n").cast("bigint").alias("n_conn"))
    return per.where(F.col("n_targets") >= min_targets)


def new_sources_by_day(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    """Per UTC day: active incoming TCP sources and first-time ones."""
    active = (_incoming_tcp(conn, local_ip)
              .groupBy("orig_h", utc_day("ts").alias("day")).agg(F.lit(1).alias("_one")))
    first = F.min("day").over(Window.partitionBy("orig_h"))
    return (active.withColumn("_first", first)
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_sources"),
                 F.count(F.when(F.col("day") == F.col("_first"), F.lit(1))).alias("n_new")))


def long_connections(conn: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` longest connections of any protocol."""
    rows = conn.where(F.col("duration").isNotNull()).select(
        "uid", "ts", "orig_h", "resp_h", "resp_p", "proto", "duration")
    return (top_n(rows, [F.col("duration").desc(), F.col("uid"), F.col("ts")], n)
            .select("row_no", "uid", "ts", "orig_h", "resp_h", "resp_p", "proto", "duration"))


def beaconing_pairs(conn: DataFrame, min_conn: int = 8, max_cv: float = 0.2) -> DataFrame:
    """(orig_h, resp_h, resp_p) contacted at near-regular intervals over TCP."""
    stats = interval_regularity(_tcp(conn), ["orig_h", "resp_h", "resp_p"])
    return stats.where((F.col("n_conn") >= min_conn) & (F.col("gap_cv") <= max_cv))


def sessionized_sources(conn: DataFrame, local_ip: str = LOCAL_IP,
                        gap_minutes: float = 30.0) -> DataFrame:
    """Incoming TCP sessions per source, split by more than ``gap`` of silence."""
    return (sessionize(_incoming_tcp(conn, local_ip), ["orig_h"], gap_minutes * 60,
                       "resp_p", "n_ports")
            .select("orig_h", "session_start", "session_end", "n_conn", "n_ports"))


def sliding_source_rates(conn: DataFrame, local_ip: str = LOCAL_IP,
                         size_minutes: int = 10, slide_minutes: int = 5) -> DataFrame:
    """Each incoming source's busiest sliding window and its earliest start."""
    slide_us = slide_minutes * 60 * 1_000_000
    n_windows = -(-size_minutes // slide_minutes)
    last_start = F.floor(F.unix_micros("ts") / F.lit(slide_us)) * F.lit(slide_us)
    starts = F.transform(F.sequence(F.lit(0), F.lit(n_windows - 1)),
                         lambda i: last_start - i * F.lit(slide_us))
    size_us = size_minutes * 60 * 1_000_000
    per_window = (_incoming_tcp(conn, local_ip)
                  .select("orig_h", "ts", F.explode(starts).alias("_ws"))
                  .where(F.unix_micros("ts") < F.col("_ws") + F.lit(size_us))
                  .groupBy("orig_h", "_ws").agg(F.count(F.lit(1)).alias("_n")))
    best = per_window.groupBy("orig_h").agg(
        F.max(F.struct(F.col("_n"), (-F.col("_ws")).alias("_neg"))).alias("_b"))
    return best.select("orig_h",
                       F.timestamp_micros(-F.col("_b._neg")).alias("peak_window_start"),
                       F.col("_b._n").alias("peak_n_conn"))


def traffic_anomaly_hours(conn: DataFrame, local_ip: str = LOCAL_IP,
                          n_std: float = 3.0) -> DataFrame:
    """Hours whose incoming TCP count beats its hour-of-day mean by ``n_std`` sigmas.

    The hour grid spans the first to the last hour with rows (so it grows
    with the time range, not the data volume); empty hours count 0.
    """
    counts = (_incoming_tcp(conn, local_ip).groupBy(utc_hour("ts").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n_conn")))
    bounds = counts.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR")))
                         .alias("hour_start"))
    full = (grid.join(counts, "hour_start", "left")
            .withColumn("n_conn", F.coalesce("n_conn", F.lit(0)).cast("bigint"))
            .withColumn("_hod", F.hour("hour_start")))
    w = Window.partitionBy("_hod")
    return (full.withColumn("baseline_mean", F.avg("n_conn").over(w))
            .withColumn("baseline_std", F.stddev_pop("n_conn").over(w))
            .where(F.col("n_conn") > F.col("baseline_mean") + F.lit(n_std) * F.col("baseline_std"))
            .select("hour_start", "n_conn", "baseline_mean", "baseline_std"))


def inbound_outbound_ratio(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    """Per remote host: TCP connections it opened to us vs. received from us."""
    inc, out = D.is_incoming(local_ip), D.is_outgoing(local_ip)
    sides = F.filter(F.array(
        F.when(inc, F.struct(F.col("orig_h").alias("host"), F.lit(1).alias("i"), F.lit(0).alias("o"))),
        F.when(out, F.struct(F.col("resp_h").alias("host"), F.lit(0).alias("i"), F.lit(1).alias("o"))),
    ), lambda x: x.isNotNull())
    return (_tcp(conn).select(F.explode(sides).alias("s"))
            .where(F.col("s.host") != F.lit(local_ip))
            .groupBy(F.col("s.host").alias("host"))
            .agg(F.sum("s.i").cast("bigint").alias("n_in"),
                 F.sum("s.o").cast("bigint").alias("n_out")))


def port_expectations(conn: DataFrame, min_conn: int = 20, min_share: float = 0.8) -> DataFrame:
    """The service that dominates each (proto, resp_p), where one clearly does.

    Kept when the port has at least ``min_conn`` labelled rows and the top
    service (ties by name) holds at least ``min_share`` of them.  At most one
    row per protocol and port number, so the table is bounded however large
    the logs grow.
    """
    mix = (conn.where(F.col("service").isNotNull())
           .groupBy("proto", "resp_p", "service").agg(F.count(F.lit(1)).alias("_n")))
    top = mix.groupBy("proto", "resp_p").agg(F.max("_n").alias("_max"),
                                             F.sum("_n").alias("_total"))
    # ties on count go to the smallest name: pick it in a second, tiny pass
    best = (mix.join(top, ["proto", "resp_p"])
            .where(F.col("_n") == F.col("_max"))
            .groupBy("proto", "resp_p", "_max", "_total")
            .agg(F.min("service").alias("expected_service")))
    return (best.withColumn("expected_share", F.col("_max") / F.col("_total"))
            .where((F.col("_total") >= min_conn) & (F.col("expected_share") >= min_share))
            .select("proto", "resp_p", "expected_service", "expected_share"))


def service_port_mismatch(conn: DataFrame, min_conn: int = 20,
                          min_share: float = 0.8) -> DataFrame:
    """Services seen on ports where another service clearly dominates.

    One row per (proto, resp_p, service) that differs from the port's
    expected service: rows, distinct sources and first/last time.  The
    expectation table has at most one row per (proto, port) number, a
    proven bound, so it is broadcast.
    """
    expected = port_expectations(conn, min_conn, min_share)
    rows = conn.where(F.col("service").isNotNull()).join(
        F.broadcast(expected), ["proto", "resp_p"])
    return (rows.where(F.col("service") != F.col("expected_service"))
            .groupBy("proto", "resp_p", "expected_service", "service")
            .agg(F.count(F.lit(1)).alias("n_conn"),
                 F.count_distinct("orig_h").alias("n_sources"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def host_first_seen(conn: DataFrame) -> DataFrame:
    """Every address on either end: first and last time seen, rows as each end.

    Each row contributes one (address, role) entry per end; one aggregation
    with partial min/max/count handles a hot address like any other.
    """
    ends = F.array(F.struct(F.col("orig_h").alias("ip"), F.lit(1).alias("o"), F.lit(0).alias("r")),
                   F.struct(F.col("resp_h").alias("ip"), F.lit(0).alias("o"), F.lit(1).alias("r")))
    return (conn.select("ts", F.explode(ends).alias("e"))
            .groupBy(F.col("e.ip").alias("ip"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.sum("e.o").cast("bigint").alias("n_as_orig"),
                 F.sum("e.r").cast("bigint").alias("n_as_resp")))


def top_sources_per_sensor(conn: DataFrame, host_names: DataFrame,
                           local_ip: str = LOCAL_IP, k: int = 10) -> DataFrame:
    """Per sensor, the ``k`` busiest incoming TCP sources, with names."""
    counts = (_incoming_tcp(conn, local_ip).groupBy("sensor", F.col("orig_h").alias("ip"))
              .agg(F.count(F.lit(1)).alias("n_conn")))
    top = top_n(counts, by_count_then_key("n_conn", "ip"), k, partition_by=["sensor"])
    return (name_small_set(top, host_names, "ip", "hostname", broadcast=False)
            .select("sensor", "row_no", "ip", "hostname", "n_conn"))


def latest_incoming_per_sensor(conn: DataFrame, local_ip: str = LOCAL_IP,
                               n: int = 50) -> DataFrame:
    """Per sensor, its ``n`` newest incoming TCP connections."""
    from connlens.functions.timefmt import time_label

    rows = _incoming_tcp(conn, local_ip).select("sensor", "ts", "uid", "orig_h", "orig_p", "resp_p")
    ranked = top_n(rows, [F.col("ts").desc(), "uid", "orig_h", "orig_p", "resp_p"], n,
                   partition_by=["sensor"])
    return ranked.select("sensor", "row_no", "ts", "uid", time_label("ts").alias("time_label"),
                         "orig_h", "orig_p", "resp_p")


def daily_top_panels(conn: DataFrame, local_ip: str = LOCAL_IP, k: int = 10) -> DataFrame:
    """The four top-``k`` count panels computed per UTC day, keys as text."""
    from connlens.plans.reports import TOP_PANEL_SPEC

    inc, out = D.is_incoming(local_ip), D.is_outgoing(local_ip)
    preds = {"incoming": inc, "outgoing": out}
    items = []
    for panel, (direction, col) in TOP_PANEL_SPEC.items():
        port = F.col(col) if col == "resp_p" else F.lit(None).cast("int")
        ip = F.col(col) if col != "resp_p" else F.lit(None).cast("string")
        items.append(F.when(preds[direction], F.struct(F.lit(panel).alias("panel"),
                                                         ip.alias("ip"), port.alias("port"))))
    keyed = (_tcp(conn).select(utc_day("ts").alias("day"),
                               F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("p"))
             .select("day", "p.panel", "p.ip", "p.port"))
    counts = keyed.groupBy("day", "panel", "ip", "port").agg(F.count(F.lit(1)).alias("n_conn"))
    ranked = top_n(counts, [F.col("n_conn").desc(), F.col("ip"), F.col("port")], k,
                   partition_by=["day", "panel"])
    return ranked.select("day", "panel", "row_no",
                         F.coalesce("ip", F.col("port").cast("string")).alias("key"), "n_conn")


# ---------------------------------------------------------------------------
# Jobs over a data folder (spark, data_dir) -> DataFrame


def _conn(spark, data_dir):
    prepare_session(spark)
    return read_conn_log(spark, data_dir)


def hourly_direction_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """TCP rows per UTC hour and direction (self-connections in both)."""
    return hourly_direction_counts(_conn(spark, data_dir))


def conn_state_by_direction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """TCP rows per direction and end state."""
    return conn_state_by_direction(_conn(spark, data_dir))


def port_service_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (proto, resp_p, service): rows and share of the (proto, resp_p) rows."""
    return port_service_mix(_conn(spark, data_dir))


def bytes_by_remote_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload sent to and received from each destination of outgoing TCP."""
    return bytes_by_remote_host(_conn(spark, data_dir))


def top_pairs_by_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` host pairs (any protocol) that moved the most payload."""
    return top_pairs_by_bytes(_conn(spark, data_dir))


def host_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every TCP host pair: rows, distinct responder ports, first and last time."""
    return host_pair_counts(_conn(spark, data_dir))


def duration_stats_by_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and exact lower median of TCP durations per service."""
    return duration_stats_by_service(_conn(spark, data_dir))


def failed_inbound_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources whose incoming TCP attempts mostly end in S0 or REJ."""
    return failed_inbound_sources(_conn(spark, data_dir))


def port_scan_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources touching at least ``min_targets`` distinct host:port pairs in a UTC day."""
    return port_scan_sources(_conn(spark, data_dir))


def new_sources_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: active incoming TCP sources and first-time ones."""
    return new_sources_by_day(_conn(spark, data_dir))


def long_connections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``n`` longest connections of any protocol."""
    return long_connections(_conn(spark, data_dir))


def beaconing_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(orig_h, resp_h, resp_p) contacted at near-regular intervals over TCP."""
    return beaconing_pairs(_conn(spark, data_dir))


def sessionized_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming TCP sessions per source, split by more than ``gap`` of silence."""
    return sessionized_sources(_conn(spark, data_dir))


def sliding_source_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming source's busiest sliding window and its earliest start."""
    return sliding_source_rates(_conn(spark, data_dir))


def traffic_anomaly_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose incoming TCP count beats its hour-of-day mean by ``n_std`` sigmas."""
    return traffic_anomaly_hours(_conn(spark, data_dir))


def inbound_outbound_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per remote host: TCP connections it opened to us vs. received from us."""
    return inbound_outbound_ratio(_conn(spark, data_dir))


def service_port_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services running on ports that another service clearly owns."""
    return service_port_mismatch(_conn(spark, data_dir))


def host_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting of every address, for asset inventories."""
    return host_first_seen(_conn(spark, data_dir))


def top_sources_per_sensor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the ``k`` busiest incoming TCP sources, with names."""
    return top_sources_per_sensor(_conn(spark, data_dir), read_host_names(spark, data_dir))


def latest_incoming_per_sensor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, its ``n`` newest incoming TCP connections."""
    return latest_incoming_per_sensor(_conn(spark, data_dir))


def daily_top_panels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four top-``k`` count panels computed per UTC day, keys as text."""
    return daily_top_panels(_conn(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored tables, used by the tests.

_DIRS = """
  SELECT *, unnest(list_filter([
      CASE WHEN resp_h = '192.168.0.50' THEN 'incoming' END,
      CASE WHEN orig_h = '192.168.0.50' THEN 'outgoing' END,
      CASE WHEN orig_h <> '192.168.0.50' AND resp_h <> '192.168.0.50' THEN 'others' END],
      lambda x: x IS NOT NULL)) AS direction
  FROM conn_log WHERE proto = 'tcp'
"""

HOURLY_DIRECTION_COUNTS_SQL = f"""
WITH d AS ({_DIRS})
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, direction, count(*) AS n_conn
FROM d GROUP BY ALL
"""

CONN_STATE_BY_DIRECTION_SQL = f"""
WITH d AS ({_DIRS})
SELECT direction, conn_state, count(*) AS n_conn FROM d GROUP BY ALL
"""

PORT_SERVICE_MIX_SQL = """
SELECT proto, resp_p, service, count(*) AS n_conn,
       count(*) / sum(count(*)) OVER (PARTITION BY proto, resp_p) AS share
FROM conn_log GROUP BY proto, resp_p, service
"""

BYTES_BY_REMOTE_HOST_SQL = """
SELECT resp_h, count(*) AS n_conn, sum(orig_bytes) AS sent, sum(resp_bytes) AS received,
       count(*) FILTER (WHERE orig_bytes IS NULL OR resp_bytes IS NULL) AS n_unknown
FROM conn_log WHERE proto = 'tcp' AND orig_h = '192.168.0.50' GROUP BY resp_h
"""

TOP_PAIRS_BY_BYTES_SQL = """
WITH p AS (
  SELECT orig_h, resp_h, count(*) AS n_conn,
         sum(coalesce(orig_bytes, 0) + coalesce(resp_bytes, 0)) AS total_bytes
  FROM conn_log GROUP BY orig_h, resp_h
)
SELECT row_number() OVER (ORDER BY total_bytes DESC, orig_h, resp_h) AS row_no,
       orig_h, resp_h, n_conn, total_bytes
FROM p ORDER BY total_bytes DESC, orig_h, resp_h LIMIT 10
"""

HOST_PAIR_COUNTS_SQL = """
SELECT orig_h, resp_h, count(*) AS n_conn, count(DISTINCT resp_p) AS n_ports,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM conn_log WHERE proto = 'tcp' GROUP BY orig_h, resp_h
"""

DURATION_STATS_BY_SERVICE_SQL = """
SELECT service, count(*) AS n_conn, min(duration) AS min_duration, max(duration) AS max_duration,
       avg(CAST(duration AS DOUBLE)) AS avg_duration,
       quantile_disc(duration, 0.5) AS median_duration
FROM conn_log WHERE proto = 'tcp' AND duration IS NOT NULL GROUP BY service
"""

FAILED_INBOUND_SOURCES_SQL = """
SELECT orig_h, count(*) AS n_conn,
       count(*) FILTER (WHERE conn_state IN ('S0', 'REJ')) AS n_failed,
       n_failed / n_conn AS fail_ratio
FROM conn_log WHERE proto = 'tcp' AND resp_h = '192.168.0.50'
GROUP BY orig_h HAVING count(*) >= 20 AND fail_ratio >= 0.5
"""

PORT_SCAN_SOURCES_SQL = """
SELECT orig_h, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT (resp_h, resp_p)) AS n_targets, count(DISTINCT resp_h) AS n_hosts,
       count(*) AS n_conn
FROM conn_log WHERE proto = 'tcp' GROUP BY ALL HAVING count(DISTINCT (resp_h, resp_p)) >= 50
"""

NEW_SOURCES_BY_DAY_SQL = """
WITH r AS (
  SELECT orig_h, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM conn_log
  WHERE proto = 'tcp' AND resp_h = '192.168.0.50'
), f AS (SELECT orig_h, min(day) AS first_day FROM r GROUP BY orig_h)
SELECT day, count(DISTINCT orig_h) AS n_sources,
       count(DISTINCT orig_h) FILTER (WHERE day = first_day) AS n_new
FROM r JOIN f USING (orig_h) GROUP BY day
"""

LONG_CONNECTIONS_SQL = """
SELECT row_number() OVER (ORDER BY duration DESC, uid, ts) AS row_no,
       uid, ts, orig_h, resp_h, resp_p, proto, duration
FROM conn_log WHERE duration IS NOT NULL ORDER BY duration DESC, uid, ts LIMIT 50
"""

BEACONING_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT orig_h, resp_h, resp_p, ts FROM conn_log WHERE proto = 'tcp'),
g AS (
  SELECT orig_h, resp_h, resp_p,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY orig_h, resp_h, resp_p ORDER BY ts))) / 1e6 AS gap
  FROM t
)
SELECT orig_h, resp_h, resp_p, count(*) AS n_conn, avg(gap) AS mean_gap_s,
       stddev_pop(gap) / avg(gap) AS gap_cv
FROM g GROUP BY ALL HAVING count(*) >= 8 AND stddev_pop(gap) / avg(gap) <= 0.2
"""

SESSIONIZED_SOURCES_SQL = """
WITH r AS (
  SELECT orig_h, ts, resp_p FROM conn_log WHERE proto = 'tcp' AND resp_h = '192.168.0.50'
), m AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS brk
  FROM r WINDOW w AS (PARTITION BY orig_h ORDER BY ts)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY orig_h ORDER BY ts, brk DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m
)
SELECT orig_h, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_conn,
       count(DISTINCT resp_p) AS n_ports
FROM s GROUP BY orig_h, sid
"""

SLIDING_SOURCE_RATES_SQL = """
WITH r AS (
  SELECT orig_h, epoch_us(ts) AS us FROM conn_log WHERE proto = 'tcp' AND resp_h = '192.168.0.50'
), w AS (
  SELECT orig_h, (us // 300000000) * 300000000 AS ws FROM r
  UNION ALL
  SELECT orig_h, (us // 300000000) * 300000000 - 300000000 AS ws FROM r
), c AS (SELECT orig_h, ws, count(*) AS n FROM w GROUP BY ALL)
SELECT orig_h, make_timestamp(arg_max(ws, (n, -ws))) AT TIME ZONE 'UTC' AS peak_window_start,
       max(n) AS peak_n_conn
FROM c GROUP BY orig_h
"""

TRAFFIC_ANOMALY_HOURS_SQL = """
WITH c AS (
  SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS h, count(*) AS n FROM conn_log
  WHERE proto = 'tcp' AND resp_h = '192.168.0.50' GROUP BY ALL
), g AS (
  SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM c
), f AS (
  SELECT g.h, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (h)
), s AS (
  SELECT h, n, avg(n) OVER (PARTITION BY hour(h)) AS m, stddev_pop(n) OVER (PARTITION BY hour(h)) AS sd
  FROM f
)
SELECT h AS hour_start, n AS n_conn, m AS baseline_mean, sd AS baseline_std FROM s WHERE n > m + 3 * sd
"""

INBOUND_OUTBOUND_RATIO_SQL = """
WITH s AS (
  SELECT orig_h AS host, 1 AS i, 0 AS o FROM conn_log WHERE proto = 'tcp' AND resp_h = '192.168.0.50'
  UNION ALL
  SELECT resp_h AS host, 0 AS i, 1 AS o FROM conn_log WHERE proto = 'tcp' AND orig_h = '192.168.0.50'
)
SELECT host, sum(i) AS n_in, sum(o) AS n_out FROM s WHERE host <> '192.168.0.50' GROUP BY host
"""

TOP_SOURCES_PER_SENSOR_SQL = """
WITH c AS (
  SELECT sensor, orig_h AS ip, count(*) AS n_conn FROM conn_log
  WHERE proto = 'tcp' AND resp_h = '192.168.0.50' GROUP BY ALL
), t AS (
  SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY n_conn DESC, ip) AS row_no FROM c
  QUALIFY row_no <= 10
), n AS (SELECT ip, min(hostname) AS hostname FROM host_names WHERE hostname IS NOT NULL GROUP BY ip)
SELECT sensor, row_no, t.ip, coalesce(n.hostname, t.ip) AS hostname, n_conn
FROM t LEFT JOIN n ON t.ip = n.ip
"""

LATEST_INCOMING_PER_SENSOR_SQL = """
SELECT sensor, row_number() OVER (PARTITION BY sensor ORDER BY ts DESC, uid, orig_h, orig_p, resp_p) AS row_no,
       ts, uid, strftime(ts AT TIME ZONE 'UTC', '%H:%M:%S.%g %m/%d') AS time_label, orig_h, orig_p, resp_p
FROM conn_log WHERE proto = 'tcp' AND resp_h = '192.168.0.50' QUALIFY row_no <= 50
"""

DAILY_TOP_PANELS_SQL = """
WITH r AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, * FROM conn_log WHERE proto = 'tcp'
), k AS (
  SELECT day, 'top_incoming_sources' AS panel, orig_h AS ip, NULL::INTEGER AS port FROM r WHERE resp_h = '192.168.0.50'
  UNION ALL SELECT day, 'top_outgoing_destinations', resp_h, NULL FROM r WHERE orig_h = '192.168.0.50'
  UNION ALL SELECT day, 'top_incoming_ports', NULL, resp_p FROM r WHERE resp_h = '192.168.0.50'
  UNION ALL SELECT day, 'top_outgoing_ports', NULL, resp_p FROM r WHERE orig_h = '192.168.0.50'
), c AS (SELECT day, panel, ip, port, count(*) AS n_conn FROM k GROUP BY ALL)
SELECT day, panel, row_number() OVER (PARTITION BY day, panel ORDER BY n_conn DESC, ip, port) AS row_no,
       coalesce(ip, CAST(port AS VARCHAR)) AS key, n_conn
FROM c QUALIFY row_no <= 10
"""

HOST_FIRST_SEEN_SQL = """
WITH e AS (
  SELECT orig_h AS ip, ts, 1 AS o, 0 AS r FROM conn_log
  UNION ALL SELECT resp_h, ts, 0, 1 FROM conn_log
)
SELECT ip, min(ts) AS first_ts, max(ts) AS last_ts, sum(o) AS n_as_orig, sum(r) AS n_as_resp
FROM e GROUP BY ip
"""

SERVICE_PORT_MISMATCH_SQL = """
WITH mix AS (
  SELECT proto, resp_p, service, count(*) AS n FROM conn_log WHERE service IS NOT NULL GROUP BY ALL
), best AS (
  SELECT proto, resp_p, arg_min(service, (-n, service)) AS expected_service,
         max(n) / sum(n) AS expected_share, sum(n) AS total
  FROM mix GROUP BY proto, resp_p
), exp AS (SELECT * FROM best WHERE total >= 20 AND expected_share >= 0.8)
SELECT c.proto, c.resp_p, e.expected_service, c.service, count(*) AS n_conn,
       count(DISTINCT c.orig_h) AS n_sources, min(c.ts) AS first_ts, max(c.ts) AS last_ts
FROM conn_log c JOIN exp e ON c.proto = e.proto AND c.resp_p = e.resp_p
WHERE c.service IS NOT NULL AND c.service <> e.expected_service
GROUP BY ALL
"""
