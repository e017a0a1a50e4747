"""Structured Streaming jobs that keep the reports current as logs arrive.

Two kinds of input:

* shipped logs, as text or as tables of their lines (see ``logs``), taken in
  the order in which they land; and
* typed connection records (conn_log rows), in any order.

A micro-batch takes files up to a number of bytes, or of files where that is asked for.
Line jobs run each micro-batch through ``foreachBatch``: what was taken before
is kept beside the checkpoint, so re-shipped logs count once, and every write is
keyed by the batch id so a replayed batch rewrites the same output.  Counting jobs over connection records use
Spark's own state store where the state has a natural bound, and versioned
tables where a hot key would otherwise pile up in one state row.

Every ``start_*`` function returns the running ``StreamingQuery``; the
matching ``read_*`` function reads the published result.  All state lives
under ``state_dir`` (a shared folder on a cluster), so a job stopped at any
point resumes from it without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from connlens.config import LOCAL_IP
from connlens.functions import direction as D
from connlens.functions.timefmt import time_label, utc_day, utc_hour
from connlens.operators import archive
from connlens.operators.ranking import newest_first, number_rows, top_n
from connlens.operators.sessions import session_buckets, sessions_from_buckets
from connlens.plans.reports import ENDPOINT_COLUMNS, LATEST_TIE_BREAK, REPORT_COLUMNS, assemble_report
from connlens.session import shuffle_partitions, stored
from connlens.sources.ingest import classify_lines, rejected_rows, typed_columns, typed_rows
from connlens.sources.tables import CONN_LOG_SCHEMA
from connlens.streaming.logs import LineTables, TextLogs, landing_reader
from connlens.streaming.state import BatchLog, VersionedTable

PANEL_KEY_SCHEMA = "panel string, ip string, port int, n_conn bigint"
TOP_OUTPUT_SCHEMA = "panel string, row_no bigint, key string, n_conn bigint"
LATEST_SCHEMA = ("panel string, ts timestamp, uid string, orig_h string, orig_p int, "
                 "resp_h string, resp_p int, proto string")
REPORT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in REPORT_COLUMNS)

# ---------------------------------------------------------------------------
# Sources


def conn_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed connection records from landing files."""
    return landing_reader(spark, max_files_per_trigger).schema(CONN_LOG_SCHEMA).parquet(landing_dir)


def _start(spark: SparkSession, df_or_writer, checkpoint: str, trigger: dict | None,
           name: str | None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sizes its shuffles and state store.

    Spark fixes a stateful query's partition count at its first start and
    keeps it in the checkpoint, so the value matters only then.
    """
    writer = df_or_writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    with shuffle_partitions(spark, state_partitions):
        return writer.start()


# ---------------------------------------------------------------------------
# Ingest and quarantine


def start_ingest_stream(spark: SparkSession, landing_dir: str, state_dir: str, conn_dir: str,
                        quarantine_dir: str | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None, source=LineTables()) -> StreamingQuery:
    """Type newly arrived lines into ``conn_dir``; rejects go to ``quarantine_dir``.

    Exactly once: rows are written under their batch id (a replay
    overwrites), and lines of re-shipped logs are left out.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(source.new_lines(spark, batch, batch_id, f"{state_dir}/ledger"))
        if conn_dir:
            BatchLog(spark, conn_dir, "").write(batch_id, typed_rows(classified))
        if quarantine_dir:
            BatchLog(spark, quarantine_dir, "").write(batch_id, rejected_rows(classified))

    src = source.stream(spark, landing_dir, max_files_per_trigger)
    return _start(spark, src.writeStream.foreachBatch(each), f"{state_dir}/checkpoint", trigger, None,
                  state_partitions)


def start_quarantine_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                            quarantine_dir: str, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None,
                            state_partitions: int | None = None, source=LineTables()) -> StreamingQuery:
    """Append every malformed line (with its reason) to ``quarantine_dir``."""
    return start_ingest_stream(spark, landing_dir, state_dir, "", quarantine_dir, trigger,
                               max_files_per_trigger, state_partitions, source)


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows a batch-keyed job has written so far."""
    return BatchLog(spark, out_dir, "").read()


# ---------------------------------------------------------------------------
# Reports from shipped logs


def _panel_keys(tcp: DataFrame, local_ip: str) -> DataFrame:
    inc, out = D.is_incoming(local_ip), D.is_outgoing(local_ip)

    def item(cond, panel, ip, port):
        return F.when(cond, F.struct(F.lit(panel).alias("panel"), ip.alias("ip"), port.alias("port")))

    none_i, none_s = F.lit(None).cast("int"), F.lit(None).cast("string")
    pairs = F.filter(F.array(
        item(inc, "top_incoming_sources", F.col("orig_h"), none_i),
        item(out, "top_outgoing_destinations", F.col("resp_h"), none_i),
        item(inc, "top_incoming_ports", none_s, F.col("resp_p")),
        item(out, "top_outgoing_ports", none_s, F.col("resp_p")),
    ), lambda x: x.isNotNull())
    return tcp.select(F.explode(pairs).alias("p")).select("p.panel", "p.ip", "p.port")


class RunningReport:
    """What the panels need of all logs so far: a count for each host and port, and the newest rows.

    Both are versioned by micro-batch.  Counts have one small row per panel and key and no
    lateness limit.  Of the newest rows at most ``n`` are kept for each direction; each batch
    ranks them together with its own, so an old log displaces nothing and a late newer
    row always enters.
    """

    def __init__(self, spark: SparkSession, state_dir: str, source, local_ip: str, latest_dir: str | None = None):
        self.spark, self.source, self.local_ip = spark, source, local_ip
        self.taken = f"{state_dir}/ledger"
        self.totals = VersionedTable(spark, f"{state_dir}/totals", PANEL_KEY_SCHEMA)
        self.newest = VersionedTable(spark, latest_dir or f"{state_dir}/latest", LATEST_SCHEMA)

    def new_tcp(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The TCP rows of the batch's new lines, without the columns that no panel shows."""
        lines = classify_lines(self.source.new_lines(self.spark, batch, batch_id, self.taken))
        return (lines.where(F.col("kind") == "data").select(*typed_columns(("ts", "uid", *ENDPOINT_COLUMNS)))
                .where(D.is_proto("tcp")))

    def counted(self, tcp: DataFrame, batch_id: int) -> DataFrame:
        """The counts with the batch's rows added."""
        delta = _panel_keys(tcp, self.local_ip).groupBy("panel", "ip", "port").agg(F.count(F.lit(1)).alias("n_conn"))
        return self.totals.write(batch_id, self.totals.latest_before(batch_id).unionByName(delta)
                                 .groupBy("panel", "ip", "port").agg(F.sum("n_conn").cast("bigint").alias("n_conn")))

    def ranked(self, tcp: DataFrame, batch_id: int, n: int) -> DataFrame:
        """The newest rows of each direction, with the batch's among them."""
        tagged = tcp.select(F.explode(D.direction_tags(self.local_ip)).alias("direction"), "ts", "uid",
                            *ENDPOINT_COLUMNS)
        rows = tagged.select(F.concat(F.lit("latest_"), "direction").alias("panel"), "ts", "uid", *ENDPOINT_COLUMNS)
        pool = self.newest.latest_before(batch_id).unionByName(rows)
        return self.newest.write(batch_id, top_n(pool, newest_first(*LATEST_TIE_BREAK), n, "_r", partition_by=["panel"]).drop("_r"))


def _top_rows(totals: DataFrame, k: int) -> DataFrame:
    return top_n(totals, [F.col("n_conn").desc(), F.col("ip"), F.col("port")], k, partition_by=["panel"])


def rank_top_panels(totals: DataFrame, k: int = 10) -> DataFrame:
    """Rank running totals into the four top-``k`` panels (key as text)."""
    return _top_rows(totals, k).select("panel", "row_no", F.coalesce("ip", F.col("port").cast("string"))
                                       .alias("key"), "n_conn")


def _numbered_latest(newest: DataFrame) -> DataFrame:
    return (number_rows(newest, newest_first(*LATEST_TIE_BREAK), partition_by=["panel"])
            .select("panel", "row_no", "ts", "uid", time_label("ts").alias("time_label"), *ENDPOINT_COLUMNS))


def start_top_counts_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                            out_dir: str, local_ip: str = LOCAL_IP, k: int = 10,
                            trigger: dict | None = None,
                            max_files_per_trigger: int | None = None,
                            state_partitions: int | None = None, source=LineTables()) -> StreamingQuery:
    """Keep the four top-``k`` count panels current; republished every batch."""
    report = RunningReport(spark, state_dir, source, local_ip)
    panels = VersionedTable(spark, out_dir, TOP_OUTPUT_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        panels.write(batch_id, rank_top_panels(report.counted(report.new_tcp(batch, batch_id), batch_id), k))

    src = source.stream(spark, landing_dir, max_files_per_trigger)
    return _start(spark, src.writeStream.foreachBatch(each), f"{state_dir}/checkpoint", trigger, None,
                  state_partitions)


def read_versioned(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The newest published version of a versioned output."""
    return VersionedTable(spark, out_dir, schema).latest_before(None)


def start_latest_stream(spark: SparkSession, landing_dir: str, state_dir: str, out_dir: str,
                        local_ip: str = LOCAL_IP, n: int = 50, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None, source=LineTables()) -> StreamingQuery:
    """Keep the three newest-``n`` lists current (state: at most 3n rows)."""
    report = RunningReport(spark, state_dir, source, local_ip, latest_dir=out_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        report.ranked(report.new_tcp(batch, batch_id), batch_id, n)

    src = source.stream(spark, landing_dir, max_files_per_trigger)
    return _start(spark, src.writeStream.foreachBatch(each), f"{state_dir}/checkpoint", trigger, None,
                  state_partitions)


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published newest-``n`` lists, numbered within each panel."""
    return _numbered_latest(read_versioned(spark, out_dir, LATEST_SCHEMA))


def start_live_report(spark: SparkSession, landing_dir: str, state_dir: str, out_dir: str,
                      host_names: Callable[[], DataFrame] | None = None, local_ip: str = LOCAL_IP, n: int = 50,
                      k: int = 10, every: str | None = "90 seconds", max_files_per_trigger: int | None = None,
                      state_partitions: int | None = None, source=TextLogs()) -> StreamingQuery:
    """Keep the seven-panel report current while logs land; see ``read_live_report``.

    Each micro-batch publishes all panels as one version, which readers see whole or not at
    all, so the panels always cover the same logs.  ``host_names`` is called for every
    version and returns the lookup as it then is.  With ``every`` set to None the job takes
    what has landed and ends.
    """
    report = RunningReport(spark, state_dir, source, local_ip)
    published = VersionedTable(spark, out_dir, REPORT_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        # Both parts of the report read the batch's few columns; its text is read once.
        tcp = stored(report.new_tcp(batch, batch_id), "tcp")
        latest, totals = report.ranked(tcp, batch_id, n), report.counted(tcp, batch_id)
        published.write(batch_id, assemble_report(_numbered_latest(latest), _top_rows(totals, k),
                                                  host_names() if host_names else None).coalesce(1))

    trigger = {"processingTime": every} if every else None
    src = source.stream(spark, landing_dir, max_files_per_trigger)
    return _start(spark, src.writeStream.foreachBatch(each), f"{state_dir}/checkpoint", trigger, None,
                  state_partitions)


def read_live_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The seven panels as last published, keyed by panel and row_no."""
    return read_versioned(spark, out_dir, REPORT_SCHEMA)


# ---------------------------------------------------------------------------
# Jobs over streaming connection records


def start_hourly_counts_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                               out_dir: str, local_ip: str = LOCAL_IP,
                               trigger: dict | None = None,
                               max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """TCP rows per UTC hour and direction, with no lateness limit.

    Spark's state store keeps one count per (hour, direction) - bounded by
    the time range, not the volume - and each batch publishes the full,
    small table as a new version.
    """
    rows = (conn_stream(spark, landing_dir, max_files_per_trigger)
            .where(D.is_proto("tcp"))
            .select(utc_hour("ts").alias("hour_start"),
                    F.explode(D.direction_tags(local_ip)).alias("direction"))
            .groupBy("hour_start", "direction").agg(F.count(F.lit(1)).alias("n_conn")))
    out = VersionedTable(spark, out_dir, "hour_start timestamp, direction string, n_conn bigint")

    def each(batch: DataFrame, batch_id: int) -> None:
        out.write(batch_id, batch)

    writer = rows.writeStream.outputMode("complete").foreachBatch(each)
    return _start(spark, writer, f"{state_dir}/checkpoint", trigger, None,
                  state_partitions)


def rows_per_target(known: DataFrame) -> DataFrame:
    """Rows and newest batch of each target of a source and day; one source's targets are spread over tasks."""
    return (known.groupBy("orig_h", "day", "resp_h", "resp_p")
            .agg(F.sum("n").alias("n"), F.max("batch_id").alias("last_batch")))


def day_totals(targets: DataFrame) -> DataFrame:
    """Targets, hosts, rows and newest batch of each source and day, summed up by host first."""
    hosts = targets.groupBy("orig_h", "day", "resp_h").agg(
        F.count(F.lit(1)).alias("ports"), F.sum("n").alias("n"), F.max("last_batch").alias("last_batch"))
    return hosts.groupBy("orig_h", "day").agg(
        F.sum("ports").alias("n_targets"), F.count("resp_h").alias("n_hosts"),
        F.sum("n").cast("bigint").alias("n_conn"), F.max("last_batch").alias("last_batch"))


def start_scan_alerts_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                             out_dir: str, min_targets: int = 50,
                             trigger: dict | None = None,
                             max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Alert when a source touches ``min_targets`` distinct host:port pairs in a day.

    State: per-batch target counts (source, day, host, port, rows), stored
    under day partitions.  Each batch reads only the days it touched and
    publishes only the (source, day) keys it touched.  A sweeping source is spread
    over tasks as (source, target) rows rather than held in one state row.
    Alert rows carry the counts as of their batch; the newest row per key is
    the current one.
    """
    targets_root = f"{state_dir}/targets"
    alerts = BatchLog(spark, out_dir, "")

    def each(batch: DataFrame, batch_id: int) -> None:
        delta = (batch.where(D.is_proto("tcp"))
                 .groupBy("orig_h", utc_day("ts").alias("day"), "resp_h", "resp_p")
                 .agg(F.count(F.lit(1)).alias("n")))
        (delta.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(targets_root))
        days = [r[0] for r in delta.select("day").distinct().collect()]
        if not days:
            alerts.write(batch_id, spark.createDataFrame(
                [], "orig_h string, day date, n_targets bigint, n_hosts bigint, n_conn bigint"))
            return
        known = spark.read.parquet(targets_root).where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
        alerts.write(batch_id, day_totals(rows_per_target(known)).where(
            (F.col("last_batch") == batch_id) & (F.col("n_targets") >= min_targets)).drop("last_batch"))

    src = conn_stream(spark, landing_dir, max_files_per_trigger)
    return _start(spark, src.writeStream.foreachBatch(each), f"{state_dir}/checkpoint", trigger, None,
                  state_partitions)


def read_scan_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current alert per (source, day): the row of its newest batch."""
    fs_rows = spark.read.parquet(out_dir)
    w = Window.partitionBy("orig_h", "day").orderBy(F.col("batch_id").desc())
    return (fs_rows.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("orig_h", "day", "n_targets", "n_hosts", "n_conn"))


def start_dedup_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                       archive_dir: str, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None,
        state_partitions: int | None = None) -> StreamingQuery:
    """Merge each micro-batch into the one-row-per-uid archive.

    The merge is idempotent and order-free, so a replayed batch leaves the
    archive as it was.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        archive.merge_into_archive(spark, archive_dir, batch)

    src = conn_stream(spark, landing_dir, max_files_per_trigger)
    return _start(spark, src.writeStream.foreachBatch(each), f"{state_dir}/checkpoint", trigger, None,
                  state_partitions)


def start_sessions_stream(spark: SparkSession, landing_dir: str, state_dir: str, out_dir: str,
                          local_ip: str = LOCAL_IP, gap_minutes: float = 30.0,
                          trigger: dict | None = None,
                          max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Per-source sessions of incoming TCP rows, with late rows merging sessions.

    Spark's state store keeps gap-wide bucket summaries per (source, bucket,
    port) - first and last time and row count - which merge under any
    arrival order; each batch rebuilds the sessions from them and publishes
    a new version.  A late row joins or bridges sessions because sessions
    are always recomputed from the summaries.
    """
    gap_s = gap_minutes * 60
    rows = (conn_stream(spark, landing_dir, max_files_per_trigger)
            .where(D.is_proto("tcp") & D.is_incoming(local_ip)))
    buckets = session_buckets(rows, ["orig_h"], gap_s, "resp_p")
    out = VersionedTable(spark, out_dir, "orig_h string, session_start timestamp, "
                         "session_end timestamp, n_conn bigint, n_ports bigint")

    def each(batch: DataFrame, batch_id: int) -> None:
        sessions = sessions_from_buckets(batch, ["orig_h"], gap_s, "resp_p", "n_ports")
        out.write(batch_id, sessions.select("orig_h", "session_start", "session_end",
                                            "n_conn", "n_ports"))

    writer = buckets.writeStream.outputMode("complete").foreachBatch(each)
    return _start(spark, writer, f"{state_dir}/checkpoint", trigger, None,
                  state_partitions)
