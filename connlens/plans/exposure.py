"""How servers are loaded, probed and lost: open connections over time, access after failures, outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.config import FAILED_STATES
from connlens.functions import direction as D
from connlens.operators.running import running
from connlens.session import prepare_session
from connlens.sources.tables import read_conn_log

MICROS = 1_000_000


def server_peak_load(conn: DataFrame) -> DataFrame:
    """Per server port: TCP connections, the most open at once, and when that was first so.

    A connection is open from its start up to, but not including, its end.  Starts and ends
    at the same instant are summed before they count, so a connection that ends as another
    starts does not overlap it.  Rows without a positive duration are left out, and
    repeated rows count once.
    """
    calls = (conn.where(D.is_proto("tcp") & (F.col("duration") > 0))
             .select("uid", "ts", "duration", "resp_h", "resp_p").distinct())
    start = F.unix_micros("ts")
    end = start + (F.col("duration") * MICROS).cast("long")
    steps = (calls.select("resp_h", "resp_p", F.explode(F.array(
                F.struct(start.alias("at"), F.lit(1).alias("step"), F.lit(1).alias("n")),
                F.struct(end.alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("n")))).alias("e"))
             .groupBy("resp_h", "resp_p", "e.at").agg(F.sum("e.step").alias("open"), F.sum("e.n").alias("n")))
    first_peak = F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak")
    return (running(steps, ["resp_h", "resp_p"], ["at"], sums=["open"]).groupBy("resp_h", "resp_p")
            .agg(F.sum("n").alias("n_conn"), first_peak)
            .select("resp_h", "resp_p", "n_conn", F.col("peak.open").alias("peak_open"),
                    F.timestamp_micros(-F.col("peak.before")).alias("peak_at")))


def access_after_failures(conn: DataFrame, window_hours: int = 24, min_failed: int = 3) -> DataFrame:
    """Completed TCP connections that repeated failures of the same source on the same host led up to.

    A success counts the failures, on any port, that started before it and at most
    ``window_hours`` before.  That is the number before the success less the number
    before the window, both from one running count, so no pair of rows is formed.
    """
    pair, same = ["orig_h", "resp_h"], ["uid", "ts", "orig_h", "resp_h", "resp_p"]
    tcp = conn.where(D.is_proto("tcp")).select(*same, "conn_state")
    failed = tcp.where(F.col("conn_state").isin(*FAILED_STATES)).select(*same).distinct().select(
        *pair, F.unix_micros("ts").alias("at"))
    # Only successes whose source also failed on that host can qualify.
    good = (tcp.where(F.col("conn_state") == "SF").select(*same).distinct()
            .join(failed.groupBy(*pair).count().where(F.col("count") >= min_failed).select(*pair), pair, "left_semi"))
    at, success = F.unix_micros("ts"), F.struct("uid", "ts", "resp_p").alias("success")
    # A failure at the same instant comes after the question, so it does not count.
    asked = good.select(*pair, success, F.explode(F.array(F.lit(0), F.lit(window_hours * 3600 * MICROS))).alias("back"),
                        at.alias("at")).withColumn("at", F.col("at") - F.col("back"))
    rows = (asked.select(*pair, "at", F.lit(0).alias("kind"), F.lit(0).alias("n"), F.lit(None).cast("long").alias("last"),
                         "success", "back")
            .unionByName(failed.select(*pair, "at", F.lit(1).alias("kind"), F.lit(1).alias("n"), F.col("at").alias("last"),
                                       F.lit(None).cast(asked.schema["success"].dataType).alias("success"),
                                       F.lit(None).cast("long").alias("back"))))
    counted = running(rows, pair, ["at", "kind"], sums=["n"], greatest=["last"]).where("kind = 0")
    return (counted.groupBy(*pair, "success")
            .agg(F.sum(F.when(F.col("back") == 0, F.col("n")).otherwise(-F.col("n"))).alias("n_failed"),
                 F.max("last").alias("last"))
            .where(F.col("n_failed") >= min_failed)
            .select("success.uid", "success.ts", "orig_h", "resp_h", "success.resp_p", "n_failed",
                    F.timestamp_micros("last").alias("last_failed_at")))


def service_outages(conn: DataFrame, min_failed: int = 3) -> DataFrame:
    """Times in which a server port answered nobody: since when, how long, and who noticed.

    An outage is all failed TCP attempts after one completed connection and before the
    next, if there are at least ``min_failed``.  Failures at the very time of an answer, or
    before the first one, belong to none; repeated rows count once.  ``recovered_at`` is
    null while the port is still silent.  Each failure looks up the answer before it, and
    each outage the one after it, by running maxima, so a busy port spreads over many tasks.
    """
    port, none = ["resp_h", "resp_p"], F.lit(None).cast("long")
    tcp, at = conn.where(D.is_proto("tcp")), F.unix_micros("ts").alias("at")
    answers = tcp.where("conn_state = 'SF'").select(*port, at).distinct()
    failed = (tcp.where(F.col("conn_state").isin(*FAILED_STATES)).select("uid", "ts", "orig_h", *port).distinct()
              .select(*port, at, "orig_h"))
    rows = failed.withColumn("answer", none).unionByName(
        answers.select(*port, "at", F.lit(None).cast("string").alias("orig_h"), F.col("at").alias("answer")))
    # An answer at the time of a failure comes first, so that the failure sees it.
    outages = (running(rows.withColumn("kind", F.col("orig_h").isNotNull()), port, ["at", "kind"], greatest=["answer"])
               .where("kind AND answer < at").groupBy(*port, "answer")
               .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n_failed"),
                    F.count_distinct("orig_h").alias("n_sources"))
               .where(F.col("n_failed") >= min_failed))
    # Backwards in time, the greatest negated answer before an outage's last failure is the next answer.
    found = F.struct("answer", "first", "last", "n_failed", "n_sources")
    asked = outages.select(*port, (-F.col("last")).alias("at"), found.alias("outage"), none.alias("next"))
    later = answers.join(outages.select(*port).distinct(), port, "left_semi").select(
        *port, (-F.col("at")).alias("at"), F.lit(None).cast(asked.schema["outage"].dataType).alias("outage"),
        (-F.col("at")).alias("next"))
    moment = lambda micros, name: F.timestamp_micros(micros).alias(name)
    return (running(asked.unionByName(later), port, ["at"], greatest=["next"]).where("outage IS NOT NULL")
            .select(*port, moment("outage.answer", "last_answer_at"), moment("outage.first", "first_failed_at"),
                    moment("outage.last", "last_failed_at"), moment(-F.col("next"), "recovered_at"),
                    "outage.n_failed", "outage.n_sources"))


def _conn(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_conn_log(spark, data_dir)


def server_peak_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most TCP connections that each server port held open at once."""
    return server_peak_load(_conn(spark, data_dir))


def access_after_failures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed connections after three or more failures within a day."""
    return access_after_failures(_conn(spark, data_dir))


def service_outages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each server port stopped answering, for how long, and how many clients noticed."""
    return service_outages(_conn(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests.

SERVER_PEAK_LOAD_SQL = """
WITH c AS (
  SELECT DISTINCT uid, ts, duration, resp_h, resp_p FROM conn_log WHERE proto = 'tcp' AND duration > 0
), e AS (
  SELECT resp_h, resp_p, epoch_us(ts) AS t, 1 AS step FROM c
  UNION ALL SELECT resp_h, resp_p, epoch_us(ts) + CAST(duration * 1000000 AS BIGINT), -1 FROM c
), s AS (SELECT resp_h, resp_p, t, sum(step) AS change, count(*) FILTER (WHERE step > 0) AS n FROM e GROUP BY ALL
), o AS (SELECT *, sum(change) OVER (PARTITION BY resp_h, resp_p ORDER BY t) AS held FROM s)
SELECT resp_h, resp_p, CAST(sum(n) AS BIGINT) AS n_conn, CAST(max(held) AS BIGINT) AS peak_open,
       make_timestamptz(arg_max(t, (held, -t))) AS peak_at
FROM o GROUP BY resp_h, resp_p
"""

ACCESS_AFTER_FAILURES_SQL = """
WITH t AS (
  SELECT DISTINCT uid, ts, orig_h, resp_h, resp_p, conn_state = 'SF' AS ok FROM conn_log
  WHERE proto = 'tcp' AND conn_state IN ('SF', 'S0', 'REJ')
)
SELECT s.uid, s.ts, s.orig_h, s.resp_h, s.resp_p, count(*) AS n_failed, max(f.ts) AS last_failed_at
FROM t s JOIN t f ON s.orig_h = f.orig_h AND s.resp_h = f.resp_h AND f.ts < s.ts AND f.ts >= s.ts - INTERVAL 24 HOUR
WHERE s.ok AND NOT f.ok GROUP BY ALL HAVING count(*) >= 3
"""

SERVICE_OUTAGES_SQL = """
WITH f AS (
  SELECT DISTINCT uid, ts, orig_h, resp_h, resp_p FROM conn_log WHERE proto = 'tcp' AND conn_state IN ('S0', 'REJ')
), a AS (
  SELECT *, lead(ts) OVER (PARTITION BY resp_h, resp_p ORDER BY ts) AS next
  FROM (SELECT DISTINCT resp_h, resp_p, ts FROM conn_log WHERE proto = 'tcp' AND conn_state = 'SF')
)
SELECT a.resp_h, a.resp_p, a.ts AS last_answer_at, min(f.ts) AS first_failed_at, max(f.ts) AS last_failed_at,
       a.next AS recovered_at, count(*) AS n_failed, count(DISTINCT f.orig_h) AS n_sources
FROM a JOIN f ON a.resp_h = f.resp_h AND a.resp_p = f.resp_p AND f.ts > a.ts AND (a.next IS NULL OR f.ts < a.next)
GROUP BY a.resp_h, a.resp_p, a.ts, a.next HAVING count(*) >= 3
"""
