"""Daily traffic accounts of every address, kept up to date batch by batch.

A connection may be shipped several times, and another copy may replace the one that was
counted.  A merge therefore books differences: it takes back what the earlier copy of a
connection added and adds what the new one says.  Copies have a total order, so batches may
come in any order, and merging one again books nothing.

The table is a log of merges.  Each appends the copies that it made count, with those that
they replaced, and then its bookings; only merges whose bookings are complete are ever read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.config import LOCAL_IP
from connlens.functions.timefmt import utc_day
from connlens.session import fresh_folder, prepare_session, stored
from connlens.sources.tables import read_conn_log
from connlens.streaming.state import BatchLog, finished_batches

#: The copy with the greatest values counts, compared in this order; NULL is lowest.
COPY_ORDER = ("log_file", "ts", "orig_h", "resp_h", "orig_bytes", "resp_bytes")
_COPY = ("struct<log_file: string, ts: timestamp, orig_h: string, resp_h: string, "
         "orig_bytes: bigint, resp_bytes: bigint>")
BOOKINGS = "day date, ip string, n_conn bigint, sent bigint, received bigint"

#: Microseconds in a slot of the bandwidth timeline: five minutes.
SLOT = 300 * 1_000_000

#: Batches in which the stored table is merged.
BATCHES = 4


def _bookings(changed: DataFrame) -> DataFrame:
    """What each ``copy`` adds to the accounts of its two ends, and what the ``old`` one takes back."""
    sign, c = F.col("sign"), lambda name: F.col(f"copy.{name}")
    out, back = (F.coalesce(c(name), F.lit(0)) for name in ("orig_bytes", "resp_bytes"))

    def entry(ip, sent, received):
        return F.struct(ip.alias("ip"), sign.alias("n_conn"), (sent * sign).alias("sent"),
                        (received * sign).alias("received"))

    ends = F.when(c("orig_h") == c("resp_h"), F.array(entry(c("orig_h"), out + back, out + back))).otherwise(
        F.array(entry(c("orig_h"), out, back), entry(c("resp_h"), back, out)))
    return (changed.selectExpr("stack(2, copy, 1, old, -1) AS (copy, sign)").where("copy IS NOT NULL")
            .select(utc_day(c("ts")).alias("day"), F.explode(ends).alias("e")).select("day", "e.*"))


def merge_accounts(spark: SparkSession, root: str, batch: DataFrame) -> None:
    """Book a batch of connection records into the accounts under ``root``.

    A merge that was cut off leaves nothing behind that counts: run it again.  Merges into
    one table must not overlap in time.
    """
    done = finished_batches(spark, f"{root}/bookings")
    copies = BatchLog(spark, f"{root}/copies", f"uid string, copy {_COPY}, old {_COPY}")
    incoming = stored(batch.groupBy("uid").agg(F.max(F.struct(*COPY_ORDER)).alias("copy")), "incoming")
    known = (copies.read(only=done).select("uid", "copy").join(incoming.select("uid"), "uid", "left_semi")
             .groupBy("uid").agg(F.max("copy").alias("old")))
    # A new copy counts if it is greater than the known one; equal copies change nothing.
    changed = incoming.join(known, "uid", "left").where("old IS NULL OR copy > old")
    number = max(done, default=-1) + 1
    copies.write(number, changed)
    BatchLog(spark, f"{root}/bookings", BOOKINGS).write(number, _summed(_bookings(copies.read(only=[number]))))


def _summed(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("day", "ip").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_conn", "sent", "received")])


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One row per UTC day and address with counted connections: n_conn, sent and received bytes."""
    return _summed(BatchLog(spark, f"{root}/bookings", BOOKINGS).read()).where("n_conn > 0")


def bandwidth_timeline(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    """Bytes that one host received and sent in every five minutes, to size its link.

    Each connection counts once, by the copy that the accounts count (then the longest), and
    its bytes spread evenly over the time it was open; without a duration all fall at its
    start.  Slots between the first and the last with a connection are never missing.
    """
    copy = F.max(F.struct(*COPY_ORDER, "duration")).alias("copy")
    is_orig, is_resp = F.col("orig_h") == local_ip, F.col("resp_h") == local_ip
    side = lambda here, name: F.when(here, F.coalesce(name, F.lit(0))).otherwise(0)
    length = F.greatest(F.coalesce((F.col("duration") * 1_000_000).cast("long"), F.lit(0)), F.lit(1))
    slot = lambda micros: F.floor(micros / SLOT)
    spread = (conn.groupBy("uid").agg(copy).select("copy.*").where(is_orig | is_resp)
              .select(F.unix_micros("ts").alias("start"), length.alias("length"),
                      (side(is_orig, "resp_bytes") + side(is_resp, "orig_bytes")).alias("received"),
                      (side(is_orig, "orig_bytes") + side(is_resp, "resp_bytes")).alias("sent"))
              .withColumn("slot", F.explode(F.sequence(slot(F.col("start")), slot(F.col("start") + F.col("length") - 1)))))
    inside = (F.least(F.col("start") + F.col("length"), (F.col("slot") + 1) * SLOT)
              - F.greatest("start", F.col("slot") * SLOT)) / F.col("length")
    busy = stored(spread.groupBy("slot").agg(*[F.sum(F.col(c) * inside).alias(c) for c in ("received", "sent")]), "slots")
    every = (busy.agg(F.min("slot").alias("first"), F.max("slot").alias("last")).where("first IS NOT NULL")
             .select(F.explode(F.sequence("first", "last")).alias("slot")))
    return every.join(busy, "slot", "left").select(
        F.timestamp_micros(F.col("slot") * SLOT).alias("slot_start"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("received", "sent")])


def bandwidth_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that the monitored host received and sent in every five minutes."""
    prepare_session(spark)
    return bandwidth_timeline(read_conn_log(spark, data_dir))


def traffic_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of all connection records, merged in batches of whole log files."""
    prepare_session(spark)
    conn, root = read_conn_log(spark, data_dir), fresh_folder(spark, "accounts")
    for number in range(BATCHES):
        merge_accounts(spark, root, conn.where(F.pmod(F.xxhash64("log_file"), F.lit(BATCHES)) == number))
    return read_accounts(spark, root)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests.

TRAFFIC_ACCOUNTS_SQL = """
WITH c AS (
  SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(orig_bytes, 0) AS o, coalesce(resp_bytes, 0) AS r
  FROM conn_log
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY log_file DESC, ts DESC, orig_h DESC, resp_h DESC,
                             orig_bytes DESC NULLS LAST, resp_bytes DESC NULLS LAST) = 1
), e AS (
  SELECT day, orig_h AS ip, o AS sent, r AS received FROM c WHERE orig_h <> resp_h
  UNION ALL SELECT day, resp_h, r, o FROM c WHERE orig_h <> resp_h
  UNION ALL SELECT day, orig_h, o + r, o + r FROM c WHERE orig_h = resp_h
)
SELECT day, ip, count(*) AS n_conn, CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(received) AS BIGINT) AS received
FROM e GROUP BY day, ip
"""

BANDWIDTH_TIMELINE_SQL = """
WITH c AS (
  SELECT *, epoch_us(ts) AS a, greatest(coalesce(CAST(duration * 1000000 AS BIGINT), 0), 1) AS n FROM conn_log
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY log_file DESC, ts DESC, orig_h DESC, resp_h DESC,
                             orig_bytes DESC NULLS LAST, resp_bytes DESC NULLS LAST, duration DESC NULLS LAST) = 1
), u AS (
  SELECT a, a + n AS b, n,
         CASE WHEN orig_h = '192.168.0.50' THEN coalesce(resp_bytes, 0) ELSE 0 END
         + CASE WHEN resp_h = '192.168.0.50' THEN coalesce(orig_bytes, 0) ELSE 0 END AS received,
         CASE WHEN orig_h = '192.168.0.50' THEN coalesce(orig_bytes, 0) ELSE 0 END
         + CASE WHEN resp_h = '192.168.0.50' THEN coalesce(resp_bytes, 0) ELSE 0 END AS sent
  FROM c WHERE '192.168.0.50' IN (orig_h, resp_h)
), s AS (
  SELECT unnest(generate_series(min(a) // 300000000, max(b - 1) // 300000000)) * 300000000 AS t FROM u
)
SELECT make_timestamptz(t) AS slot_start,
       coalesce(sum(received * ((least(b, t + 300000000) - greatest(a, t)) / n)), 0.0) AS received,
       coalesce(sum(sent * ((least(b, t + 300000000) - greatest(a, t)) / n)), 0.0) AS sent
FROM s LEFT JOIN u ON a < t + 300000000 AND b > t GROUP BY t
"""
