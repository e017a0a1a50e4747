"""Gap-based sessions and interval regularity without per-key sorts of raw rows.

A session ends when the next event comes more than ``gap`` after the
previous one.  Cut time into buckets exactly ``gap`` wide: two events in one
bucket are less than ``gap`` apart, so a bucket never splits a session, and
only consecutive non-empty buckets can join (when the first event of one is
within ``gap`` of the last event of the previous).  Events therefore reduce
to one summary row per (key, bucket) by an ordinary hash aggregation before
any ordering happens, and the per-key window runs over at most
``time span / gap`` rows, however many events a hot key holds.

Interval statistics (mean and spread of the gaps between consecutive
distinct times) use the same idea with a fixed bucket width: gaps inside a
bucket come from a window over that bucket only, and the gaps that cross
bucket boundaries from a window over bucket summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_US = 1_000_000


def session_buckets(events: DataFrame, keys: Sequence[str], gap_seconds: float,
                    detail_col: str | None = None, ts_col: str = "ts") -> DataFrame:
    """Summaries per (keys, bucket[, detail]): first/last time and row count.

    This is the mergeable state of a sessionization: summaries of the same
    grain can be combined by min/min/max/sum, in batch or across stream
    micro-batches.
    """
    width = int(round(gap_seconds * _US))
    grain = list(keys) + ["_bucket"] + ([detail_col] if detail_col else [])
    return (events.withColumn("_bucket", F.floor(F.unix_micros(ts_col) / F.lit(width)))
            .groupBy(*grain)
            .agg(F.min(ts_col).alias("_first"), F.max(ts_col).alias("_last"),
                 F.count(F.lit(1)).alias("_n")))


def sessions_from_buckets(buckets: DataFrame, keys: Sequence[str], gap_seconds: float,
                          detail_col: str | None = None,
                          detail_out: str = "n_details") -> DataFrame:
    """Sessions from bucket summaries: keys, session_start, session_end, n_conn.

    With ``detail_col`` the result also counts its distinct values per
    session (``detail_out``).
    """
    k = list(keys)
    width = int(round(gap_seconds * _US))
    per_bucket = (buckets.groupBy(*k, "_bucket")
                  .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                       F.sum("_n").alias("_n")))
    w = Window.partitionBy(*k).orderBy("_bucket")
    prev_last = F.lag("_last").over(w)
    opens = prev_last.isNull() | (F.unix_micros("_first") - F.unix_micros(prev_last) > F.lit(width))
    starts = F.max(F.when(F.col("_opens"), F.col("_first"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    mapped = (per_bucket.withColumn("_opens", opens)
              .withColumn("session_start", starts))
    sessions = (mapped.groupBy(*k, "session_start")
                .agg(F.max("_last").alias("session_end"),
                     F.sum("_n").cast("bigint").alias("n_conn")))
    if not detail_col:
        return sessions
    details = (buckets.select(*k, "_bucket", detail_col)
               .join(mapped.select(*k, "_bucket", "session_start"), k + ["_bucket"])
               .groupBy(*k, "session_start")
               .agg(F.count_distinct(detail_col).alias(detail_out)))
    return sessions.join(details, k + ["session_start"], "left")


def sessionize(events: DataFrame, keys: Sequence[str], gap_seconds: float,
               detail_col: str | None = None, detail_out: str = "n_details",
               ts_col: str = "ts") -> DataFrame:
    """Split each key's events into sessions separated by more than ``gap``.

    A gap of exactly ``gap_seconds`` stays inside the session; repeated
    events fall in the same session.
    """
    buckets = session_buckets(events, keys, gap_seconds, detail_col, ts_col)
    if detail_col:
        # both the session bounds and the distinct details read the summary:
        # materialise it once (it is far smaller than the events) instead of
        # aggregating the events twice
        buckets = buckets.checkpoint(eager=True)
    return sessions_from_buckets(buckets, keys, gap_seconds, detail_col, detail_out)


def interval_regularity(events: DataFrame, keys: Sequence[str], ts_col: str = "ts",
                        bucket_seconds: float = 300.0) -> DataFrame:
    """Per key over its distinct times: n, mean gap (s) and gap CV.

    ``gap_cv`` is the population standard deviation of the gaps divided by
    their mean; keys with fewer than two distinct times get NULL statistics.
    The within-bucket window holds at most ``bucket_seconds`` of one key's
    traffic, so even a key that bursts is split over many tasks; the
    cross-bucket window holds one row per non-empty bucket of a key.
    """
    k = list(keys)
    width = int(round(bucket_seconds * _US))
    times = (events.select(*k, F.unix_micros(ts_col).alias("_us")).distinct()
             .withColumn("_bucket", F.floor(F.col("_us") / F.lit(width))))
    wi = Window.partitionBy(*k, "_bucket").orderBy("_us")
    inner_gap = (F.col("_us") - F.lag("_us").over(wi)) / F.lit(float(_US))
    per_bucket = (times.withColumn("_g", inner_gap)
                  .groupBy(*k, "_bucket")
                  .agg(F.min("_us").alias("_lo"), F.max("_us").alias("_hi"),
                       F.count(F.lit(1)).alias("_n"),
                       F.coalesce(F.sum(F.col("_g") * F.col("_g")), F.lit(0.0)).alias("_g2")))
    wb = Window.partitionBy(*k).orderBy("_bucket")
    cross = (F.col("_lo") - F.lag("_hi").over(wb)) / F.lit(float(_US))
    per_key = (per_bucket.withColumn("_x", cross)
               .groupBy(*k)
               .agg(F.sum("_n").alias("n_conn"), F.min("_lo").alias("_lo"),
                    F.max("_hi").alias("_hi"),
                    (F.sum("_g2") + F.coalesce(F.sum(F.col("_x") * F.col("_x")), F.lit(0.0)))
                    .alias("_g2")))
    n_gaps = F.col("n_conn") - F.lit(1)
    mean = (F.col("_hi") - F.col("_lo")) / F.lit(float(_US)) / n_gaps
    var = F.col("_g2") / n_gaps - F.col("mean_gap_s") * F.col("mean_gap_s")
    return (per_key.withColumn("mean_gap_s", F.when(n_gaps > 0, mean))
            .withColumn("gap_cv", F.sqrt(F.greatest(var, F.lit(0.0))) / F.col("mean_gap_s"))
            .select(*k, F.col("n_conn").cast("bigint").alias("n_conn"), "mean_gap_s", "gap_cv"))
