"""Ordering, top-k and row numbering.

Top-k never sorts the whole input: rows are cut to the first ``n`` before they
are numbered, whatever ``n`` is, so the numbering runs over those few only.  Orderings always end in enough tie-breakers that fully tied rows
are equal in every output column, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Parts that each group is cut in before its first rows are chosen.
CUTS = 64


def _order(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, order: Sequence, row_col: str = "row_no",
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based position (ties get different numbers, unlike rank)."""
    w = Window.orderBy(*_order(order))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*_order(order))
    return df.withColumn(row_col, F.row_number().over(w).cast("bigint"))


def top_n(df: DataFrame, order: Sequence, n: int, row_col: str = "row_no",
          partition_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows by ``order`` (per group), numbered from 1.

    Ties at the boundary are cut by the full order.  Without groups this is a
    sort with a limit, which ships at most ``n`` rows of each task.  Groups are
    first cut to ``n`` rows in each of ``CUTS`` parts, chosen by a hash of the row,
    so that a group with most of the rows is cut by many tasks.
    """
    if not partition_by:
        return number_rows(df.orderBy(*_order(order)).limit(n), order, row_col)
    part = F.pmod(F.xxhash64(*[c for c in df.columns if c not in partition_by]), F.lit(CUTS))
    cut = (number_rows(df.withColumn("_part", part), order, "_cut", [*partition_by, "_part"])
           .where(F.col("_cut") <= n).drop("_part", "_cut"))
    return number_rows(cut, order, row_col, partition_by).where(F.col(row_col) <= F.lit(n))


def newest_first(*tie_breakers: str) -> list[Column]:
    """ts descending, then the given columns ascending."""
    return [F.col("ts").desc()] + [F.col(c).asc() for c in tie_breakers]


def by_count_then_key(count_col: str, key_col: str) -> list[Column]:
    """Count descending, then key ascending (code point / numeric order)."""
    return [F.col(count_col).desc(), F.col(key_col).asc()]


def global_positions(df: DataFrame, order: Sequence, pos_col: str = "pos") -> DataFrame:
    """Number every row 1..N by ``order`` without funnelling rows into one task.

    An unpartitioned ``row_number`` window would move the whole table into a
    single partition.  Instead the rows are range-partitioned and sorted
    (a distributed sort), each row takes its index inside its partition, and
    the partition offsets come from per-partition counts (one small row per
    partition, so broadcasting them has a proven bound).  The sorted rows are
    checkpointed to the session's checkpoint folder first, so both passes see
    the same partitioning and a lost executor recomputes nothing upstream.
    """
    sorted_rows = (df.orderBy(*_order(order))
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    first_id = sorted_rows.groupBy("_pid").agg(F.min("_mid").alias("_first"),
                                               F.count(F.lit(1)).alias("_cnt"))
    offsets = first_id.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (sorted_rows.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
            .withColumn(pos_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
                        .cast("bigint"))
            .drop("_pid", "_mid", "_first", "_offset"))


def sort_newest_first(conn: DataFrame) -> DataFrame:
    """Rows by time descending, ties by uid then endpoints."""
    return conn.orderBy(*newest_first("uid", "orig_h", "orig_p", "resp_h", "resp_p"))


def sort_oldest_first(core: DataFrame) -> DataFrame:
    """Rows by numeric time ascending, ties by the remaining columns."""
    rest = [c for c in core.columns if c != "ts"]
    return core.orderBy(F.col("ts").asc(), *[F.col(c).asc() for c in rest])


def sort_by_count(counts: DataFrame, key: str, count_col: str = "n_conn") -> DataFrame:
    """Counts descending, then key ascending."""
    return counts.orderBy(*by_count_then_key(count_col, key))


def latest_n(conn: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` rows of ``sort_newest_first`` (top-k, no full sort)."""
    return sort_newest_first(conn).limit(n)


def top_k(counts: DataFrame, key: str, k: int = 10, count_col: str = "n_conn") -> DataFrame:
    """The first ``k`` rows of ``sort_by_count``; boundary ties cut by key."""
    return sort_by_count(counts, key, count_col).limit(k)
