"""Host-name lookup: reduce the lookup to one name per address and join it.

The lookup may repeat addresses with different spellings and hold NULL
names.  It is first reduced to the smallest non-null name per exact address,
so a join can never multiply rows; an address with no name shows itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def host_name_map(host_names: DataFrame) -> DataFrame:
    """One row per address with a non-null name: ip, hostname, n_names.

    ``hostname`` is the smallest name by code point, unchanged (case,
    padding and trailing dots kept); ``n_names`` counts distinct names.
    Partial aggregation collapses repeated rows before the shuffle.
    """
    return (host_names
            .where(F.col("hostname").isNotNull())
            .groupBy("ip")
            .agg(F.min("hostname").alias("hostname"),
                 F.count_distinct("hostname").alias("n_names")))


def hostname_conflicts(host_names: DataFrame) -> DataFrame:
    """Addresses with two or more distinct names: ip, n_names, names (sorted)."""
    return (host_names
            .where(F.col("hostname").isNotNull())
            .groupBy("ip")
            .agg(F.array_sort(F.collect_set("hostname")).alias("names"))
            .withColumn("n_names", F.size("names").cast("bigint"))
            .where(F.col("n_names") >= 2)
            .select("ip", "n_names", "names"))


def name_small_set(df: DataFrame, host_names: DataFrame, ip_col: str = "ip",
                   out_col: str = "hostname", broadcast: bool = True) -> DataFrame:
    """Add a display name to a small result (e.g. a top-k list).

    The lookup is first semi-joined to the result's addresses, then reduced
    to one name per address, so only the names needed are aggregated.  With
    ``broadcast=True`` the caller guarantees ``df`` has a fixed bound (a
    single top-k list), so both small sides are broadcast.  For results whose
    size grows with a dimension (top-k per sensor), pass ``broadcast=False``
    and adaptive execution picks broadcast or shuffle from measured sizes.
    """
    hint = F.broadcast if broadcast else (lambda d: d)
    keys = df.select(F.col(ip_col).alias("ip")).distinct()
    names = (host_names.join(hint(keys), "ip", "left_semi")
             .where(F.col("hostname").isNotNull())
             .groupBy("ip").agg(F.min("hostname").alias("_name")))
    return (df.join(hint(names), df[ip_col] == names["ip"], "left")
            .withColumn(out_col, F.coalesce(F.col("_name"), df[ip_col]))
            .drop("_name")
            .drop(names["ip"]))


def _reduced_names(host_names: DataFrame) -> DataFrame:
    return (host_names.where(F.col("hostname").isNotNull())
            .groupBy("ip").agg(F.min("hostname").alias("hostname")))


def enrich_hostname(df: DataFrame, host_names: DataFrame, ip_col: str = "ip",
                    out_col: str = "hostname") -> DataFrame:
    """Add a display name for ``ip_col`` to any table (the address if unnamed).

    The lookup is reduced to one row per address, so the row count is unchanged.
    Adaptive execution broadcasts it if it is small, and else splits hot addresses.
    """
    names = _reduced_names(host_names).select(
        F.col("ip").alias("_n_ip"), F.col("hostname").alias("_n_name"))
    return (df.join(names, df[ip_col] == names["_n_ip"], "left")
            .withColumn(out_col, F.coalesce("_n_name", ip_col))
            .drop("_n_ip", "_n_name"))


def enrich_both_ends(conn: DataFrame, host_names: DataFrame) -> DataFrame:
    """Every connection row plus orig_name and resp_name (address if unnamed).

    The reduced lookup has one row per address, so the left joins keep the
    row count.  Adaptive execution broadcasts it if it is small, and else splits
    the partitions of hot addresses (a scanning source can hold a large share of
    all rows).
    """
    names = _reduced_names(host_names)
    o = names.select(F.col("ip").alias("_o_ip"), F.col("hostname").alias("_o_name"))
    r = names.select(F.col("ip").alias("_r_ip"), F.col("hostname").alias("_r_name"))
    out = (conn.join(o, conn["orig_h"] == o["_o_ip"], "left")
           .join(r, F.col("resp_h") == r["_r_ip"], "left"))
    return (out.withColumn("orig_name", F.coalesce("_o_name", "orig_h"))
            .withColumn("resp_name", F.coalesce("_r_name", "resp_h"))
            .drop("_o_ip", "_o_name", "_r_ip", "_r_name"))


def unresolved(df: DataFrame, host_names: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Rows of ``df`` whose address has no non-null name in the lookup."""
    named = host_names.where(F.col("hostname").isNotNull()).select(
        F.col("ip").alias("_named_ip"))
    return df.join(named, df[ip_col] == named["_named_ip"], "left_anti")
