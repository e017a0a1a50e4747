"""Host graphs built from TCP connections: components, reachability, importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.config import LOCAL_IP
from connlens.functions import direction as D
from connlens.operators import graph
from connlens.session import prepare_session
from connlens.sources.tables import read_conn_log


def _completed_tcp(conn: DataFrame) -> DataFrame:
    return conn.where(D.is_proto("tcp") & (F.col("conn_state") == F.lit("SF")))


def host_components(conn: DataFrame) -> DataFrame:
    """Every host linked by completed TCP connections, with its component.

    ``component`` is the smallest address of the component by code point and
    ``component_size`` its number of addresses.
    """
    pairs = _completed_tcp(conn).select(F.col("orig_h").alias("src"),
                                        F.col("resp_h").alias("dst")).distinct()
    vertices = (pairs.select(F.col("src").alias("v"))
                .unionByName(pairs.select(F.col("dst").alias("v"))).distinct())
    labels = graph.connected_components(vertices, graph.undirected_edges(pairs))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("v").alias("ip"), F.col("label").alias("component"), "component_size"))


def reachable_from_local(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    """Hosts reachable from ``local_ip`` over completed TCP connections, fewest hops."""
    edges = (_completed_tcp(conn).select(F.col("orig_h").alias("src"),
                                         F.col("resp_h").alias("dst")).distinct())
    return graph.shortest_hops(local_ip, edges).select(F.col("v").alias("ip"),
                                                       F.col("hops").cast("int"))


def compromise_spread(conn: DataFrame, local_ip: str = LOCAL_IP) -> DataFrame:
    """Hosts that an infection of ``local_ip`` could have reached, when first, and from which host.

    It passes from originator to responder with every completed TCP connection that
    starts after the originator was infected.  ``local_ip`` has neither time nor origin.
    """
    edges = _completed_tcp(conn).select(F.col("orig_h").alias("src"), F.col("resp_h").alias("dst"),
                                        F.col("ts").alias("at"))
    return graph.earliest_arrivals(local_ip, edges).select(
        F.col("v").alias("ip"), F.col("at").alias("infected_at"), F.col("via").alias("from_ip"))


def host_rank(conn: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every host in the TCP connection graph (ranks sum to 1)."""
    tcp = conn.where(D.is_proto("tcp")).select("orig_h", "resp_h")
    vertices = (tcp.select(F.col("orig_h").alias("v"))
                .unionByName(tcp.select(F.col("resp_h").alias("v"))).distinct())
    edges = (tcp.where(F.col("orig_h") != F.col("resp_h"))
             .select(F.col("orig_h").alias("src"), F.col("resp_h").alias("dst")).distinct())
    return graph.pagerank(vertices, edges, damping).select(F.col("v").alias("ip"), "rank")


def _conn(spark, data_dir):
    prepare_session(spark)
    return read_conn_log(spark, data_dir)


def host_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host linked by completed TCP connections, with its component."""
    return host_components(_conn(spark, data_dir))


def reachable_from_local_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts reachable from ``local_ip`` over completed TCP connections, fewest hops."""
    return reachable_from_local(_conn(spark, data_dir))


def compromise_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that an infection of the monitored host could have reached, and when."""
    return compromise_spread(_conn(spark, data_dir))


def host_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every host in the TCP connection graph (ranks sum to 1)."""
    return host_rank(_conn(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests.

HOST_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT orig_h AS a, resp_h AS b FROM conn_log WHERE proto = 'tcp' AND conn_state = 'SF'
  UNION SELECT DISTINCT resp_h, orig_h FROM conn_log WHERE proto = 'tcp' AND conn_state = 'SF'
), r(v, w) AS (
  SELECT a, a FROM e UNION SELECT a, b FROM e
  UNION SELECT r.v, e.b FROM r JOIN e ON r.w = e.a
), c AS (SELECT v AS ip, min(w) AS component FROM r GROUP BY v)
SELECT ip, component, count(*) OVER (PARTITION BY component) AS component_size FROM c
"""

REACHABLE_FROM_LOCAL_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT orig_h AS a, resp_h AS b FROM conn_log WHERE proto = 'tcp' AND conn_state = 'SF'
), r(ip, hops) AS (
  SELECT '192.168.0.50', 0
  UNION SELECT e.b, r.hops + 1 FROM r JOIN e ON r.ip = e.a WHERE r.hops < 64
)
SELECT ip, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY ip
"""
