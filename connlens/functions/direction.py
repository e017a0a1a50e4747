"""Protocol and direction predicates relative to the monitored host.

Matching is exact text equality: ``TCP`` is not ``tcp``, and ``192.168.0.5``
is not ``192.168.0.50``.  A self-connection (both ends local) is incoming
and outgoing at once, so directions are independent predicates, not one
CASE column; ``direction_tags`` expresses the multi-membership as an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_proto(proto: str = "tcp") -> Column:
    return F.col("proto") == F.lit(proto)


def is_incoming(local_ip: str) -> Column:
    return F.col("resp_h") == F.lit(local_ip)


def is_outgoing(local_ip: str) -> Column:
    return F.col("orig_h") == F.lit(local_ip)


def is_other(local_ip: str) -> Column:
    return (F.col("orig_h") != F.lit(local_ip)) & (F.col("resp_h") != F.lit(local_ip))


def is_self(local_ip: str) -> Column:
    return is_incoming(local_ip) & is_outgoing(local_ip)


def filter_protocol(conn: DataFrame, proto: str = "tcp") -> DataFrame:
    return conn.where(is_proto(proto))


def filter_incoming(conn: DataFrame, local_ip: str) -> DataFrame:
    return conn.where(is_incoming(local_ip))


def filter_outgoing(conn: DataFrame, local_ip: str) -> DataFrame:
    return conn.where(is_outgoing(local_ip))


def filter_others(conn: DataFrame, local_ip: str) -> DataFrame:
    return conn.where(is_other(local_ip))


def direction_tags(local_ip: str) -> Column:
    """Array of the directions a row belongs to: incoming/outgoing/others.

    A self-connection yields both ``incoming`` and ``outgoing``; explode the
    array to count it in each.
    """
    return F.filter(
        F.array(
            F.when(is_incoming(local_ip), F.lit("incoming")),
            F.when(is_outgoing(local_ip), F.lit("outgoing")),
            F.when(is_other(local_ip), F.lit("others")),
        ),
        lambda x: x.isNotNull(),
    )


def has_ipv6_endpoint() -> Column:
    return F.col("orig_h").contains(":") | F.col("resp_h").contains(":")


def project_endpoints(conn: DataFrame) -> DataFrame:
    """The columns the connection lists show: time, both ends, protocol."""
    return conn.select("ts", "orig_h", "orig_p", "resp_h", "resp_p", "proto")
