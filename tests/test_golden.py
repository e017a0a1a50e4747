"""A hand-checkable log: ten connections whose every report result is known.

All addresses, ids and names are made up for this test.
"""

import pytest

from connlens.plans import reports
from connlens.sources import ingest
from connlens.sources.tables import CONN_LINES_SCHEMA

LOCAL = "192.168.0.50"

ROWS = [
    ("1436000000.123999", "C01", "203.0.113.7", "40001", LOCAL, "22", "tcp"),
    ("1436000001.000000", "C02", "203.0.113.7", "40002", LOCAL, "22", "tcp"),
    ("1436000001.000000", "C03", "203.0.113.9", "40003", LOCAL, "443", "tcp"),
    ("1436000002.500000", "C04", LOCAL, "50001", "198.51.100.4", "443", "tcp"),
    ("1436000003.000000", "C05", LOCAL, "50002", LOCAL, "8080", "tcp"),
    ("1436000004.000000", "C06", "192.168.0.5", "50003", "198.51.100.4", "80", "tcp"),
    ("1436000005.000000", "C07", LOCAL, "50004", "198.51.100.53", "53", "udp"),
    ("1436000006.000000", "C08", "2001:db8::1", "50005", "2001:db8::2", "443", "tcp"),
    ("1436000007.000000", "C09", "203.0.113.7", "40004", LOCAL, "22", "TCP"),
    ("1436000008.000000", "C10", "203.0.113.10", "40005", LOCAL, "80", "tcp"),
]


@pytest.fixture(scope="module")
def conn(spark):
    texts = ["#fields\tts\tuid"] + ["\t".join(r) for r in ROWS[:5]] + ["#open\t2015"] + \
        ["\t".join(r) for r in ROWS[5:]] + ["#close\t2015"]
    lines = spark.createDataFrame([(1, "/x/conn.log", i + 1, t) for i, t in enumerate(texts)],
                                  CONN_LINES_SCHEMA)
    return ingest.conn_ingest(lines).cache()


@pytest.fixture(scope="module")
def names(spark):
    # duplicate key on purpose; made-up names
    return spark.createDataFrame([("203.0.113.7", "b.example"), ("203.0.113.7", "a.example"),
                                  ("203.0.113.9", None)], "ip string, hostname string")


def uids(df, conn):
    keyed = df.join(conn.select("uid", "orig_p"), "orig_p")
    return [r["uid"] for r in keyed.orderBy("row_no").collect()]


def test_latest_lists(conn):
    assert uids(reports.latest_incoming(conn, LOCAL), conn) == ["C10", "C05", "C02", "C03", "C01"]
    assert uids(reports.latest_outgoing(conn, LOCAL), conn) == ["C05", "C04"]
    assert uids(reports.latest_others(conn, LOCAL), conn) == ["C08", "C06"]


def test_top_lists(conn, names):
    src = [(r.ip, r.hostname, r.n_conn) for r in
           reports.top_incoming_sources(conn, names, LOCAL).orderBy("row_no").collect()]
    assert src == [("203.0.113.7", "a.example", 2), (LOCAL, LOCAL, 1),
                   ("203.0.113.10", "203.0.113.10", 1), ("203.0.113.9", "203.0.113.9", 1)]
    dst = [(r.ip, r.n_conn) for r in
           reports.top_outgoing_destinations(conn, names, LOCAL).orderBy("row_no").collect()]
    assert dst == [(LOCAL, 1), ("198.51.100.4", 1)]
    inp = [(r.port, r.n_conn) for r in reports.top_incoming_ports(conn, LOCAL).orderBy("row_no").collect()]
    assert inp == [(22, 2), (80, 1), (443, 1), (8080, 1)]
    outp = [(r.port, r.n_conn) for r in reports.top_outgoing_ports(conn, LOCAL).orderBy("row_no").collect()]
    assert outp == [(443, 1), (8080, 1)]


def test_time_forms(spark, conn):
    from pyspark.sql import functions as F

    from connlens.functions.timefmt import iso_millis, time_label

    r = conn.where(F.col("uid") == "C01").select(time_label("ts").alias("l"),
                                                  iso_millis("ts").alias("i")).first()
    assert (r.l, r.i) == ("08:53:20.123 07/04", "2015-07-04T08:53:20.123Z")


def test_direction_invariant(conn):
    from connlens.plans.quality import direction_counts

    r = direction_counts(conn.withColumn("sensor", conn.uid.substr(1, 1)), LOCAL).first()
    assert (r.n_incoming, r.n_outgoing, r.n_others, r.n_self, r.n_tcp) == (5, 2, 2, 1, 8)
    assert r.n_incoming + r.n_outgoing + r.n_others - r.n_self == r.n_tcp


def test_seven_panel_report(conn, names):
    report = reports.seven_panel_report(
        conn.where("proto = 'tcp'").select("ts", "uid", *reports.ENDPOINT_COLUMNS), names, LOCAL,
        "2015-07-04 09:00:00")
    panels = {r.panel: r.n for r in report.groupBy("panel").count().withColumnRenamed("count", "n").collect()}
    assert panels == {"latest_incoming": 5, "latest_outgoing": 2, "latest_others": 2,
                      "top_incoming_sources": 4, "top_outgoing_destinations": 2,
                      "top_incoming_ports": 4, "top_outgoing_ports": 2}
    assert {r.generated_at for r in report.collect()} == {"2015/07/04 09:00:00"}
