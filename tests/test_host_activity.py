"""Infection paths, open connections, access after failures, accounts and pseudonyms on small made-up rows."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from connlens.functions.pseudonyms import pseudonym
from connlens.operators import graph
from connlens.plans import accounts, exposure, graphs, quality
from connlens.session import fresh_folder
from connlens.streaming.state import BatchLog

T0 = dt.datetime(2026, 10, 5, 23, 50, tzinfo=dt.timezone.utc)
LOCAL = "192.168.0.50"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def seconds(moment):
    return round((moment.replace(tzinfo=dt.timezone.utc) - T0).total_seconds())


@pytest.fixture(autouse=True)
def utc(monkeypatch):
    import time

    monkeypatch.setenv("TZ", "UTC")
    time.tzset()


def simulated_spread(edges):
    """Let time pass: all edges of an instant see who was infected before it."""
    infected = {LOCAL: (None, None)}
    for t, group in itertools.groupby(sorted(edges, key=lambda e: e[2]), key=lambda e: e[2]):
        new = defaultdict(list)
        for src, dst, _ in group:
            if src in infected and dst not in infected:
                new[dst].append(src)
        infected |= {dst: (t, min(sources)) for dst, sources in new.items()}
    return infected


@pytest.mark.parametrize("kind", ["random", "chain"])
def test_spread_equals_simulation(spark, kind):
    rng = random.Random(4)
    if kind == "random":  # few instants, so many ties
        hosts = [LOCAL] + [f"h{k}" for k in range(60)]
        edges = [(rng.choice(hosts), rng.choice(hosts), rng.randrange(25)) for _ in range(150)]
        edges += edges[:20]
    else:
        edges = [(LOCAL if k == 0 else f"c{k}", f"c{k + 1}", k) for k in range(30)] + [("c7", "late", 3), (LOCAL, "c30", 40)]
    rows = spark.createDataFrame([(a, b, at(t), "tcp", "SF") for a, b, t in edges] + [(LOCAL, "no", at(0), "tcp", "S0")],
                                 "orig_h string, resp_h string, ts timestamp, proto string, conn_state string")
    got = {r.ip: (None if r.infected_at is None else seconds(r.infected_at), r.from_ip)
           for r in graphs.compromise_spread(rows).collect()}
    assert got == simulated_spread(edges)


def test_peak_of_touching_and_long_connections(spark):
    rows = [("a", 0, "10"), ("a", 0, "10"), ("b", 10, "5"), ("c", 12, "100000"), ("d", 1000, "0.5"), ("e", 90000, "20"),
            ("f", 90001, "1"), ("g", 90002, "1"), ("h", 5, None), ("i", 5, "0")]
    conn = spark.createDataFrame([(u, at(t), "s", 80, "tcp", d and Decimal(d)) for u, t, d in rows],
                                 "uid string, ts timestamp, resp_h string, resp_p int, proto string, duration decimal(18,6)")
    (row,) = exposure.server_peak_load(conn).collect()
    assert (row.n_conn, row.peak_open, seconds(row.peak_at)) == (7, 3, 90001)


def test_failures_count_for_a_whole_day_and_not_at_the_same_time(spark):
    day = 86400
    rows = [("f", t, "REJ") for t in (0, 5, 5, 9, 10)] + [("s1", 10, "SF"), ("s2", day, "SF"), ("s3", day + 1, "SF"),
                                                          ("s4", day + 6, "SF"), ("s4", day + 6, "SF")]
    rows = [(f"{u}{k}" if u == "f" and k != 2 else "f1" if u == "f" else u, t, c) for k, (u, t, c) in enumerate(rows)]
    conn = spark.createDataFrame([(u, at(t), "a", "b", 22, "tcp", c) for u, t, c in rows],
                                 "uid string, ts timestamp, orig_h string, resp_h string, resp_p int, proto string, conn_state string")
    got = {r.uid: (r.n_failed, seconds(r.last_failed_at)) for r in exposure.access_after_failures(conn).collect()}
    assert got == {"s1": (3, 9), "s2": (4, 10), "s3": (3, 10)}


def account_rows(spark, rows):
    return spark.createDataFrame(rows, "uid string, log_file string, ts timestamp, orig_h string, resp_h string, "
                                 "orig_bytes bigint, resp_bytes bigint")


def test_accounts_take_back_what_a_replaced_copy_added(spark, monkeypatch):
    first = account_rows(spark, [("u1", "a.log", at(0), "x", "y", 10, 1), ("u2", "a.log", at(900), "x", "x", 5, None)])
    second = account_rows(spark, [("u1", "a.log.1", at(900), "x", "z", 20, 2), ("u1", "a.log", at(5000), "q", "y", 9, 9)])
    want = {("2026-10-06", "x", 2, 25, 7), ("2026-10-06", "z", 1, 2, 20)}
    for order in ([first, second, first], [second, first, second]):
        root = fresh_folder(spark, "accounts")
        for batch in order:
            accounts.merge_accounts(spark, root, batch)
        assert {(str(r.day), *r[1:]) for r in accounts.read_accounts(spark, root).collect()} == want

    # A merge is cut off between its two tables; nothing of it counts until it is repeated.
    root, write = fresh_folder(spark, "accounts"), BatchLog.write
    accounts.merge_accounts(spark, root, first)
    before = accounts.read_accounts(spark, root).collect()

    def cut_off(log, number, rows):
        if log.root.endswith("bookings"):
            raise OSError("the machine went away")
        write(log, number, rows)

    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "write", cut_off)
        with pytest.raises(OSError):
            accounts.merge_accounts(spark, root, second)
    assert sorted(accounts.read_accounts(spark, root).collect()) == sorted(before)
    accounts.merge_accounts(spark, root, second)
    assert {(str(r.day), *r[1:]) for r in accounts.read_accounts(spark, root).collect()} == want


def test_a_merge_reads_what_it_books_once(spark, monkeypatch):
    rows = account_rows(spark, [("u1", "a.log", at(0), "x", "y", 10, 1)])
    scans, write, root = Counter(), BatchLog.write, fresh_folder(spark, "accounts")

    def seen(log, number, booked):
        scans[log.root.rpartition("/")[2]] = booked._jdf.queryExecution().executedPlan().toString().count("FileScan")
        write(log, number, booked)

    monkeypatch.setattr(BatchLog, "write", seen)
    accounts.merge_accounts(spark, root, rows)
    accounts.merge_accounts(spark, root, rows.withColumn("log_file", F.lit("b.log")))
    assert scans["bookings"] == 1
    assert [tuple(r)[1:] for r in accounts.read_accounts(spark, root).orderBy("ip").collect()] == [("x", 1, 10, 1), ("y", 1, 1, 10)]


def test_accounts_of_records_with_nothing_in_them(spark):
    """Without a uid a connection is not known again, so every merge counts its own."""
    rows = account_rows(spark, [(None, "a.log", at(900), "x", "y", 10, 1), (None, "a.log", at(900), "x", "y", 10, None),
                                ("u1", None, None, None, "y", None, 7), ("u1", None, None, None, "y", None, 7)])
    root = fresh_folder(spark, "accounts")
    for batch in (rows, rows, rows.limit(0)):
        accounts.merge_accounts(spark, root, batch)
    got = {(r.day and str(r.day), *r[1:]) for r in accounts.read_accounts(spark, root).collect()}
    assert got == {("2026-10-06", "x", 2, 20, 2), ("2026-10-06", "y", 2, 2, 20), (None, None, 1, 0, 7), (None, "y", 1, 7, 0)}


def test_pseudonyms_keep_subnets_and_never_collide(spark):
    rng = random.Random(6)
    nets = ["10.1.2.", "10.1.3.", "10.9.2.", "203.0.113."]
    networks = [net + str(k) for net in nets for k in range(256)] + [f"{k}.1.2.3" for k in range(256)]
    others = ["2001:db8::1", "2001:db8::2", "010.1.2.3", "10.1.2", "10.1.2.256", "10.1.2.3\n", " 10.1.2.3", "", "host"]
    table = spark.createDataFrame([(a,) for a in networks + others] + [(None,)], "a string")
    new = dict(map(tuple, table.select("a", pseudonym("a", "key one")).collect()))
    assert new.pop(None) is None and len(set(new.values())) == len(set(new))
    common = lambda a, b: sum(1 for _ in itertools.takewhile(lambda p: p[0] == p[1], zip(a.split("."), b.split("."))))
    for _ in range(3000):
        a, b = rng.sample(networks, 2)
        assert common(a, b) == common(new[a], new[b])
    is_network = lambda text: [str(int(p)) for p in text.split(".") if p.isdigit() and int(p) < 256] == text.split(".")
    assert all(is_network(new[a]) for a in networks) and not any(len(new[a].split(".")) == 4 for a in others)
    other = dict(map(tuple, table.select("a", pseudonym("a", "key two")).collect()))
    assert sum(new[a] == other[a] for a in new) < 5


def test_pseudonyms_stay_the_same_under_a_key(spark):
    """Copies shared earlier must go on matching new ones.  The key is made up for this test."""
    want = {"10.1.2.3": "173.33.154.170", "255.0.255.0": "125.222.237.40", None: None,
            "010.1.2.3": "h-506b551737eaf0cf47e62a84e960ff87afcbd533",
            "2001:db8::1": "h-580d12772690598f0828879cfd852fabb60845f9", "": "h-6e0bc0696133bcc17479326d57bb70c3df6bfb10"}
    table = spark.createDataFrame([(a,) for a in want], "a string")
    assert dict(map(tuple, table.select("a", pseudonym("a", "a made-up key")).collect())) == want


def test_pseudonyms_are_compiled_and_hash_each_part_once(spark, small_dir, capsys):
    """Three beginnings of an IPv4 address, and the whole text of any other."""
    from connlens.sources.tables import read_conn_log

    read_conn_log(spark, small_dir).select(pseudonym("orig_h", "a made-up key")).explain("codegen")
    assert capsys.readouterr().out.count("sha256Hex(") == 4


def test_anonymized_copy_keeps_all_else(spark, small_dir):
    from connlens.sources.tables import read_conn_log

    conn = read_conn_log(spark, small_dir)
    copy = quality.anonymized_log(conn, "a made-up key")
    assert copy.schema == conn.schema
    pairs = lambda df: Counter(Counter(map(tuple, df.select("orig_h", "resp_h").collect())).values())
    assert pairs(copy) == pairs(conn)
    rest = [c for c in conn.columns if c not in ("orig_h", "resp_h")]
    assert copy.select(rest).exceptAll(conn.select(rest)).isEmpty()
    assert copy.join(conn.select("orig_h").distinct(), "orig_h", "left_semi").count() < conn.count() / 10


def test_outages_lie_between_answers(spark):
    """Across midnight; a failure at the time of an answer and one before the first answer count nowhere."""
    rows = [("SF", 0, "a"), ("S0", 5, "a"), ("REJ", 900, "b"), ("S0", 900, "b"), ("S0", 100_000, "a"), ("SF", 100_001, "c"),
            ("S0", 100_001, "a"), ("S0", 100_002, "a"), ("REJ", 100_003, "a"), ("SF", 100_004, "c"),
            ("REJ", 100_005, "a"), ("S0", 100_006, "d"), ("S0", 100_007, "a"), ("S0", -5, "a"), ("RSTO", 6, "a")]
    conn = spark.createDataFrame([(f"u{k}", at(t), o, "s", 80, "tcp", state) for k, (state, t, o) in enumerate(rows)] * 2,
                                 "uid string, ts timestamp, orig_h string, resp_h string, resp_p int, proto string, "
                                 "conn_state string")
    got = [(seconds(r.last_answer_at), seconds(r.first_failed_at), seconds(r.last_failed_at),
            r.recovered_at and seconds(r.recovered_at), r.n_failed, r.n_sources)
           for r in exposure.service_outages(conn).orderBy("last_answer_at").collect()]
    assert got == [(0, 5, 100_000, 100_001, 4, 2), (100_004, 100_005, 100_007, None, 3, 2)]


def test_bandwidth_spreads_bytes_over_open_time(spark):
    rows = [("x", "f1", 0, LOCAL, "r", 100, 10, "600"), ("x", "f0", 0, LOCAL, "r", 7, 7, "9"),  # an older copy
            ("y", "f1", 1500, "r", LOCAL, 40, None, None), ("z", "f1", 1799, LOCAL, LOCAL, 3, 4, "1"),
            ("o", "f1", 9000, "r", "q", 5, 5, "5")]
    schema = ("uid string, log_file string, ts timestamp, orig_h string, resp_h string, orig_bytes long, "
              "resp_bytes long, duration decimal(18,6)")
    conn = spark.createDataFrame([(u, f, at(t), a, b, o, r, d and Decimal(d)) for u, f, t, a, b, o, r, d in rows], schema)
    got = [(seconds(r.slot_start), r.received, r.sent) for r in accounts.bandwidth_timeline(conn).orderBy("slot_start").collect()]
    assert got == [(0, 5, 50), (300, 5, 50), (600, 0, 0), (900, 0, 0), (1200, 0, 0), (1500, 47, 7)]
    assert accounts.bandwidth_timeline(conn.limit(0)).count() == 0
