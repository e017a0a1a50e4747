"""Operators checked against brute-force Python on small rows built here."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from connlens.operators.ranking import global_positions
from connlens.operators.sessions import interval_regularity, sessionize
from connlens.operators.stats import lower_median

T0 = dt.datetime(2026, 10, 5, 0, 0, 0)


def _events(spark, rows):
    return spark.createDataFrame(rows, "k string, ts timestamp, p int")


def brute_sessions(rows, gap):
    out = []
    by_key = {}
    for k, ts, p in rows:
        by_key.setdefault(k, []).append((ts, p))
    for k, evs in by_key.items():
        evs.sort()
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > gap:
                out.append((k, cur[0][0], cur[-1][0], len(cur), len({p for _, p in cur})))
                cur = [e]
            else:
                cur.append(e)
        out.append((k, cur[0][0], cur[-1][0], len(cur), len({p for _, p in cur})))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    gap = dt.timedelta(minutes=30)
    rows = []
    for k in ("a", "b", "hot"):
        t = T0
        for _ in range(400 if k == "hot" else 40):
            t += dt.timedelta(seconds=rnd.choice([1, 60, 600, 1799, 1800, 1801, 3600, 7200]))
            rows.append((k, t, rnd.choice([22, 80, 443])))
    # exact-gap boundary, repeated row and a bucket-edge pair (made-up times)
    rows += [("edge", T0, 1), ("edge", T0 + gap, 2), ("edge", T0 + gap, 2),
             ("edge", T0 + 2 * gap + dt.timedelta(microseconds=1), 3)]
    got = sessionize(_events(spark, rows), ["k"], 1800, "p", "n_ports", "ts")
    got = sorted(tuple(r) for r in got.select("k", "session_start", "session_end", "n_conn",
                                               "n_ports").collect())
    assert got == brute_sessions(rows, gap)


def test_interval_regularity_matches_numpy(spark):
    rnd = random.Random(5)
    rows = []
    for k in ("steady", "noisy"):
        t = T0
        for _ in range(60):
            t += dt.timedelta(seconds=300 + (rnd.uniform(-5, 5) if k == "steady" else rnd.uniform(0, 3000)))
            rows.append((k, t, 1))
            if rnd.random() < 0.1:
                rows.append((k, t, 1))  # repeated time collapses
    got = {r.k: r for r in interval_regularity(_events(spark, rows), ["k"], bucket_seconds=900).collect()}
    for k in ("steady", "noisy"):
        times = sorted({ts for kk, ts, _ in rows if kk == k})
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        mean = statistics.fmean(gaps)
        assert got[k].n_conn == len(times)
        assert got[k].mean_gap_s == pytest.approx(mean, rel=1e-9)
        assert got[k].gap_cv == pytest.approx(statistics.pstdev(gaps) / mean, rel=1e-6)


def test_lower_median_with_null_group(spark):
    rnd = random.Random(9)
    rows = [(g, float(rnd.choice(range(-50, 500)) / 7.0)) for g in ("x", "y", None)
            for _ in range(rnd.randint(1, 300))]
    rows += [("z", 2.0), ("z", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in lower_median(df, ["g"], "v").collect()}
    for g in ("x", "y", None, "z"):
        vals = sorted(v for gg, v in rows if gg == g)
        assert got[g] == vals[(len(vals) + 1) // 2 - 1]


def test_global_positions(spark):
    rows = [(i % 17, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    got = global_positions(df, ["a", F.col("b").desc()]).orderBy("pos").collect()
    want = sorted(rows, key=lambda r: (r[0], -r[1]))
    assert [(r.a, r.b) for r in got] == want
    assert [r.pos for r in got] == list(range(1, 1001))
