"""Sketch error bounds, graph results, the uid archive and the learned models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import duck

from connlens.operators import archive
from connlens.plans import approx, graphs
from connlens.sources.tables import read_conn_log


@pytest.fixture(scope="module")
def conn(spark, sf_dir):
    return read_conn_log(spark, sf_dir)


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_distinct_estimates_within_five_percent(spark, conn, con):
    got = approx.approx_distinct_sources_hourly(conn).toPandas()
    want = con.sql(approx.APPROX_DISTINCT_SOURCES_HOURLY_EXACT_SQL).df()
    got["hour_start"] = got["hour_start"].dt.tz_localize(None) if got["hour_start"].dt.tz else got["hour_start"]
    j = want.merge(got, on="hour_start", suffixes=("", "_est"))
    assert len(j) == len(want) == len(got)
    assert ((j.n_sources_est - j.n_sources).abs() <= 0.05 * j.n_sources).all()
    got = approx.approx_distinct_ports_per_source(conn).toPandas()
    want = con.sql(approx.APPROX_DISTINCT_PORTS_PER_SOURCE_EXACT_SQL).df()
    j = want.merge(got, on="orig_h", suffixes=("", "_est"))
    assert len(j) == len(want) == len(got)
    assert ((j.n_ports_est - j.n_ports).abs() <= 0.05 * j.n_ports).all()
    assert (j.n_conn_est == j.n_conn).all()


def test_heavy_hitters_bounds(conn, con):
    got = approx.approx_top_sources(conn).toPandas().set_index("ip")
    exact = con.sql(approx.SOURCE_COUNTS_EXACT_SQL).df().set_index("ip")
    n = exact.n_rows.iloc[0]
    must = set(exact[exact.n_conn >= 0.01 * n].index)
    allowed = set(exact[exact.n_conn >= 0.009 * n].index)
    assert must <= set(got.index) <= allowed
    assert ((got.n_conn - exact.loc[got.index].n_conn).abs() <= 0.001 * n).all()


def test_quantiles_are_ranked_values(conn, con):
    got = approx.approx_duration_quantiles(conn).toPandas()
    vals = con.sql("SELECT service, CAST(duration AS DOUBLE) AS d FROM conn_log "
                   "WHERE proto = 'tcp' AND duration IS NOT NULL").df()
    for _, r in got.iterrows():
        group = vals[vals.service.isna()] if r.service is None else vals[vals.service == r.service]
        d = np.sort(group.d.to_numpy())
        assert len(d) == r.n_conn
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = np.nonzero(np.isclose(d, r[col], rtol=0, atol=1e-9))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * len(d))) <= 0.01 * len(d) + 1


def test_pagerank_matches_power_iteration(conn, con):
    got = graphs.host_rank(conn).toPandas()
    e = con.sql("SELECT DISTINCT orig_h, resp_h FROM conn_log WHERE proto = 'tcp' "
                "AND orig_h <> resp_h").df()
    v = sorted(set(con.sql("SELECT orig_h x FROM conn_log WHERE proto = 'tcp' UNION "
                           "SELECT resp_h FROM conn_log WHERE proto = 'tcp'").df().x))
    idx = {x: i for i, x in enumerate(v)}
    n = len(v)
    src = np.array([idx[a] for a in e.orig_h])
    dst = np.array([idx[b] for b in e.resp_h])
    od = np.bincount(src, minlength=n).astype(float)
    p = np.full(n, 1 / n)
    for _ in range(2000):
        inflow = np.bincount(dst, weights=p[src] / od[src], minlength=n)
        q = 0.15 / n + 0.85 * (inflow + p[od == 0].sum() / n)
        done = np.abs(q - p).sum() < 1e-15
        p = q
        if done:
            break
    assert len(got) == n
    assert got["rank"].sum() == pytest.approx(1.0, abs=1e-9)
    for ip, r in zip(got.ip, got["rank"]):
        assert r == pytest.approx(p[idx[ip]], rel=1e-6)


def test_archive_merge_idempotent_and_order_free(spark, conn, tmp_path):
    files = [r[0] for r in conn.select("log_file").distinct().orderBy("log_file").collect()]
    first, second = files[: len(files) // 2], files[len(files) // 2:]
    a = conn.where(F.col("log_file").isin(first))
    b = conn.where(F.col("log_file").isin(second))
    p1, p2 = str(tmp_path / "one"), str(tmp_path / "two")
    archive.merge_into_archive(spark, p1, a, buckets=8)
    archive.merge_into_archive(spark, p1, b, buckets=8)
    archive.merge_into_archive(spark, p1, b, buckets=8)  # replayed batch
    archive.merge_into_archive(spark, p2, b, buckets=8)
    archive.merge_into_archive(spark, p2, a, buckets=8)
    r1, r2 = archive.read_archive(spark, p1), archive.read_archive(spark, p2)
    assert r1.count() == conn.select("uid").distinct().count()
    assert r1.exceptAll(r2).count() == 0 and r2.exceptAll(r1).count() == 0
    best = conn.groupBy("uid").agg(F.max(F.struct("log_file", "ts")).alias("b"))
    kept = r1.select("uid", F.struct("log_file", "ts").alias("k"))
    assert kept.join(best, "uid").where(F.col("k") != F.col("b")).count() == 0


def test_name_join_gives_same_rows_broadcast_or_shuffled(spark, conn, sf_dir):
    from connlens.operators import enrich
    from connlens.sources.tables import read_host_names

    names = read_host_names(spark, sf_dir)
    small = enrich.enrich_both_ends(conn, names).cache()
    assert small.count() == conn.count()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = enrich.enrich_both_ends(conn, names)
        assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        small.unpersist()
