"""Streaming jobs: restart from the checkpoint, re-shipped files, equality with batch."""

import pytest
from pyspark.sql import functions as F

from connlens.operators import archive
from connlens.plans import behaviour, reports
from connlens.session import fresh_folder
from connlens.sources import ingest
from connlens.sources.tables import read_conn_lines, read_conn_log
from connlens.streaming import jobs


def _land(lines, landing, file_ids):
    for i, fid in enumerate(file_ids):
        (lines.where(F.col("file_id") == fid).coalesce(1)
         .write.mode("overwrite").parquet(f"{landing}/delivery-{i}-{fid}"))


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return read_conn_lines(spark, small_dir).cache()


def _file_ids(lines):
    return [r[0] for r in lines.select("file_id").distinct().orderBy("file_id").collect()]


def test_line_streams_survive_restart_and_reshipping(spark, lines, tmp_path):
    ids = _file_ids(lines)
    landing = str(tmp_path / "landing")
    state = str(tmp_path / "state")
    outs = {k: str(tmp_path / k) for k in ("conn", "quarantine", "top", "latest")}
    top_state, latest_state = str(tmp_path / "top_state"), str(tmp_path / "latest_state")

    def run():
        for q in (jobs.start_ingest_stream(spark, landing + "/*", state, outs["conn"],
                                           outs["quarantine"]),
                  jobs.start_top_counts_stream(spark, landing + "/*", top_state, outs["top"]),
                  jobs.start_latest_stream(spark, landing + "/*", latest_state, outs["latest"])):
            q.awaitTermination()
            assert q.exception() is None

    _land(lines, landing, ids[:1])
    run()
    # the first file is shipped again (a second announcement), then the rest
    _land(lines, landing, ids[:1] + ids[1:])
    run()

    typed = jobs.read_batches(spark, outs["conn"])
    batch = ingest.conn_ingest(lines)
    assert typed.exceptAll(batch).count() == 0 and batch.exceptAll(typed).count() == 0
    rejects = jobs.read_batches(spark, outs["quarantine"])
    assert rejects.count() == ingest.conn_rejects(lines).count()

    tcp = batch.where("proto = 'tcp'").select("ts", "uid", *reports.ENDPOINT_COLUMNS)
    report = reports.seven_panel_report(tcp, None)
    want_top = (report.where(F.col("panel").startswith("top_"))
                .select("panel", "row_no", F.coalesce("ip", F.col("port").cast("string")).alias("key"),
                        "n_conn"))
    got_top = jobs.read_versioned(spark, outs["top"], jobs.TOP_OUTPUT_SCHEMA)
    assert got_top.exceptAll(want_top).count() == 0 and want_top.exceptAll(got_top).count() == 0
    want_latest = report.where(F.col("panel").startswith("latest_")).select(
        "panel", "row_no", "time_label", *reports.ENDPOINT_COLUMNS)
    got_latest = jobs.read_latest(spark, outs["latest"]).select(*want_latest.columns)
    assert got_latest.exceptAll(want_latest).count() == 0
    assert want_latest.exceptAll(got_latest).count() == 0


def test_record_streams_equal_batch(spark, small_dir, tmp_path):
    conn = read_conn_log(spark, small_dir)
    landing = str(tmp_path / "landing")
    chunks = conn.withColumn("_c", F.pmod(F.xxhash64("uid", "ts"), F.lit(3)))
    hourly_out, sess_out = str(tmp_path / "hourly"), str(tmp_path / "sessions")
    scan_out = str(tmp_path / "scan")
    for c in range(3):
        chunks.where(F.col("_c") == c).drop("_c").write.parquet(f"{landing}/chunk-{c}")
        for q in (jobs.start_hourly_counts_stream(spark, landing + "/*", str(tmp_path / "hs"), hourly_out),
                  jobs.start_sessions_stream(spark, landing + "/*", str(tmp_path / "ss"), sess_out),
                  jobs.start_scan_alerts_stream(spark, landing + "/*", str(tmp_path / "sc"), scan_out,
                                                min_targets=5)):
            q.awaitTermination()
            assert q.exception() is None
    got = jobs.read_versioned(spark, hourly_out, "hour_start timestamp, direction string, n_conn bigint")
    want = behaviour.hourly_direction_counts(conn)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got = jobs.read_versioned(spark, sess_out, "orig_h string, session_start timestamp, "
                              "session_end timestamp, n_conn bigint, n_ports bigint")
    want = behaviour.sessionized_sources(conn)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got = jobs.read_scan_alerts(spark, scan_out)
    want = behaviour.port_scan_sources(conn, min_targets=5).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_targets_of_one_source_are_spread_over_tasks(spark, tmp_path):
    path = str(tmp_path / "targets")
    (spark.range(5000).selectExpr("'10.0.0.1' AS orig_h", "DATE'2026-01-01' AS day", "concat('h', id % 70) AS resp_h",
                                  "CAST(id AS INT) AS resp_p", "2L AS n", "id % 3 AS batch_id").write.parquet(path))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        targets = jobs.rows_per_target(spark.read.parquet(path))
        assert targets.select(F.spark_partition_id()).distinct().count() == 8
        assert [tuple(r)[2:] for r in jobs.day_totals(targets).collect()] == [(5000, 70, 10000, 2)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_archive_merge_shuffles_rows_once(spark, small_dir):
    rows = read_conn_log(spark, small_dir)
    merged = archive.merged_rows(rows)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    want = archive.winners_per_uid(rows)
    got = merged.select(want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_archive_merge_reads_a_large_batch_once(spark, small_dir):
    rows = read_conn_log(spark, small_dir).repartition(8)
    path, read = f"{fresh_folder(spark, 'archive')}/a", spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    archive.merge_into_archive(spark, path, rows, buckets=8)
    archive.merge_into_archive(spark, path, rows.mapInArrow(counted, rows.schema), buckets=8)
    assert rows.count() <= read.value < 1.5 * rows.count()


def test_archive_merge_finds_buckets_behind_a_repeated_uid(spark, small_dir):
    """The first rows of the batch all have one uid; the others, and rows without a uid, come after them."""
    rows = read_conn_log(spark, small_dir).where("uid IS NOT NULL").limit(300).localCheckpoint()
    newer = rows.withColumn("log_file", F.lit("zz.log"))
    one = newer.limit(1).crossJoin(spark.range(2000)).drop("id")
    batch = one.unionByName(newer).unionByName(newer.limit(2).withColumn("uid", F.lit(None).cast("string"))).coalesce(1)
    path = f"{fresh_folder(spark, 'archive')}/a"
    for part in (rows, batch, rows):
        archive.merge_into_archive(spark, path, part)
    got, want = archive.read_archive(spark, path), archive.winners_per_uid(batch)
    assert got.count() == rows.select("uid").distinct().count() + 1
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
