"""Nothing is lost or doubled: logs in parts, archives on any store, long chains, far times, large limits."""

import pytest
from pyspark.sql import functions as F

from connlens.operators import archive, graph, ranking
from connlens.plans import reports
from connlens.session import fresh_folder, hadoop_path
from connlens.sources import ingest
from connlens.streaming import jobs
from connlens.streaming.state import batch_path

LINES = "file_id bigint, path string, line_no bigint, line string"


def log_line(ts="1436000000.123456", uid="C1", rest="192.168.0.9\t5\t192.168.0.50\t22\ttcp\t-\t-\t-"):
    """A made-up connection line."""
    return f"{ts}\t{uid}\t{rest}"


@pytest.fixture
def log(spark):
    return spark.createDataFrame([(1, "a.log", n, log_line(uid=f"C{n}")) for n in range(1, 41)], LINES)


@pytest.mark.parametrize("per_batch", [1, 100])
def test_log_landing_in_parts_and_again_counts_once(spark, log, per_batch):
    base = fresh_folder(spark, "parts")
    log.repartition(3).write.parquet(f"{base}/landing")

    def run():
        jobs.start_ingest_stream(spark, f"{base}/landing", f"{base}/state", f"{base}/conn",
                                 max_files_per_trigger=per_batch).awaitTermination()
        return sorted(r.uid for r in jobs.read_batches(spark, f"{base}/conn").collect())

    whole = sorted(f"C{n}" for n in range(1, 41))
    assert run() == whole
    log.write.mode("append").parquet(f"{base}/landing")
    assert run() == whole


def test_archive_keeps_earlier_merges_on_any_file_system(spark, conn_rows):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shared.link./box", "file://" + fresh_folder(spark, "box").removeprefix("file://"))
    for path in (f"{fresh_folder(spark, 'archive')}/a", "viewfs://shared/box/a"):
        odd = conn_rows.where(F.pmod(F.xxhash64("uid"), F.lit(2)) == 1)
        even = conn_rows.where(F.pmod(F.xxhash64("uid"), F.lit(2)) == 0)
        for batch in (odd, even, odd):
            archive.merge_into_archive(spark, path, batch)
        assert archive.read_archive(spark, path).count() == conn_rows.select("uid").distinct().count()


def test_a_merge_that_was_cut_off_loses_nothing(spark, conn_rows):
    path = f"{fresh_folder(spark, 'archive')}/a"
    first, second = conn_rows.where("orig_p % 2 = 0"), conn_rows.where("orig_p % 2 = 1")
    assert archive.read_archive(spark, path).count() == 0
    archive.merge_into_archive(spark, path, first)
    before = archive.read_archive(spark, path).count()
    archive.merge_into_archive(spark, path, second)
    whole = archive.read_archive(spark, path).count()
    # As if the machine had gone away before the second merge was complete.
    fs, marker = hadoop_path(spark, batch_path(path, 1) + "/_SUCCESS")
    fs.delete(marker, False)
    assert archive.read_archive(spark, path).count() == before < whole
    archive.merge_into_archive(spark, path, second)
    assert archive.read_archive(spark, path).count() == whole == conn_rows.select("uid").distinct().count()


@pytest.fixture(scope="module")
def conn_rows(spark, small_dir):
    from connlens.sources.tables import read_conn_log
    return read_conn_log(spark, small_dir)


def test_long_chain_is_one_component(spark):
    steps = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = graph.connected_components(spark.range(302).select(F.col("id").alias("v")), steps)
    assert {(r.label, r["count"]) for r in labels.groupBy("label").count().collect()} == {(0, 301), (301, 1)}


def test_components_of_few_links_run_in_few_tasks(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        steps = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
        labels = graph.connected_components(spark.range(301).select(F.col("id").alias("v")), steps)
        assert len(labels.inputFiles()) <= spark.sparkContext.defaultParallelism
        assert [r.label for r in labels.select("label").distinct().collect()] == [0]
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_far_times_keep_their_place(spark):
    """Thirteen-digit seconds are valid; a separator behind a time is not."""
    rows = [log_line(), log_line("1436000000123", "C2"), log_line("1436000000\u0085", "C3")]
    lines = spark.createDataFrame([(1, "a.log", n, row) for n, row in enumerate(rows, 1)], LINES)
    typed = ingest.conn_ingest(lines).select("uid", F.unix_micros("ts").alias("us"))
    assert sorted(map(tuple, typed.collect())) == [("C1", 1436000000123456), ("C2", 1436000000123000000)]
    assert [r.reason for r in ingest.conn_rejects(lines).collect()] == ["bad_ts"]
    assert reports.tcp_timeline(spark, lines).where("time_label IS NOT NULL").count() == 2
    latest = reports.latest_tcp_sql(spark, lines)
    assert dict(latest.dtypes)["row_no"] == "bigint" and latest.first().ts == 1436000000123
    assert [r.uid for r in reports.incoming_detail(lines).orderBy("pos").collect()] == ["C2", "C1"]


@pytest.mark.parametrize("n", [50, 2000])
@pytest.mark.parametrize("groups", [[], ["g"]])
def test_top_n_is_cut_before_it_is_numbered(spark, n, groups):
    rows = spark.range(0, 20000, 1, 8).select("id", F.lit(1).alias("g"))
    top = ranking.top_n(rows, [F.col("id").desc()], n, partition_by=groups)
    assert [r.id for r in top.orderBy("row_no").collect()] == list(range(19999, 19999 - n, -1))
    plan = top._jdf.queryExecution().toString()
    assert ("_part" if groups else "GlobalLimit") in plan


def test_strict_loading_names_the_bad_line(spark, log):
    bad = log.unionByName(spark.createDataFrame([(2, "b.log", 1, "broken"), (2, "b.log", 2, log_line())], LINES))
    assert ingest.conn_ingest(log, strict=True).count() == 40
    with pytest.raises(Exception, match="malformed line 1 of b.log"):
        ingest.conn_ingest(bad, strict=True).collect()
    path = fresh_folder(spark, "whole")
    verdicts = {r.file_id: r for r in ingest.load_whole_logs(bad, path).collect()}
    assert (verdicts[1].loaded, verdicts[1].n_rows, verdicts[1].reason) == (True, 40, None)
    assert (verdicts[2].loaded, verdicts[2].n_rows, verdicts[2].bad_line) == (False, 0, "broken")
    assert spark.read.parquet(path).count() == 40


def test_text_logs_use_the_markers_they_declare(spark):
    base = fresh_folder(spark, "text")
    rest = "192.168.0.9\t5\t192.168.0.50\t22\ttcp\t~\t~\t7"
    text = ["#unset_field\t~", "#empty_field\tnone", log_line(rest=rest), log_line(rest=rest.replace("~", "none", 1)), ""]
    spark.createDataFrame([("\n".join(text[:-1]),)], "v string").coalesce(1).write.text(f"{base}/logs")
    got = ingest.load_log_text(spark, f"{base}/logs", f"{base}/conn", f"{base}/bad").orderBy("line_no").collect()
    assert [(r.line_no, r.service, r.duration, r.orig_bytes) for r in got] == [(3, None, None, 7), (4, "", None, 7)]


def test_lines_are_numbered_across_splits(spark):
    base = fresh_folder(spark, "splits")
    spark.range(0, 5000, 1, 1).select(F.col("id").cast("string")).write.text(base)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = ingest.read_log_text(spark, base)
        assert spark.read.text(base).select(F.spark_partition_id().alias("p")).distinct().count() > 1
        assert lines.where("line_no != CAST(line AS bigint) + 1").count() == 0 and lines.count() == 5000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
