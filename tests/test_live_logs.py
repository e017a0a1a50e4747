"""Reports kept current from text logs: landing order, repeats, growing logs, crashes and restarts."""

import gzip
import os
import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from connlens.plans import reports
from connlens.sources import ingest
from connlens.streaming import jobs
from connlens.streaming.logs import LineTables, TextLogs
from connlens.streaming.state import VersionedTable, list_versions

PANEL = [name for name, _ in reports.REPORT_COLUMNS if name != "generated_at"]


def made_log(seed, n):
    """Made-up log text: comments, damaged lines, ties in time, both directions."""
    rng = random.Random(seed)
    hosts = ["192.168.0.50", "10.0.0.1", "10.0.0.2", "192.168.0.5", "2001:db8::1"]
    lines = ["#separator \\x09", "#fields\tts\tuid"]
    for k in range(n):
        lines.append("\t".join([f"17600{rng.randrange(99999):05d}.{rng.randrange(3)}", f"C{seed}x{k}", rng.choice(hosts),
                                str(rng.randrange(1, 9)), rng.choice(hosts), rng.choice(["22", "80", "443", "http"]),
                                rng.choice(["tcp", "tcp", "udp", "TCP"]), "-", "-"]) + rng.choice(["", "\r"]))
    return lines + ["", "#close"]


def write_log(folder, name, lines):
    """Write a log beside the landing folder and move it in, as a shipper does."""
    os.makedirs(folder, exist_ok=True)
    part = os.path.join(os.path.dirname(folder.rstrip("/")), "part-" + name)
    data = "".join(line + "\n" for line in lines).encode()
    with open(part, "wb") as out:
        out.write(gzip.compress(data) if name.endswith(".gz") else data)
    os.rename(part, os.path.join(folder, name))


@pytest.fixture(scope="module")
def logs():
    return {f"conn.{k:02d}.log": made_log(k, 40 + 30 * k) for k in range(6)}


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame([("10.0.0.1", "b.example"), ("10.0.0.1", "a.example"), ("10.0.0.2", None)],
                                 "ip string, hostname string").cache()


@pytest.fixture(scope="module")
def wanted(spark, logs, names):
    """The batch report over all lines, each log once."""
    rows = [(name, k, line) for name, lines in logs.items() for k, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    tcp = ingest.conn_ingest(lines).where("proto = 'tcp'").select("ts", "uid", *reports.ENDPOINT_COLUMNS)
    return sorted(map(tuple, reports.seven_panel_report(tcp, names).select(PANEL).collect()), key=str)


def panels(spark, out):
    return sorted(map(tuple, jobs.read_live_report(spark, out).select(PANEL).collect()), key=str)


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.mark.parametrize("per_batch", [2, 1000])
def test_live_report_equals_batch_report(spark, logs, names, wanted, tmp_path, per_batch):
    landing, state, out = (str(tmp_path / name) for name in ("landing", "state", "out"))

    def run():
        finish(jobs.start_live_report(spark, landing, state, out, lambda: names, every=None,
                                      max_files_per_trigger=per_batch))

    order = list(logs)
    random.Random(per_batch).shuffle(order)
    growing, *rest = order
    write_log(landing, growing, logs[growing][:25])  # shipped while it was still being written
    write_log(landing, rest[0] + ".gz", logs[rest[0]])
    run()
    for k, name in enumerate(rest[1:]):
        write_log(f"{landing}/day-{k % 2}", name + (".gz" if k % 2 else ""), logs[name])
    write_log(f"{landing}/again", growing, logs[growing])
    write_log(f"{landing}/again", rest[0], logs[rest[0]][:30])  # an older copy arrives late
    run()
    assert panels(spark, out) == wanted
    write_log(f"{landing}/once-more", growing + ".gz", logs[growing])
    run()
    assert panels(spark, out) == wanted
    assert jobs.read_live_report(spark, out).select("generated_at").distinct().count() == 1


@pytest.mark.parametrize("broken", ["ledger", "totals", "latest", "out"])
def test_crash_in_the_first_batch(spark, logs, names, wanted, tmp_path, monkeypatch, broken):
    """The first write of a table is cut off; a new start counts every line once."""
    landing, state, out = (str(tmp_path / name) for name in ("landing", "state", "out"))
    for name, lines in logs.items():
        write_log(landing, name, lines)
    write, failed = VersionedTable.write, []

    def cut_off(table, batch_id, df):
        if table.root.endswith("/" + broken) and not failed:
            failed.append(True)
            os.makedirs(table.path(batch_id) + "/_temporary/0")
            raise OSError("the machine went away")
        return write(table, batch_id, df)

    monkeypatch.setattr(VersionedTable, "write", cut_off)
    with pytest.raises(Exception, match="went away"):
        jobs.start_live_report(spark, landing, state, out, lambda: names, every=None).awaitTermination()
    finish(jobs.start_live_report(spark, landing, state, out, lambda: names, every=None))
    assert failed and panels(spark, out) == wanted


def test_line_tables_survive_an_unfinished_first_write(spark, logs, tmp_path):
    landing, state, out = (str(tmp_path / name) for name in ("landing", "state", "out"))
    rows = [(1, "a.log", k, line) for k, line in enumerate(logs["conn.00.log"], 1)]
    spark.createDataFrame(rows, "file_id bigint, path string, line_no bigint, line string").write.parquet(landing)
    for folder in (f"{state}/ledger/batch_id={0:020d}", f"{out}/batch_id={0:020d}"):
        os.makedirs(folder + "/_temporary/0")
    finish(jobs.start_ingest_stream(spark, landing, state, out, source=LineTables()))
    want = ingest.conn_ingest(spark.createDataFrame([r[1:] for r in rows], "path string, line_no bigint, line string"))
    assert sorted(r.line_no for r in jobs.read_batches(spark, out).collect()) == sorted(r.line_no for r in want.collect())


def test_text_and_table_streams_agree(spark, logs, wanted, tmp_path):
    landing = str(tmp_path / "landing")
    for name, lines in logs.items():
        write_log(landing, f"sensor-1.{name}", lines)
    source = TextLogs(name=lambda path: F.regexp_extract(path, r"sensor-1\.(.*)$", 1))
    top, latest, conn = (str(tmp_path / name) for name in ("top", "latest", "conn"))
    finish(jobs.start_top_counts_stream(spark, landing, top + "-state", top, source=source))
    finish(jobs.start_latest_stream(spark, landing, latest + "-state", latest, source=source))
    finish(jobs.start_ingest_stream(spark, landing, conn + "-state", conn, source=source))
    place = {name: k for k, name in enumerate(PANEL)}
    got = {(r.panel, r.row_no, r.key, r.n_conn) for r in jobs.read_versioned(spark, top, jobs.TOP_OUTPUT_SCHEMA).collect()}
    assert got == {(r[0], r[1], r[place["ip"]] or str(r[place["port"]]), r[place["n_conn"]])
                   for r in wanted if r[0].startswith("top_")}
    got = {(r.panel, r.row_no, r.time_label, r.orig_h) for r in jobs.read_latest(spark, latest).collect()}
    assert got == {r[:4] for r in wanted if r[0].startswith("latest_")}
    rows = [(name, k, line) for name, lines in logs.items() for k, line in enumerate(lines, 1)]
    typed = ingest.conn_ingest(spark.createDataFrame(rows, "path string, line_no bigint, line string"))
    assert jobs.read_batches(spark, conn).exceptAll(typed).count() == 0
    assert jobs.read_batches(spark, conn).count() == typed.count()


def test_small_logs_are_taken_together(spark, tmp_path):
    """Batches have fixed costs, so their number follows the bytes that landed, not the number of logs."""
    landing = str(tmp_path / "landing")
    for k in range(1010):
        write_log(landing, f"conn.{k:04d}.log", made_log(k, 1))
    for name, start in (("top", jobs.start_top_counts_stream), ("latest", jobs.start_latest_stream),
                        ("report", partial(jobs.start_live_report, every=None))):
        out = str(tmp_path / name)
        finish(start(spark, landing, out + "-state", out, source=TextLogs()))
        assert len(list_versions(spark, out)) == 1
