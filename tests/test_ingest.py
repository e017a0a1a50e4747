"""Line classification, typing and the text round trip, on lines built here."""

import datetime as dt
import decimal
import os
import tempfile

from pyspark.sql import functions as F

from connlens.sources import ingest
from connlens.sources.tables import CONN_LINES_SCHEMA

TAB = "\t"


def line(*fields):
    return TAB.join(fields)


# A made-up, well-formed data line with all 21 fields.
GOOD = line("1436000000.123999", "C01", "203.0.113.7", "40001", "192.168.0.50", "22", "tcp",
            "ssh", "1.500000", "100", "200", "SF", "T", "F", "0", "ShAdDaFf", "3", "220",
            "4", "360", "(empty)")


def lines_df(spark, texts, path="/logs/2015-07-04/conn.0800-0900.log"):
    rows = [(1, path, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, CONN_LINES_SCHEMA)


def by_line_no(df):
    return {r["line_no"]: r for r in df.collect()}


def test_comments_rejects_and_accepts(spark):
    # Made-up damaged lines, one per rule.
    texts = [
        "#fields\tts\tuid",                          # 1 comment
        "",                                          # 2 blank -> too_few_fields
        " #close\t2015",                             # 3 space then hash is data -> too_few_fields
        GOOD.replace("1436000000.123999", "abc"),    # 4 bad_ts
        GOOD.replace("1436000000.123999", "1.7e9"),  # 5 bad_ts (exponent)
        GOOD.replace("1436000000.123999", "NaN"),    # 6 bad_ts
        GOOD.replace("\t40001\t", "\thttp\t"),       # 7 bad_port
        GOOD.replace("\t22\t", "\t70000\t"),         # 8 bad_port
        GOOD.replace("\t40001\t", "\t80.0\t"),       # 9 bad_port
        GOOD + "\r",                                 # 10 accepted, CR dropped
        GOOD + TAB + "extra" + TAB + "more",         # 11 accepted, extras ignored
        "  1436000000.5  " + GOOD[len("1436000000.123999"):],  # 12 padded ts accepted
        line("1436000000", "C02", "a", "1", "b", "2", "tcp"),  # 13 exactly 7 fields
        GOOD.replace("1436000000.123999", "1436000000.1234567"),  # 14 seven decimals
        GOOD.replace("\t22\t", "\t65535\t"),         # 15 top port accepted
    ]
    lines = lines_df(spark, texts)
    rejects = by_line_no(ingest.conn_rejects(lines))
    assert {k: v["reason"] for k, v in rejects.items()} == {
        2: "too_few_fields", 3: "too_few_fields", 4: "bad_ts", 5: "bad_ts", 6: "bad_ts",
        7: "bad_port", 8: "bad_port", 9: "bad_port", 14: "bad_ts"}
    assert rejects[3]["line"] == " #close\t2015"
    typed = by_line_no(ingest.conn_ingest(lines))
    assert set(typed) == {10, 11, 12, 13, 15}
    assert len(rejects) + len(typed) + 1 == len(texts)


def test_typed_values(spark):
    texts = [
        GOOD,
        line("1436000001", "C03", "2001:db8::1", "5", "2001:db8::2", "443", "tcp ",
             "-", "-", "-", "-", "S0", "-", "-", "-", "-", "1", "40", "0", "0", "Ca,Cb"),
        line("1436000002.000001", "C04", "x", "1", "y", "2", "udp", "(empty)"),
    ]
    typed = by_line_no(ingest.conn_ingest(lines_df(spark, texts)))
    a = typed[1]
    assert a["ts"] == dt.datetime(2015, 7, 4, 8, 53, 20, 123999)
    assert a["duration"] == decimal.Decimal("1.500000")
    assert (a["local_orig"], a["local_resp"]) == (True, False)
    assert a["tunnel_parents"] == []
    b = typed[2]
    assert b["proto"] == "tcp "  # kept as written
    assert b["service"] is None and b["duration"] is None and b["orig_bytes"] is None
    assert b["local_orig"] is None
    assert b["tunnel_parents"] == ["Ca", "Cb"]
    c = typed[3]
    assert c["service"] == "" and c["conn_state"] is None and c["tunnel_parents"] is None
    assert c["ts"] == dt.datetime(2015, 7, 4, 8, 53, 22, 1)


def test_trim_accepts_padded_protocol(spark):
    padded = GOOD.replace("\ttcp\t", "\ttcp \t")
    lines = lines_df(spark, [padded])
    assert ingest.conn_ingest(lines).first()["proto"] == "tcp "
    assert ingest.conn_ingest(lines, trim=True).first()["proto"] == "tcp"


def test_text_round_trip(spark, small_dir):
    """Typed rows written as log text and read back equal the original rows."""
    from connlens.sources.tables import read_conn_log

    conn = read_conn_log(spark, small_dir).cache()
    text = F.concat_ws(
        TAB,
        F.format_string("%.6f", F.unix_micros("ts") / F.lit(1e6)),
        "uid", "orig_h", F.col("orig_p").cast("string"), "resp_h", F.col("resp_p").cast("string"),
        "proto", F.coalesce("service", F.lit("-")),
        F.coalesce(F.col("duration").cast("string"), F.lit("-")),
        *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in ("orig_bytes", "resp_bytes")],
        F.coalesce("conn_state", F.lit("-")),
        *[F.when(F.col(c).isNull(), F.lit("-")).when(F.col(c), F.lit("T")).otherwise(F.lit("F"))
          for c in ("local_orig", "local_resp")],
        F.coalesce(F.col("missed_bytes").cast("string"), F.lit("-")),
        F.coalesce("history", F.lit("-")),
        *[F.coalesce(F.col(c).cast("string"), F.lit("-"))
          for c in ("orig_pkts", "orig_ip_bytes", "resp_pkts", "resp_ip_bytes")],
        F.when(F.col("tunnel_parents").isNull(), F.lit("-"))
        .when(F.size("tunnel_parents") == 0, F.lit("(empty)"))
        .otherwise(F.array_join("tunnel_parents", ",")))
    folder = tempfile.mkdtemp(prefix="connlens-text-")
    header = "#fields\t" + "\t".join(["ts", "uid"])
    conn.select(F.concat_ws("\n", F.lit(header), text).alias("value")).coalesce(3) \
        .write.mode("overwrite").text(os.path.join(folder, "logs"))
    back = ingest.conn_ingest(ingest.read_log_text(spark, os.path.join(folder, "logs")))
    cols = [c for c in back.columns if c not in ("path", "line_no")]
    # service/history written as '-' for NULL; compare on the stored columns
    original = conn.select(*cols)
    assert back.select(*cols).exceptAll(original).count() == 0
    assert original.exceptAll(back.select(*cols)).count() == 0
    assert ingest.conn_rejects(ingest.read_log_text(spark, os.path.join(folder, "logs"))).count() == 0


def test_gzip_logs_read_with_line_numbers(spark, tmp_path):
    folder = str(tmp_path / "gz")
    texts = ["#fields\tts\tuid", GOOD, GOOD.replace("C01", "C02") + "\r", "#close\t2015"]
    spark.createDataFrame([("\n".join(texts),)], "value string").coalesce(1) \
        .write.option("compression", "gzip").text(folder)
    lines = ingest.read_log_text(spark, folder)
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == list(enumerate(texts, start=1))
    assert all(r.path.endswith(".gz") for r in lines.collect())
    assert sorted(r.uid for r in ingest.conn_ingest(lines).collect()) == ["C01", "C02"]


def test_every_line_is_comment_row_or_reject(spark, sf_dir):
    from connlens.sources.tables import read_conn_lines

    lines = read_conn_lines(spark, sf_dir)
    comments = lines.where(F.col("line").startswith("#")).count()
    assert (comments + ingest.conn_ingest(lines).count() + ingest.conn_rejects(lines).count()
            == lines.count())


_STRIP = "".join(chr(c) for c in range(0x21))


def brute_reason(line):
    """The line rules written directly in Python, for comparison."""
    import re

    if line.startswith("#"):
        return "comment"
    body = line[:-1] if line.endswith("\r") else line
    f = body.split("\t")
    if len(f) < 7:
        return "too_few_fields"
    if not re.fullmatch(r"[0-9]+(\.[0-9]{1,6})?", f[0].strip(_STRIP)):
        return "bad_ts"
    for p in (f[3], f[5]):
        s = p.strip(_STRIP)
        if not (re.fullmatch(r"[0-9]+", s) and int(s) <= 65535):
            return "bad_port"
    return "data"


def test_classification_matches_brute_force_on_random_lines(spark):
    import random

    rnd = random.Random(11)
    # made-up fragments, many of them deliberately damaged
    pieces = ["1436000000.5", "1436000000", "1.7e9", "NaN", "-", "", " 12 ", "12.1234567",
              "80", "65535", "65536", "080", "-1", "80.0", "http", " 443", "tcp", "tcp ",
              "#", " #", "\r", "ｈｔｔｐ", "(empty)", "C1", "10.0.0.1", "2001:db8::1", "00000000000000000000080"]
    lines = []
    for _ in range(3000):
        n = rnd.choice([0, 1, 3, 6, 7, 8, 21, 23])
        fields = [rnd.choice(pieces) for _ in range(n)]
        line = "\t".join(fields)
        if rnd.random() < 0.1:
            line = line.replace("\t", " ")
        if rnd.random() < 0.1:
            line += "\r"
        lines.append(line)
    df = spark.createDataFrame([(1, "/f", i + 1, t) for i, t in enumerate(lines)], CONN_LINES_SCHEMA)
    got = {r.line_no: (r.kind if r.kind != "reject" else r.reason)
           for r in ingest.classify_lines(df).select("line_no", "kind", "reason").collect()}
    want = {i + 1: brute_reason(t) for i, t in enumerate(lines)}
    bad = [(lines[k - 1], got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:5]
    assert len({v for v in want.values()}) == 5


def test_written_tables_equal_the_lazy_results(spark, odd_dir, tmp_path):
    import os

    from connlens.sources.tables import read_conn_lines

    if not os.path.isdir(odd_dir):
        return
    lines = read_conn_lines(spark, odd_dir)
    conn_path, q_path = str(tmp_path / "conn"), str(tmp_path / "quarantine")
    ingest.write_ingest(lines, conn_path, q_path)
    ingest.write_ingest(lines, conn_path, q_path)  # a rerun gives the same tables
    for written, lazy in ((spark.read.parquet(conn_path), ingest.conn_ingest(lines)),
                          (spark.read.parquet(q_path), ingest.conn_rejects(lines))):
        assert written.exceptAll(lazy).count() == 0 and lazy.exceptAll(written).count() == 0
