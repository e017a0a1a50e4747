"""Shipped log text to typed connection rows, with a quarantine for bad lines.

A line whose first character is ``#`` is a comment and is skipped.  Every
other line loses one trailing carriage return and splits on tabs (no
quoting).  It is rejected with the first reason that applies:

* ``too_few_fields`` - fewer than 7 fields (a blank line has one);
* ``bad_ts``   - field 0, stripped of surrounding white space, is not digits
  with an optional point and 1-6 fraction digits (signs, exponents, NaN fail);
* ``bad_port`` - field 3 or field 5, stripped, is not digits valued 0-65535.

Accepted lines are typed by position (fields 0-20, extras ignored, missing
ones NULL).  Fields 1-6 are kept as written; in fields 7-20 ``-`` or an
unparsable value is NULL, ``(empty)`` is an empty string or list, booleans
are ``T``/``F`` and sets split on commas.

Everything is one narrow projection per line (split, regex tests, casts), so
the parse is a single whole-stage-codegen stage with no shuffle, and it is the
same expression for batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connlens.config import EMPTY_FIELD, LOG_FIELDS, UNSET_FIELD
from connlens.functions.timefmt import epoch_text_to_timestamp
from connlens.session import fresh_folder, prepare_session, stored

# Surrounding characters U+0000..U+0020 (what Java's String.trim removes).
_EDGE_CHARS = "".join(chr(c) for c in range(0x21))
_EPOCH_TEXT = r"^[0-9]+(\.[0-9]{1,6})?\z"
_PORT_TEXT = r"^[0-9]+\z"

REJECT_COLUMNS = ["source_file", "line_no", "line", "reason"]


def strip_edges(c: Column) -> Column:
    """Remove surrounding characters U+0000 to U+0020 (spaces, tabs, CR, ...)."""
    return F.btrim(c, F.lit(_EDGE_CHARS))


def _drop_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")) \
        .otherwise(line)


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _valid_port(c: Column) -> Column:
    s = strip_edges(c)
    return F.coalesce(
        s.rlike(_PORT_TEXT) & (s.try_cast("decimal(38,0)") <= F.lit(65535)),
        F.lit(False))


def classify_lines(lines: DataFrame, trim: bool = False) -> DataFrame:
    """Tag every line as comment, data or reject.

    Input: (path, line_no, line[, file_id]).  Output adds ``kind`` and
    ``reason``, plus ``_f``, the field array (each field stripped when
    ``trim=True``, so ``'tcp '`` becomes ``tcp``).

    The checks read only what they need - whether there are six tabs, and
    fields 0, 3 and 5 - with ``substring_index``, which scans the bytes
    without building an array; so a filter on ``kind`` that the optimizer
    pushes towards the scan stays cheap, and the full field array is built
    only for the rows that survive it.
    """
    line = F.col("line")
    body = _drop_one_cr(line)
    fields = F.split(body, "\t", -1)
    if trim:
        fields = F.transform(fields, strip_edges)
    comment = line.startswith("#")
    seven_fields = F.substring_index(body, "\t", 6) != body

    def part(i: int) -> Column:
        return F.substring_index(F.substring_index(body, "\t", i + 1), "\t", -1)

    ts_ok = F.coalesce(strip_edges(part(0)).rlike(_EPOCH_TEXT), F.lit(False))
    reason = (F.when(~seven_fields, F.lit("too_few_fields"))
              .when(~ts_ok, F.lit("bad_ts"))
              .when(~(_valid_port(part(3)) & _valid_port(part(5))), F.lit("bad_port")))
    return (lines.withColumn("reason", F.when(~comment, reason))
            .withColumn("kind", F.when(comment, F.lit("comment"))
                        .when(F.col("reason").isNotNull(), F.lit("reject"))
                        .otherwise(F.lit("data")))
            .withColumn("_f", fields))


class Markers:
    """How a log writes an unset field, an empty one, and what separates the items of a set.

    Each is a text, or a column where logs differ.
    """

    def __init__(self, unset: str | Column = UNSET_FIELD, empty: str | Column = EMPTY_FIELD,
                 separator: str | Column = ","):
        self.unset, self.empty, self.separator = (
            c if isinstance(c, Column) else F.lit(c) for c in (unset, empty, separator))

    def text(self, i: int) -> Column:
        v = _field(i)
        return (F.when(v == self.unset, F.lit(None).cast("string"))
                .when(v == self.empty, F.lit(""))
                .otherwise(v))

    def cast(self, i: int, dtype: str) -> Column:
        v = _field(i)
        return F.when((v == self.unset) | (v == self.empty),
                      F.lit(None).cast(dtype)).otherwise(v.try_cast(dtype))

    def items(self, i: int) -> Column:
        v = _field(i)
        separator = F.concat(F.lit("\\Q"), self.separator, F.lit("\\E"))
        return (F.when(v.isNull() | (v == self.unset), F.lit(None).cast("array<string>"))
                .when(v == self.empty, F.array().cast("array<string>"))
                .otherwise(F.split(v, separator, -1)))


def _opt_bool(i: int) -> Column:
    v = _field(i)
    return F.when(v == F.lit("T"), F.lit(True)).when(v == F.lit("F"), F.lit(False))


def typed_columns(names=LOG_FIELDS, markers: Markers | None = None) -> list[Column]:
    """Typed log columns (all 21 by default) computed from the field array ``_f``."""
    markers = markers or Markers()
    ts = epoch_text_to_timestamp(strip_edges(_field(0)))

    def port(i: int) -> Column:
        return strip_edges(_field(i)).try_cast("int")

    cols = {
        "ts": ts,
        "uid": _field(1),
        "orig_h": _field(2),
        "orig_p": port(3),
        "resp_h": _field(4),
        "resp_p": port(5),
        "proto": _field(6),
        "service": markers.text(7),
        "duration": markers.cast(8, "decimal(18,6)"),
        "orig_bytes": markers.cast(9, "bigint"),
        "resp_bytes": markers.cast(10, "bigint"),
        "conn_state": markers.text(11),
        "local_orig": _opt_bool(12),
        "local_resp": _opt_bool(13),
        "missed_bytes": markers.cast(14, "bigint"),
        "history": markers.text(15),
        "orig_pkts": markers.cast(16, "bigint"),
        "orig_ip_bytes": markers.cast(17, "bigint"),
        "resp_pkts": markers.cast(18, "bigint"),
        "resp_ip_bytes": markers.cast(19, "bigint"),
        "tunnel_parents": markers.items(20),
    }
    return [cols[name].alias(name) for name in names]


def typed_rows(classified: DataFrame, markers: Markers | None = None) -> DataFrame:
    """Typed rows of the accepted lines, keyed by (path, line_no)."""
    return (classified.where(F.col("kind") == "data")
            .select("path", "line_no", *typed_columns(markers=markers)))


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Quarantine rows: source_file, line_no, the unchanged line, reason."""
    return (classified.where(F.col("kind") == "reject")
            .select(F.col("path").alias("source_file"), "line_no", "line", "reason"))


def skip_comments(lines: DataFrame) -> DataFrame:
    """Drop every line whose first character is ``#``, wherever it sits."""
    return lines.where(~F.col("line").startswith("#"))


def split_fields(lines: DataFrame, trim: bool = False) -> DataFrame:
    """Add ``fields``: the line (one trailing CR dropped) split on tabs, no quoting."""
    fields = F.split(_drop_one_cr(F.col("line")), "\t", -1)
    if trim:
        fields = F.transform(fields, strip_edges)
    return lines.withColumn("fields", fields)


def conn_ingest(lines: DataFrame, trim: bool = False, strict: bool = False,
                markers: Markers | None = None) -> DataFrame:
    """Typed connection rows from raw lines (comments skipped, rejects removed).

    With ``strict`` a malformed line is an error that names it, when the rows are used.
    """
    classified = classify_lines(lines, trim)
    if strict:
        where = F.concat_ws(" ", F.lit("malformed line"), "line_no", F.lit("of"), "path", "reason")
        classified = classified.withColumn(
            "kind", F.when(F.col("kind") == "reject", F.raise_error(where).cast("string")).otherwise(F.col("kind")))
    return typed_rows(classified, markers)


def load_whole_logs(lines: DataFrame, conn_path: str) -> DataFrame:
    """Load each log only if every line is well formed; one verdict row per log.

    The rows of the loaded logs are written to ``conn_path``.  A refused log shows
    its first malformed line; a bad line never affects another log.
    """
    classified = classify_lines(lines)
    bad = F.col("kind") == "reject"
    verdicts = stored(classified.groupBy("file_id").agg(
        F.min(F.when(bad, F.struct("line_no", "line", "reason"))).alias("bad"),
        F.count_if(F.col("kind") == "data").alias("n")), "verdicts")
    loaded = verdicts.where("bad IS NULL").select(F.col("file_id").alias("_id"))
    (classified.where(F.col("kind") == "data").join(loaded, F.col("file_id").eqNullSafe(F.col("_id")), "left_semi")
     .select("file_id", "path", "line_no", *typed_columns()).write.mode("overwrite").parquet(conn_path))
    return verdicts.select("file_id", F.col("bad").isNull().alias("loaded"),
                           F.when(F.col("bad").isNull(), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
                           F.col("bad.line_no").alias("bad_line_no"), F.col("bad.line").alias("bad_line"),
                           F.col("bad.reason").alias("reason"))


def conn_rejects(lines: DataFrame, trim: bool = False) -> DataFrame:
    """Every malformed data line with the first reason it fails."""
    return rejected_rows(classify_lines(lines, trim))


def rejects_by_file(lines: DataFrame) -> DataFrame:
    """Count of rejected lines per shipped file and reason."""
    return (conn_rejects(lines).groupBy(F.col("source_file").alias("path"), "reason")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def conn_core(lines: DataFrame) -> DataFrame:
    """Six-column SQL view rows: ts as DOUBLE, endpoints and proto as text.

    One row per accepted line, keyed by (path, line_no); no uid.  Fields 2-6
    are exactly as written, untrimmed.
    """
    return (classify_lines(lines).where(F.col("kind") == "data")
            .select("path", "line_no",
                    strip_edges(_field(0)).try_cast("double").alias("ts"),
                    _field(2).alias("orig_h"), _field(3).alias("orig_p"),
                    _field(4).alias("resp_h"), _field(5).alias("resp_p"),
                    _field(6).alias("proto")))


def register_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Expose any table under ``name`` to Spark SQL and return it as the view."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def register_conn_view(spark: SparkSession, lines: DataFrame,
                       name: str = "curr_conn") -> DataFrame:
    """Expose the six-column rows as a temporary SQL view and return it."""
    return register_view(spark, conn_core(lines), name)


def write_ingest(lines: DataFrame, conn_path: str, quarantine_path: str,
                 trim: bool = False) -> None:
    """Write typed rows and the quarantine as tables, deterministically.

    The lines are parsed once into a narrow form - typed columns for data
    lines, the original text and reason for rejects, nothing for comments -
    which is persisted while both tables are written.  Writes overwrite, so
    a rerun over the same files yields the same tables.
    """
    from pyspark import StorageLevel

    classified = classify_lines(lines, trim)
    is_reject = F.col("kind") == "reject"
    parsed = (classified.where(F.col("kind") != "comment")
              .select(is_reject.alias("_reject"), "path", "line_no",
                      F.when(is_reject, F.col("line")).alias("line"), "reason",
                      *typed_columns())
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        (parsed.where(~F.col("_reject")).select("path", "line_no", *LOG_FIELDS)
         .write.mode("overwrite").parquet(conn_path))
        (parsed.where("_reject")
         .select(F.col("path").alias("source_file"), "line_no", "line", "reason")
         .write.mode("overwrite").parquet(quarantine_path))
    finally:
        parsed.unpersist()


def read_log_text(spark: SparkSession, paths) -> DataFrame:
    """Read connection-log text files into (path, line_no, line) rows.

    Accepts files, folders and gzip files (by their ``.gz`` ending).  A newline is the
    only line end, so a stray carriage return stays in its line.  Large plain files are
    read in splits by many tasks: lines are counted per split, and the counts before a
    split give its first line number.  No file is ever held whole.
    """
    lines = (spark.read.option("lineSep", "\n").text(paths)
             .select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("_id"),
                     F.col("_metadata.file_block_start").alias("_split"), F.col("value").alias("line")))
    splits = lines.groupBy("path", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (lines.join(starts, ["path", "_split"])
            .select("path", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"))


def declared_markers(lines: DataFrame) -> DataFrame:
    """Per path: the unset and empty markers and the set separator its header declares."""
    def first(name: str) -> Column:
        value = _drop_one_cr(F.expr(f"substring(line, {len(name) + 3})"))
        return F.min_by(F.when(F.col("line").startswith(f"#{name}\t"), value),
                        F.when(F.col("line").startswith(f"#{name}\t"), F.col("line_no")))

    return (lines.where(F.col("line").startswith("#")).groupBy(F.col("path").alias("_path"))
            .agg(first("unset_field").alias("unset"), first("empty_field").alias("empty"),
                 first("set_separator").alias("separator")))


def load_log_text(spark: SparkSession, paths, conn_path: str, quarantine_path: str) -> DataFrame:
    """Load text logs with the markers that each declares; returns the written table.

    Malformed lines go to ``quarantine_path`` with their reason.
    """
    lines = read_log_text(spark, paths)
    marked = lines.join(declared_markers(lines), F.col("path") == F.col("_path"), "left")
    classified = classify_lines(marked)
    markers = Markers(F.coalesce("unset", F.lit(UNSET_FIELD)), F.coalesce("empty", F.lit(EMPTY_FIELD)),
                      F.coalesce("separator", F.lit(",")))
    rejected_rows(classified).write.mode("overwrite").parquet(quarantine_path)
    typed_rows(classified, markers).write.mode("overwrite").parquet(conn_path)
    return spark.read.parquet(conn_path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored ``conn_lines`` table, used by
# the tests to check the parse rule by rule.



CLASSIFIED_LINES_SQL = r"""
WITH s AS (
  SELECT path, line_no, line,
         string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1]
                           ELSE line END, chr(9)) AS f
  FROM conn_lines
), c AS (
  SELECT *, left(line, 1) = '#' AS is_comment,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ts_text,
         regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS op_text,
         regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rp_text
  FROM s
)
SELECT *,
  CASE WHEN is_comment THEN NULL
       WHEN len(f) < 7 THEN 'too_few_fields'
       WHEN NOT coalesce(regexp_full_match(ts_text, '[0-9]+(\.[0-9]{1,6})?'), false) THEN 'bad_ts'
       WHEN NOT (coalesce(regexp_full_match(op_text, '[0-9]+')
                          AND TRY_CAST(op_text AS DECIMAL(38,0)) <= 65535, false)
                 AND coalesce(regexp_full_match(rp_text, '[0-9]+')
                          AND TRY_CAST(rp_text AS DECIMAL(38,0)) <= 65535, false)) THEN 'bad_port'
  END AS reason
FROM c
"""

CONN_REJECTS_SQL = f"""
WITH k AS ({CLASSIFIED_LINES_SQL})
SELECT path AS source_file, line_no, line, reason FROM k WHERE reason IS NOT NULL
"""

LOAD_WHOLE_LOGS_SQL = f"""
WITH k AS ({CLASSIFIED_LINES_SQL}),
bad AS (SELECT path, line_no, line, reason FROM k WHERE reason IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY path ORDER BY line_no) = 1),
logs AS (SELECT file_id, path, count(*) FILTER (NOT starts_with(line, '#')) AS n FROM conn_lines GROUP BY ALL)
SELECT l.file_id, b.path IS NULL AS loaded, CASE WHEN b.path IS NULL THEN n ELSE 0 END AS n_rows,
       b.line_no AS bad_line_no, b.line AS bad_line, b.reason
FROM logs l LEFT JOIN bad b ON l.path = b.path
"""

REJECTS_BY_FILE_SQL = f"""
WITH k AS ({CLASSIFIED_LINES_SQL})
SELECT path, reason, count(*) AS n_lines FROM k WHERE reason IS NOT NULL GROUP BY path, reason
"""


def _sql_opt(i: int, dtype: str | None) -> str:
    v = f"f[{i + 1}]"
    if dtype is None:
        return f"CASE WHEN {v} = '-' THEN NULL WHEN {v} = '(empty)' THEN '' ELSE {v} END"
    return f"CASE WHEN {v} IN ('-', '(empty)') THEN NULL ELSE TRY_CAST({v} AS {dtype}) END"


CONN_INGEST_SQL = f"""
WITH k AS ({CLASSIFIED_LINES_SQL})
SELECT path, line_no,
  to_timestamp(0) + to_microseconds(CAST(TRY_CAST(ts_text AS DECIMAL(38,6)) * 1000000 AS BIGINT)) AS ts,
  f[2] AS uid, f[3] AS orig_h, CAST(op_text AS INTEGER) AS orig_p,
  f[5] AS resp_h, CAST(rp_text AS INTEGER) AS resp_p, f[7] AS proto,
  {_sql_opt(7, None)} AS service,
  {_sql_opt(8, "DECIMAL(18,6)")} AS duration,
  {_sql_opt(9, "BIGINT")} AS orig_bytes,
  {_sql_opt(10, "BIGINT")} AS resp_bytes,
  {_sql_opt(11, None)} AS conn_state,
  CASE f[13] WHEN 'T' THEN true WHEN 'F' THEN false END AS local_orig,
  CASE f[14] WHEN 'T' THEN true WHEN 'F' THEN false END AS local_resp,
  {_sql_opt(14, "BIGINT")} AS missed_bytes,
  {_sql_opt(15, None)} AS history,
  {_sql_opt(16, "BIGINT")} AS orig_pkts,
  {_sql_opt(17, "BIGINT")} AS orig_ip_bytes,
  {_sql_opt(18, "BIGINT")} AS resp_pkts,
  {_sql_opt(19, "BIGINT")} AS resp_ip_bytes,
  CASE WHEN f[21] IS NULL OR f[21] = '-' THEN NULL
       WHEN f[21] = '(empty)' THEN []::VARCHAR[]
       ELSE string_split(f[21], ',') END AS tunnel_parents
FROM k WHERE NOT is_comment AND reason IS NULL
"""

CONN_CORE_VIEW_SQL = f"""
WITH k AS ({CLASSIFIED_LINES_SQL})
SELECT path, line_no, TRY_CAST(ts_text AS DOUBLE) AS ts,
       f[3] AS orig_h, f[4] AS orig_p, f[5] AS resp_h, f[6] AS resp_p, f[7] AS proto
FROM k WHERE NOT is_comment AND reason IS NULL
"""


# ---------------------------------------------------------------------------
# Jobs over a data folder (spark, data_dir) -> DataFrame


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from connlens.sources.tables import read_conn_lines

    prepare_session(spark)
    return read_conn_lines(spark, data_dir)


def conn_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the shipped lines into a connection table and a quarantine.

    Both are written under the session's work folder; the typed table is
    returned as read back from storage.
    """
    base = fresh_folder(spark, "conn-ingest")
    write_ingest(_lines(spark, data_dir), f"{base}/conn", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/conn")


def load_whole_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every log that is well formed throughout; a verdict for each log."""
    return load_whole_logs(_lines(spark, data_dir), f"{fresh_folder(spark, 'whole-logs')}/conn")


def conn_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed data line with the first reason it fails."""
    return conn_rejects(_lines(spark, data_dir))


def rejects_by_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of rejected lines per shipped file and reason."""
    return rejects_by_file(_lines(spark, data_dir))


def conn_core_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-column rows, registered and read back as the ``curr_conn`` view."""
    return register_conn_view(spark, _lines(spark, data_dir), "curr_conn")
