"""Quality rules for documents: base counts and compression bands.

The compressed size of a text tells how much it repeats itself.  A text whose
zstandard ratio is too high for its length is repetitive, one whose ratio is too
low is noise such as encoded data.  Short texts compress less than long ones, so
the limits depend on length.  Chunks of a fixed size, and the shorter last one, are
held to limits of their own, which finds repetition or noise that the rest of a long
text hides.

How much clean text compresses also depends on its language and kind.  Where documents are
labelled, the greatest ratio for each length follows the good ones among them, and
the fixed bands only bound what no label speaks for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm import words
from connlens.llm.session import prepare_text_session
from connlens.operators.ranking import global_positions
from connlens.session import stored
from connlens.sources.tables import read_table

#: (least length in bytes, least ratio, greatest ratio); shorter texts are not judged.
BANDS = ((150, 1.05, 3.0), (600, 1.2, 3.5), (2500, 1.35, 4.0), (10000, 1.35, 4.5))
CHUNK_BYTES = 4096
#: Limits of full chunks; the last chunk has those of a text of its length.
CHUNK_BAND = (1.3, 4.5)
#: (length in bytes, least ratio) of chunks that are mostly ASCII, as encoded data is; in between,
#: the limit is interpolated.  Base64 stays below these ratios, and prose in Latin letters above.
ASCII_LEAST = ((150, 1.05), (200, 1.085), (300, 1.14), (450, 1.215), (600, 1.255), (900, 1.31), (1200, 1.345),
               (1800, 1.39), (2500, 1.44), (4096, 1.5))
#: Share of a text's bytes that may lie in chunks outside their limits.
CHUNK_SHARE = 0.3

#: Lengths are grouped in steps of half a doubling; a step with fewer good texts is not learnt from.
LEAST_TEXTS = 40
#: Share of the good texts of a length that the limit lets through, and the room above them.
LET_THROUGH, ROOM = 0.995, 1.01

_SPACE = " \t\n\v\f\r"
_ASCII = bytes(range(128))
_FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(),
           "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(), "base_failed": pa.bool_(),
           "ratio": pa.float64(), "odd_chunks": pa.float64(), "kept": pa.bool_()}
_TYPE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
         "base_failed boolean, ratio double, odd_chunks double, kept boolean")


def repeated_window_words(hashes: np.ndarray, window: int = 8) -> int:
    """Words inside windows of consecutive words that occur twice or more."""
    found = words.ngrams(hashes, window)
    ordered = np.sort(found)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(found, repeated))
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    edges[starts] += 1
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def band(size: int) -> tuple[float, float]:
    """Least and greatest ratio of a text of ``size`` bytes."""
    limits = [(low, high) for least, low, high in BANDS if size >= least]
    return limits[-1] if limits else (0.0, np.inf)


def is_odd(chunk: bytes, ratio: float) -> bool:
    """Whether a chunk with this ratio is repetition or noise; chunks too short to judge are not."""
    size = len(chunk)
    low, high = CHUNK_BAND if size == CHUNK_BYTES else band(size)
    if size >= ASCII_LEAST[0][0] and 2 * len(chunk.translate(None, _ASCII)) < size:
        low = max(low, np.interp(size, *zip(*ASCII_LEAST)))
    return not low <= ratio <= high


def compression(raw: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Ratio of the whole text (0 if empty), and the share of its bytes in odd chunks."""
    if not raw:
        return 0.0, 0.0
    ratio = len(raw) / len(compressor.compress(raw))
    if len(raw) <= CHUNK_BYTES:
        return ratio, float(is_odd(raw, ratio))
    chunks = [raw[k:k + CHUNK_BYTES] for k in range(0, len(raw), CHUNK_BYTES)]
    odd = sum(len(c) for c in chunks if is_odd(c, len(c) / len(compressor.compress(c))))
    return ratio, odd / len(raw)


def within_bands(size: int, ratio: float, odd_chunks: float) -> bool:
    """Whether a text of ``size`` bytes compresses as prose of its length does."""
    low, high = band(size)
    return low <= ratio <= high and odd_chunks <= CHUNK_SHARE


class LearntLimits:
    """The greatest ratio of good text by its length, from (step, mean log2 of its lengths, ratio) of each step."""

    def __init__(self, learnt: Iterable[tuple[int, float, float]] = ()):
        steps, self.places, self.ratios = np.array(sorted(learnt), dtype=float).reshape(-1, 3).T
        self.least, self.most = (2 ** (steps[0] / 2), 2 ** ((steps[-1] + 1) / 2)) if len(steps) else (np.inf, 0)

    def allow(self, size: int, ratio: float) -> bool:
        """Whether good texts of this length reach the ratio; lengths without enough of them are not judged."""
        return not self.least <= size < self.most or ratio <= np.interp(np.log2(size), self.places, self.ratios)


def learn_limits(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LearntLimits:
    """Limits from all documents whose ids are in ``good``.

    Tasks compress the texts, and only lengths and ratios are moved and sorted; the driver gets
    three numbers for each step of length.
    """
    measured = docs.select(F.col(id_col).alias("_id"), F.octet_length(text_col).alias("size"),
                           quality_measures(text_col).alias("q"))
    known = good.select(F.col(id_col).alias("_id")).distinct()
    place = F.log2(F.greatest("size", F.lit(1)))
    texts = (stored(measured.join(known, "_id").select("size", "q.ratio", "q.kept"), "good-texts").where("kept")
             .select(F.floor(2 * place).alias("step"), place.alias("place"), "ratio"))
    ordered = global_positions(texts, ["step", "ratio"])
    steps = (ordered.groupBy("step").agg(F.count(F.lit(1)).alias("n"), F.avg("place").alias("place"),
                                         F.min("pos").alias("first")).where(F.col("n") >= LEAST_TEXTS))
    # The quantile lies between two neighbours in the order of a step's ratios.
    at = (F.col("n") - 1) * LET_THROUGH
    around = (ordered.select("step", "ratio", "pos").join(F.broadcast(steps), "step")
              .where((F.col("pos") - F.col("first")).between(F.floor(at), F.floor(at) + 1))
              .groupBy("step", "place", (at - F.floor(at)).alias("share"))
              .agg(F.min("ratio").alias("low"), F.max("ratio").alias("high")).collect())
    return LearntLimits((r.step, r.place, (r.low + (r.high - r.low) * r.share) * ROOM) for r in around)


def _measure(texts: list[str | None], limits: LearntLimits) -> pa.StructArray:
    compressor = zstandard.ZstdCompressor(level=3)
    raws = [words.to_bytes(t) for t in texts]
    rows = []
    for first, hashes, offsets in words.word_lists(raws, words.SPACED):
        for k in range(len(offsets) - 1):
            raw, text = raws[first + k], texts[first + k] or ""
            own = hashes[offsets[k]:offsets[k + 1]]
            repeats = repeated_window_words(own)
            failed = len(own) < 20 or 100 * repeats > 30 * len(own)
            ratio, odd = compression(raw, compressor)
            rows.append((len(own), len(text) - sum(map(text.count, _SPACE)),
                         len(raw) - len(raw.translate(None, b"#*$%&|<>")), repeated_lines(text),
                         repeats, failed, ratio, odd, not failed and within_bands(len(raw), ratio, odd) and limits.allow(len(raw), ratio)))
    columns = zip(*rows) if rows else [[] for _ in _FIELDS]
    return pa.StructArray.from_arrays(
        [pa.array(list(c), t) for c, t in zip(columns, _FIELDS.values())], list(_FIELDS))


def quality_measures(text: str | Column, limits: LearntLimits | None = None) -> Column:
    """A struct of counts, compression figures and the verdict ``kept`` for a text.

    Words are runs of anything but ASCII white space.  A text fails the base rule
    with fewer than 20 words, or with over 30 % of its words in repeated 8-word
    windows.  Null and empty texts have no words and fail.
    """
    limits = limits or LearntLimits()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _measure(batch.to_pylist(), limits)

    return F.arrow_udf(run, _TYPE)(text)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   good: DataFrame | None = None) -> DataFrame:
    """One row per document: its id and the fields of ``quality_measures``.

    ``good`` holds ids of documents known to be good; without it only the fixed bands apply.
    """
    limits = learn_limits(docs, good, id_col, text_col) if good is not None else None
    return (docs.select(F.col(id_col).alias("doc_id"), quality_measures(text_col, limits).alias("_q"))
            .select("doc_id", "_q.*"))


def keep_good(docs: DataFrame, text_col: str = "text", good: DataFrame | None = None,
              id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns.

    Null, empty and very short texts fail the base rule and go.
    """
    limits = learn_limits(docs, good, id_col, text_col) if good is not None else None
    return docs.where(quality_measures(text_col, limits)["kept"])


def known_good(labels: DataFrame) -> DataFrame:
    """Ids of the documents that a table of labels calls good."""
    return labels.where("quality = 1").select("doc_id")


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and compression verdict for every document."""
    prepare_text_session(spark)
    return quality_report(read_table(spark, data_dir, "documents"),
                          good=known_good(read_table(spark, data_dir, "labels")))
