"""Language of web pages from several kinds of evidence.

The text speaks through word frequencies of each language.  The language a page
declares in its markup, and the last label of its host name, count as far as they
agree with the texts of the whole table.  The pages of a host set its prior, smoothed
by its site, which is smoothed by all pages.  All of this comes from grouped sums over
the table; a page's own text is taken out of its host's prior.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm import words
from connlens.llm.extraction import leaf_blocks
from connlens.llm.session import prepare_text_session
from connlens.llm.training import FEATURES, drawn, features
from connlens.session import stored
from connlens.sources.tables import read_table

#: Documents of known language that word frequencies come from, at most about this many,
#: shared evenly by the languages.
MAX_TRAINING_DOCS = 4000
#: Documents that each language may have at least, however many languages there are.
LEAST_TRAINING_DOCS = 20
#: A text counts as this many independent words at most: neighbouring words repeat each other.
TEXT_WORDS = 40
#: Pages' worth of belief that a site gives its hosts, and the table its sites.
SMOOTHING = 5.0

_DECLARED = re.compile(r"<html\b[^>]*?\slang\s*=\s*[\"']?\s*([a-z]{2,3})", re.I)


class WordModel:
    """Log frequencies of hashed words in each language; words of no sample share one row."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        seen = np.flatnonzero(counts.any(axis=0))
        self.languages = languages
        self.place = np.full(FEATURES, len(seen), dtype=np.int32)
        self.place[seen] = np.arange(len(seen))
        known = np.append(counts[:, seen], np.zeros((len(languages), 1)), axis=1) + 0.5
        totals = counts.sum(axis=1, keepdims=True) + 0.5 * FEATURES
        self.logs = np.log(known / totals).T.astype(np.float32)


def fit_words(rows: list[tuple[str | None, str]]) -> WordModel:
    """Learn words from (text, language) rows."""
    languages = sorted({lang for _, lang in rows})
    counts = np.zeros((len(languages), FEATURES), dtype=np.float32)
    for lang, row in zip(languages, counts):
        texts = [words.to_bytes(text) for text, label in rows if label == lang]
        for _, hashes, _ in words.word_lists(texts, words.ALNUM_FOLDED):
            row += np.bincount(features(hashes), minlength=FEATURES)
    return WordModel(languages, counts)


def training_texts(documents: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> list[tuple[str, str]]:
    """Distinct (text, lang) rows of every language in ``documents``, a bounded number of each.

    Rows are drawn by a hash of their text, so the sample does not depend on row order.
    A language with few texts gives all of them.
    """
    known = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect()
    if not sizes:
        return []
    each = max(LEAST_TRAINING_DOCS, max_docs // len(sizes))
    # The counts are off by some percent, which must not cost a small language any text.
    shares = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, 1.0 if n <= 1.2 * each else each / n)])
    return [tuple(r) for r in known.where(drawn("text", shares[F.col("lang")])).distinct().collect()]


def page_text(page: str | None) -> str:
    """Text of a page outside menus, footers and the like; all of it if nothing else is left."""
    blocks = leaf_blocks(page)
    own = [b.text for b in blocks if not b.aside]
    return "\n".join(own or [b.text for b in blocks])


def text_log_likelihood(texts: list[str], model: WordModel) -> np.ndarray:
    """Log likelihood of each text in each language, as of at most ``TEXT_WORDS`` words."""
    out = []
    for _, hashes, offsets in words.word_lists([words.to_bytes(t) for t in texts], words.ALNUM_FOLDED):
        index = model.place[features(hashes)]
        for a, b in zip(offsets[:-1], offsets[1:]):
            out.append(model.logs[index[a:b]].sum(axis=0) * min(1.0, TEXT_WORDS / max(1, b - a)))
    return np.array(out, dtype=float).reshape(-1, len(model.languages))


def normalised(scores: np.ndarray) -> np.ndarray:
    """Probabilities from log scores, a row for each page."""
    parts = np.exp(scores - scores.max(axis=1, keepdims=True))
    return parts / parts.sum(axis=1, keepdims=True)


def page_evidence(html: Column, model) -> Column:
    """A struct column: ``declared`` language, ``text`` log likelihoods, and ``belief`` from the text alone."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pages = batch.to_pylist()
            declared = [m[1].lower() if (m := _DECLARED.search(p or "")) else "" for p in pages]
            text = text_log_likelihood([page_text(p) for p in pages], model.value)
            lists = [pa.array(rows.tolist(), pa.list_(pa.float64())) for rows in (text, normalised(text))]
            yield pa.StructArray.from_arrays([pa.array(declared, pa.string()), *lists], ["declared", "text", "belief"])

    return F.arrow_udf(run, "struct<declared: string, text: array<double>, belief: array<double>>")(html)


def _sums(pages: DataFrame, key: str, size: int) -> DataFrame:
    """Expected pages of each language for each value of ``key``."""
    return pages.groupBy(key).agg(F.array(*[F.sum(F.col("belief")[i]) for i in range(size)]).alias(f"by_{key}"))


def fused(total: np.ndarray, languages: list[str]) -> Column:
    """A struct column: the most likely ``lang`` of a page and its ``probability``, from all evidence.

    What the other pages of a host say is smoothed by its site, and that by all pages.  A
    page never counts as evidence for itself.
    """
    base, size = total / total.sum(), len(total)

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            text, own, host, site, suffix, declared = (
                column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size) for column in batch)
            others = lambda pages: np.maximum(pages - own, 0.0)
            count = lambda pages: pages.sum(axis=1, keepdims=True) - 1 + SMOOTHING
            prior = (others(site) + SMOOTHING * base) / count(site)
            prior = (others(host) + SMOOTHING * prior) / count(host)
            told = sum(np.log((others(pages) + 1.0) / (total + size)) for pages in (suffix, declared))
            chance = normalised(np.log(prior) + text + told)
            best = chance.argmax(axis=1)
            yield pa.StructArray.from_arrays([pa.array([languages[k] for k in best], pa.string()),
                                              pa.array(chance.max(axis=1))], ["lang", "probability"])

    return F.arrow_udf(run, "struct<lang: string, probability: double>")(
        "text", "belief", "by_host", "by_site", "by_suffix", "by_declared")


def page_languages(pages: DataFrame, documents: DataFrame,
                   max_training_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """The most likely language of every page, and its probability.

    ``documents`` (text, lang) gives the languages and their words.  Missing
    addresses, hosts and declarations are values of their own, and a page without
    text rests on the other evidence.
    """
    model = fit_words(training_texts(documents, max_training_docs))
    size = len(model.languages)
    if not size:
        return pages.select("page_id", "url", F.lit(None).cast("string").alias("lang"),
                            F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("declared"))

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = stored(
        pages.select("page_id", "url", host.alias("host"),
                     page_evidence(F.col("html"), pages.sparkSession.sparkContext.broadcast(model)).alias("e"))
        .select("page_id", "url", "host", F.substring_index("host", ".", -2).alias("site"),
                F.substring_index("host", ".", -1).alias("suffix"), "e.*"), "evidence")

    everything = rows.agg(*[F.sum(F.col("belief")[i]) for i in range(size)]).first()
    total = np.array([x or 0.0 for x in everything]) + 1.0
    out = rows
    for key in ("host", "site", "suffix", "declared"):
        out = out.join(_sums(rows, key, size), key)
    return (out.withColumn("best", fused(total, model.languages))
            .select("page_id", "url", "best.lang", "best.probability", F.nullif("declared", F.lit("")).alias("declared")))


def page_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page."""
    prepare_text_session(spark)
    return page_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))
