"""Mix a corpus to target weights when documents belong to domains only in part.

A classifier learnt from a labelled table gives every document a probability for
each domain.  A document with probability p for a domain counts as p times its
words there.  Nonnegative document rates are then fitted so that the expected
words of every domain meet its target: projected gradient descent on least
squares, starting from rate 1.  Each step is one aggregation over all documents
that returns one number per domain; the rates themselves are never gathered, since
they follow from the steps taken so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm import words
from connlens.llm.session import prepare_text_session
from connlens.llm.training import FEATURES, features
from connlens.session import partitions_for_rows, stored
from connlens.sources.tables import read_table

#: Share of all words that each domain should have in the mix.
TARGET_SHARES = {"prose": 0.84, "noise": 0.10, "toxic": 0.06}
#: Domains that are never thinned out: the mix grows until their share holds all their words.
WHOLE_DOMAINS = ("prose",)
#: Words of the mix for each word of the corpus, or for each that the whole domains ask for if these are more.
TOTAL_FACTOR = 1.05
#: Quasi-Newton steps that fit the domain classifier, at most.
ROUNDS = 30
MIN_DOCS_PER_WORD = 4
#: Standard deviations by which a word's documents must differ from all documents in some domain.
CHANCE = 5.0
PENALTY = 0.3
#: Fitting ends when the relative miss is below this, or has not shrunk for some steps.
TOLERANCE = 1e-6
PATIENCE = 8


def domain_of(labels_quality: str = "quality", labels_toxic: str = "toxic") -> Column:
    """The domain that a row of the labels table names."""
    return (F.when(F.col(labels_toxic) == 1, "toxic").when(F.col(labels_quality) == 0, "noise")
            .when(F.col(labels_quality) == 1, "prose"))


def _word_features(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First text, distinct features, their texts, word counts and distinct counts, by group."""
    for first, hashes, offsets in words.word_lists([words.to_bytes(t) for t in texts], words.SPACED_FOLDED):
        counts = np.diff(offsets)
        pairs = np.unique(np.repeat(np.arange(len(counts)), counts) * FEATURES + features(hashes))
        doc = pairs // FEATURES
        yield first, pairs % FEATURES, doc, counts, np.bincount(doc, minlength=len(counts))


def _posteriors(model: np.ndarray, index: np.ndarray, doc: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Probability of each domain; features count by the square root of a text's length."""
    scale = 1 / np.sqrt(np.maximum(distinct, 1))
    logits = np.stack([np.bincount(doc, weights=w[index], minlength=len(distinct)) * scale + w[-1]
                       for w in model], axis=1)
    chance = np.exp(logits - logits.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def word_set(text: str) -> Column:
    """The distinct word features of a text column, as an array."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, found = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
            for _, index, _, _, distinct in _word_features(batch.to_pylist()):
                sizes.append(distinct)
                found.append(index)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                           pa.array(np.concatenate(found), pa.int32()))

    return F.arrow_udf(run, "array<int>")(F.col(text))


def _word_vectors(found: str, known: np.ndarray) -> Column:
    """Vectors over the ``known`` features; features count by the square root of a text's length."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            distinct = batch.value_lengths().to_numpy(zero_copy_only=False)
            index = batch.flatten().to_numpy()
            kept = np.isin(index, known)
            ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(distinct)])]
            ends = pa.array(ends, pa.int32())
            places = pa.array(np.searchsorted(known, index[kept]), pa.int32())
            values = pa.array(np.repeat(1 / np.sqrt(np.maximum(distinct, 1)), distinct)[kept])
            yield pa.StructArray.from_arrays(
                [pa.array(np.zeros(len(batch)), pa.int8()), pa.array(np.full(len(batch), len(known)), pa.int32()),
                 pa.ListArray.from_arrays(ends, places), pa.ListArray.from_arrays(ends, values)],
                ["type", "size", "indices", "values"])

    return F.arrow_udf(run, VectorUDT())(F.col(found))


def telling_words(rows: DataFrame, shares: dict[str, float]) -> np.ndarray:
    """Features that some domain has more or less often than chance gives it, in (``found``, ``domain``) rows."""
    weight = 1 / F.sqrt(F.greatest(F.size("found"), F.lit(1)))
    counted = (rows.select(F.explode("found").alias("word"), "domain", weight.alias("w")).groupBy("word")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("sum"), F.sum(F.col("w") * F.col("w")).alias("squares"),
                    *[F.sum(F.when(F.col("domain") == d, F.col("w")).otherwise(0.0)).alias(f"in_{d}") for d in shares]))
    tells = [F.abs(F.col(f"in_{d}") - share * F.col("sum")) > CHANCE * F.sqrt(share * (1 - share) * F.col("squares"))
             for d, share in shares.items() if 0 < share < 1]
    found = counted.where((F.col("n") >= MIN_DOCS_PER_WORD) & reduce(or_, tells, F.lit(False))).select("word")
    return np.sort(found.toArrow()["word"].to_numpy())


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id",
                text_col: str = "text", domain_col: str = "domain", rounds: int = ROUNDS) -> np.ndarray:
    """Softmax regression on the words of all labelled documents: one row of weights a domain.

    Null labels and ids are left out; an id with several labels takes the greatest.  Words of
    few documents, and those that tell nothing by themselves, keep the weight zero.  The driver
    holds weights only, never documents or labels.

    Every task returns sums for all words, in each step of the fit.  So there are about as many
    tasks as cores, however many files the documents fill.
    """
    model = np.zeros((len(domains), FEATURES + 1), dtype=np.float32)
    known = (labelled.select(F.col(id_col).alias("_id"), F.col(domain_col).alias("domain"))
             .where("_id IS NOT NULL AND domain IS NOT NULL").groupBy("_id").agg(F.max("domain").alias("domain"))
             .where(F.col("domain").isin(domains)))
    rows = stored(docs.select(F.col(id_col).alias("_id"), word_set(text_col).alias("found"))
                  .join(known.hint("merge"), "_id").select("found", "domain"), "labelled-words")
    counts = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    total = sum(counts.values())
    if not total:
        return model
    rows = rows.coalesce(partitions_for_rows(docs.sparkSession, total))
    shares = np.array([counts.get(d, 0) for d in domains]) / total
    model[:, -1] = np.log(shares + 1e-6)
    words_used = telling_words(rows, dict(zip(domains, shares.tolist())))
    if len(counts) < 2 or not len(words_used):
        return model
    present = [k for k, d in enumerate(domains) if d in counts]
    place = F.array_position(F.array(*[F.lit(domains[k]) for k in present]), F.col("domain")) - 1
    fitted = LogisticRegression(family="multinomial", maxIter=rounds, regParam=PENALTY / total, elasticNetParam=1.0,
                                standardization=False).fit(
        rows.select(_word_vectors("found", words_used).alias("features"), place.cast("double").alias("label")))
    model[np.ix_(present, words_used)] = fitted.coefficientMatrix.toArray()
    model[present, -1] = fitted.interceptVector.toArray()
    return model


def domain_posteriors(docs: DataFrame, model: np.ndarray, text_col: str = "text") -> Column:
    """A struct column: ``n_words``, and ``domains``, the probability of each domain."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, chances = [np.zeros(0, np.int64)], [np.zeros((0, len(shared.value)))]
            for _, index, doc, counts, distinct in _word_features(batch.to_pylist()):
                sizes.append(counts)
                chances.append(_posteriors(shared.value, index, doc, distinct))
            flat = np.concatenate(chances)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], pa.int32()),
                pa.array(flat.ravel()))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), lists], ["n_words", "domains"])

    return F.arrow_udf(run, "struct<n_words: long, domains: array<double>>")(F.col(text_col))


def document_rate(domains: str | Column, steps: list[np.ndarray]) -> Column:
    """The rate after these steps: start at 1, and never go below 0."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    return F.aggregate(taken, F.lit(1.0), lambda rate, step: F.greatest(
        F.lit(0.0), rate - F.aggregate(F.zip_with(domains, step, lambda p, s: p * s), F.lit(0.0),
                                       lambda a, b: a + b)))


def fit_rates(members: DataFrame, targets: np.ndarray, tolerance: float = TOLERANCE) -> list[np.ndarray]:
    """Steps whose rates bring the expected words of each domain to ``targets``.

    ``members``: (n_words, domains).  The gradient is scaled by the inverse of the
    domains' overlap among documents that still have a rate, so small domains
    converge as fast as large ones.  Fitting also ends when ``PATIENCE`` steps bring
    nothing, as when a domain with a target has no words; the best rates count.
    """
    size = len(targets)
    steps: list[np.ndarray] = []
    best, best_steps = np.inf, 0
    mass = [F.sum(F.col("n_words") * F.col("rate") * F.col("domains")[i]) for i in range(size)]
    overlap = [F.sum(F.when(F.col("rate") > 0, F.col("n_words") * F.col("domains")[i] * F.col("domains")[j]))
               for i in range(size) for j in range(size)]
    while True:
        found = members.withColumn("rate", document_rate("domains", steps)).agg(*mass, *overlap).first()
        found = np.array([x or 0.0 for x in found])
        miss = found[:size] - targets
        error = float(np.abs(miss).sum() / max(1.0, targets.sum()))
        if error < best:
            best, best_steps = error, len(steps)
        if best <= tolerance or len(steps) - best_steps >= PATIENCE:
            return steps[:best_steps]
        steps.append(np.linalg.pinv(found[size:].reshape(size, size)) @ miss)


def mixing_rates(docs: DataFrame, labelled: DataFrame, shares: dict[str, float], total_factor: float = 1.0,
                 id_col: str = "doc_id", text_col: str = "text", domain_col: str = "domain",
                 whole: tuple[str, ...] = WHOLE_DOMAINS,
                 repeat_all: bool = True) -> tuple[list[str], np.ndarray, list[np.ndarray]]:
    """Fit classifier and rates; returns the domains, the classifier and the steps.

    Without ``repeat_all`` only the ``whole`` domains may grow: another one that lacks words
    for its share keeps those it has.
    """
    domains = sorted(shares)
    model = fit_domains(docs, labelled, domains, id_col, text_col, domain_col)
    members = stored(docs.select(domain_posteriors(docs, model, text_col).alias("m")).select("m.*"), "domains")
    weights = np.array([shares[d] for d in domains])
    weights = weights / weights.sum()
    held = members.agg(F.sum("n_words"), *[F.sum(F.col("n_words") * F.col("domains")[i])
                                           for i in range(len(domains))]).first()
    total = max([held[0] or 0, *[(held[i + 1] or 0) / weights[i] for i, d in enumerate(domains)
                                 if d in whole and weights[i] > 0]])
    targets = weights * total * total_factor
    if not repeat_all:
        targets = np.array([t if d in whole else min(t, held[i + 1] or 0) for i, (d, t) in enumerate(zip(domains, targets))])
    return domains, model, fit_rates(members, targets)


def mixing_report(docs: DataFrame, labelled: DataFrame, shares: dict[str, float] = TARGET_SHARES,
                  total_factor: float = TOTAL_FACTOR) -> DataFrame:
    """Per document: words, probability of each domain, rate, and whole copies in the mix."""
    domains, model, steps = mixing_rates(docs, labelled, shares, total_factor)
    rows = docs.select("doc_id", "text", domain_posteriors(docs, model).alias("m"))
    rate = document_rate("m.domains", steps)
    return rows.select("doc_id", F.col("m.n_words").alias("n_words"),
                       *[F.col("m.domains")[i].alias(f"p_{d}") for i, d in enumerate(domains)],
                       rate.alias("rate"), copies(rate, "doc_id", "text").alias("copies"))


def copies(rate: Column, *key: str) -> Column:
    """A whole number of copies whose mean over documents is the rate; fixed for each key."""
    chance = F.pmod(F.xxhash64(F.lit("copies"), *key), F.lit(1 << 40)) / float(1 << 40)
    return F.floor(rate + chance).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, shares: dict[str, float] = TARGET_SHARES,
        total_factor: float = TOTAL_FACTOR, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as its rate asks, with all their columns.

    Noise and toxic text are thinned out where they exceed their share, but never repeated.
    Null and empty texts have no words; they get the rate of the classifier's prior.
    """
    _, model, steps = mixing_rates(docs, labelled, shares, total_factor, id_col, text_col, repeat_all=False)
    rows = docs.select(F.struct("*").alias("row"), domain_posteriors(docs, model, text_col).alias("m"))
    count = copies(document_rate("m.domains", steps), f"row.{id_col}", f"row.{text_col}")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), count))).select("row.*")


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that bring prose, noise and toxic text to their target shares of all words."""
    prepare_text_session(spark)
    labels = read_table(spark, data_dir, "labels").select("doc_id", domain_of().alias("domain"))
    return mixing_report(read_table(spark, data_dir, "documents"), labels)
