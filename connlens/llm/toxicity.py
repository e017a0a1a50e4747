"""Toxicity of documents from their sentences, learnt from document labels.

Multiple-instance learning: a label says that a document is toxic, not where.
Each sentence gets a probability from its words, and a noisy-or combines them: a
document is toxic if at least one sentence is.  Training the combination on
document labels teaches the sentence scores, which then locate the offending
sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm import words
from connlens.llm.session import prepare_text_session
from connlens.llm.training import FEATURES, Adam, documents_with, features, labelled_sample
from connlens.sources.tables import read_table

#: Labelled documents that a model is fitted on, at most about this many.
MAX_TRAINING_DOCS = 6000
ROUNDS = 120
#: Strength of the sparse penalty that keeps chance words at weight zero.
PENALTY = 0.5
MIN_DOCS_PER_WORD = 4

#: Bytes of the word beginnings that count as features, for compounds and inflections.
PREFIXES = (5, 7)

_TYPE = "struct<score: double, sentences: array<struct<start: long, end: long, score: double>>>"
_ARROW = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


class Sentences:
    """Words of several texts, with the sentence and the text each belongs to."""

    def __init__(self, buffer: bytes, text_starts: np.ndarray):
        hashes, self.starts, self.ends = words.word_hashes(buffer.translate(words.ALNUM_FOLDED), PREFIXES)
        hashes[1:][hashes[1:, 0] == hashes[:-1, 0]] = 0  # a word said again adds nothing
        self.index = features(hashes)
        doc = np.searchsorted(text_starts, self.starts, side="right") - 1
        stops = np.flatnonzero(_ENDS[np.frombuffer(buffer, dtype=np.uint8)])
        number = np.searchsorted(stops, self.starts, side="right") + doc
        self.first = np.flatnonzero(np.diff(number, prepend=-1))
        self.doc = doc[self.first]


def sentence_logits(model: np.ndarray, index: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log odds of each sentence: the sum of its words' weights and a bias (the last weight)."""
    if not len(first):
        return np.zeros(0)
    return np.add.reduceat(model[index].sum(axis=1), first) + model[-1]


def noisy_or(logits: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Probability that at least one sentence of each document is toxic; 0 without sentences."""
    return -np.expm1(-np.bincount(doc, weights=np.logaddexp(0, logits), minlength=n_docs))


def fit(rows: list, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of words and a bias from (text, label) rows."""
    index, first, doc, size = [], [], [], 0
    spread = np.zeros(FEATURES, dtype=np.int64)
    texts = [words.to_bytes(text) for text, _ in rows]
    for start, _, buffer, starts in words.chunks(texts, None):
        part = Sentences(buffer, starts)
        # A buffer holds whole texts, so the documents of each word add up.
        of_word = np.repeat(part.doc, np.diff(part.first, append=len(part.index)) * part.index.shape[1])
        spread += documents_with(part.index.ravel(), of_word)
        index.append(part.index.astype(np.int32))
        first.append(part.first + size)
        doc.append(part.doc + start)
        size += len(part.index)
    model = np.zeros(FEATURES + 1)
    model[-1] = -5.0
    if not size:
        return model
    index, first, doc = map(np.concatenate, (index, first, doc))
    columns = index.shape[1]
    sentence = np.repeat(np.repeat(np.arange(len(first), dtype=np.int32), np.diff(first, append=size)), columns)
    index = index.ravel()
    known = spread >= MIN_DOCS_PER_WORD
    known[0] = False
    kept = known[index]
    index, sentence = index[kept], sentence[kept]
    labels = np.array([label for _, label in rows], dtype=float)
    adam = Adam(model, 0.1)
    for _ in range(rounds):
        logits = np.bincount(sentence, weights=model[index], minlength=len(first)) + model[-1]
        chance = 1 / (1 + np.exp(-np.clip(logits, -60, 60)))
        whole = np.clip(noisy_or(logits, doc, len(rows)), 1e-6, 1)
        slope = chance * np.where(labels > 0, 1 - 1 / whole, 1.0)[doc]
        gradient = np.bincount(index, weights=slope[sentence], minlength=FEATURES + 1)
        gradient[:-1] += PENALTY * np.sign(model[:-1])
        gradient[-1] = slope.sum()
        adam.step(gradient)
    return model


def score_texts(texts: list[str | None], model: np.ndarray) -> list[dict]:
    """Score of each text and the places of its offending sentences, in code points."""
    raws = [words.to_bytes(t) for t in texts]
    out = []
    for _, _, buffer, starts in words.chunks(raws, None):
        part = Sentences(buffer, starts)
        logits = sentence_logits(model, part.index, part.first)
        scores = noisy_or(logits, part.doc, len(starts) - 1)
        found: list[list[dict]] = [[] for _ in scores]
        last = np.append(part.first[1:], len(part.index)) - 1
        bad = np.flatnonzero(logits >= 0)
        doc = part.doc[bad]
        edges = np.stack([starts[doc], part.starts[part.first[bad]], part.ends[last[bad]]], axis=1)
        # One walk over the buffer counts the code points before all of them.
        order = np.argsort(edges, axis=None, kind="stable")
        points = np.empty(edges.size, np.int64)
        points[order] = words.points_before(buffer, edges.ravel()[order])
        for k, text, (origin, begin, end) in zip(bad, doc, points.reshape(-1, 3).tolist()):
            found[text].append({"start": begin - origin, "end": end - origin,
                                "score": float(1 / (1 + np.exp(-logits[k])))})
        out += [{"score": float(s), "sentences": f} for s, f in zip(scores, found)]
    return out


def toxicity(docs: DataFrame, model: np.ndarray, text_col: str = "text") -> Column:
    """A struct column for ``docs``: ``score`` from 0 to 1, and offending ``sentences``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(score_texts(batch.to_pylist(), shared.value), _ARROW)

    return F.arrow_udf(run, _TYPE)(F.col(text_col))


def held_out(id_col: str) -> Column:
    """True for the fifth of all ids that training never sees (null ids: false)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", max_training_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Score every document with a model learnt from the labels that are not held out.

    Only texts are inputs of a score.  Null and empty texts score 0.
    """
    seen = labels.where(~held_out(id_col))
    model = fit(labelled_sample(docs, seen, F.col("toxic"), max_training_docs, id_col, text_col))
    return (docs.select(F.col(id_col).alias("doc_id"), toxicity(docs, model, text_col).alias("_t"))
            .select("doc_id", held_out("doc_id").alias("held_out"), F.col("_t.score").alias("score"),
                    (F.col("_t.score") >= 0.5).cast("int").alias("predicted"),
                    F.col("_t.sentences").alias("sentences")))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels table."""
    prepare_text_session(spark)
    return toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
