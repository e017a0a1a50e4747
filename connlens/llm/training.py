"""Bounded samples of labelled documents, and hashed word features to learn from them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word features are hashed to this many weights.
FEATURES = 1 << 19
_SHIFT = np.uint64(64 - 19)
#: Samples are drawn by a hash in this range, so fine that the share may be tiny.
_HASHES = 1 << 40


def drawn(key: str, share: float | Column) -> Column:
    """Whether the hash of a row's ``key`` puts it into a sample of this share of all keys."""
    return F.pmod(F.xxhash64(key), F.lit(_HASHES)) < F.lit(share) * float(_HASHES)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, max_rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> list:
    """Rows (text, label) of at most about ``max_rows`` labelled documents.

    The sample is drawn from the labels by a hash of the id, so it does not depend
    on row order, and its size does not depend on the corpus.  Null labels and ids
    are left out; an id with several labels takes the greatest.
    """
    known = (labels.select(F.col(id_col).alias("_id"), label.alias("label"))
             .where("_id IS NOT NULL AND label IS NOT NULL").groupBy("_id").agg(F.max("label").alias("label")))
    total = known.count()
    share = min(1.0, max_rows / max(1, total))
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(known.where(drawn("_id", share))), "_id")
            .select(F.xxhash64("_id", "text").alias("_order"), "text", "label")
            .orderBy("_order").limit(2 * max_rows).select("text", "label").collect())


def features(hashes: np.ndarray) -> np.ndarray:
    """The weight that belongs to each word hash."""
    return (hashes >> _SHIFT).astype(np.int64)


def documents_with(index: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every feature, the number of documents (owners) that it occurs in."""
    pairs = np.unique(index * (int(owner.max(initial=0)) + 1) + owner)
    return np.bincount(pairs // (int(owner.max(initial=0)) + 1), minlength=FEATURES)


def frequent(index: np.ndarray, owner: np.ndarray, least: int) -> np.ndarray:
    """A mask over all features: those that occur in at least ``least`` documents."""
    return documents_with(index, owner) >= least


class Adam:
    """Adam steps for one array of weights."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.t = weights, rate, 0
        self.m, self.v = np.zeros_like(weights), np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self.t += 1
        self.m += 0.1 * (gradient - self.m)
        self.v += 0.01 * (gradient * gradient - self.v)
        self.weights -= (self.rate * self.m / (1 - 0.9 ** self.t)
                         / (np.sqrt(self.v / (1 - 0.99 ** self.t)) + 1e-9))
