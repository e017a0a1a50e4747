"""Hard negatives for training embedding models, mined from one pass over slots of scores.

An anchor's positives are its nearest rows of the same label.  A hard negative for one
of them has another label and scores somewhat below it: within a window whose limits are
shares of the positive's score.  The windows of an anchor overlap, so they are not
searched one by one.  Their upper limits cut the scores into disjoint slots; every task
keeps the first few rows of each slot, and these are merged.  Read downwards, the slots
below an upper limit hold the first rows of its window, which answers all windows at once.

Anchors are compared with all rows, in blocks of a bounded size: the anchors of a block
are broadcast, and the rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connlens.operators.ranking import number_rows
from connlens.session import fresh_folder, stored

#: Numbers in one broadcast block of anchors (32 MB).
BLOCK_NUMBERS = 1 << 22
#: Scores that a task holds at a time (8 MB).
SCORES_AT_ONCE = 1 << 20
_LEAST, _MOST = -(1 << 63) + 1, (1 << 63) - 1
_ENTRY = "anchor_id long, slot long, score long, id long"

RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, "
          "positive_score long, negative_score long")


def whole_vectors(lists: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, ``floor(scale * x)``; short ones end in zeros."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    inside = place < width
    out[np.repeat(np.arange(len(lengths)), lengths)[inside], place[inside]] = np.floor(scale * flat[inside])
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors; beyond 64 bits they stay at the limit."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, _LEAST, _MOST).astype(np.int64)


class FirstOfSlots:
    """The first ``k`` entries of each slot: highest score, then smallest id."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.least = np.full(slots, _LEAST)
        self.slot = self.score = self.id = np.zeros(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        new = score >= self.least[slot]
        slot, score, ids = (np.concatenate(pair) for pair in (
            (self.slot, slot[new]), (self.score, score[new]), (self.id, ids[new])))
        order = np.lexsort((ids, -score, slot))
        starts = np.flatnonzero(np.diff(slot[order], prepend=-1))
        rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.slot, self.score, self.id = slot[order], score[order], ids[order]
        last = rank == self.k - 1
        self.least[self.slot[last]] = self.score[last]


def _compare(rows: DataFrame, anchors: tuple, limits: np.ndarray | None, lowest: np.ndarray | None, k: int,
             scale: int) -> DataFrame:
    """The first ``k`` rows of each slot, from every task.

    Without ``limits`` each anchor has one slot, for rows of its label.  With them it has
    a slot below each of its upper limits (a row of descending scores), for other labels.
    """
    shared = rows.sparkSession.sparkContext.broadcast((*anchors, limits, lowest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, labels, vectors, limits, lowest = shared.value
        slots = 1 if limits is None else limits.shape[1]
        best = FirstOfSlots(len(own) * slots, k)
        for batch in batches:
            ids, other = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            found = whole_vectors(batch.column("vector"), vectors.shape[1], scale)
            step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
            for start in range(0, len(own), step):
                part = slice(start, start + step)
                scores = inner_products(vectors[part], found)
                same = labels[part, None] == other
                if limits is None:
                    fits = same & (own[part, None] != ids) & (scores >= best.least[part, None])
                else:
                    fits = ~same & (scores <= limits[part, :1]) & (scores >= lowest[part, None])
                anchor, row = np.nonzero(fits)
                score = scores[anchor, row]
                anchor += start
                slot = anchor if limits is None else (
                    anchor * slots + (limits[anchor] >= score[:, None]).sum(axis=1) - 1)
                best.add(slot, score, ids[row])
        upper = np.zeros(len(best.slot), np.int64) if limits is None else limits.ravel()[best.slot]
        yield pa.RecordBatch.from_arrays(
            [pa.array(own[best.slot // slots]), pa.array(upper), pa.array(best.score), pa.array(best.id)],
            ["anchor_id", "slot", "score", "id"])

    return _firsts(rows.mapInArrow(run, _ENTRY), k)


def _firsts(entries: DataFrame, k: int) -> DataFrame:
    """Merge what the tasks kept."""
    return number_rows(entries, [F.col("score").desc(), "id"], "rank", ["anchor_id", "slot"]).where(F.col("rank") <= k)


def _share(score: str, percent: int, round_up: bool) -> Column:
    """``percent`` of a score that is not negative, as a whole number, without overflow."""
    extra = 99 if round_up else 0
    return F.expr(f"{score} div 100 * {percent} + ({score} % 100 * {percent} + {extra}) div 100")


def _positives(block: DataFrame, low: int, high: int) -> DataFrame:
    """Nearest rows of the same label, with the limits of their windows."""
    fits = F.col("score") >= 0  # a window below a negative score is empty
    return block.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                        F.when(fits, _share("score", high, False)).alias("upper"),
                        F.when(fits, _share("score", low, True)).alias("lower"))


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256) -> DataFrame:
    """Hard negatives for the nearest positives of every row for which ``anchors`` holds.

    A score is the inner product of two vectors after ``floor(scale * x)``, so it is exact
    on every machine.  Equal scores are ordered by id.  For each of an anchor's first
    ``positives`` rows of the same label, the first ``negatives`` rows of other labels
    that score between ``low`` and ``high`` percent of it are returned, one a row:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part.  Vectors of different lengths are compared as if the shorter ended in zeros.
    Rows that repeat an id count each on their own, but never for an anchor of that id;
    an anchor that repeats counts once, with its smallest label and vector.  An empty
    table, or one without anchors, gives no rows.
    """
    spark = rows.sparkSession
    usable = stored(rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                F.col(vector_col).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
                    .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
                    .where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
                    .repartition("id"), "vectors")
    chosen = usable.where("anchor")
    count, width = chosen.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks = -(-count * max(1, width or 0) // BLOCK_NUMBERS)
    out = fresh_folder(spark, "hard-negatives")
    for number in range(blocks):
        block = (chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)
                 .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                 .select("id", "row.label", "row.vector").toArrow().combine_chunks())
        if not block.num_rows:
            continue
        vectors = whole_vectors(block["vector"].combine_chunks(), width, scale)
        own = (block["id"].to_numpy(), block["label"].to_numpy(), vectors)
        near = stored(_positives(_compare(usable, own, None, None, positives, scale), low, high), "positives")
        limits, lowest = _limits(near, own[0], positives)
        slots = (_compare(usable, own, limits, lowest, negatives, scale).groupBy("anchor_id")
                 .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "id"))).alias("found")))
        _answers(near, slots, negatives).write.parquet(f"{out}/block={number}")
    if not blocks:
        return spark.createDataFrame([], RESULT)
    return spark.read.schema(RESULT).parquet(f"{out}/block=*")


def _limits(near: DataFrame, own: np.ndarray, positives: int) -> tuple[np.ndarray, np.ndarray]:
    """Each anchor's upper limits, highest first, and its lowest limit; of one block of anchors."""
    found = (near.where("upper IS NOT NULL").groupBy("anchor_id")
             .agg(F.sort_array(F.collect_set("upper"), asc=False).alias("uppers"), F.min("lower").alias("lower"))
             .toArrow())
    limits, lowest = np.full((len(own), positives), _LEAST - 1), np.full(len(own), _MOST)
    order = np.argsort(own)
    for anchor, uppers, lower in zip(*(found[c].to_pylist() for c in ("anchor_id", "uppers", "lower"))):
        at = order[np.searchsorted(own, anchor, sorter=order)]
        limits[at, :len(uppers)] = uppers
        lowest[at] = lower
    return limits, lowest


def _answers(near: DataFrame, slots: DataFrame, negatives: int) -> DataFrame:
    """The first rows of every window: read the merged slots downwards from its upper limit."""
    within = F.filter("found", lambda e: (-e["down"] <= F.col("upper")) & (-e["down"] >= F.col("lower")))
    return (near.join(slots, "anchor_id")
            .select("anchor_id", "positive_id", "positive_score",
                    F.posexplode(F.slice(within, 1, negatives)).alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"),
                    F.col("negative.id").alias("negative_id"), "positive_score",
                    (-F.col("negative.down")).alias("negative_score")))
