"""Find benchmark passages in documents with one Aho-Corasick automaton.

Benchmark texts (questions and answers) and documents are normalised alike:
A-Z in lower case, words of letters, digits and characters beyond ASCII.  A
document is hit where ``WINDOW`` consecutive words of an item occur in it, or a whole
shorter item.

The automaton reads words as numbers of a few letters, and holds each item once, cut into
blocks of ``BLOCK`` words.  Every window covers a whole block, so each occurrence of a
window shows up as a block; the words beside the block then tell how far the item goes
on.  That takes about 40 bytes of memory per byte of benchmark.  Words are compared by
their 64-bit hashes, and lead back to their places in the original text.

The automaton travels to every task.  Benchmarks beyond ``max_pattern_bytes`` are
cut into parts below it, and the documents pass one automaton per part; the
results are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm import words
from connlens.llm.session import prepare_text_session
from connlens.sources.tables import read_table

WINDOW = 13
#: The longest blocks of which every window holds a whole one, wherever it starts.
BLOCK = (WINDOW + 1) // 2
#: Words beside a block that a window with this block can reach.
REACH = WINDOW - BLOCK
MAX_PATTERN_BYTES = 16 << 20  # at most 2**23 words, within the numbers that 4 letters spell

#: Pairs of a block in a text and its place in the benchmark that are compared at once.
PAIRS = 1 << 20

_RUN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_words", pa.int64()),
                  ("first_word", pa.int64())])
_TYPE = ("struct<n_words: long, runs: array<struct<start: long, end: long, n_words: long, "
         "first_word: long>>, items: array<string>>")


#: Letters that spell a word's number, of 6 bits each: few enough children for every node.
LETTERS = 4


def _spell(numbers: np.ndarray) -> str:
    """Word numbers as text, ``LETTERS`` characters each."""
    shifts = 6 * np.arange(LETTERS)
    return ((numbers[:, None] >> shifts) & 63).astype(np.uint8).tobytes().decode("latin-1")


class Passages:
    """Benchmark items as word numbers, and the automaton over their blocks."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        texts = [words.word_hashes(words.to_bytes(text).translate(words.ALNUM_FOLDED))[0] for _, text in items]
        self.ids = [item_id for item_id, _ in items]
        self.sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.vocabulary = np.unique(np.concatenate([*texts, np.empty(0, np.uint64)]))
        # Items lie one after the other, with gaps that equal no word (-1).
        gap = np.full(WINDOW, -1, dtype=np.int64)
        self.first = WINDOW + np.cumsum(np.append(0, self.sizes + WINDOW))[:-1]
        self.stream = np.concatenate([gap, *(part for t in texts for part in (self.number(t), gap))])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_search"}

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers from 1 of words that the benchmark has; 0 for all others."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    @cached_property
    def _search(self) -> tuple[ahocorasick.Automaton, list[tuple[int, np.ndarray]]]:
        """The automaton, and for each of its patterns the length and all places; built once a process."""
        places: dict[str, list[int]] = {}
        stream = _spell(self.stream)
        for first, size in zip(self.first.tolist(), self.sizes.tolist()):
            length = size if size < WINDOW else BLOCK
            for at in range(first, first + size - length + 1, length) if size else ():
                places.setdefault(stream[LETTERS * at:LETTERS * (at + length)], []).append(at)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for k, key in enumerate(places):
            automaton.add_word(key, k)
        if places:
            automaton.make_automaton()
        return automaton, [(len(key) // LETTERS, np.array(at)) for key, at in places.items()]

    def _blocks(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """First word and pattern of every block that occurs in ``text``."""
        automaton, patterns = self._search
        if not patterns:
            return
        for last, k in automaton.iter(_spell(text)):
            end, between = divmod(last + 1, LETTERS)
            if not between:  # else the letters of two words only look like another
                yield end - patterns[k][0], k

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words of a text lie in a window, and the ids of the items they belong to."""
        numbers = self.number(hashes)
        text, edges = None, None
        items: set[int] = set()
        batch, size = [], 0
        for first, k in self._blocks(numbers):
            if text is None:
                text = np.pad(numbers, WINDOW)
                edges = np.zeros(len(text) + 1, dtype=np.int64)
            batch.append((first + WINDOW, k))
            size += len(self._search[1][k][1])
            if size >= PAIRS:
                items |= self._extend(text, batch, edges)
                batch, size = [], 0
        if text is None:
            return np.zeros(len(numbers), dtype=bool), set()
        if batch:
            items |= self._extend(text, batch, edges)
        hit = np.cumsum(edges)[WINDOW:WINDOW + len(numbers)] > 0
        return hit, {self.ids[i] for i in items if self.ids[i] is not None}

    def _extend(self, text: np.ndarray, batch: list[tuple[int, int]], edges: np.ndarray) -> set[int]:
        """Follow blocks into the words beside them, and mark long enough ones in ``edges``."""
        patterns = self._search[1]
        counts = [len(patterns[k][1]) for _, k in batch]
        here = np.repeat([first for first, _ in batch], counts)
        length = np.repeat([patterns[k][0] for _, k in batch], counts)
        there = np.concatenate([patterns[k][1] for _, k in batch])
        item = np.searchsorted(self.first, there, side="right") - 1
        left, right = np.zeros(len(here), np.int64), np.zeros(len(here), np.int64)
        for step in range(REACH):
            left += (left == step) & (text[here - step - 1] == self.stream[there - step - 1])
            right += (right == step) & (text[here + length + step] == self.stream[there + length + step])
        whole = left + length + right >= np.minimum(self.sizes[item], WINDOW)
        np.add.at(edges, (here - left)[whole], 1)
        np.add.at(edges, (here + length + right)[whole], -1)
        return set(np.unique(item[whole]).tolist())


def scan(text: str | None, passages: Passages, before: dict | None = None) -> dict:
    """Hit words and items of one text, joined with what an earlier part of the benchmark found."""
    raw = words.to_bytes(text)
    hashes, starts, ends = words.word_hashes(raw.translate(words.ALNUM_FOLDED))
    hit, items = passages.find(hashes)
    runs = before["runs"] if before else []
    if hit.any():
        for run in runs:
            hit[run["first_word"]:run["first_word"] + run["n_words"]] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
        first, stop = edges[::2], edges[1::2]
        points = words.points_before(raw, np.stack([starts[first], ends[stop - 1]], axis=1).ravel())
        runs = [{"start": a, "end": b, "n_words": n, "first_word": w} for a, b, n, w in
                zip(points[::2].tolist(), points[1::2].tolist(), (stop - first).tolist(), first.tolist())]
    return {"n_words": len(hashes), "runs": runs, "items": sorted(items.union(before["items"] if before else ()))}


def _scanner(passages):
    """A column function that scans texts for one part of the benchmark."""
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(_TYPE)
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            yield pa.array([scan(t.as_py(), passages.value, b.as_py()) for t, b in zip(texts, before)], kind)

    return run


def benchmark_hits(docs: DataFrame, text_col: str, benchmark: DataFrame, item_col: str = "item_id",
                   item_text_col: str = "text", max_pattern_bytes: int = MAX_PATTERN_BYTES) -> Column:
    """A struct column for ``docs``: n_words, ``runs`` of hit words, and ``items``.

    Runs hold code point offsets of the original text.  Null texts have no words.
    Items without an id still hit words but are not listed; repeated ids count once.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // max_pattern_bytes) or 1
    column = F.lit(None).cast(_TYPE)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        passages = docs.sparkSession.sparkContext.broadcast(Passages([tuple(r) for r in part.collect()]))
        column = _scanner(passages)(F.col(text_col), column)
    return column


def _summary(hits: str) -> dict[str, Column]:
    n_hit = F.aggregate(f"{hits}.runs", F.lit(0).cast("long"), lambda total, run: total + run["n_words"])
    return {"n_words": F.col(f"{hits}.n_words"), "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (20 * n_hit >= F.col(f"{hits}.n_words"))}


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Per document: words, hit words, benchmark items found, verdict and hit ranges.

    A document is contaminated if at least a twentieth of its words are hit.
    """
    found = docs.select(F.col(id_col).alias("doc_id"),
                        benchmark_hits(docs, text_col, benchmark).alias("_hits"))
    out = _summary("_hits")
    return found.select("doc_id", out["n_words"].alias("n_words"), out["n_hit"].alias("n_hit"),
                        F.size("_hits.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("_hits.items", ","), 256).alias("items_sha256"),
                        out["contaminated"].alias("contaminated"),
                        F.transform("_hits.runs", lambda r: F.struct(r["start"], r["end"])).alias("spans"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), benchmark_hits(docs, text_col, benchmark).alias("_hits"))
    return rows.where(~_summary("_hits")["contaminated"]).select("row.*")


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    prepare_text_session(spark)
    return contamination_report(read_table(spark, data_dir, "documents"),
                                read_table(spark, data_dir, "benchmark"))
