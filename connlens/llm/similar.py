"""Near-duplicate texts: an exact Jaccard join on word n-grams, and its groups.

Two texts are linked when their sets of distinct n-grams have a Jaccard
similarity of at least ``percent`` / 100.  The join is exact:

* Equal texts become one vertex first, so copies cost one row each.
* Every set is put in one global order, rarest n-grams first.  Two linked sets
  must share an n-gram within a prefix of about ``1 - percent / 100`` of each,
  so only prefixes are joined.  The order comes from corpus-wide counts kept
  per hash bucket: any order gives the same links, a good one fewer candidates.
* Prefix n-grams that occur once are dropped, and of n-grams found in exactly
  the same texts the first one is kept; pairs lose nothing by either.
* Candidate pairs pass a length and a positional filter in the join.  A parity
  sketch of each set, about one bit for each n-gram, then bounds how far two sets
  differ, so texts travel only for pairs that may well be similar.  A suffix filter
  comes before the sets are intersected.  Each pair is verified once.

A group of thousands of near copies holds millions of pairs, and the groups
need few of them.  First every text is compared with a few hubs of each shared
n-gram; then all untried candidate pairs *between* different groups are
verified, whatever their number, so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm import words
from connlens.llm.session import prepare_text_session
from connlens.operators.graph import connected_components
from connlens.session import stored
from connlens.sources.tables import read_table

#: Buckets of the n-gram counts that set the rare-first order (two megabytes).
COUNT_BUCKETS = 1 << 18
#: Keys that a join may broadcast (about 30 MB); with more, both sides are shuffled.
BROADCAST_KEYS = 1_000_000
#: Earliest shared n-grams kept with each entry, so that most pairs meet only once.
EARLY_NGRAMS = 32
_BUCKET_SHIFT = np.uint64(64 - 18)


def text_key(col: str) -> F.Column:
    """A 128-bit digest that stands for a whole text; null stays null."""
    return F.unhex(F.md5(F.col(col).cast("binary")))


def ngram_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes; a text of fewer words is one n-gram, of none is empty."""
    if not len(hashes):
        return hashes
    if len(hashes) < n:
        return words.mix(words.ngrams(hashes, len(hashes)) + np.uint64(len(hashes)))
    return np.unique(words.ngrams(hashes, n))


def _sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    for _, hashes, offsets in words.word_lists([words.to_bytes(t) for t in texts],
                                               words.SPACED_FOLDED):
        for k in range(len(offsets) - 1):
            yield ngram_set(hashes[offsets[k]:offsets[k + 1]], n)


def _ngram_counts(texts: DataFrame, n: int) -> np.ndarray:
    """Number of texts' n-grams in each hash bucket, over all texts."""
    def count(batches):
        counts = np.zeros(COUNT_BUCKETS, dtype=np.int64)
        for batch in batches:
            for found in _sets(batch.column(0).to_pylist(), n):
                np.add.at(counts, (found >> _BUCKET_SHIFT).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    out = np.zeros(COUNT_BUCKETS, dtype=np.int64)
    rows = (texts.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def needed_overlap(size_a, size_b, percent: int):
    """Least intersection that gives two sets of these sizes the similarity."""
    return -(-percent * (size_a + size_b) // (100 + percent))


def parity_sketch(found: np.ndarray) -> bytes:
    """One bit for each cell of hashes: whether the cell holds an odd number of them.

    The number of cells is a power of two, at least 64 and at least the size of the set.
    """
    cells = 1 << max(6, (len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound for the number of n-grams that only one of two sketched sets has.

    Common n-grams cancel out, and each odd cell that remains holds a differing one.
    """
    if len(a) < len(b):
        a, b = b, a
    bits, width = int.from_bytes(a, "little"), 8 * len(a)
    while width > 8 * len(b):
        width //= 2
        bits = (bits >> width) ^ (bits & ((1 << width) - 1))
    return (bits ^ int.from_bytes(b, "little")).bit_count()


def _prefixes(texts: DataFrame, counts: np.ndarray, n: int, percent: int) -> DataFrame:
    """Per text: the size, rarest-first prefix and parity sketch of its n-gram set."""
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def prefix(batches):
        for batch in batches:
            sizes, parts, sketches = [], [], []
            for found in _sets(batch.column("text").to_pylist(), n):
                length = len(found) - (-(-percent * len(found) // 100)) + 1 if len(found) else 0
                order = np.lexsort((found, shared.value[(found >> _BUCKET_SHIFT).astype(np.int64)]))
                sizes.append(len(found))
                parts.append(found[order[:length]].view(np.int64))
                sketches.append(parity_sketch(found))
            offsets = np.zeros(len(parts) + 1, dtype=np.int32)
            np.cumsum([len(p) for p in parts], out=offsets[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts))),
                 pa.array(sketches, pa.binary())],
                ["id", "size", "prefix", "sketch"])

    return texts.select("id", "text").mapInArrow(prefix, "id long, size int, prefix array<long>, sketch binary")


def _shared_ngrams(prefixes: DataFrame) -> DataFrame:
    """Prefix n-grams that several texts share, one row per text.

    Columns gram, id, size, pos, and ``early``: the text's first few such n-grams.

    Of n-grams with the same texts only the earliest in the global order stays:
    it is the earliest in each of these texts, which is where the positional
    filter holds.
    """
    entries = prefixes.select("id", "size", F.posexplode("prefix").alias("pos", "gram"))
    lists = (entries.groupBy("gram")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("pos").alias("depth"),
                  F.min("id").alias("first_id"), F.bit_xor(F.xxhash64("id")).alias("ids"))
             .where("n > 1"))
    grams = stored(lists.groupBy("n", "first_id", "ids")
                   .agg(F.min(F.struct("depth", "gram")).alias("first")).select("first.gram"), "grams")
    kept = stored(entries.join(_broadcast_if_small(grams), "gram").select("gram", "id", "size", "pos"), "ngrams")
    early = (kept.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("pos", "gram"))).alias("all"))
             .select("id", F.slice("all.gram", 1, EARLY_NGRAMS).alias("early")))
    return kept.join(early, "id")


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """A stored column of numbers to filter a large table by, which then need not be shuffled."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _candidates(a: DataFrame, b: DataFrame, percent: int, first_only: bool) -> DataFrame:
    """Distinct pairs of different groups that share an n-gram and pass both filters.

    With ``first_only`` a pair is left out at an n-gram if an earlier common one
    is known, where the pair is formed as well.
    """
    room = F.least(F.col("a.size") - F.col("a.pos"), F.col("b.size") - F.col("b.pos"))
    small, large = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    fits = ((F.col("a.group") != F.col("b.group")) & (100 * small >= percent * large)
            & ((100 + percent) * room >= percent * (small + large)))
    if first_only:
        first = F.try_element_at(F.array_intersect("a.early", "b.early"), F.lit(1))
        fits &= (F.col("a.id") < F.col("b.id")) & (F.coalesce(first, "a.gram") == F.col("a.gram"))
    return (a.alias("a").join(b.alias("b"), F.col("a.gram") == F.col("b.gram")).where(fits)
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
            .distinct())


def _overlap_reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough; cheap bounds first."""
    need = needed_overlap(len(a), len(b), percent)
    if min(len(a), len(b)) < need:
        return False
    if len(a) > 64:
        # Suffix filter: cut both sets at the same hashes; parts cannot overlap
        # by more than the smaller one.
        cuts = a[len(a) // 16::len(a) // 16]
        at_a, at_b = np.searchsorted(a, cuts), np.searchsorted(b, cuts)
        if np.minimum(np.diff(at_a, prepend=0, append=len(a)),
                      np.diff(at_b, prepend=0, append=len(b))).sum() < need:
            return False
    both = np.concatenate([a, b])
    both.sort()
    return int((both[1:] == both[:-1]).sum()) >= need


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches allow the similarity; no similar pair is lost."""
    def compare(batches):
        for batch in batches:
            keep = [least_difference(a, b) <= size_a + size_b - 2 * needed_overlap(size_a, size_b, percent)
                    for a, b, size_a, size_b in zip(*(batch.column(c).to_pylist() for c in
                                                      ("sketch_a", "sketch_b", "size_a", "size_b")))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a, b = (sketches.select(F.col("id").alias(c), F.col("size").alias(f"size_{c}"),
                            F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
    return (pairs.join(b, "b").join(a, "a").select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b")
            .mapInArrow(compare, "a long, b long"))


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Whether each pair is similar enough (column ``linked``), from the whole texts."""
    def verify(batches):
        last = (None, None)
        for batch in batches:
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            text_a, text_b = batch.column("text_a"), batch.column("text_b")
            keep = []
            for k, found in enumerate(_sets(text_b.to_pylist(), n)):
                if last[0] != a[k]:
                    last = (a[k], next(_sets([text_a[k].as_py()], n)))
                keep.append(_overlap_reaches(last[1], found, percent))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(keep, pa.bool_())], ["a", "b", "linked"])

    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("v")).distinct(), "paired")
    texts = texts.join(_broadcast_if_small(paired), F.col("id") == F.col("v"), "left_semi")
    return (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long, linked boolean"))


def _hubs(entries: DataFrame, salt: int, count: int, per_gram: bool) -> DataFrame:
    """A few pseudo-random texts of each n-gram that still has several groups.

    Hubs that depend on the text alone repeat over its n-grams, which keeps the
    distinct pairs few; hubs drawn anew for each n-gram reach more partners.
    """
    order = [F.xxhash64(F.lit(salt + k), "id", *(["gram"] if per_gram else [])) for k in range(count)]
    entry = F.struct("id", "size", "pos", "group")
    return (entries.groupBy("gram")
            .agg(F.min("group").alias("_low"), F.max("group").alias("_high"),
                 *[F.min_by(entry, order[k]).alias(f"_hub{k}") for k in range(count)])
            .where("_low != _high")
            .select("gram", F.explode(F.array_distinct(
                F.array(*[f"_hub{k}" for k in range(count)]))).alias("hub"))
            .select("gram", "hub.*"))


def _united(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Unite groups (v, label) that new links connect; only groups with new links are looked at."""
    label = {end: groups.select(F.col("v").alias(end), F.col("label").alias(f"{end}_label")) for end in ("src", "dst")}
    between = stored(links.join(label["src"], "src").join(label["dst"], "dst")
                     .select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst")).distinct(), "between")
    if between.isEmpty():
        return groups
    ends = between.select(F.explode(F.array("src", "dst")).alias("v")).distinct()
    merged = connected_components(ends, between).select(F.col("v").alias("label"), F.col("label").alias("_new"))
    return stored(groups.join(merged, "label", "left").select("v", F.coalesce("_new", "label").alias("label")), "groups")


def similar_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        n: int = 5, percent: int = 75) -> DataFrame:
    """Group the distinct texts of ``docs`` by near-duplicate links.

    Returns one row per distinct text that is not null: ``key`` (see
    ``text_key``), ``n_ngrams`` (size of its set), ``group`` (a number of the group)
    and ``component``, the smallest id among all documents reachable by links.  Texts without words link with
    nothing and have a null ``component``: each such document stands alone, as
    do null texts.  Words are runs of anything but ASCII white space, with A-Z
    lower-cased.  Null ids never name a component unless all its ids are null.
    Repeated rows and repeated ids are fine: rows are told apart by text.  Only
    the two named columns are read, so further columns may have any name.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    distinct = stored(rows.where("text IS NOT NULL").withColumn("key", text_key("text"))
                      .groupBy("key").agg(F.min("doc").alias("doc"), F.first("text").alias("text"))
                      .withColumn("id", F.monotonically_increasing_id()), "texts")
    prefixes = stored(_prefixes(distinct, _ngram_counts(distinct, n), n, percent), "prefixes")
    shared = stored(_shared_ngrams(prefixes), "entries")

    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vertices = stored(shared.select(F.col("id").alias("v")).distinct(), "vertices")
    sketches = (prefixes.select("id", "size", "sketch")
                .join(_broadcast_if_small(vertices), F.col("id") == F.col("v"), "left_semi")
                .repartition(width, "id").persist(StorageLevel.MEMORY_AND_DISK))
    tried = groups = None
    for step in ("common hubs", "hubs per n-gram", "all pairs between groups"):
        if groups is None:
            entries = shared.withColumn("group", F.col("id"))
        else:
            entries = shared.join(groups.select(F.col("v").alias("id"), F.col("label").alias("group")), "id")
        if step == "all pairs between groups":
            mixed = (entries.groupBy("gram").agg(F.min("group").alias("_low"), F.max("group").alias("_high"))
                     .where("_low != _high").select("gram"))
            entries = entries.join(_broadcast_if_small(stored(mixed, "mixed")), "gram", "left_semi")
            pairs = _candidates(entries, entries, percent, first_only=True)
        else:
            hubs = _hubs(entries, *((0, 3, False) if tried is None else (100, 8, True)))
            pairs = _candidates(entries, hubs, percent, first_only=False)
        if tried is not None:
            pairs = pairs.join(tried.select("a", "b"), ["a", "b"], "left_anti")
        pairs = stored(_plausible(pairs, sketches, percent), "plausible")
        found = stored(_verified(pairs, distinct.select("id", "text"), n, percent), "pairs")
        tried = found if tried is None else tried.unionByName(found)
        links = found.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))
        groups = (stored(connected_components(vertices, links), "groups") if groups is None
                  else _united(groups, links))
    sketches.unpersist()

    members = (distinct.select("key", "doc", "id").join(prefixes.select("id", "size"), "id")
               .join(groups.withColumnRenamed("v", "id"), "id", "left")
               .withColumn("label", F.coalesce("label", "id")))
    smallest = members.groupBy("label").agg(F.min("doc").alias("component"))
    return stored(members.join(smallest, "label")
                  .select("key", F.col("size").cast("long").alias("n_ngrams"), F.col("label").alias("group"),
                          F.when(F.col("size") > 0, F.col("component")).alias("component")), "classes")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    n: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    See ``similar_text_groups``; documents without words are their own component.
    """
    groups = similar_text_groups(docs, id_col, text_col, n, percent)
    return (docs.select(F.col(id_col).alias("doc_id"), text_key(text_col).alias("key"))
            .join(groups, "key", "left")
            .select("doc_id", F.coalesce("n_ngrams", F.lit(0)).cast("long").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       n: int = 5, percent: int = 75) -> DataFrame:
    """Drop near duplicates: of every group the document with the smallest id stays.

    Returns whole rows of ``docs``, with all their columns.  Rows that repeat both
    id and text count once; where one id has several texts of a group, the one
    with the smallest digest stays.  Documents without words, null texts, and
    groups in which every id is null stay as they are.
    """
    groups = similar_text_groups(docs, id_col, text_col, n, percent).where("component IS NOT NULL")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"),
                       text_key(text_col).alias("key"))
    kept = stored(rows.groupBy("doc", "key").agg(F.count(F.lit(1)).alias("copies"))
                  .join(groups, "key").where("doc = component").groupBy("group")
                  .agg(F.min(F.struct("key", "copies", "doc")).alias("best")).select("best.*"), "kept")
    verdict = groups.select("key", F.lit(True).alias("grouped")).join(
        kept.where("copies = 1").select("key", F.col("doc").alias("kept_doc")), "key", "left")
    out = rows.join(verdict, "key", "left").where("grouped IS NULL OR doc = kept_doc")
    repeated = kept.where("copies > 1").select("key", "doc")
    if not repeated.isEmpty():
        out = out.select("row").unionByName(
            rows.join(repeated, ["key", "doc"]).dropDuplicates(["key"]).select("row"))
    return out.select("row.*")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: word 5-grams, similarity 0.75."""
    prepare_text_session(spark)
    return near_duplicates(read_table(spark, data_dir, "documents"))
