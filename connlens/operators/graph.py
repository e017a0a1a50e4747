"""Iterative graph algorithms over edge DataFrames.

Each round is a join of the current vertex state with the edges followed by
a grouped aggregation, so a round is two shuffles whatever the graph size;
hub vertices (a scanner touching every internal host) are absorbed by
map-side partial aggregation.  The edge list is materialised once in the
session's checkpoint folder.  Vertex state is persisted between rounds and
checkpointed every ``CHECKPOINT_EVERY`` rounds, so lineage never grows past a
few rounds and a lost executor replays at most that many.  Only a couple of
numbers per round (how much changed) come back to the driver.  The shuffle
width of the rounds is sized from the edge count (one partition per ~2M
edges, at least one per core), since the graph is far smaller than the logs
it comes from.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connlens.session import partitions_for_rows, shuffle_partitions, stored

CHECKPOINT_EVERY = 5


class _RoundState:
    """Holds the current round's DataFrame: persisted, or checkpointed every few rounds."""

    def __init__(self, df: DataFrame):
        self.df = df.checkpoint(eager=True)
        self._round = 0
        self._cached = None

    def advance(self, nxt: DataFrame) -> DataFrame:
        self._round += 1
        if self._round % CHECKPOINT_EVERY == 0:
            nxt = nxt.checkpoint(eager=True)
        else:
            nxt = nxt.persist(StorageLevel.MEMORY_AND_DISK)
        old, self._cached = self._cached, (nxt if self._round % CHECKPOINT_EVERY else None)
        self.df = nxt
        return old

    def release(self, old):
        if old is not None:
            old.unpersist()


def undirected_edges(pairs: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every distinct non-self pair."""
    e = pairs.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices``: (v); ``edges``: (src, dst) in either or both directions.
    Alternates two rewirings of the edge set: every vertex first hangs its
    larger neighbours, then its smaller ones, on the smallest vertex it sees.
    Distances halve, so a chain of n vertices takes about log(n) rounds, and
    the loop ends only when a whole round changes nothing.  Rounds over few links run in few
    tasks, however wide the session's shuffles are.
    """
    spark = edges.sparkSession
    links = stored(edges.where(F.col("src") != F.col("dst"))
                   .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
                   .distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        width = partitions_for_rows(spark, before[0])
        with shuffle_partitions(spark, width):
            nearer = stored(_hang_larger(links).coalesce(width), "links")
            links = stored(_hang_smaller(nearer).coalesce(width), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return (vertices.select("v").join(links.select(F.col("hi").alias("v"), "lo"), "v", "left")
            .select("v", F.coalesce("lo", "v").alias("label")))


def _fingerprint(links: DataFrame) -> tuple:
    """Number of edges and two order-free hashes of the edge set."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")),
                           F.bit_xor(F.xxhash64(F.lit(1), "lo", "hi"))).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the smallest vertex it sees, itself included."""
    both = (links.select(F.col("hi").alias("v"), F.col("lo").alias("near"))
            .unionByName(links.select(F.col("lo").alias("v"), F.col("hi").alias("near"))))
    lowest = both.groupBy("v").agg(F.min("near").alias("_near")).select(
        "v", F.least("v", "_near").alias("lo"))
    return (links.select(F.col("lo").alias("v"), "hi").join(lowest, "v")
            .select("hi", "lo").distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("hi").agg(F.min("lo").alias("_low"))
    moved = (links.join(lowest, "hi").where(F.col("lo") != F.col("_low"))
             .select(F.col("lo").alias("hi"), F.col("_low").alias("lo")))
    return moved.unionByName(lowest.select("hi", F.col("_low").alias("lo"))).distinct()


def shortest_hops(source: str, edges: DataFrame) -> DataFrame:
    """Breadth-first hop counts from ``source`` along directed (src, dst) edges."""
    spark = edges.sparkSession
    edges = edges.checkpoint(eager=True)
    with shuffle_partitions(spark, partitions_for_rows(spark, edges.count())):
        return _breadth_first(spark, source, edges)


def _breadth_first(spark, source: str, edges: DataFrame) -> DataFrame:
    state = _RoundState(spark.createDataFrame([(source, 0, True)],
                                              "v string, hops int, frontier boolean"))
    for hop in count(1):
        visited = state.df
        reached = (visited.where("frontier").select("v")
                   .join(edges.withColumnRenamed("src", "v"), "v")
                   .select(F.col("dst").alias("v")).distinct()
                   .join(visited.select("v"), "v", "left_anti"))
        nxt = (visited.select("v", "hops", F.lit(False).alias("frontier"))
               .unionByName(reached.select("v", F.lit(hop).alias("hops"),
                                           F.lit(True).alias("frontier"))))
        old = state.advance(nxt)
        grown = state.df.where("frontier").count()
        state.release(old)
        if grown == 0:
            break
    return state.df.select("v", "hops")


def earliest_arrivals(source: str, edges: DataFrame) -> DataFrame:
    """When something that starts at ``source`` first reaches every vertex: (v, at, via).

    ``edges``: timed, directed (src, dst, at), repeated or not.  An edge passes it on if its
    ``src`` was reached strictly before ``at``.  ``via`` is the smallest ``src`` that it came
    from at that time; ``at`` and ``via`` are null for the source.  A round extends all
    paths by one edge and goes on only from vertices that were reached earlier than
    known, so there are about as many rounds as the longest of the first paths has edges.
    """
    spark = edges.sparkSession
    edges = stored(edges.where((F.col("src") != F.col("dst")) & (F.col("dst") != F.lit(source)))
                   .select("src", "dst", "at").distinct(), "edges")
    with shuffle_partitions(spark, partitions_for_rows(spark, edges.count())):
        reached = _spread(spark, source, edges)
        before = reached.select(F.col("v").alias("src"), F.col("at").alias("src_at"))
        via = (edges.join(reached.select(F.col("v").alias("dst"), "at"), ["dst", "at"]).join(before, "src")
               .where("src_at IS NULL OR src_at < at").groupBy(F.col("dst").alias("v")).agg(F.min("src").alias("via")))
        return stored(reached.join(via, "v", "left").select("v", "at", "via"), "arrivals")


def _spread(spark, source: str, edges: DataFrame) -> DataFrame:
    at = edges.schema["at"].dataType.simpleString()
    state = _RoundState(spark.createDataFrame([(source, None, True)], f"v string, at {at}, moved boolean"))
    while True:
        moved = state.df.where("moved").select(F.col("v").alias("src"), F.col("at").alias("since"))
        found = (edges.join(moved, "src").where("since IS NULL OR at > since")
                 .groupBy(F.col("dst").alias("v")).agg(F.min("at").alias("at"))
                 .select("v", "at", F.lit(True).alias("new")))
        known = state.df.select("v", "at", F.lit(False).alias("new"))
        # A null time is the source's own and stays the smallest; on a tie the known row stays.
        nxt = (known.unionByName(found).groupBy("v").agg(F.min(F.struct("at", "new")).alias("first"))
               .select("v", "first.at", F.col("first.new").alias("moved")))
        old = state.advance(nxt)
        more = state.df.where("moved").count()
        state.release(old)
        if not more:
            return state.df.select("v", "at")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-10, check_every: int = 5) -> DataFrame:
    """Stationary PageRank; dangling vertices spread their rank over all vertices.

    ``vertices``: (v); ``edges``: distinct directed (src, dst) without self
    edges.  Iterates until the L1 change of the rank vector is below ``tol``.
    The change of a round is at most ``damping`` times that of the round before,
    so the loop always ends; it is looked at every ``check_every`` rounds.
    """
    edges = edges.select("src", "dst").checkpoint(eager=True)
    spark = edges.sparkSession
    with shuffle_partitions(spark, partitions_for_rows(spark, edges.count())):
        return _power_iteration(vertices, edges, damping, tol, check_every)


def _power_iteration(vertices: DataFrame, edges: DataFrame, damping: float, tol: float,
                     check_every: int) -> DataFrame:
    """Rounds of rank flow along the edges, normalised at the end.

    Rank that dangling vertices would spread evenly only scales the result, so
    the rounds leave it out and no total has to be gathered in between.
    """
    outdeg = edges.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("outdeg"))
    ranks = stored(vertices.join(outdeg, "v", "left")
                   .select("v", "outdeg", F.lit(1.0).alias("rank"), F.lit(0.0).alias("_old")), "ranks")
    size = ranks.count()
    while size:
        for _ in range(check_every):
            shares = ranks.where("outdeg > 0").select(
                F.col("v").alias("src"), (F.col("rank") / F.col("outdeg")).alias("_share"))
            flow = (edges.join(shares, "src")
                    .groupBy(F.col("dst").alias("v")).agg(F.sum("_share").alias("_in")))
            ranks = (ranks.join(flow, "v", "left").select(
                "v", "outdeg",
                (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("_old")))
        ranks = stored(ranks, "ranks")
        change, total = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))), F.sum("rank")).first()
        if change < tol * total:
            return ranks.select("v", (F.col("rank") / F.lit(total)).alias("rank"))
    return ranks.select("v", "rank")
