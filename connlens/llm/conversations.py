"""Prefix trie of conversations: what they share from their first turn on.

Conversations that begin with the same turns share computation when a model reads them.
The trie has one node for each distinct beginning, with its members and the tokens that
sharing saves below it.

It is built as a burst trie.  Conversations, as strings of turn ids, start in containers
by their first turn.  A container that holds too many is burst: its beginning becomes a
trie head, and its conversations go on to containers by their next turn.  The containers
that remain are small; tasks sort them and sweep over each once, so that a node is
complete as soon as a conversation leaves it.  Heads are summed up from what is below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connlens.session import stored

#: A turn in a path: 16 bytes that stand for role and text, and 4 for the number of words.
TURN_BYTES = 20
#: Different conversations that a container may hold before it is burst.
CONTAINER_SIZE = 10_000
#: Conversation ids that are put into one text to be hashed.
IDS_AT_ONCE = 1 << 16

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
_SWEPT = _NODE + ", top binary"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space, in memory proportional to the text."""
    return F.length(F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x"), " \t\n\x0b\f\r", ""))


def conversation_paths(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Each conversation as a string of turn ids, ``TURN_BYTES`` bytes a turn: conv_id, path.

    ``turns`` has the columns turn, role and text.  Turns are ordered by ``turn``, null first;
    those with the same number by a digest of their content.  A null role or text is empty.
    The texts stay where they are: only the ids are gathered, so a task holds 20 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.concat(F.md5(F.concat(F.length(role), F.lit(" "), role, text).cast("binary")),
                    F.lpad(F.hex(word_count(text).cast("long")), 8, "0"))
    return (turns.select(F.col(id_col).alias("conv_id"), F.struct("turn", code.alias("code")).alias("turn"))
            .where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.unhex(F.array_join("turns.code", "")).alias("path")))


def beginning(path: str | Column, turns: int | Column) -> Column:
    """The first turns of a path (all of them if it has fewer)."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring(path, F.lit(1), F.lit(turns) * TURN_BYTES)


def different_conversations(paths: DataFrame) -> DataFrame:
    """One row per distinct path: its smallest conv_id, their number, and a digest of them all.

    ``ends`` is the SHA-256 of the ids in ascending order, joined by commas.  Tasks join
    ids to texts of limited length first, so a path that very many conversations
    have is hashed from few rows, one after the other.
    """
    pieces = (paths.groupBy("path", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("piece"))
              .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = first = digest = None
        count = 0
        for batch in batches:
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != path:
                    if path is not None:
                        done.append((path, first, count, digest.hexdigest()))
                    path, first, count, digest = row[0], row[1], 0, hashlib.sha256()
                elif count:
                    digest.update(b",")
                digest.update(row[3].encode())
                count += row[2]
            yield _rows(done)
        if path is not None:
            yield _rows([(path, first, count, digest.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.string()))],
            ["path", "conv_id", "n", "ends"])

    return (pieces.repartition("path").sortWithinPartitions("path", "piece").select("path", "conv_id", "n", "ids")
            .mapInArrow(run, "path binary, conv_id long, n long, ends string"))


def _contained(different: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Burst containers until each is small: (their conversations, those that end at a head).

    ``depth`` counts the turns that name a conversation's container, or its head.
    """
    waiting = different.where(F.length("path") > 0)
    settled, ended = [], [different.where(F.length("path") == 0).withColumn("depth", F.lit(0))]
    depth = 1
    while True:
        keyed = waiting.withColumn("depth", F.lit(depth)).withColumn("head", beginning("path", depth))
        full = stored(keyed.groupBy("head").count().where(F.col("count") > size).select("head"), "heads")
        if full.isEmpty():
            settled.append(keyed.drop("head"))
            break
        settled.append(keyed.join(full, "head", "left_anti").drop("head"))
        burst = stored(keyed.join(full, "head", "left_semi").drop("head"), "burst")
        ended.append(burst.where(F.length("path") == depth * TURN_BYTES))
        waiting = burst.where(F.length("path") > depth * TURN_BYTES).drop("depth")
        depth += 1
    return reduce(DataFrame.unionByName, settled), reduce(DataFrame.unionByName, ended)


class _Node:
    """A node whose conversations are being read."""

    __slots__ = ("turn", "conv", "convs", "leaves", "saved", "ends", "children")

    def __init__(self, turn: bytes):
        self.turn, self.conv, self.convs, self.leaves, self.saved = turn, None, 0, 0, 0
        self.ends, self.children = _NO_ENDS, []

    def add(self, conv: int, convs: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.convs += convs

    def row(self, depth: int) -> tuple:
        return (self.conv, depth, None, self.convs, len(self.children), self.leaves, self.saved, self.ends, None)


def sweep(rows: Iterator[tuple[bytes, int, int, int, str]]) -> Iterator[tuple]:
    """Nodes of sorted containers, from (path, depth, conv_id, n, ends) rows.

    A node waits only for its parent, whose smallest conv_id it names.  The top node of a
    container has no parent here and carries its path instead.
    """
    open_nodes: list[_Node] = []
    last, top = b"", 0

    def close(until: int) -> Iterator[tuple]:
        while len(open_nodes) > until:
            node, depth = open_nodes.pop(), top + len(open_nodes)
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * int.from_bytes(node.turn[16:], "big")
            for child in node.children:
                yield child[:2] + (node.conv,) + child[3:]
            row = node.row(depth)
            if open_nodes:
                parent = open_nodes[-1]
                parent.children.append(row)
                parent.add(node.conv, node.convs)
                parent.leaves += node.leaves
                parent.saved += node.saved
            else:
                yield row[:-1] + (last[:depth * TURN_BYTES],)

    for path, depth, conv, n, ends in rows:
        turns = [path[k:k + TURN_BYTES] for k in range((depth - 1) * TURN_BYTES, len(path), TURN_BYTES)]
        shared = 0
        if depth == top and path[:depth * TURN_BYTES] == last[:depth * TURN_BYTES]:
            while shared < min(len(turns), len(open_nodes)) and turns[shared] == open_nodes[shared].turn:
                shared += 1
        yield from close(shared)
        last, top = path, depth
        open_nodes += [_Node(turn) for turn in turns[shared:]]
        open_nodes[-1].ends = ends
        open_nodes[-1].add(conv, n)
    yield from close(0)


def _swept(contained: DataFrame, rows_at_once: int = 5000) -> DataFrame:
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                        ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                        ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("top", pa.binary())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in sweep(r for b in batches for r in zip(*(column.to_pylist() for column in b.columns))):
            rows.append(row)
            if len(rows) == rows_at_once:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    head = beginning("path", F.col("depth"))
    return (contained.repartition(head).sortWithinPartitions("path").select("path", "depth", "conv_id", "n", "ends")
            .mapInArrow(run, _SWEPT))


def _above(path: Column, least: int) -> Column:
    """The beginnings of a path that are at least ``least`` turns shorter, down to none."""
    turns = F.length(path) / TURN_BYTES
    return F.transform(F.sequence(F.lit(0), (turns - least).cast("int")), lambda k: beginning(path, k))


def _heads(tops: DataFrame, ended: DataFrame) -> DataFrame:
    """Nodes of the trie heads, from the containers and conversations directly below them."""
    below = tops.select(F.explode(_above(F.col("top"), 1)).alias("path"), "conv_id", F.col("n_convs").alias("n"),
                        "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"))
    here = ended.select(F.explode(_above(F.col("path"), 0)).alias("head"), "path", "conv_id", "n", "ends").select(
        F.col("head").alias("path"), "conv_id", "n", F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.when(F.col("head") == F.col("path"), F.col("ends")).alias("ends"))
    heads = (below.unionByName(here).groupBy("path")
             .agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
                  F.sum("saved_tokens").alias("saved"), F.coalesce(F.max("ends"), F.lit(_NO_ENDS)).alias("ends")))
    words = F.conv(F.hex(F.substring("path", -4, 4)), 16, 10).cast("long")
    heads = stored(heads.withColumn("own", F.when(F.length("path") > 0, (F.col("n_convs") - 1) * words)
                                    .otherwise(0)), "heads")
    saved = (heads.select(F.explode(_above(F.col("path"), 0)).alias("path"), "own")
             .groupBy("path").agg(F.sum("own").alias("heads_saved")))
    child = tops.select(F.col("top").alias("path")).unionByName(heads.select("path")).where(F.length("path") > 0)
    children = child.groupBy(_parent("path").alias("path")).agg(F.count(F.lit(1)).alias("n_children"))
    return (heads.join(saved, "path").join(children, "path", "left")
            .select("conv_id", (F.length("path") / TURN_BYTES).cast("long").alias("depth"), "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
                    (F.col("saved") + F.col("heads_saved")).alias("saved_tokens"), F.col("ends").alias("ends_sha256"),
                    F.col("path").alias("top")))


def _parent(path: str) -> Column:
    return F.substring(F.col(path), F.lit(1), F.length(path) - TURN_BYTES)


def prefix_trie(paths: DataFrame, container_size: int = CONTAINER_SIZE) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths`` (see ``conversation_paths``).

    conv_id (smallest member) and depth name a node; parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (childless nodes in its subtree), saved_tokens (summed
    over its subtree: the words of a node's last turn, for every member but one) and
    ends_sha256 (of the ids of the conversations that end there, ascending and joined by
    commas) describe it.

    A conversation without turns (an empty path) ends at the root, and so does one whose path
    is null; null ids take no part.  Each conv_id is expected once.  Without conversations
    there are no nodes.  The container size changes how the work is cut, not the result.
    """
    whole = paths.where("conv_id IS NOT NULL").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))
    contained, ended = _contained(stored(different_conversations(whole), "conversations"), container_size)
    nodes = stored(_swept(contained), "nodes")
    tops = nodes.where("top IS NOT NULL")
    heads = stored(_heads(tops, ended), "heads")
    upper = tops.drop("parent_conv_id").unionByName(heads)
    named = (upper.withColumn("above", F.when(F.col("depth") > 0, _parent("top")))
             .join(heads.select(F.col("top").alias("above"), F.col("conv_id").alias("parent_conv_id")), "above", "left"))
    columns = [c.split()[0] for c in _NODE.split(", ")]
    return nodes.where("top IS NULL").select(columns).unionByName(named.select(columns))
