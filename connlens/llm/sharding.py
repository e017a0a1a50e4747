"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of hashes.  A document belongs to
the first virtual node clockwise from its own hash; if that shard is full, it goes
on clockwise to the next one with room.  No shard takes more than a set factor of
the mean load, and when shards are added most documents stay where they are.

The ring is cut into cells, far more than shards.  Spark sums the load of each
cell; only those sums, of fixed number, come to the driver, which walks the ring.
The cells' shards go back as a small table, so texts are never moved to place them.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connlens.llm.session import prepare_text_session
from connlens.session import stored
from connlens.sources.tables import read_table

#: Cells of the ring: the resolution of the balance, and the size of the driver's table.
CELLS = 1 << 16
VIRTUAL_NODES = 128
#: A shard accepts documents while it holds less than this factor of the mean load;
#: more than 1 moves fewer documents when shards are added, at the price of balance.
LOAD_FACTOR = 1.0


def document_bytes(text_col: str) -> Column:
    """Stored size of a document: its UTF-8 bytes and eight bytes for the id."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + 8).cast("long")


def ring_cell(*cols: str | Column) -> Column:
    """The ring cell of a document; copies with other ids lie elsewhere."""
    return F.pmod(F.xxhash64(*cols), F.lit(CELLS)).cast("int")


def _point(*parts: int) -> int:
    """A fixed pseudo-random place on the ring."""
    digest = hashlib.blake2b(repr(parts).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") % CELLS


def place_cells(loads: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES,
                load_factor: float = LOAD_FACTOR) -> dict[int, int]:
    """The shard of every loaded cell.

    Cells arrive in a fixed pseudo-random order.  A shard takes a cell if at most
    half of it exceeds the bound; a cell that fits nowhere goes to the emptiest shard.
    """
    ring = sorted((_point(shard, node), shard) for shard in range(shards) for node in range(virtual_nodes))
    points = [point for point, _ in ring]
    bound = load_factor * sum(loads.values()) / shards
    held = [0] * shards
    placed = {}
    for cell in sorted(loads, key=lambda c: (_point(c), c)):
        at = bisect.bisect_left(points, cell)
        clockwise = (ring[(at + k) % len(ring)][1] for k in range(len(ring)))
        shard = next((s for s in clockwise if held[s] + loads[cell] / 2 < bound),
                     min(range(shards), key=held.__getitem__))
        held[shard] += loads[cell]
        placed[cell] = shard
    return placed


def _placement(rows: DataFrame, shards: int) -> DataFrame:
    """Shard of every cell of ``rows`` (cell, size), and the slots taken before it."""
    sums = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    placed = place_cells({r["cell"]: r["size"] for r in sums}, shards)
    filled = [0] * shards
    out = []
    for row in sorted(sums):
        shard = placed[row["cell"]]
        out.append((row["cell"], shard, filled[shard]))
        filled[shard] += row["n"]
    return rows.sparkSession.createDataFrame(out, "cell int, shard int, before long")


def shard_report(docs: DataFrame, shards: int = 24, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Shard and slot of every document, with its size and checksum.

    The bound is on bytes (``law``), so shard sizes are nearly equal.  Slots count
    from 0 without gaps in each shard.  Null texts have no bytes; documents that
    repeat id and text share a cell and get slots of their own.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), document_bytes(text_col).alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        ring_cell(id_col, text_col).alias("cell")), "sizes")
    order = F.expr("row_number() OVER (PARTITION BY cell ORDER BY doc_id, text_crc32, size)")
    return (rows.withColumn("_rank", order)
            .join(F.broadcast(_placement(rows, shards)), "cell")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("_rank") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def with_shard(docs: DataFrame, shards: int = 24, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``docs`` with one more column, ``shard``, which replaces any of that name."""
    rows = docs.select(F.struct("*").alias("row"), ring_cell(id_col, text_col).alias("cell"),
                       document_bytes(text_col).alias("size"))
    placed = rows.join(F.broadcast(_placement(rows.select("cell", "size"), shards)), "cell")
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "shard"]
    return placed.select(*columns, "shard")


def shard_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size."""
    prepare_text_session(spark)
    return shard_report(read_table(spark, data_dir, "documents"))
