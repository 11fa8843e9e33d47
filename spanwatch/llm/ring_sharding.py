"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring, and a document goes to the first point
clockwise from its own hash.  A shard takes no more than its quota: what would
overflow continues clockwise to the next shard with room.  Shards therefore end
equally full, and another number of shards moves few documents.

The ring is cut into equal arcs.  Only the load of each arc reaches the driver,
where the quotas are dealt out; the documents follow that plan in parallel.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanwatch.llm.common import stored, text_or_empty
from spanwatch.sources.tables import read_table

#: The ring has 2**ARC_BITS arcs; this bounds what the driver plans with.
ARC_BITS = 14
#: Points of each shard on the ring.
VIRTUAL_NODES = 128
#: Bytes that a document takes besides its text.
ROW_BYTES = 16


def deal_arcs(loads: list[int], shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[list[tuple[int, int]]]:
    """For each arc, in ring order, the shards that take its load: (up to this running load, shard).

    Quotas are equal; what doesn't divide goes to the first shards.
    """
    points = sorted(
        (int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(), "big"), s) for s in range(shards) for v in range(virtual_nodes)
    )
    room = [sum(loads) // shards + (s < sum(loads) % shards) for s in range(shards)]
    onward = list(range(len(points) + 1))  # from a point to the next one whose shard may have room

    def with_room(at: int) -> int:
        passed = []
        while True:
            if at == len(points):
                at = 0
            elif onward[at] != at:
                passed.append(at)
                at = onward[at]
            elif room[points[at][1]]:
                break
            else:
                passed.append(at)
                onward[at] = at + 1
                at += 1
        for p in passed:
            if p < at:
                onward[p] = at
        return at

    plan, width = [], 2**64 // len(loads)
    for arc, load in enumerate(loads):
        pieces, done = [], 0
        while done < load:
            shard = points[with_room(bisect_left(points, (arc * width, -1)))][1]
            taken = min(load - done, room[shard])
            room[shard] -= taken
            done += taken
            pieces.append((done, shard))
        plan.append(pieces)
    return plan


def shard_documents(docs: DataFrame, shards: int, balance: str = "rows", arc_bits: int = ARC_BITS) -> DataFrame:
    """Put every document into one of ``shards`` shards.

    ``balance`` is "rows" (counts differ by one at most) or "bytes" (sizes
    differ by one document at most).  Returns doc_id, size (UTF-8 bytes of the
    text plus 16), text_crc32, shard and slot (0, 1, ... within the shard).  A
    missing text counts as empty.  A document's place on the ring depends on its
    id and text, so rows that repeat both are neighbours there; each row still
    gets a slot of its own.
    """
    if balance not in ("rows", "bytes"):
        raise ValueError(f"balance must be rows or bytes, not {balance}")
    text = text_or_empty()
    placed = stored(
        docs.select("doc_id", (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"), F.crc32(text).alias("text_crc32"))
        .withColumn("place", F.xxhash64("doc_id", "size", "text_crc32"))
        .withColumn("arc", F.shiftrightunsigned("place", 64 - arc_bits).cast("int")),
        "ring-places",
    )
    load = F.lit(1).cast("long") if balance == "rows" else F.col("size")
    loads = [0] * 2**arc_bits
    for arc, total in placed.groupBy("arc").agg(F.sum(load)).collect():  # one row an arc at most
        loads[arc] = total
    plan = [(arc, pieces) for arc, pieces in enumerate(deal_arcs(loads, shards)) if pieces]
    pieces = docs.sparkSession.createDataFrame(plan, "arc int, pieces array<struct<upto: long, shard: int>>")

    along = Window.partitionBy("arc").orderBy("place", "doc_id", "text_crc32")
    dealt = stored(
        placed.withColumn("before", F.sum(load).over(along.rowsBetween(Window.unboundedPreceding, 0)) - load)
        .join(F.broadcast(pieces), "arc")  # a row an arc
        .withColumn("shard", F.filter("pieces", lambda p: F.col("before") < p["upto"])[0]["shard"])
        .select("doc_id", "size", "text_crc32", "arc", "before", "shard"),
        "ring-shards",
    )
    counts = dealt.groupBy("shard", "arc").agg(F.count("*").alias("n"))
    first = counts.select("shard", "arc", (F.sum("n").over(Window.partitionBy("shard").orderBy("arc")) - F.col("n")).alias("first"))
    inside = Window.partitionBy("shard", "arc").orderBy("before")
    return (
        dealt.withColumn("rank", F.row_number().over(inside))
        .join(first, ["shard", "arc"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("rank") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, tables: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards of equal row counts."""
    sharded = shard_documents(read_table(spark, tables, "documents"), shards)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
