"""Near-duplicate embeddings by random-hyperplane signs.

The signs of a vector's products with random hyperplanes form its bucket in each
of several tables; vectors at a small angle share most signs and so meet in some
bucket.  All pairs of a bucket are verified by their cosine as matrix products.
Equal vectors are compared as one.  A bucket of any size is cut into blocks, and
each pair of blocks is a piece of work of its own, so near copies can't pile up
in a task.  What leaves a piece of work is a count and a component for each
vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch.llm.common import map_rows, stored
from spanwatch.llm.components import connected_components
from spanwatch.sources.tables import read_table

#: With 12 signs and 20 tables a pair at cosine 0.9 meets with probability 0.96, one at 0.95 with 0.998.
SIGNS, TABLES = 12, 20
#: Vectors of one bucket that are compared as one block.
BLOCK = 512


def bucket_codes(vectors: np.ndarray, signs: int, tables: int, seed: int = 0) -> np.ndarray:
    """The bucket of each vector (row) in each table (column)."""
    planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], tables * signs))
    bits = (vectors @ planes > 0).reshape(len(vectors), tables, signs)
    return bits @ (1 << np.arange(signs))


def link_block(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, codes: np.ndarray, table: int, sides: np.ndarray | None, threshold: float) -> list[tuple]:
    """(id, links, smallest linked id reachable here) of the vectors linked within one piece of work.

    A link to a vector that occurs several times counts for each of its ``copies``.  With two blocks, which
    ``sides`` tells apart, only pairs between them count.  A pair that meets in several tables counts in the first.
    """
    linked = vectors @ vectors.T >= threshold
    np.fill_diagonal(linked, False)
    if sides is not None:
        linked &= sides[:, None] != sides[None, :]
    some = np.flatnonzero(linked.any(1))
    linked, codes = linked[np.ix_(some, some)], codes[some]
    for earlier in range(table):
        linked &= codes[:, None, earlier] != codes[None, :, earlier]
    counts, lowest = linked @ copies[some], ids[some]
    while len(some):
        lower = np.minimum(lowest, np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(1))
        if (lower == lowest).all():
            break
        lowest = lower
    return [row for row in zip(ids[some].tolist(), counts.tolist(), lowest.tolist(), strict=True) if row[1]]


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9, signs: int = SIGNS, tables: int = TABLES, block: int = BLOCK) -> DataFrame:
    """Link vectors whose cosine reaches ``threshold`` and keep the first of each component.

    ``embeddings`` has vec_id and embedding.  Returns one row per vec_id: n_links
    (other vectors linked directly), component_id (the smallest vec_id reachable)
    and kept (whether that is the vector itself).  Vectors that are missing, zero
    or hold a missing or non-finite number link with nothing, and vectors of
    different lengths don't link.  If a vec_id repeats, its smallest vector
    counts; rows without vec_id give one row that links with nothing.
    """
    value = F.col("embedding")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    same = F.when(F.col("vec_id").isNotNull() & sound, F.struct(F.xxhash64(value).alias("one"), F.xxhash64(F.reverse(value)).alias("other")))
    all_vectors = stored(embeddings.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("same", same), "vectors")
    # equal vectors are compared as one
    different = all_vectors.filter("same is not null").groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    different = stored(different, "different-vectors")

    def place(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for batch in batches:
            out = []
            for size, rows in groupby(sorted(batch, key=lambda r: len(r[2])), key=lambda r: len(r[2])):
                rows = list(rows)
                vectors = np.array([r[2] for r in rows], np.float64)
                vectors /= np.abs(vectors).max(1, keepdims=True)  # squares of very large or small numbers leave the range
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                codes = bucket_codes(vectors, signs, tables).tolist()
                out += [(first, copies, size, v.tobytes(), c) for (first, copies, _), v, c in zip(rows, vectors, codes, strict=True)]
            yield out

    firsts = different.join(all_vectors.select(F.col("vec_id").alias("first"), "embedding"), "first").select("first", "copies", "embedding")
    units = stored(map_rows(firsts, place, "first long, copies long, size int, unit binary, codes array<int>"), "unit-vectors")
    placed = units.select("first", "size", F.posexplode("codes").alias("table", "code"))
    bucket = ["size", "table", "code"]
    blocks = placed.groupBy(*bucket).agg(F.count("*").alias("members")).filter("members > 1").withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    work = (
        placed.join(stored(blocks, "bucket-sizes"), bucket)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("first", *bucket, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("side"))
    )
    key = [*bucket, "low", "high"]

    def compare(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        rows = (row for batch in batches for row in batch)
        for (_, table, _, low, high), members in groupby(rows, key=lambda r: r[:5]):
            members = list(members)
            if len(members) > 1:
                _, _, _, _, _, sides, ids, copies, units, codes = zip(*members, strict=True)
                vectors = np.frombuffer(b"".join(units)).reshape(len(members), -1)
                sides = np.array(sides) if low < high else None
                if found := link_block(np.array(ids), np.array(copies), vectors, np.array(codes), table, sides, threshold):
                    yield found

    together = work.join(units.drop("size"), "first").repartition(*key).sortWithinPartitions(*key).select(*key, "side", "first", "copies", "unit", "codes")
    links = stored(map_rows(together, compare, "first long, n_links long, lowest long"), "vector-links")
    counts = links.groupBy("first").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links.select(F.col("first").alias("a"), F.col("lowest").alias("b"))).withColumnRenamed("node", "first")
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    classes = different.join(counts, "first", "left").join(components, "first", "left").select("same", n_links.alias("n_links"), F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "vec_id")
    return (
        all_vectors.select("vec_id", "same")
        .join(stored(classes, "vector-classes"), "same", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
    )


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among all embeddings, at a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings"))
