"""Near duplicates by the Jaccard likeness of word shingles, joined on parity sketches.

Every shingle flips one part of a sketch, so two sketches differ in at most as
many parts as the two sets differ in shingles.  This gives two tests:

* A sketch of XOR-ed hashes in many segments.  Similar sets differ in a
  minority of shingles, so most of their segments are equal, and a join on
  equal segments finds them.  Sets are compared within bands of similar size;
  in each band the sketch covers an evenly hashed share of the shingles, 32 to 64.
* A sketch of single bits.  Its Hamming distance never exceeds the symmetric
  difference, so a pair that differs in more bits than its sizes allow is
  discarded without looking at the sets.

What remains is verified on the whole sets.  Equal sets are taken as one first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanwatch.llm.common import map_rows, stored, text_or_empty
from spanwatch.llm.components import connected_components
from spanwatch.sources.tables import read_table

#: Words in a shingle.
WORDS = 5
#: Sets link when 100 * intersection >= LIKENESS * union.
LIKENESS = 75
#: Shingles that a sketch covers at least, once a set has so many.
COVERED = 32
SEGMENTS = 256
PARITY_BITS = 512
#: Share of a set's segments in one band that must occur elsewhere.  Linked sets share
#: at least three quarters of their shingles; with about 32 of them drawn by hash, fewer
#: than a quarter would be shared with a probability below one in a million.
SHARED = 0.25
#: Sets drawn for each shingle to compare others with, before all pairs that are left.
DELEGATES = 12
#: Lowest shared shingles of a set that are compared to tell whether a pair comes up for another shingle already.
LOWEST = 16

_POWERS = {}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < length:
        size, factor = 1 << max(16, length.bit_length()), 0x9E3779B97F4A7C15
        for name, base in (("up", factor), ("down", pow(factor, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:length], _POWERS["down"][:length]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the different shingles of a text.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text of fewer than WORDS words is one shingle; one without words has none.
    """
    data = np.frombuffer(text.encode().lower(), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(data))
    words = _mixed(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * inside * up, starts) * down[starts])
    count = min(WORDS, len(words))
    shingles = np.full(len(words) - count + 1, count, np.uint64)
    for i in range(count):
        shingles = shingles * np.uint64(0xD6E8FEB86659FD93) + words[i : len(words) - count + 1 + i]
    return np.unique(_mixed(shingles))


def band(size: int) -> int:
    """The band of a set: its sketch covers one shingle in 2**band."""
    return max(0, (size // COVERED).bit_length() - 1)


def segments(shingles: np.ndarray, covering: int) -> list[int]:
    """The XOR of the covered shingles in each segment that holds any."""
    covered = shingles[shingles < 1 << (64 - covering)] if covering else shingles
    if not len(covered):
        return []
    at = covered & np.uint64(SEGMENTS - 1)
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(at[order]) != 0]))
    return np.bitwise_xor.reduceat(covered[order], starts).view(np.int64).tolist()


def parity(shingles: np.ndarray) -> list[int]:
    """Bits that are set where an odd number of shingles fell, as 64-bit integers."""
    odd = np.bincount((shingles >> np.uint64(8) & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def band_segments(shingles: np.ndarray) -> tuple[list[int], int, int]:
    """The segments of a set in both bands that it is compared in, and how many each band has.

    The lower band's segments come first and the upper band's last; those of both overlap.
    """
    size = len(shingles)  # the larger of two sets decides the band
    lower, upper = (set(segments(shingles, b)) for b in (band(size), band(size * 100 // LIKENESS)))
    return [*(lower - upper), *(lower & upper), *(upper - lower)], len(lower), len(upper)


def _sketch(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    for batch in batches:
        rows = []
        for doc_id, text in batch:
            found = shingle_hashes(text)
            rows.append((doc_id, len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), *band_segments(found), parity(found)))
        yield rows


def _sets(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    for batch in batches:
        rows = []
        for doc_id, set_id, text in batch:
            found = shingle_hashes(text)
            if xxhash.xxh3_128_hexdigest(found.tobytes()) == set_id:  # an id can stand for several texts
                rows.append((doc_id, found.view(np.int64).tolist()))
        yield rows


def _possible() -> Column:
    """Whether the sizes and parities of two sets, a and b, allow a link."""
    differing = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    near = 100 * F.least("n_a", "n_b") >= LIKENESS * F.greatest("n_a", "n_b")
    return near & (differing * (100 + LIKENESS) <= (F.col("n_a") + F.col("n_b")) * (100 - LIKENESS))


def _verified(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of doc_ids whose sets are similar enough."""
    facts = classes.select("doc_id", "n_shingles", "parity")
    for side in "ab":
        pairs = pairs.join(facts.toDF(side, f"n_{side}", f"parity_{side}"), side)
    possible = pairs.filter(_possible()).select("a", "b")
    for side in "ab":
        possible = possible.join(sets.toDF(side, f"set_{side}"), side)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return possible.filter(100 * common >= LIKENESS * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _first_links(members: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of each set with one other: the most typical set of most segments that it has in common."""
    central = members.groupBy("key").agg(F.max_by("doc_id", F.struct("typical", "doc_id")).alias("b"))
    shared = members.join(central, "key").filter("doc_id != b").groupBy(F.col("doc_id").alias("a"), "b").agg(F.count("*").alias("n"))
    return _verified(shared.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b")), classes, sets)


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """(key, doc_id) for the rarest shingles of each set, as far as they occur in other sets.

    Linked sets differ in at most a quarter of either set, so among any set's
    rarest quarter and one more there is a shingle that both have in that part.
    Passages that very many documents quote are left out this way, except where
    a document consists of little else.
    """
    exploded = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("key"))
    common = exploded.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = exploded.join(common, "key")
    own = Window.partitionBy("doc_id", "size")
    unique = F.col("size") - F.count("*").over(own)
    rarest = F.floor(F.col("size") * (100 - LIKENESS) / 100) + 1
    return (
        shared.withColumn("unique", unique)
        .withColumn("rank", F.row_number().over(own.orderBy("n", "key")))
        .filter(F.col("rank") + F.col("unique") <= rarest)
        .select("key", "doc_id")
    )


def _between_components(rare: DataFrame, links: DataFrame) -> DataFrame:
    """(key, doc_id, component) of the shingles that sets of several components share.

    Of the shingles that exactly the same sets share, as those of a quoted passage, one stays.
    """
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = rare.join(found, "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    same_sets = [F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"sets_{i}") for i in range(2)]]
    several = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), *same_sets).filter("low < high")
    return placed.join(several.groupBy("n", "sets_0", "sets_1").agg(F.min("key").alias("key")).select("key"), "key")


def _some_partners(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of each set with DELEGATES sets drawn for each shingle, unless they are in one component.

    In a large group of copies that are only just similar, nearly every set links with one of so many.
    """
    drawn = placed.groupBy("key").agg(F.array_distinct(F.array(*[F.min_by(F.struct("doc_id", "component"), F.xxhash64("doc_id", F.lit(i))) for i in range(DELEGATES)])).alias("drawn"))
    pairs = placed.join(drawn, "key").select("doc_id", "component", F.explode("drawn").alias("other")).filter("component != other.component")
    return pairs.select(F.col("doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()


def _partners_by_shingle(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of sets that share a shingle, are in different components and may be similar by size and parity.

    Similar sets share many shingles.  A pair is left to a lower one if both sets have
    that among their LOWEST, so nearly every pair comes once, and none is lost.
    """
    lowest = placed.groupBy("doc_id").agg(F.slice(F.array_sort(F.collect_set("key")), 1, LOWEST).alias("lowest"))
    known = placed.join(classes.select("doc_id", "n_shingles", "parity").join(lowest, "doc_id"), "doc_id")
    known = known.select("key", "doc_id", "component", "n_shingles", "parity", "lowest")
    one, other = (known.toDF("key", side, f"component_{side}", f"n_{side}", f"parity_{side}", f"lowest_{side}") for side in "ab")
    first = F.coalesce(F.array_min(F.array_intersect("lowest_a", "lowest_b")) >= one["key"], F.lit(True))
    return one.join(other, (one["key"] == other["key"]) & (F.col("component_a") < F.col("component_b")) & _possible() & first).select("a", "b")


def _all_partners(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """All different pairs of sets that share a shingle and may link two components."""
    return _partners_by_shingle(placed, classes).distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """n_shingles and component_id of every row of doc_id and text.

    component_id is the smallest doc_id that links lead to, or the document's own.
    Texts without words link with nothing.  Texts that share a doc_id count as
    linked; rows without doc_id take the component of equal texts, if these have one.

    Candidates are first compared with one other each, then with a few, which
    joins nearly all copies.  At last every pair that has a rare shingle in common
    and isn't in one component yet is compared, so no link between components is missed.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    sketched = stored(map_rows(rows, _sketch, "doc_id long, n_shingles long, set_id string, keys array<long>, n_lower int, n_upper int, parity array<long>"), "sketches")
    classes = stored(
        sketched.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "keys", "n_lower", "n_upper", "parity")]),
        "shingle-sets",
    )
    # segments that occur in several sets, and the sets with enough of them in either band
    exploded = classes.select("doc_id", "n_lower", "n_upper", F.size("keys").alias("n_keys"), F.posexplode("keys").alias("at", "key"))
    common = exploded.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    shared = stored(exploded.join(common, "key"), "shared-segments")
    in_lower, in_upper = F.count_if(F.col("at") < F.col("n_lower")), F.count_if(F.col("at") >= F.col("n_keys") - F.col("n_upper"))
    share = F.greatest(F.try_divide(in_lower, F.max("n_lower")), F.try_divide(in_upper, F.max("n_upper")))
    typical = shared.groupBy("doc_id").agg(share.alias("typical")).filter(F.col("typical") >= SHARED)
    typical = stored(typical, "candidates")
    texts = rows.join(classes.select("doc_id", "set_id").join(typical.select("doc_id"), "doc_id"), "doc_id").select("doc_id", "set_id", "text")
    sets = stored(map_rows(texts, _sets, "doc_id long, shingles array<long>"), "candidate-sets")

    links = stored(_first_links(shared.select("doc_id", "key").join(typical, "doc_id"), classes, sets), "first-links")
    rare = stored(_rare_shingles(sets).distinct(), "rare-shingles")
    for partners in (_some_partners, _all_partners):
        placed = stored(_between_components(rare, links), "placed-shingles")
        links = links.unionByName(stored(_verified(partners(placed, classes), classes, sets), "more-links"))
    found = connected_components(links).withColumnRenamed("node", "first")

    first_of = classes.select("set_id", F.col("doc_id").alias("first")).join(found, "first", "left").select("set_id", F.coalesce("component", "first").alias("component"))
    return sketched.select("doc_id", "n_shingles", "set_id").join(first_of, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each component the one with the smallest doc_id.

    Of rows that repeat a doc_id one stays.  Of rows without doc_id one stays for each text.
    """
    extra = stored(similar_documents(docs).filter("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    kept = docs.join(extra, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("row"))
    alone = F.when(F.col("row.doc_id").isNull(), F.xxhash64("row.text"))
    copy = F.row_number().over(Window.partitionBy("row.doc_id", alone).orderBy(F.xxhash64("row")))
    return kept.withColumn("copy", copy).filter("copy = 1").select("row.*")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of all documents, on five-word shingles at a likeness of 0.75."""
    return similar_documents(read_table(spark, tables, "documents"))
