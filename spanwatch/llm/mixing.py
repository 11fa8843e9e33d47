"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: the size it should have in the mix divided
by the size it has.  Each document then appears Poisson(rate) times, so the mix
meets its target in expectation, documents keep independent counts, and no
source has to be held together.  The count inverts the Poisson distribution at
a number hashed from the document, so a task that runs again makes the same
copies.  All copies are dealt out by a hash and sorted by it, which shuffles the
whole mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch.llm.common import other_columns, stored, unit_interval
from spanwatch.sources.tables import read_table

#: A source's share of the mix is its share of the corpus to this power, made to sum to one.
FLATTENING = 0.7
#: Largest mean whose distribution is written out; a larger mean is drawn as a sum of equal parts.
PART_MEAN = 16.0


def repetition_rates(
    docs: DataFrame, weights: dict[str | None, float] | None = None, flattening: float = FLATTENING, volume: float = 1.0
) -> DataFrame:
    """Per source: its size, target share and mean number of copies of each document.

    A document's size is its characters plus one, so empty texts count too.
    ``weights`` gives target weights by source; sources that it doesn't name get
    none.  Without it, every source gets its size to the power ``flattening``.
    ``volume`` is the size of the mix relative to the corpus.  Documents without
    a source form a source of their own.
    """
    size = F.coalesce(F.char_length("text"), F.lit(0)) + 1
    sizes = stored(docs.groupBy(F.col("source").alias("source")).agg(F.sum(size).alias("size")), "source-sizes")
    if weights is None:
        weight = F.pow("size", F.lit(flattening))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(value))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    return sizes.select("source", "size", share.alias("share"), (share * F.lit(volume * (total["size"] or 0)) / F.col("size")).alias("rate"))


def _poisson_table(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... until what is left is below double precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int")
    none = F.exp(-mean)

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), (state["sum"] + p).alias("sum"), F.concat(state["table"], F.array(state["sum"] + p)).alias("table"))

    start = F.struct(none.alias("p"), none.alias("sum"), F.array(none).alias("table"))
    return F.aggregate(F.sequence(F.lit(1), last), start, add)["table"]


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    flattening: float = FLATTENING,
    volume: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """The mix: every document as often as drawn, in random order.

    Returns the columns of ``docs`` with ``copy`` (1, 2, ... for a document's
    copies) and ``mix_order`` (the random key that each part is sorted by);
    these replace columns of the same names.  See ``repetition_rates`` for the
    targets.  Rows that repeat an id and text draw the same count.  An empty
    table gives an empty mix.
    """
    rates = repetition_rates(docs, weights, flattening, volume)
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_MEAN)).cast("int")
    drawn_by = stored(
        rates.filter("rate > 0").select(
            F.struct("source").alias("key"), parts.alias("parts"), _poisson_table(F.col("rate") / parts).alias("table")
        ),
        "source-rates",
    )
    kept = other_columns(docs, ["copy", "mix_order"])
    rows = docs.select(
        F.struct(*kept).alias("row"), F.struct("source").alias("key"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("drawn")
    )

    def count(part: Column) -> Column:
        at = unit_interval(F.xxhash64("drawn", part))
        return F.size(F.filter("table", lambda below: below <= at))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, part: n + count(part))
    mixed = (
        rows.join(drawn_by, "key")
        .withColumn("copies", copies)
        .filter("copies > 0")
        .select("row", "drawn", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .withColumn("mix_order", F.xxhash64("drawn", "copy", F.lit(seed + 1)))
    )
    return mixed.repartition("mix_order").sortWithinPartitions("mix_order").select("row.*", "copy", "mix_order")


def flattened_source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The documents mixed so that large sources weigh less than their size."""
    return mix_sources(read_table(spark, tables, "documents"))
