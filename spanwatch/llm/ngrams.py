"""Counting the word n-grams of a whole corpus, one length after the other.

An n-gram is known by a 64-bit id, made from two parts.  The parts of a word are
the group that it is counted in (such as its language) and a hash of its bytes;
those of a longer n-gram are the ids of its prefix (all but the last word) and of
its suffix (all but the first).  So a count row (prefix, suffix, n) says by itself
which shorter n-grams it continues, and tables of neighbouring lengths join on
these two columns.

Each length is counted in one pass over the texts.  A pass counts only n-grams
whose prefix and suffix are still of interest, which an ``IdFilter`` tells: a bit
map of fixed size, so it can be sent to every task whatever the corpus holds.  It
may let others pass, which joins then remove, but stops none of interest.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

#: Ids are looked up in bit maps of 2**FILTER_BITS bits (16 MiB).
FILTER_BITS = 27
#: N-grams that a task gathers before it adds them up and passes them on.
GATHERED = 1 << 21
#: Bytes of text that are split into words at a time; a longer text is split alone.
SLICE_BYTES = 4 << 20
#: Words whose bytes are hashed at a time.
HASHED_WORDS = 1 << 16
#: Rows of an Arrow batch that a task gives out.
ROWS_OUT = 1 << 16

MULTIPLIER = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit integers with every input bit spread over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined_ids(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The ids of n-grams from their two parts."""
    return mixed(prefix * np.uint64(MULTIPLIER) + suffix)


@F.pandas_udf(LongType())
def ngram_id(prefix: pd.Series, suffix: pd.Series) -> pd.Series:
    """``joined_ids`` for columns."""
    return pd.Series(joined_ids(prefix.to_numpy(np.int64).view(np.uint64), suffix.to_numpy(np.int64).view(np.uint64)).view(np.int64))


def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Words:
    """The words of some texts in order, with what stands after each."""

    #: Hash of each word's bytes, with A-Z in lower case.
    hashes: np.ndarray
    #: The text that each word stands in.
    text_of: np.ndarray
    #: Whether an n-gram may go on from a word to the next.
    follows: np.ndarray
    #: The first byte of each word.
    starts: np.ndarray

    def ngrams(self, groups: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length from 1 to ``longest``: the first word of every n-gram, its prefix and its suffix.

        ``groups`` holds the group of each text.
        """
        at, prefix, suffix = np.arange(len(self.hashes)), groups[self.text_of], self.hashes
        yield at, prefix, suffix
        for length in range(2, longest + 1):
            ids = joined_ids(prefix, suffix)
            goes_on = self.follows[at[:-1]] if length == 2 else at[1:] == at[:-1] + 1
            here = np.flatnonzero(goes_on)
            at, prefix, suffix = at[here], ids[here], ids[here + 1]
            yield at, prefix, suffix

    def with_ends(self, texts: int) -> Words:
        """The words with an end mark after each of the ``texts``, which n-grams may reach but not cross."""
        ends = np.bincount(self.text_of, minlength=texts).cumsum() + np.arange(texts)
        places = np.arange(len(self.hashes)) + self.text_of
        hashes, text_of, starts = np.full(len(places) + texts, END_MARK), np.empty(len(places) + texts, np.int64), np.full(len(places) + texts, -1)
        hashes[places], text_of[places], starts[places], text_of[ends] = self.hashes, self.text_of, self.starts, np.arange(texts)
        return Words(hashes, text_of, text_of[1:] == text_of[:-1], starts)


#: Stands for the end of a text among the hashes of words.
END_MARK = np.uint64(0x5851F42D4C957F2D)


class Splitter:
    """Splits texts into words at the bytes ``spaces`` and ``breaks``; n-grams don't reach across the latter."""

    def __init__(self, spaces: bytes, breaks: bytes = b""):
        self.breaks = np.zeros(256, bool)
        self.breaks[list(breaks)] = True
        self.inside = ~self.breaks
        self.inside[list(spaces)] = False
        self.folded = np.arange(1, 257, dtype=np.uint64)
        self.folded[65:91] += np.uint64(32)
        self.folded[~self.inside] = 0

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """The words of consecutive texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""
        inside = self.inside[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first_bytes = offsets[:-1][np.diff(offsets) > 0]
        begins[first_bytes] = inside[first_bytes]
        starts = np.flatnonzero(begins)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
        follows = text_of[1:] == text_of[:-1]
        if len(starts) and self.breaks.any():
            follows &= ~np.logical_or.reduceat(self.breaks[data], starts)[:-1]
        return Words(self._hashes(data, starts), text_of, follows, starts)

    def _hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A polynomial of each word's bytes, which doesn't depend on where the word stands."""
        hashes = np.empty(len(starts), np.uint64)
        up = down = np.zeros(0, np.uint64)
        for first in range(0, len(starts), HASHED_WORDS):
            some = slice(first, first + HASHED_WORDS)
            begin = starts[first]
            end = starts[some.stop] if some.stop < len(starts) else len(data)
            if end - begin > len(up):
                up, down = _powers(MULTIPLIER, end - begin), _powers(pow(MULTIPLIER, -1, 2**64), end - begin)
            at = starts[some] - begin
            hashes[some] = np.add.reduceat(self.folded[data[begin:end]] * up[: end - begin], at) * down[at]
        return mixed(hashes)


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the bytes of their first column, whole texts without missing ones, and the texts' offsets."""
    for batch in batches:
        texts = batch.column(0)
        _, offsets, data = texts.buffers()
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


class IdFilter:
    """A bit map that tells which ids may belong to a set; it misses none that do."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __reduce__(self) -> tuple:
        """Travel compressed: every executor keeps a copy on its disk, and a sparse map is mostly zeros."""
        return IdFilter._unpacked, (zlib.compress(self.bits, 1),)

    @classmethod
    def _unpacked(cls, packed: bytes) -> IdFilter:
        return cls(np.frombuffer(zlib.decompress(packed), np.uint64))

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        at = ids >> np.uint64(64 - FILTER_BITS)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    def holds(self, column: str, spark: SparkSession) -> Column:
        """``may_hold`` for a column of ids."""
        shipped = spark.sparkContext.broadcast(self)

        def test(ids: pd.Series) -> pd.Series:
            return pd.Series(shipped.value.may_hold(ids.to_numpy(np.int64).view(np.uint64)))

        return F.pandas_udf(test, BooleanType())(column)

    @classmethod
    def of(cls, ids: DataFrame) -> IdFilter:
        """The filter for the column ``id``.  At most 2**(FILTER_BITS - 6) rows reach Spark's driver, however many ids there are."""
        bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - FILTER_BITS}) & 63 as int))")
        found = ids.groupBy(F.shiftrightunsigned("id", 70 - FILTER_BITS).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return cls(bits)


def arrow_rows(schema: pa.Schema, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Equally long columns as Arrow batches of a moderate size."""
    for at in range(0, len(columns[0]), ROWS_OUT):
        yield pa.RecordBatch.from_arrays([pa.array(c[at : at + ROWS_OUT], f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


COUNTS = pa.schema([(name, pa.int64()) for name in ("prefix", "suffix", "n")])


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """The counts of the gathered n-grams, ordered by prefix, as repeated prefixes take little room in compressed shuffle files."""
    prefix, suffix = (np.concatenate(c) for c in zip(*parts, strict=True))
    ids = joined_ids(prefix, suffix)
    order = np.argsort(ids)
    ids = ids[order]
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    one, n = order[first], np.diff(first, append=len(ids))
    by_prefix = np.argsort(prefix[one])
    one, n = one[by_prefix], n[by_prefix]
    yield from arrow_rows(COUNTS, prefix[one].view(np.int64), suffix[one].view(np.int64), n)


def count_ngrams(
    texts: DataFrame,
    split: Callable[[np.ndarray, np.ndarray], Words],
    length: int,
    prefixes: IdFilter | None = None,
    suffixes: IdFilter | None = None,
) -> DataFrame:
    """(prefix, suffix, n) of all n-grams of one length.

    ``texts`` has the columns text, without missing values, and word_group.  With
    filters, only n-grams count whose prefix and suffix may belong to them.  Tasks
    add up what they hold before the shuffle, so a passage that a third of the
    corpus repeats arrives as one row from each task.
    """
    shipped = texts.sparkSession.sparkContext.broadcast((prefixes, suffixes))  # bit maps of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_prefix, by_suffix = shipped.value
        parts, held = [], 0
        for batch, data, offsets in text_slices(batches):
            groups = batch.column(1).to_numpy().view(np.uint64)
            for _, prefix, suffix in split(data, offsets).ngrams(groups, length):
                pass
            for part, wanted in ((0, by_prefix), (1, by_suffix)):
                if wanted is not None:
                    some = wanted.may_hold((prefix, suffix)[part])
                    prefix, suffix = prefix[some], suffix[some]
            parts.append((prefix, suffix))
            held += len(prefix)
            if held >= GATHERED:
                yield from _added_up(parts)
                parts, held = [], 0
        if held:
            yield from _added_up(parts)

    counted = texts.select("text", "word_group").mapInArrow(count, "prefix long, suffix long, n long")
    return counted.groupBy("prefix", "suffix").agg(F.sum("n").alias("n"))
