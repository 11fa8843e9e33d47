"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash ends a piece of the text wherever it hits a trigger, so an edit
changes only the pieces around it.  A fingerprint lists a short hash of each
piece, for one block size and for the doubled one.  Two fingerprints are compared by the
edit distance of their lists at a block size that both have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanwatch.llm.common import map_rows, stored, text_or_empty
from spanwatch.llm.rolling import rolling_hashes
from spanwatch.sources.tables import read_table

SMALLEST_BLOCK = 3
#: The block size follows the length of the text, for about half to all of this many pieces.
USUAL_PIECES = 64
#: It is doubled further while there are more different pieces than this.
MOST_PIECES = 128
DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _listed(data: bytes, ends: np.ndarray) -> list[str]:
    """Two characters for each different piece, in order of first appearance."""
    at = [0, *(ends + 1).tolist()]
    if at[-1] < len(data):
        at.append(len(data))
    hashed = (xxhash.xxh32_intdigest(data[a:b]) for a, b in zip(at, at[1:], strict=False))
    return list(dict.fromkeys(DIGITS[h >> 6 & 63] + DIGITS[h & 63] for h in hashed))


def fingerprint(text: str) -> str:
    """``block:pieces:pieces at twice the block``, with two characters for each piece.

    A piece that repeats is listed once, so repeated lines don't crowd out the rest.
    """
    data = text.encode()
    hashes = rolling_hashes(data)
    block = SMALLEST_BLOCK
    while block * USUAL_PIECES < len(data):
        block *= 2
    ends = np.flatnonzero(hashes % np.uint32(block) == block - 1)
    pieces = _listed(data, ends)
    while True:
        ends = ends[hashes[ends] % np.uint32(2 * block) == 2 * block - 1]
        larger = _listed(data, ends)
        if len(pieces) <= MOST_PIECES:
            return f"{block}:{''.join(pieces)}:{''.join(larger)}"
        block, pieces = 2 * block, larger


def _common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, with one bit for each item of ``a``."""
    at: dict[str, int] = {}
    for i, item in enumerate(a):
        at[item] = at.get(item, 0) | 1 << i
    all_bits = (1 << len(a)) - 1
    free = all_bits
    for item in b:
        hit = free & at.get(item, 0)
        free = (free + hit | free - hit) & all_bits
    return len(a) - free.bit_count()


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, down to 0: one minus the edit distance over the joint length.

    An edit adds or removes a piece.  Fingerprints whose block sizes differ by
    more than a factor of two aren't comparable and get 0.
    """
    if a == b:
        return 1.0
    lists = []
    for one in (a, b):
        block, *both = one.split(":")
        lists.append({int(block) << i: [x[j : j + 2] for j in range(0, len(x), 2)] for i, x in enumerate(both)})
    return max((2 * _common(x, y) / max(1, len(x) + len(y)) for block, x in lists[0].items() if (y := lists[1].get(block)) is not None), default=0.0)


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the start of the following one."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(doc_id: int | None, text: str, own: str, following: str, next_print: str) -> tuple:
    changed = edited(text, following)
    changed_print = own if changed == text else fingerprint(changed)
    return doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), own, changed_print, likeness(own, changed_print), likeness(own, next_print)


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and compare it with an edited copy and with the next document.

    Documents are in descending order of doc_id, and after the last comes the
    first.  The edited copy has the last third of the text replaced by the start
    of the next document.  Rows with one doc_id are ordered by a hash of their
    text, and rows without doc_id come last.  A missing text counts as empty.  A
    single document is its own neighbour.

    The texts are sorted over all tasks.  Each task leaves its last document
    open, and these, one a task, are then matched with the first of the next task.
    """
    keyed = docs.select("doc_id", text_or_empty().alias("text")).withColumn("tie", F.xxhash64("text"))
    order = [F.desc_nulls_last("doc_id"), F.col("tie")]
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    names = [c.split()[0] for c in COMPARED.split(", ")]

    def compare(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        task, first, before = TaskContext.get().partitionId(), None, None
        for batch in batches:
            rows = []
            for doc_id, text in batch:
                own = fingerprint(text)
                if before is None:
                    first = text
                else:
                    rows.append((*_compared(*before, text, own), None, None, None))
                before = doc_id, text, own
            yield rows
        if before is not None:
            yield [(before[0], *[None] * (len(names) - 1), task, first, before[1])]

    def close(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for batch in batches:
            yield [_compared(doc_id, text, fingerprint(text), following, fingerprint(following)) for doc_id, text, following in batch]

    done = stored(map_rows(ranged.select("doc_id", "text"), compare, f"{COMPARED}, task int, first string, last string"), "fingerprints")
    by_task = Window.orderBy("task")
    around = by_task.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    open_ends = done.filter("task is not null").select(
        "doc_id", "last", F.coalesce(F.lead("first").over(by_task), F.first("first").over(around)).alias("following")
    )
    return done.filter("task is null").select(*names).unionByName(map_rows(open_ends, close, COMPARED))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return compare_neighbours(read_table(spark, tables, "documents"))
