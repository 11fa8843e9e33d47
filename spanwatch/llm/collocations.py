"""Collocations: phrases whose words occur together far more often than apart.

Counts are kept as streams, one for each phrase length.  Sorted by prefix, a
stream runs in step with the next shorter one and reads off the counts of all the
phrases that it begins with; sorted by suffix, it reads off those that it ends
with, and passes its own counts back as extensions of the shorter phrases.  Every
lookup is a merge join of two sorted streams.

A phrase that is frequent enough consists of frequent shorter ones, so each
length is counted only where the length before left something.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanwatch.llm.common import stored, text_or_empty
from spanwatch.llm.ngrams import IdFilter, Splitter, arrow_rows, count_ngrams, joined_ids, ngram_id, text_slices
from spanwatch.sources.tables import read_table

#: Words in the longest phrase.
LONGEST = 5
#: Occurrences of a phrase that count as frequent.
FREQUENT = 100
#: Phrases reported for each language.
REPORTED = 2000

#: Words lie between spaces and tabs; phrases end at punctuation and line ends.
SPLITTER = Splitter(b" \t", b".,;:!?\n\v\f\r")
WORD = re.compile(rb"[^ \t.,;:!?\n\v\f\r]+")


#: The cut of a phrase with the lowest score; products run in decimals of up to 38 digits.
WEAKEST_CUT = """array_min(transform(sequence(1, size(lefts) - 1), k -> named_struct(
    'score', (1000 * cast(n as decimal(17, 0)) * cast(total as decimal(17, 0)))
        div (cast(element_at(lefts, k) as decimal(19, 0)) * cast(element_at(rights, size(lefts) - k) as decimal(19, 0))),
    'k', k, 'l', element_at(lefts, k), 'r', element_at(rights, size(lefts) - k))))"""


def phrase_streams(texts: DataFrame, words: DataFrame, longest: int, frequent: int) -> list[DataFrame]:
    """For each length from 2 on, the frequent phrases with the counts of all their beginnings and endings.

    ``lefts`` holds the counts of a phrase's first word, first two words and so on,
    ``rights`` those of its last word, last two words and so on.
    """
    counts = F.array("n")
    shorter = words.filter(F.col("n") >= frequent).select(ngram_id("prefix", "suffix").alias("id"), F.col("prefix").alias("word_group"), counts.alias("lefts"), counts.alias("rights"))
    shorter = stored(shorter, "frequent-words")
    streams = []
    for length in range(2, longest + 1):
        known = IdFilter.of(shorter)
        counted = count_ngrams(texts, SPLITTER.words, length, known, known).filter(F.col("n") >= frequent)
        in_prefix_order = shorter.select(F.col("id").alias("prefix"), "word_group", "lefts").hint("merge")
        in_suffix_order = shorter.select(F.col("id").alias("suffix"), "rights").hint("merge")
        shorter = stored(
            counted.join(in_prefix_order, "prefix")
            .join(in_suffix_order, "suffix")
            .select(ngram_id("prefix", "suffix").alias("id"), "prefix", "suffix", "word_group", "n", F.array_append("lefts", F.col("n")).alias("lefts"), F.array_append("rights", F.col("n")).alias("rights")),
            f"phrases-{length}",
        )
        streams.append(shorter)
    return streams


def without_parts(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """The phrases that aren't always part of the same phrase one word longer.

    A phrase that always stands inside some longer phrase always stands inside one
    that has one word more, so neighbouring streams suffice.
    """
    extensions = longer.select(F.explode(F.array("prefix", "suffix")).alias("id"), F.col("n").alias("extended")).groupBy("id").agg(F.max("extended").alias("extended"))
    return phrases.join(extensions.hint("merge"), "id", "left").filter(F.coalesce("extended", F.lit(0)) < F.col("n")).select(phrases.columns)


def phrase_texts(texts: DataFrame, wanted: DataFrame, longest: int) -> DataFrame:
    """(id, phrase) of the n-grams whose id is in ``wanted``, read from the texts."""
    shipped = texts.sparkSession.sparkContext.broadcast(IdFilter.of(wanted))  # a bit map of fixed size
    schema = pa.schema([("id", pa.int64()), ("phrase", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            words, raw, found = SPLITTER.words(data, offsets), data.tobytes(), {}
            for length, (at, prefix, suffix) in enumerate(words.ngrams(batch.column(1).to_numpy().view(np.uint64), longest), 1):
                ids = joined_ids(prefix, suffix)
                some = np.flatnonzero(shipped.value.may_hold(ids))
                different, first = np.unique(ids[some], return_index=True)
                for one, word in zip(different.view(np.int64).tolist(), at[some[first]].tolist(), strict=True):
                    last = WORD.match(raw, words.starts[word + length - 1], offsets[words.text_of[word] + 1])
                    found[one] = b" ".join(raw[words.starts[word] : last.end()].split()).lower().decode()
            if found:
                yield pa.RecordBatch.from_pydict({"id": list(found), "phrase": list(found.values())}, schema=schema)

    found = texts.select("text", "word_group").mapInArrow(find, "id long, phrase string")
    return found.join(wanted.select("id"), "id", "left_semi").groupBy("id").agg(F.min("phrase").alias("phrase"))


def find_collocations(docs: DataFrame, longest: int = LONGEST, frequent: int = FREQUENT, reported: int = REPORTED) -> DataFrame:
    """The strongest phrases of each language in ``docs``, which has text and lang.

    A phrase has 2 to ``longest`` words, none across punctuation or a line end, and
    occurs at least ``frequent`` times in its language.  Cut in two anywhere, it has
    the score ``1000 * a * n / (l * r)``, rounded down: a counts the phrase, l and r
    its parts and n all words of the language.  The lowest-scoring cut counts, of
    equal ones the first.  Phrases that only occur inside one longer phrase are left out.

    Returns each language's first ``reported`` phrases by score, then by a, then in
    byte order: lang, rank, phrase, a, l, r, n and score.  Missing languages count
    as ``und``; missing, empty and blank texts hold no words; every row of a
    repeated document counts; an empty table gives no phrases.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(text_or_empty().alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("word_group"))
    words = stored(count_ngrams(texts, SPLITTER.words, 1), "words")
    streams = phrase_streams(texts, words, longest, frequent)
    complete = [without_parts(phrases, longer) for phrases, longer in zip(streams, streams[1:], strict=False)] + streams[-1:]
    phrases = complete[0]
    for more in complete[1:]:
        phrases = phrases.unionByName(more)

    totals = words.groupBy(F.col("prefix").alias("word_group")).agg(F.sum("n").alias("total"))
    best_first = [F.col("score").desc(), F.col("a").desc()]
    cut = phrases.join(totals, "word_group").select("id", "word_group", F.col("n").alias("a"), F.col("total").alias("n"), F.expr(WEAKEST_CUT).alias("cut"))
    ranked = cut.select("id", "word_group", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
    # phrases that tie with the last one stay until their texts are known
    ranked = ranked.withColumn("rank", F.rank().over(Window.partitionBy("word_group").orderBy(*best_first))).filter(F.col("rank") <= reported)
    ranked = stored(ranked.drop("rank"), "ranked-phrases")
    named = ranked.join(phrase_texts(texts, ranked, longest), "id").join(texts.groupBy("word_group").agg(F.min("lang").alias("lang")), "word_group")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*best_first, "phrase")).cast("long")
    return named.withColumn("rank", place).filter(F.col("rank") <= reported).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return find_collocations(read_table(spark, tables, "documents"))
