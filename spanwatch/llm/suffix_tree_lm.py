"""Scoring texts with a probabilistic suffix tree over words.

A state of the tree is the words before the next one, as many as help to predict
it.  A context of up to DEPTH words becomes a state if the training texts are
clearly more probable with its own distribution of next words than with that of
its longest suffix in the tree: if their divergence, times the occurrences of the
context, is worth the PRICE of what the state stores.  Every word is predicted from the longest state that the
words before it end in.

Distributions are smoothed.  A state takes DISCOUNT off the count of every next
word that it knows, and hands what that frees to the distribution of its own
suffix, down to the shares of single words.

On the way from the root to its state, a word's log-probability changes by one
step at each state that it passes.  A step depends on the n-gram of context and
word alone, or on the context where the word is new to it.  So the score of a text
is a sum of values found by n-gram, and scoring is a join: frequent n-grams, a
bounded number, are looked up in each task, all others in a table that is as large
as the corpus makes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch.llm.common import discard, release_shuffles, stored, text_or_empty
from spanwatch.llm.ngrams import IdFilter, Splitter, Words, count_ngrams, joined_ids, ngram_id, text_slices
from spanwatch.sources.tables import read_table

#: Words in the longest context.
DEPTH = 3
#: Occurrences of a context before it can become a state.
OCCURRENCES = 4
#: Occurrences of a word after a context before the state knows it.
AGAIN = 2
#: Divergence (in natural logarithms, over all occurrences) that a state must bring for itself and for each word that it knows.
PRICE = 1.5
#: Taken off each count of a known next word.
DISCOUNT = 0.8
#: N-grams that each task looks up by itself, at most; 24 bytes each.
SHORT_LIST = 1 << 20
#: All other n-grams are looked up in this many joins, one after the other, so that only one of them needs disk at a time.
SLICES = 4

SPLITTER = Splitter(b" \t\n\v\f\r")


def tokens(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of each text and its end."""
    return SPLITTER.words(data, offsets).with_ends(len(offsets) - 1)


@dataclass(frozen=True)
class SuffixTree:
    """``values`` has id, n, base (for single words) and step by n-gram; the rest are facts of the training texts.

    The filters tell which words occurred, which contexts are states and which n-grams end in a word that their state knows.
    """

    values: DataFrame
    words: IdFilter
    states: IdFilter
    known: IdFilter
    train_tokens: int
    unknown: float


def _contexts(next_words: DataFrame, shorter: DataFrame, occurrences: int, price: float, discount: float) -> DataFrame:
    """(prefix, n, backoff) of the contexts that become states.

    The divergence from the context's suffix is measured over the next words that it
    has seen often enough, each by itself, and all others together.
    """
    n, share = F.col("n"), F.exp("suffix_log_p")
    seen = next_words.groupBy("prefix").agg(F.count("*").alias("words"), F.sum("n").alias("seen"), F.sum(n * (F.log(n) - F.col("suffix_log_p"))).alias("by_words"), F.sum(share).alias("share"))
    totals = shorter.filter(n >= occurrences).select(F.col("id").alias("prefix"), "n")
    others = n - F.col("seen")
    by_others = F.when(others > 0, others * (F.log(others) - F.log(1 - F.col("share")))).otherwise(0)
    divergence = F.col("by_words") + by_others - n * F.log(n)
    freed = 1 - (F.col("seen") - discount * F.col("words")) / n
    return seen.join(totals, "prefix").filter(divergence >= price * (1 + F.col("words"))).select("prefix", "n", F.log(freed).alias("backoff"))


def grow_tree(texts: DataFrame, depth: int = DEPTH, occurrences: int = OCCURRENCES, again: int = AGAIN, price: float = PRICE, discount: float = DISCOUNT) -> SuffixTree:
    """The tree of the training ``texts``, which have text (none missing) and word_group (0)."""
    words = stored(count_ngrams(texts, tokens, 1).select(ngram_id("prefix", "suffix").alias("id"), "n"), "token-counts")
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    spread = total + 0.5 * (different + 1)
    shorter = words.withColumn("log_p", F.log((F.col("n") + 0.5) / spread))
    values = [shorter.select("id", "n", F.col("log_p").alias("base"), F.lit(0.0).alias("step"))]
    parts, all_states, all_known = [words], [], []
    for length in range(2, depth + 2):
        often = shorter.filter(F.col("n") >= again)
        counted = count_ngrams(texts, tokens, length, IdFilter.of(shorter.filter(F.col("n") >= occurrences)), IdFilter.of(often)).filter(F.col("n") >= again)
        suffixes = often.select(F.col("id").alias("suffix"), F.col("log_p").alias("suffix_log_p"))
        next_words = stored(counted.join(suffixes, "suffix").select("prefix", ngram_id("prefix", "suffix").alias("id"), "n", "suffix_log_p"), f"next-words-{length - 1}")
        release_shuffles(texts.sparkSession)
        states = stored(_contexts(next_words, shorter, occurrences, price, discount), f"states-{length - 1}")
        release_shuffles(texts.sparkSession)
        of_states = next_words.filter(IdFilter.of(states.select(F.col("prefix").alias("id"))).holds("prefix", texts.sparkSession)).join(states.withColumnRenamed("n", "context_n"), "prefix")
        own = F.log((F.col("n") - discount) / F.col("context_n") + F.exp(F.col("backoff") + F.col("suffix_log_p")))
        known = stored(of_states.select("id", "n", (own - F.col("suffix_log_p")).alias("gain"), "backoff"), f"known-words-{length - 1}")
        no_base = F.lit(None).cast("double").alias("base")
        values += [states.select(F.col("prefix").alias("id"), "n", no_base, F.col("backoff").alias("step")), known.select("id", "n", no_base, (F.col("gain") - F.col("backoff")).alias("step"))]
        parts += [states, known]
        all_states.append(states.select(F.col("prefix").alias("id")))
        all_known.append(known.select("id"))
        done = [next_words, shorter] if length > 2 else [next_words]
        if length <= depth:  # the next length builds on all of them
            placed = next_words.join(known.select("id", "gain"), "id", "left").select("id", "n", (F.col("suffix_log_p") + F.coalesce("gain", F.lit(0.0))).alias("log_p"))
            shorter = stored(placed, f"placed-words-{length - 1}")
        discard(*done)
        release_shuffles(texts.sparkSession)
    by_id = reduce(DataFrame.unionByName, values).groupBy("id").agg(F.max("n").alias("n"), F.max("base").alias("base"), F.sum("step").alias("step"))
    filters = [IdFilter.of(ids) for ids in (words.select("id"), reduce(DataFrame.unionByName, all_states), reduce(DataFrame.unionByName, all_known))]
    tree = SuffixTree(stored(by_id, "tree-values"), *filters, total, float(np.log(0.5 / spread)))
    discard(*parts)
    release_shuffles(texts.sparkSession)
    return tree


def _most_frequent(values: DataFrame, most: int) -> pa.Table:
    """The values of at most ``most`` n-grams, by counts from the highest down as far as all of a count fit."""
    size = F.floor(F.log2("n") * 16)
    sizes = values.groupBy(size.alias("size")).agg(F.count("*").alias("members")).orderBy(F.col("size").desc()).collect()  # a few hundred rows
    members = np.cumsum([r["members"] for r in sizes])
    fit = int(np.searchsorted(members, most, "right"))
    from_size = sizes[fit - 1]["size"] if fit else 2**31
    return values.filter(size >= from_size).select("id", "base", "step").toArrow()


def score_texts(docs: DataFrame, tree: SuffixTree, depth: int = DEPTH, short_list: int = SHORT_LIST) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row of ``docs``, in log10.

    base_score takes each token by its own frequency, score by the tree.  A missing
    text counts as empty; its one token is the end.
    """
    short = _most_frequent(tree.values, short_list)
    ids = short["id"].to_numpy().view(np.uint64)
    order = np.argsort(ids)
    table = (ids[order], *(short[c].to_numpy().astype(np.float64)[order] for c in ("base", "step")))
    shipped = docs.sparkSession.sparkContext.broadcast((table, tree.words, tree.states, tree.known))  # all of bounded size
    found = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_listed", pa.int64()), ("base", pa.float64()), ("step", pa.float64())] + [(f"others_{i}", pa.list_(pa.int64())) for i in range(SLICES)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ids, base, step), seen, states, known = shipped.value
        for batch, data, offsets in text_slices(batches):
            texts = len(batch)
            words = tokens(data, offsets)
            steps, others = np.zeros(texts), []
            for length, (at, prefix, suffix) in enumerate(words.ngrams(np.zeros(texts, np.uint64), depth + 1), 1):
                wanted = joined_ids(prefix, suffix)
                some = seen.may_hold(wanted) if length == 1 else states.may_hold(prefix) & known.may_hold(wanted)
                some |= states.may_hold(wanted)
                wanted, text_of = wanted[some], words.text_of[at[some]]
                place = np.searchsorted(ids, wanted)
                listed = np.zeros(len(wanted), bool)
                listed[place < len(ids)] = ids[place[place < len(ids)]] == wanted[place < len(ids)]
                steps += np.bincount(text_of[listed], step[place[listed]], texts)
                if length == 1:
                    n_listed, bases = np.bincount(text_of[listed], minlength=texts), np.bincount(text_of[listed], base[place[listed]], texts)
                others.append((text_of[~listed], wanted[~listed]))
            text_of, wanted = (np.concatenate(c) for c in zip(*others, strict=True))
            by_text = np.argsort(text_of, kind="stable")
            text_of, wanted = text_of[by_text], wanted[by_text]
            slice_of, left = wanted % np.uint64(SLICES), []
            for i in range(SLICES):
                here = slice_of == i
                ends = np.concatenate([[0], np.bincount(text_of[here], minlength=texts).cumsum()])
                left.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(wanted[here].view(np.int64))))
            made = [np.bincount(words.text_of, minlength=texts), n_listed, bases, steps]
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, made), *left], schema=found)

    texts = docs.select(text_or_empty().alias("text"), F.col("doc_id").cast("long"))
    lists = ", ".join(f"others_{i} array<long>" for i in range(SLICES))
    begun = texts.mapInArrow(score, f"doc_id long, n_tokens long, n_listed long, base double, step double, {lists}")
    begun = stored(begun.withColumn("row", F.monotonically_increasing_id()), "begun-scores")
    shipped.destroy()
    release_shuffles(docs.sparkSession)
    sums = []
    for i in range(SLICES):
        values = tree.values.filter(F.pmod("id", F.lit(SLICES)) == i).select("id", "base", "step")
        others = begun.select("row", F.explode(f"others_{i}").alias("id")).join(values.hint("shuffle_hash"), "id")
        sums.append(stored(others.groupBy("row").agg(F.count("base").alias("n_rest"), F.sum("base").alias("base_rest"), F.sum("step").alias("step_rest")), f"other-scores-{i}"))
        release_shuffles(docs.sparkSession)
    rest = reduce(DataFrame.unionByName, sums).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_rest", "base_rest", "step_rest")])

    def both(one: str, other: str) -> Column:
        return F.col(one) + F.coalesce(F.col(other), F.lit(0))

    in_log10 = 1 / np.log(10)
    n_known = both("n_listed", "n_rest")
    base = both("base", "base_rest") + (F.col("n_tokens") - n_known) * tree.unknown
    return begun.join(rest, "row", "left").select(
        "doc_id", "n_tokens", n_known.alias("n_known"), (base * in_log10).alias("base_score"), ((base + both("step", "step_rest")) * in_log10).alias("score")
    )


def score_held_out(docs: DataFrame, **settings: float) -> DataFrame:
    """Learn from four fifths of ``docs`` and score all of them.

    Held out are the rows whose doc_id, as text, has a CRC-32 that leaves 1 when
    divided by 5, and those without doc_id.  Repeated rows count as often as they
    occur.  If nothing is left to learn from, no token is known.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(True))
    tree = grow_tree(docs.filter(~held_out).select(text_or_empty().alias("text"), F.lit(0).cast("long").alias("word_group")), **settings)
    scores = score_texts(docs, tree, settings.get("depth", DEPTH))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probabilities of all documents by a suffix tree and by word frequency."""
    return score_held_out(read_table(spark, tables, "documents"))
