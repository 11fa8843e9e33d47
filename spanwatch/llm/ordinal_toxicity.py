"""Toxicity as a severity grade, by cumulative-link ordinal regression.

One weight for each text feature serves all grades; only the thresholds between
grades differ.  The probability of exceeding grade k is
``sigmoid(score - threshold[k])``, where the score sums the weights of a text's
features, and the expected severity is the sum of these probabilities.  Features
are the different words of a text and their beginnings, so that inflected and
compounded forms count too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch.llm.common import map_rows, stored, text_or_empty
from spanwatch.sources.tables import read_table

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that are features.
BEGINNINGS = (4, 5)
#: Grades above zero.
GRADES = 3
#: Labelled documents that the model is fitted on, at most; drawn by a hash of their id.
TRAINING_ROWS = 20_000
#: A feature is used if its share of toxic and of clean documents differs by so many standard errors.
TELLING = 6.0
#: Words whose scores a task remembers at a time.
REMEMBERED_WORDS = 500_000


def word_features(word: str) -> list[str]:
    """The word itself, marked by a space, and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def different_words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def smallest_passage(texts: pd.Series) -> pd.Series:
    """The smallest hash of five neighbouring words, which near copies mostly have in common."""

    def smallest(text: str) -> int:
        words = WORD.findall(text.lower())
        return min(zlib.crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4)))

    return texts.map(smallest)


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature, and the thresholds between grades in ascending order."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_ordinal(at: np.ndarray, columns: np.ndarray, width: int, grades: np.ndarray, steps: int = 400, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by Adam on all rows at once, with an L2 penalty.

    Row ``at[i]`` has feature ``columns[i]``; a feature can occur several times.
    The thresholds are a first value and positive gaps, which keeps their order.
    """
    rows, here = len(grades), np.arange(len(grades))
    params = np.concatenate([np.zeros(width), [2.0], np.zeros(GRADES - 1)])
    first, second = np.zeros_like(params), np.zeros_like(params)

    def split(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gaps = np.exp(params[width + 1 :])
        return params[:width], params[width] + np.concatenate([[0], np.cumsum(gaps)]), gaps

    for step in range(1, steps + 1):
        weights, thresholds, gaps = split(params)
        score = np.bincount(at, weights[columns], rows)
        edge = np.hstack([np.ones((rows, 1)), _sigmoid(score[:, None] - thresholds), np.zeros((rows, 1))])
        # P(grade) = edge[grade] - edge[grade + 1]; by_edge is the slope of its logarithm
        share, slope, by_edge = np.maximum(edge[here, grades] - edge[here, grades + 1], 1e-12), edge * (1 - edge), np.zeros_like(edge)
        by_edge[here, grades] = slope[here, grades] / share
        by_edge[here, grades + 1] = -slope[here, grades + 1] / share
        by_threshold = by_edge[:, 1:-1].sum(0) / rows
        gradient = np.concatenate(
            [penalty * weights - np.bincount(columns, by_edge.sum(1)[at], width) / rows, [by_threshold.sum()], by_threshold[::-1].cumsum()[::-1][1:] * gaps]
        )
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        params = params - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights, thresholds, _ = split(params)
    return weights, thresholds


def train_severity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit the model on documents labelled toxic (1) or not (0).

    Labels name no severity, so toxic documents are graded 1 to GRADES in equal
    parts, by how many features that tell toxic documents they hold.  At most
    ``training_rows`` labelled documents are used.  Copies and most near copies
    count once, or all words of a much copied toxic text would seem telling.
    Without toxic documents in them, nothing is toxic.
    """
    drawn = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id", "toxic")).limit(training_rows)

    def features(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for batch in batches:
            yield [(toxic, [f for word in different_words(text) for f in word_features(word)]) for toxic, text in batch]

    texts = docs.select("doc_id", text_or_empty().alias("text")).join(stored(drawn, "toxicity-sample"), "doc_id")
    once = texts.groupBy(F.pandas_udf(smallest_passage, "long")("text")).agg(F.min_by(F.struct("toxic", "text"), F.xxhash64("text", "toxic")).alias("row"))
    sample = stored(map_rows(once.select("row.*"), features, "toxic int, features array<string>"), "toxicity-features")
    total = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    toxic = total["toxic"] or 0
    clean = total["n"] - toxic
    if not toxic or not clean:
        return SeverityModel({}, tuple(np.arange(1.0, GRADES + 1) * (-50 if toxic else 50)))
    share = F.col("n") / total["n"]
    spread = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    counted = sample.select("toxic", F.explode(F.array_distinct("features")).alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    differs = F.try_divide(F.col("toxic") / toxic - (F.col("n") - F.col("toxic")) / clean, spread)
    telling = {r["feature"] for r in counted.filter("n >= 5").filter(differs >= TELLING).select("feature").collect()}

    def chosen(batches: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        for batch in batches:
            yield [(toxic, [f for f in features if f in telling]) for toxic, features in batch]

    rows = map_rows(sample, chosen, "toxic int, features array<string>").collect()
    labelled = np.array([r["toxic"] for r in rows])
    column = {f: i for i, f in enumerate(sorted(telling))}
    found = [[column[f] for f in r["features"]] for r in rows]
    signs = np.array([len(f) for f in found])
    cuts = np.quantile(signs[labelled == 1], np.arange(1, GRADES) / GRADES)
    grades = np.where(labelled == 1, 1 + np.searchsorted(cuts, signs), 0)
    at = np.repeat(np.arange(len(rows)), [len(f) for f in found])
    weights, thresholds = fit_ordinal(at, np.array([f for one in found for f in one], np.int64), len(column), grades)
    return SeverityModel({f: float(weights[i]) for f, i in column.items()}, tuple(thresholds.tolist()))


def text_score(model: SeverityModel, text: Column) -> Column:
    """The model's score of a whole text; a missing text counts as empty."""

    def score(texts: pd.Series) -> pd.Series:
        known: dict[str, float] = {}
        out = []
        for one in texts:
            total = 0.0
            for word in different_words(one):
                weight = known.get(word)
                if weight is None:
                    if len(known) > REMEMBERED_WORDS:
                        known.clear()
                    weight = known[word] = model.word_weight(word)
                total += weight
            out.append(total)
        return pd.Series(out, dtype="float64")

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, severity (the expected grade, 0 to GRADES) and toxic of each row of ``docs``."""
    score = F.col("score")
    exceeding = [1 / (1 + F.exp(F.lit(t) - score)) for t in model.thresholds]
    return docs.select("doc_id", text_score(model, F.col("text")).alias("score")).select(
        "doc_id", sum(exceeding[1:], exceeding[0]).alias("severity"), (score > model.thresholds[0]).alias("toxic")
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of every document, with a model fitted on the labelled ones."""
    docs = read_table(spark, tables, "documents")
    return score_severity(docs, train_severity(docs, read_table(spark, tables, "labels")))
