"""A quality classifier made of rules that can be read.

Shallow trees are grown on statistics of the texts.  Every path from a root is a
rule, a conjunction of comparisons such as "more than 4 % symbols and fewer than
60 % different words".  A lasso logistic regression keeps the rules that matter
and weighs them.  The result is compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch.llm.common import stored
from spanwatch.sources.tables import read_table

#: Characters counted by each share; the shares are of the bytes of a text.
CHARACTERS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?",
    "exclamations": b"!",
    "bars": b"|",
    "symbols": b"#$%&*+/<=>@[\\]^_`{}~",
    "spaces": b" \t",
    "line_ends": b"\n",
}
STATISTICS = [*CHARACTERS, "words", "word_length", "different_words", "repeated_next", "different_lines", "longest_word"]
TREES, DEPTH = 16, 3
#: Labelled documents that the model is fitted on, at most; drawn by a hash of their id.
TRAINING_ROWS = 20_000
#: Strength of the lasso.
PENALTY = 0.002
#: Documents with a lower score are rejected.
ACCEPTED = 0.3


def statistics_of(text: str) -> tuple[float, ...]:
    """The STATISTICS of one text, in their order; those of an empty text are 0."""
    data, words, lines = text.encode(), text.split(), [x for x in text.split("\n") if x]
    n = max(1, len(words))
    return (
        *((len(data) - len(data.translate(None, some))) / max(1, len(data)) for some in CHARACTERS.values()),
        float(len(words)),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        float(max(map(len, words), default=0)),
    )


def text_statistics(text: Column) -> Column:
    """The statistics of a whole text as a struct of doubles; a missing text counts as empty."""

    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics_of(t) for t in texts], columns=STATISTICS, dtype="float64")

    return F.pandas_udf(of, ", ".join(f"{name} double" for name in STATISTICS))(F.coalesce(text, F.lit("")))


#: (statistic, whether it lies above the cut, cut)
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a document's score is the logistic function of their sum."""

    rules: tuple[tuple[tuple[Condition, ...], float], ...]
    intercept: float

    def score(self, text: Column) -> Column:
        """The probability of good quality, from 0 to 1."""
        known = text_statistics(text)
        total = reduce(add, [F.when(holds(rule, known), weight).otherwise(0.0) for rule, weight in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...], statistics: Column) -> Column:
    return reduce(and_, [statistics[name] > cut if above else statistics[name] <= cut for name, above, cut in rule])


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """Every path from a root in Spark's description of its trees, as a sorted conjunction."""
    rules: set[tuple[Condition, ...]] = set()
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (STATISTICS[int(found[2])], found[3] == ">", float(found[4])))]
            rules.add(tuple(sorted({condition for _, condition in path})))
        elif line.lstrip().startswith("Tree"):
            path = []
    return rules


def train_rules(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit the rules on documents labelled good (1) or bad (0), on ``training_rows`` of them at most.

    With labels of one kind only, every document gets that label's score.
    """
    drawn = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id", "quality")).limit(training_rows)
    sample = stored(
        docs.select("doc_id", "text").join(stored(drawn, "quality-sample"), "doc_id").select(F.col("quality").cast("double").alias("label"), text_statistics(F.col("text")).alias("known")),
        "quality-statistics",
    )
    kinds = sample.agg(F.min("label"), F.max("label")).first()
    if kinds[0] == kinds[1]:
        return RuleModel((), 0.0 if kinds[0] is None else 10.0 * (2 * kinds[0] - 1))
    vectors = sample.select("label", array_to_vector(F.array(*[F.col("known")[name] for name in STATISTICS])).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, minInstancesPerNode=5, featureSubsetStrategy="onethird", seed=1).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString))
    matrix = sample.select("label", array_to_vector(F.array(*[holds(rule, F.col("known")).cast("double") for rule in rules])).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=200, standardization=False).fit(stored(matrix, "quality-rules"))
    return RuleModel(tuple((rule, float(w)) for rule, w in zip(rules, fitted.coefficients, strict=True) if w), float(fitted.intercept))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_held_out(spark: SparkSession, tables: str) -> RuleModel:
    """The model learned from the labels outside the held-out fifth."""
    labels = read_table(spark, tables, "labels").filter(~held_out(F.col("doc_id")))
    return train_rules(read_table(spark, tables, "documents"), labels)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document and whether it is accepted (1) or not (0)."""
    score = train_held_out(spark, tables).score(F.col("text"))
    scored = read_table(spark, tables, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
