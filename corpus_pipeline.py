"""Turns raw documents into tokens to train on, in five stages.

Poor and toxic documents go, one of each group of near duplicates stays, sources
are mixed to their target weights, and the rest is encoded.  Every stage takes
the documents that the one before it kept, and its result is stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwatch.llm.chunked_bpe import encode_documents
from spanwatch.llm.common import stored
from spanwatch.llm.mixing import mix_sources
from spanwatch.llm.ordinal_toxicity import text_score, train_severity
from spanwatch.llm.parity_join import keep_one_of_each
from spanwatch.llm.rule_quality import ACCEPTED, train_held_out
from spanwatch.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return docs.filter(train_held_out(spark, tables).score(F.col("text")) >= ACCEPTED)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose likeliest severity is none."""
    model = train_severity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return docs.filter(text_score(model, F.col("text")) <= model.thresholds[0])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents as often as their source's weight asks, in random order."""
    return mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The tokens of every document in the mix."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents below ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
