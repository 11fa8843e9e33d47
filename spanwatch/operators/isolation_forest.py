"""Isolation forest per key (Liu, Ting and Zhou, 2008) as a Spark job.

* Fit: the rows of each key are numbered in a random order, and every tree draws
  ``min(256, n)`` positions from all of them.  Only the drawn rows of a key, at
  most a fixed number and each once however many trees drew it, meet in the task
  that grows its trees (depth at most ``ceil(log2 psi)``) with NumPy.  The forest is a table: one row per key with
  the packed node arrays.
* Score: rows are salted into chunks of at most ``chunk_rows`` rows per key;
  the forest row is copied to each chunk and a co-grouped pandas function
  walks every row down every tree.  The score is ``2^(-E[h]/c(psi))``, higher
  meaning easier to isolate.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanwatch.operators.series import POS, with_positions

EULER_GAMMA = 0.5772156649


def average_path(n: np.ndarray | float) -> np.ndarray:
    """Average path length of an unsuccessful search in a binary tree of ``n`` points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> np.ndarray:
    """One tree as rows of (feature, threshold, left, right, size); feature -1 marks a leaf."""
    nodes: list[list[float]] = []
    stack = [(x, 0, -1, 0)]
    while stack:
        sub, depth, parent, side = stack.pop()
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(sub)])
        if parent >= 0:
            nodes[parent][2 + side] = me
        if depth >= max_depth or len(sub) <= 1:
            continue
        lo, hi = np.minimum.reduce(sub), np.maximum.reduce(sub)
        usable = (hi > lo).nonzero()[0]
        if len(usable) == 0:
            continue
        f = int(usable[rng.integers(len(usable))])
        t = float(rng.uniform(lo[f], hi[f]))
        left = sub[:, f] < t
        nodes[me][0] = f
        nodes[me][1] = t
        stack.append((sub[~left], depth + 1, me, 1))
        stack.append((sub[left], depth + 1, me, 0))
    return np.asarray(nodes, dtype=float)


def path_lengths(x: np.ndarray, tree: np.ndarray) -> np.ndarray:
    node = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x))
    active = tree[node, 0] >= 0
    while active.any():
        f = tree[node[active], 0].astype(int)
        t = tree[node[active], 1]
        go_right = x[active, f] >= t
        nxt = np.where(go_right, tree[node[active], 3], tree[node[active], 2]).astype(int)
        node[active] = nxt
        depth[active] += 1
        active = tree[node, 0] >= 0
    return depth + average_path(tree[node, 4])


def pack(trees: list[np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez_compressed(buf, nodes=np.concatenate(trees).T.copy(), ends=np.cumsum([len(t) for t in trees]))
    return buf.getvalue()


def unpack(blob: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return np.split(z["nodes"].T.copy(), z["ends"][:-1])


def _draws(n: int, seeds: Sequence[int], sample: int) -> list[np.ndarray]:
    """For each tree, the positions of its rows among the ``n`` rows of a key, in order."""
    return [np.sort(np.random.default_rng(int(s) % 2**64).choice(n, min(n, sample), replace=False)) for s in seeds]


def fit(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    id_col: str,
    n_trees: int = 100,
    sample: int = 256,
    seed: int = 42,
) -> DataFrame:
    """The forest table: one row per key with ``psi`` (rows in a tree) and the packed trees."""
    keys, features = list(keys), list(features)
    shuffled = df.select(*keys, id_col, *features).withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    numbered = with_positions(shuffled, keys, ["_h", id_col], F.shiftright("_h", 44))

    seeds = F.transform(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda tree: F.xxhash64(F.lit(seed), *keys, tree))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(*[F.col(k).alias(k) for k in keys], "_n", seeds.alias("_seeds"))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(len(batch)):
                key = batch.iloc[i]
                drawn = np.unique(np.concatenate(_draws(key["_n"], key["_seeds"], sample)))
                yield batch[keys].iloc[np.full(len(drawn), i)].assign(**{POS: drawn})

    key_fields = [df.schema[k] for k in keys]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = counts.repartition(tasks).mapInPandas(draw, T.StructType([*key_fields, T.StructField(POS, T.LongType())]))
    # The positions outgrow by far the counts they are made from, so they must not be broadcast.
    rows = numbered.select(*keys, POS, *features).join(drawn.hint("merge"), [*keys, POS])
    schema = T.StructType([*key_fields, T.StructField("psi", T.IntegerType()), T.StructField("forest", T.BinaryType())])

    def grow(pdf: pd.DataFrame, key: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng(_stable_seed(key, keys, seed))
        pdf = pdf.sort_values(POS)
        at, x = pdf[POS].to_numpy(), pdf[features].to_numpy(dtype=float, na_value=0.0)
        samples = [x[np.searchsorted(at, positions)] for positions in _draws(key["_n"].iloc[0], key["_seeds"].iloc[0], sample)]
        psi = len(samples[0])
        forest = pack([_grow(s, rng, math.ceil(math.log2(max(psi, 2)))) for s in samples])
        return key[keys].assign(psi=psi, forest=[forest])

    return rows.groupBy(*keys).cogroup(counts.groupBy(*keys)).applyInPandas(grow, schema)


def _stable_seed(pdf: pd.DataFrame, keys: list[str], seed: int) -> int:
    """A per-key seed that is the same in every run and process (FNV-1a of the key text)."""
    text = "|".join(str(pdf[k].iloc[0]) for k in keys)
    h = 2166136261
    for ch in text.encode():
        h = ((h ^ ch) * 16777619) % (2**32)
    return (h + seed) % (2**31)


def score(
    df: DataFrame,
    forest: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    id_col: str,
    chunk_rows: int = 1_000_000,
) -> DataFrame:
    """``df`` with ``raw_score`` in (0, 1], higher meaning more isolated."""
    keys, features = list(keys), list(features)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    salts = counts.select(*keys, F.explode(F.sequence(F.lit(0), F.ceil(F.col("_n") / F.lit(chunk_rows)).cast("int") - 1)).alias("_salt"))
    n_salts = counts.select(*keys, F.ceil(F.col("_n") / F.lit(chunk_rows)).cast("int").alias("_ns"))
    rows = df.join(n_salts, keys).withColumn("_salt", F.pmod(F.xxhash64(F.col(id_col)), F.col("_ns")).cast("int")).drop("_ns")
    trees = forest.join(salts, keys)
    out_schema = T.StructType(list(rows.drop("_salt").schema.fields) + [T.StructField("raw_score", T.DoubleType())])
    cols = [f.name for f in out_schema.fields if f.name != "raw_score"]

    def walk(pdf: pd.DataFrame, fdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame({c: [] for c in out_schema.fieldNames()})
        x = pdf[features].to_numpy(dtype=float, na_value=0.0)
        psi = int(fdf["psi"].iloc[0])
        trees = unpack(fdf["forest"].iloc[0])
        mean_h = np.zeros(len(x))
        for tree in trees:
            mean_h += path_lengths(x, tree) / len(trees)
        c = float(average_path(np.array([psi]))[0])
        s = np.power(2.0, -mean_h / c) if c > 0 else np.full(len(x), 0.5)
        out = pdf[cols].copy()
        out["raw_score"] = s
        return out

    return rows.groupBy(*keys, "_salt").cogroup(trees.groupBy(*keys, "_salt")).applyInPandas(walk, out_schema)
