"""Nearest-in-time as-of join of several right inputs to one left input.

Left and right rows of a key are put in one series ordered by
``(time, side, tie)`` with right rows before left rows at equal time.  For each
right input the row is carried as one struct, so the columns of a match always
come from the same right row:

* the last right row at or before a left row is a forward carry, which at a
  shared time picks the largest tie-breaker;
* the first right row after it is a backward carry, which picks the smallest.

The closer of the two wins and an equal distance goes to the earlier row.  All
right inputs travel in one union, so aligning several sources costs one
series pass rather than one join per source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanwatch.operators.series import Series


@dataclass
class RightInput:
    """A right input: its frame, time and tie-breaker columns, and the columns to bring.

    ``columns`` maps output names to column names of ``df``.
    """

    df: DataFrame
    ts: str
    tie: str
    columns: dict[str, str] = field(default_factory=dict)


def _null(dtype: T.DataType):
    return F.lit(None).cast(dtype)


def nearest_asof(
    left: DataFrame,
    rights: list[RightInput],
    keys: list[str],
    ts: str,
    tie: str,
) -> DataFrame:
    """Each left row with the columns of its nearest right row per input (nulls when none)."""
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    left_type = left.select(left_struct.alias("s")).schema["s"].dataType
    right_structs = []
    right_types = []
    for r in rights:
        s = F.struct(F.col(r.ts).alias("_t"), *[F.col(src).alias(out) for out, src in r.columns.items()])
        right_structs.append(s)
        right_types.append(r.df.select(s.alias("s")).schema["s"].dataType)

    def frame(df: DataFrame, side: int, t: str, k: str, own: int | None) -> DataFrame:
        cols = [F.col(c) for c in keys]
        cols += [F.col(t).alias("_t"), F.lit(side).alias("_side"), F.col(k).cast("long").alias("_tie")]
        cols.append((left_struct if own is None else _null(left_type)).alias("_left"))
        for i, rt in enumerate(right_types):
            cols.append((right_structs[i] if own == i else _null(rt)).alias(f"_r{i}"))
        return df.select(*cols)

    union = frame(left, 1, ts, tie, None)
    for i, r in enumerate(rights):
        union = union.unionByName(frame(r.df, 0, r.ts, r.tie, i))

    s = Series(union, keys, ["_t", "_side", "_tie"], ts="_t")
    s = s.carry(
        forward={f"_b{i}": F.col(f"_r{i}") for i in range(len(rights))},
        backward={f"_f{i}": F.col(f"_r{i}") for i in range(len(rights))},
    )
    rows = s.finish().filter(F.col("_side") == 1)

    out = [F.col(f"_left.{c}").alias(c) for c in left.columns]
    for i, r in enumerate(rights):
        back, fwd = F.col(f"_b{i}"), F.col(f"_f{i}")
        back_gap = F.timestamp_diff("MICROSECOND", back["_t"], F.col("_t"))
        fwd_gap = F.timestamp_diff("MICROSECOND", F.col("_t"), fwd["_t"])
        match = (
            F.when(back.isNull(), fwd)
            .when(fwd.isNull(), back)
            .when(back_gap <= fwd_gap, back)
            .otherwise(fwd)
        )
        rows = rows.withColumn(f"_m{i}", match)
        out += [F.col(f"_m{i}")[name].alias(name) for name in r.columns]
    return rows.select(*out)
