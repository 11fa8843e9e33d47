"""Per-key statistics joined back to the rows.

Per-key aggregates combine map-side before the shuffle, so a hot key costs one
small partial result per task.  Joining them back is an equi-join on the key:
adaptive execution broadcasts the side when it proves small at run time and
splits a skewed key across tasks when it does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per key, the given columns of its first row in ``order`` (nulls kept), prefixed ``first_``."""
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(first.alias("_first")).select(
        *keys, *[F.col("_first")[c].alias(f"first_{c}") for c in cols]
    )
