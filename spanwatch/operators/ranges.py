"""Cutting a table into consecutive ranges that hold about equally many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanwatch.workspace import materialize

RANGE = "_range"


def in_ranges(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``df`` with ``_range``, the number of the range in ``order`` that a row falls into.

    Spark samples the order columns for the cuts, so values that crowd together
    are still spread over many ranges.  Rows equal in ``order`` share a range.
    The result is stored, because another sample could give other cuts.
    """
    return materialize(df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()))
