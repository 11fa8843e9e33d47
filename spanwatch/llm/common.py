"""What the corpus operators share: stored intermediate tables and column handling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanwatch.workspace import output_path

#: The folder of each table that ``stored`` made and that is still in use.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared run folder and read it back.

    This cuts the lineage, survives lost executors and lets Spark know the
    table's size when it plans the next join.
    """
    path = output_path(df.sparkSession, f"llm/{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        folder = spark._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once its driver's JVM has collected the plans that made them, which can
    take half an hour if nothing asks for it.  Results that are still in use stay.
    """
    spark.sparkContext._jvm.System.gc()


def other_columns(df: DataFrame, taken: Iterable[str]) -> list[str]:
    """The columns of ``df`` whose names don't clash with the names in ``taken``."""
    names = {c.lower() for c in taken}
    return [c for c in df.columns if c.lower() not in names]


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a double in [0, 1), from its upper 53 bits."""
    return F.shiftrightunsigned(hashed, 11) * F.lit(2.0**-53)


#: Rows that a task turns into Python objects at a time.
ROWS_AT_ONCE = 500


def map_rows(df: DataFrame, rows: Callable[[Iterator[list[tuple]]], Iterator[list[tuple]]], schema: str) -> DataFrame:
    """Run ``rows`` over each partition; it takes and gives small batches of rows as tuples."""
    fields = StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, len(b), ROWS_AT_ONCE))
        for made in rows(list(zip(*(c.to_pylist() for c in part.columns), strict=True)) for part in parts):
            columns = zip(*made, strict=True) if made else [()] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, fields)
