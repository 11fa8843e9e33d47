"""Reading fleet tables by name, with schema checks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = missing
        super().__init__(f"{table} lacks required columns: {', '.join(missing)}")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or None when nothing is stored there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whichever file system it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def require_columns(df: DataFrame, table: str, required: list[str]) -> DataFrame:
    """Fail, naming them, when any required column is absent."""
    have = set(df.columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnsError(table, missing)
    return df


def require_any(df: DataFrame, table: str, choices: list[str]) -> DataFrame:
    """Fail when none of the alternative columns exists."""
    if not any(c in df.columns for c in choices):
        raise MissingColumnsError(table, [" or ".join(choices)])
    return df


def read_series_csv(
    spark: SparkSession,
    path: str,
    table: str,
    required: list[str],
    numeric: list[str] | None = None,
    time_col: str = "timestamp",
) -> DataFrame:
    """Read a header CSV series: columns by name, the time column parsed strictly.

    ``path`` can be a folder with any number of files at any depth.  Every column is
    read as text and cast by name (a supplied schema would bind by position).  A time value that does not parse stops the job, as in ANSI
    mode; ``numeric`` columns become doubles, with unparseable text as null.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("recursiveFileLookup", True).csv(path)
    require_columns(raw, table, required)
    cols = []
    for c in raw.columns:
        if c == time_col:
            cols.append(F.to_timestamp_ntz(F.trim(F.col(c))).alias(c))
        elif numeric is not None and c in numeric:
            cols.append(F.trim(F.col(c)).try_cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)
