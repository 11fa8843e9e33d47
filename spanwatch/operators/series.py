"""Ordered operations on keyed series that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts every row of a key into one
task, so a bridge holding a third of the rows would stall the job.  Instead the
rows of each key are cut into chunks of consecutive rows:

1. A key with at most ``chunk_rows`` rows is one chunk.  The rows of the few
   longer keys are counted per time bucket; a running sum gives each bucket's
   first position, and consecutive buckets are grouped into chunks of about
   ``chunk_rows`` rows (a chunk never splits a bucket).  One shuffle by
   (key, chunk) then numbers every row and serves all later windows on the chunk.
2. Running values that reach back further than a chunk (last non-null value,
   next non-null value) are finished with a carry where keys have several chunks:
   a one-row-per-chunk summary, a running value over the chunk summaries, and a
   join back on (key, chunk) that keeps the existing partitioning.
3. Row frames that look back ``k`` rows run on fixed blocks of ``chunk_rows``
   positions; the last ``k`` rows of each block are copied into the next one
   and dropped after the window.

The numbered rows are stored once, and every later step starts from them.

Only the bucket and summary tables of long keys are grouped by key alone, and they
hold one row per bucket or chunk.  The chunk and bucket sizes are read from the session
settings ``spanwatch.series.chunkRows`` and ``spanwatch.series.bucketSeconds``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanwatch.functions.columns import seconds_since_epoch
from spanwatch.workspace import materialize

POS = "_pos"
CHUNK = "_chunk"
HALO = "_halo"
BUCKET = "_bucket"
BLOCK = "_block"

DEFAULT_CHUNK_ROWS = 1_000_000
DEFAULT_BUCKET_SECONDS = 3600
_NULL_BUCKET = -(2**62)


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def chunk_rows_setting(df: DataFrame) -> int:
    return _conf_int(df, "spanwatch.series.chunkRows", DEFAULT_CHUNK_ROWS)


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """Bucket of a TIMESTAMP_NTZ value; nulls go to a bucket before all others."""
    b = F.floor(seconds_since_epoch(ts) / F.lit(seconds)).cast("long")
    return F.coalesce(b, F.lit(_NULL_BUCKET).cast("long"))


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row within its key in ``order``.

    ``bucket`` must not decrease along ``order`` (for example a time bucket of
    the first order column).  Keys must not be null.
    """
    keys = list(keys)
    b = df.withColumn(BUCKET, bucket)
    joined = b.join(_bucket_starts(b, keys), [*keys, BUCKET])
    rank = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    return joined.withColumn(POS, F.col("_start") + F.row_number().over(rank) - 1).drop("_start", BUCKET)


def _bucket_starts(b: DataFrame, keys: list[str]) -> DataFrame:
    """For each bucket of a key, the position of its first row."""
    counts = b.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    run = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(*keys, BUCKET, (F.sum("_n").over(run) - F.col("_n")).alias("_start"))


def keys_longer_than(df: DataFrame, keys: list[str], rows: int) -> DataFrame | None:
    """The keys with more than ``rows`` rows, or None if there are none."""
    long = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > rows).select(*keys))
    return None if long.isEmpty() else long


def with_chunks(df: DataFrame, keys: list[str], order: Sequence[Column | str], bucket: Column, chunk_rows: int, long: DataFrame | None) -> DataFrame:
    """Add ``_pos`` and ``_chunk``: the keys in ``long`` are cut into chunks of about ``chunk_rows`` rows, others are one chunk."""
    chunk, start = F.lit(0).cast("long"), F.lit(0).cast("long")
    out = df
    if long is not None:
        # A chunk never splits a bucket, so a very dense bucket (one hot key in one
        # hour) makes a larger chunk; lower spanwatch.series.bucketSeconds for such feeds.
        b = df.withColumn(BUCKET, bucket)
        starts = _bucket_starts(b.join(F.broadcast(long), keys, "left_semi"), keys)
        chunks = starts.groupBy(*keys, F.floor(F.col("_start") / F.lit(chunk_rows)).cast("long").alias("chunk")).agg(
            F.min(BUCKET).alias("bucket"), F.min("_start").alias("start")
        )
        # One small row for each long key, and an entry for each of its chunks.
        places = materialize(chunks.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("bucket", "chunk", "start"))).alias("_places")))
        place = F.element_at(F.filter("_places", lambda p: p["bucket"] <= F.col(BUCKET)), -1)
        out = b.join(F.broadcast(places), keys, "left").withColumn("_place", place)
        chunk, start = F.coalesce("_place.chunk", chunk), F.coalesce("_place.start", start)
    rank = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    return out.withColumn(CHUNK, chunk).withColumn(POS, start + F.row_number().over(rank) - 1).select(*df.columns, CHUNK, POS)


class Series:
    """A keyed series numbered in order and cut into chunks.

    ``lookback`` is the largest number of preceding rows any row frame will
    need; those rows are copied into the following chunk as a halo.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        *,
        ts: str | None = None,
        bucket: Column | None = None,
        lookback: int = 0,
        chunk_rows: int | None = None,
        _prepared: tuple[DataFrame, DataFrame | None] | None = None,
    ):
        self.keys = list(keys)
        self.lookback = lookback
        self.chunk_rows = chunk_rows or chunk_rows_setting(df)
        if lookback >= self.chunk_rows:
            raise ValueError("lookback must be smaller than the chunk size")
        self.is_stored = _prepared is None
        if _prepared is not None:
            self.df, self.long_keys = _prepared
            return
        if bucket is None:
            if ts is None:
                raise ValueError("give a time column or a bucket expression")
            seconds = _conf_int(df, "spanwatch.series.bucketSeconds", DEFAULT_BUCKET_SECONDS)
            bucket = time_bucket(ts, seconds)
        #: Keys with several chunks; None if there are none.  They are few: at most one for every ``chunk_rows`` rows.
        self.long_keys = keys_longer_than(df, self.keys, self.chunk_rows)
        self.df = materialize(with_chunks(df, self.keys, order, bucket, self.chunk_rows, self.long_keys))

    def _with(self, df: DataFrame) -> "Series":
        return Series(df, self.keys, [], lookback=self.lookback, chunk_rows=self.chunk_rows, _prepared=(df, self.long_keys))

    def long_rows(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` whose keys have several chunks."""
        return df.join(F.broadcast(self.long_keys), self.keys, "left_semi")

    @property
    def window(self) -> Window:
        """Window over a fixed block of positions in series order, for row frames and lags."""
        return Window.partitionBy(*self.keys, BLOCK).orderBy(POS)

    def rows(self, preceding: int) -> Window:
        """Frame of this row and ``preceding`` rows before it."""
        if preceding > self.lookback:
            raise ValueError("frame reaches beyond the halo")
        return self.window.rowsBetween(-preceding, 0)

    def lag(self, c: str | Column, n: int = 1) -> Column:
        if n > self.lookback:
            raise ValueError("lag reaches beyond the halo")
        return F.lag(c, n).over(self.window)

    def carry(self, forward: dict[str, Column] | None = None, backward: dict[str, Column] | None = None) -> "Series":
        """Add running values that may reach across chunks, in one pass.

        ``forward`` names get the last non-null value of their expression at or
        before each row; ``backward`` names the first non-null value at or after.
        """
        forward, backward = forward or {}, backward or {}
        df, keys = self.df, self.keys
        up = Window.partitionBy(*keys, CHUNK).orderBy(F.col(POS)).rowsBetween(Window.unboundedPreceding, 0)
        down = Window.partitionBy(*keys, CHUNK).orderBy(F.col(POS).desc()).rowsBetween(Window.unboundedPreceding, 0)
        local = df.select(
            "*",
            *[F.last(e, ignorenulls=True).over(up).alias(n) for n, e in forward.items()],
            *[F.last(e, ignorenulls=True).over(down).alias(n) for n, e in backward.items()],
        )
        if self.long_keys is None:
            return self._with(local)
        # Per chunk: its last (first) non-null value, taken from the running values.
        summary = self.long_rows(local).groupBy(*keys, CHUNK).agg(
            *[F.max_by(F.col(n), F.col(POS)).alias(n) for n in forward],
            *[F.min_by(F.col(n), F.col(POS)).alias(n) for n in backward],
        )
        earlier = Window.partitionBy(*keys).orderBy(F.col(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
        later = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
        incoming = summary.select(
            *keys,
            CHUNK,
            *[F.last(n, ignorenulls=True).over(earlier).alias(f"_in{n}") for n in forward],
            *[F.last(n, ignorenulls=True).over(later).alias(f"_in{n}") for n in backward],
        )
        names = [*forward, *backward]
        joined = local.join(F.broadcast(incoming), [*keys, CHUNK], "left")
        out = joined.select(*df.columns, *[F.coalesce(F.col(n), F.col(f"_in{n}")).alias(n) for n in names])
        return self._with(out)

    def carry_forward(self, exprs: dict[str, Column]) -> "Series":
        """Add, per name, the last non-null value of the expression at or before each row."""
        return self.carry(forward=exprs)

    def carry_backward(self, exprs: dict[str, Column]) -> "Series":
        """Add, per name, the first non-null value of the expression at or after each row."""
        return self.carry(backward=exprs)

    def with_columns(self, cols: dict[str, Column]) -> "Series":
        """Add row-local columns."""
        return self._with(self.df.withColumns(cols))

    def with_window_columns(self, cols: dict[str, Column]) -> "Series":
        """Add columns computed over ``rows(k)`` or ``lag`` windows.

        The last ``lookback`` rows of every chunk are copied into the next chunk
        for the window and dropped afterwards, so frames see across chunk edges.
        """
        c, has_halo = self.chunk_rows, self.lookback > 0 and self.long_keys is not None
        rows = self.df if self.is_stored or not has_halo else materialize(self.df)  # the halo reads it again
        blocks = rows.withColumn(BLOCK, F.floor(F.col(POS) / F.lit(c)).cast("long"))
        df = blocks.withColumn(HALO, F.lit(False))
        if has_halo:
            halo = (
                self.long_rows(blocks).filter(F.pmod(F.col(POS), F.lit(c)) >= F.lit(c - self.lookback))
                .withColumn(BLOCK, F.col(BLOCK) + 1)
                .withColumn(HALO, F.lit(True))
            )
            df = df.unionByName(halo.select(*df.columns))
        out = df.withColumns(cols).filter(~F.col(HALO)).drop(HALO, BLOCK)
        return self._with(out)

    def finish(self) -> DataFrame:
        """The series rows without bookkeeping columns."""
        return self.df.drop(POS, CHUNK)


def interpolate_linear(series: Series, cols: Sequence[str]) -> Series:
    """Fill nulls linearly by row position; leading and trailing gaps take the nearest value.

    A column null throughout a key stays null.
    """
    cols = list(cols)
    if not cols:
        return series
    point = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(POS).alias("p"), F.col(c).alias("v"))) for c in cols}
    s = series.carry(
        forward={f"_prev_{c}": e for c, e in point.items()},
        backward={f"_next_{c}": e for c, e in point.items()},
    )
    filled = {}
    for c in cols:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        slope = F.try_divide(nxt["v"] - prev["v"], (nxt["p"] - prev["p"]).cast("double"))
        between = slope * (F.col(POS) - prev["p"]).cast("double") + prev["v"]
        filled[c] = F.coalesce(
            F.col(c),
            F.when(prev.isNotNull() & nxt.isNotNull(), between).when(prev.isNotNull(), prev["v"]).otherwise(nxt["v"]),
        )
    out = s.df.withColumns(filled).drop(*[f"_prev_{c}" for c in cols], *[f"_next_{c}" for c in cols])
    return series._with(out)


def forward_fill(series: Series, cols: dict[str, str | Column], default: float | None = None) -> Series:
    """Add, per name, the last non-null value at or before the row (``default`` when none)."""
    exprs = {f"_ff_{n}": (F.col(c) if isinstance(c, str) else c) for n, c in cols.items()}
    s = series.carry_forward(exprs)
    fill = {n: (F.coalesce(F.col(f"_ff_{n}"), F.lit(default)) if default is not None else F.col(f"_ff_{n}")) for n in cols}
    return series._with(s.df.withColumns(fill).drop(*exprs.keys()))
