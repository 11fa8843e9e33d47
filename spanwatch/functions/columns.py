"""Column expressions for cleaning and deriving values.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and push no work to Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time text accepted by the lenient reader: date, space or T, time.
EVENT_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):([0-5]\d)\z"

# A plain decimal number with optional sign and exponent, after trimming spaces.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Suffixes of radar image files, compared without case.
IMAGE_SUFFIX_PATTERN = r"(?i)\.(png|jpg|jpeg|tif|tiff)\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def parse_decimal_text(c: str | Column) -> Column:
    """Logged text to a double: trimmed plain decimals only, anything else null."""
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast("double"))


def parse_event_time(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` naming a real time, else null."""
    c = col(c)
    # The format check guarantees six numeric fields separated by - : space or T.
    fields = F.split(c, "[-: T]")
    ts = F.try_make_timestamp_ntz(*[fields.getItem(i).cast("int") for i in range(6)])
    return F.when(c.rlike(EVENT_TIME_PATTERN), ts)


def is_image_file(name: str | Column) -> Column:
    """True when the file name ends in an image suffix, ignoring case."""
    return F.coalesce(col(name).rlike(IMAGE_SUFFIX_PATTERN), F.lit(False))


def frame_date(name: str | Column) -> Column:
    """Acquisition date from a name whose stem ends in ``_`` and 8 digits of a real date."""
    stem = F.regexp_replace(col(name), r"\.[^.]*\z", "")
    digits = F.regexp_extract(stem, r"_(\d{8})\z", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def seconds_since_epoch(ts: str | Column) -> Column:
    """Wall-clock seconds of a TIMESTAMP_NTZ value, independent of the session zone."""
    ts = col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def weekday_monday0(ts: str | Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(col(ts))


def cyclic(value: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*value/period``."""
    angle = F.lit(2 * math.pi) * value / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def frame_stamp(ts: str | Column, index: str | Column) -> Column:
    """Name stem of a stored frame: its time as ``yyyyMMdd_HHmmss``, or ``idx_`` and a 4-digit index."""
    by_time = F.date_format(col(ts), "yyyyMMdd_HHmmss")
    by_index = F.concat(F.lit("idx_"), F.lpad(col(index).cast("string"), 4, "0"))
    return F.coalesce(by_time, by_index)
