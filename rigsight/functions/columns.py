"""Small column builders.  Everything here stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value that logging systems write for "no reading".
SENTINEL = -999.25

# Sensor channels of a sample, in their canonical order.
CHANNELS = (
    "block_pos",
    "hook_load",
    "flow_in",
    "spp",
    "rpm",
    "rop",
    "bit_depth",
    "hole_depth",
    "wob",
    "torque",
)


def clean_value(c: Column | str, sentinel: float = SENTINEL) -> Column:
    """NULL for NaN or the sentinel, the value otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (c == F.lit(sentinel)), F.lit(None).cast("double")).otherwise(c)


# A full ISO 8601 date and time; Spark's own cast also takes single years and clock times.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}([.]\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"


def iso_timestamp(text: Column) -> Column:
    """The timestamp of a full ISO 8601 text, else NULL."""
    return F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when den is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def md5_prefix_int(*parts: Column | str, hex_digits: int = 15) -> Column:
    """Integer value of the first ``hex_digits`` hex digits of md5 of the parts joined by '|'."""
    joined = F.concat_ws("|", *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(joined), 1, hex_digits), 16, 10).cast("long")


def md5_key(*parts: Column | str) -> Column:
    """Lowercase hex md5 of the parts joined by '|'."""
    return F.md5(F.concat_ws("|", *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]))


def micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)
