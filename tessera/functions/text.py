"""Text parsing expressions: site coordinate text and dataset names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction, or
# a bare fraction. No exponent, no NaN or infinity spellings.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

# "[first, second]" with optional whitespace between the five tokens.
PAIR_PATTERN = r"^\[\s*(" + DECIMAL + r")\s*,\s*(" + DECIMAL + r")\s*\]$"

# A dataset name "<shape>-<n>[-<level>]": the size is the digits between the
# first hyphen and the next hyphen (or the end).
SIZE_PATTERN = r"^[^-]*-([0-9]+)(?:-|$)"


def parse_lonlat(text) -> Column:
    """Parse "[lon, lat]" text into ``struct(lat, lon)``; both null when unreadable.

    The stored order is longitude first, so the numbers are swapped. Text that
    does not match the pattern exactly (null, empty, one number, another
    separator) gives nulls; no range check is made here.
    """
    t = F.col(text) if isinstance(text, str) else text
    ok = t.rlike(PAIR_PATTERN)
    first = F.regexp_extract(t, PAIR_PATTERN, 1)
    second = F.regexp_extract(t, PAIR_PATTERN, 2)
    lon = F.when(ok, first.cast("double"))
    lat = F.when(ok, second.cast("double"))
    return F.struct(lat.alias("lat"), lon.alias("lon"))


def dataset_shape(name) -> Column:
    """The part of a dataset name before the first hyphen (the whole name if none)."""
    n = F.col(name) if isinstance(name, str) else name
    return F.substring_index(n, "-", 1)


def dataset_size(name) -> Column:
    """The nominal size in a dataset name as BIGINT, or null when there is none."""
    n = F.col(name) if isinstance(name, str) else name
    digits = F.regexp_extract(n, SIZE_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))
