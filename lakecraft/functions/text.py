"""Text normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and other blanks stay)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" "))


def url_path(col: Column | str) -> Column:
    """The part of a request target before its first ``?`` (the whole text when there is none)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "?", 1)


def restrict_vocabulary(col: Column | str, allowed, default: str = "unknown") -> Column:
    """Trim and lower-case; values outside ``allowed`` (NULL included) become ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    v = F.lower(trim_spaces(c))
    return F.when(v.isin(list(allowed)), v).otherwise(F.lit(default))


def bucket_ranges(col: Column | str, ranges, default: str) -> Column:
    """Label a number by the first half-open range ``[lo, hi)`` containing it, else ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, label in ranges:
        cond = (c >= lo) & (c < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def file_date(col: Column | str) -> Column:
    """The ``yyyyMMdd`` date that follows the first ``-`` of a landing file name, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"^[^-]*-(\d{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
