"""Lenient numeric conversions and range checks.

Casts use ``try_cast`` so that dirty text becomes NULL instead of failing an ANSI session.
Money is summed as ``decimal(18,2)`` cents so that totals do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# From here on doubles are spaced wider than cents.
LARGE = 1e15


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def coerce_numeric(col: Column | str, default: float = 0.0) -> Column:
    """Text read as a 32-bit float and returned as double; NULL or non-numeric gives ``default``.

    NaN, infinities and negatives pass through unchanged.
    """
    return F.coalesce(_c(col).try_cast("float").cast("double"), F.lit(default))


def truncate_to_int(col: Column | str) -> Column:
    """A number truncated toward zero to an int (2019.7 gives 2019); NaN or overflow gives NULL."""
    c = _c(col).cast("double")
    return F.when(~F.isnan(c), c.try_cast("int"))


def null_outside_range(col: Column | str, lo, hi) -> Column:
    """The value when ``lo <= value <= hi`` (inclusive), else NULL; the row is kept."""
    c = _c(col)
    return F.when(c.between(lo, hi), c)


def null_above_threshold(col: Column | str, hi) -> Column:
    """The value unless it is above ``hi``, then NULL; there is no lower bound."""
    c = _c(col)
    return F.when(c <= hi, c)


def is_finite(col: Column | str) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    c = _c(col).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def cents(col: Column | str) -> Column:
    """A finite amount below ``LARGE`` rounded half-up to cents as ``decimal(18,2)``; else NULL."""
    c = _c(col).cast("double")
    return F.when(is_finite(c) & (F.abs(c) < LARGE), F.round(c, 2).cast("decimal(18,2)"))


def money_sum_or_null(col: Column | str) -> Column:
    """Sum of finite amounts rounded to cents, as double; NULL when there is none.

    Cents are added exactly. Amounts from ``LARGE`` on have no cents in a double, and are added as doubles.
    """
    c = _c(col).cast("double")
    large = F.sum(F.when(is_finite(c) & (F.abs(c) >= LARGE), c))
    exact = F.sum(cents(c)).cast("double")
    return F.coalesce(exact + large, exact, large)


def exact_money_sum(col: Column | str) -> Column:
    """Like :func:`money_sum_or_null`, but 0 when no amount is present."""
    return F.coalesce(money_sum_or_null(col), F.lit(0.0))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
