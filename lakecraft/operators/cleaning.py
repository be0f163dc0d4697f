"""Row-level cleaning steps. None of them shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.functions.text import trim_spaces


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep ``cols`` in the given order."""
    return df.select(*cols)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL (or NaN for floating columns); empty strings stay."""
    return df.na.drop(how="any", subset=list(cols))


def drop_malformed(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Keep rows whose ``required`` columns are all non-NULL."""
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) with a per-column constant.

    The value is cast to the column's own type, as ``na.fill`` does.
    """
    dtypes = dict(df.dtypes)
    cols = {}
    for name, value in defaults.items():
        c = F.col(name)
        if dtypes[name] in ("double", "float"):
            c = F.nanvl(c, F.lit(None).cast(dtypes[name]))
        cols[name] = F.coalesce(c, F.lit(value).cast(dtypes[name]))
    return df.withColumns(cols)


def enforce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; values that do not convert become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def normalize_text(df: DataFrame, trim: Iterable[str] = (), upper: Iterable[str] = (), lower: Iterable[str] = ()) -> DataFrame:
    """Trim U+0020 spaces, upper-case or lower-case the named columns (in that order per column)."""
    cols: dict[str, Column] = {}
    for c in trim:
        cols[c] = trim_spaces(cols.get(c, F.col(c)))
    for c in upper:
        cols[c] = F.upper(cols.get(c, F.col(c)))
    for c in lower:
        cols[c] = F.lower(cols.get(c, F.col(c)))
    return df.withColumns(cols) if cols else df


def indicator_columns(df: DataFrame, col: str, flags: Mapping[str, str]) -> DataFrame:
    """Add 0/1 int columns, 1 where ``col`` equals the flag's value exactly."""
    return df.withColumns({name: F.when(F.col(col) == value, 1).otherwise(0).cast("int") for name, value in flags.items()})


def flatten_struct(df: DataFrame, col: str, fields: Sequence[str]) -> DataFrame:
    """Lift ``fields`` out of struct ``col`` (NULL when the struct is NULL) and drop the struct."""
    return df.withColumns({f: F.col(col).getField(f) for f in fields}).drop(col)
