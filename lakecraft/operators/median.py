"""Exact upper medians at scale, and median imputation.

The upper median of n values is the one at zero-based position ``floor(n / 2)`` in ascending
order (for 1, 2, 3, 4 it is 3). Holding every value of a group in one buffer does not scale,
so the exact value is found in two passes:

1. per group, ``count`` and a ``percentile_approx`` bracket ``[lo, hi]`` around the median
   (the sketch's rank error is at most ``n / accuracy``; the bracket is wider than that);
2. per group, the exact number of values below ``lo`` and the value counts inside the bracket,
   then a running sum over the few distinct values in the bracket picks the exact rank.

Both passes are partial aggregations, so a group holding a third of all rows is still reduced
map-side. If a sketch ever misses (the bracket does not hold the rank), the group is resolved
by ranking all its distinct values instead, so the answer stays exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_ACCURACY = 10_000


def _present(col: str, dtype: str):
    c = F.col(col)
    if dtype in ("double", "float"):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def grouped_upper_median(df: DataFrame, value: str, by: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per group of ``by``: ``present`` (non-NULL, non-NaN count) and ``median``.

    ``median`` keeps the value column's type. Groups without any present value are absent.
    Runs two passes over ``df`` (a third only for groups whose bracket missed, never expected);
    the small per-group results between passes are cached.
    """
    dtype = dict(df.dtypes)[value]
    by = list(by)
    grouped = bool(by)
    if not grouped:
        by = ["_all"]
        df = df.withColumn("_all", F.lit(0))
    keyed = df.select(*by, F.col(value).alias("_v")).filter(_present("_v", dtype))
    margin = 3.0 / accuracy
    # Pass 1: per group, the count and a bracket around the median from the sketch.
    stats = keyed.groupBy(*by).agg(
        F.count("_v").alias("present"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
    ).select(*by, "present", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")).cache()
    # Pass 2: one aggregation keyed by (group, value if inside the bracket else NULL). The NULL
    # slot of a group carries its count of values below the bracket.
    joined = _join_on_keys(keyed, stats, by)
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    slots = (joined.groupBy(*by, F.when(inside, F.col("_v")).alias("_slot"))
             .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
                  F.first("present").alias("present"))
             .cache())
    below = slots.groupBy(*by).agg(F.sum("_below").alias("_below"))
    bracket = _join_on_keys(slots.filter(F.col("_slot").isNotNull()).drop("_below"), below, by)
    target = F.floor(F.col("present") / 2)  # zero-based rank of the upper median
    w = Window.partitionBy(*by).orderBy("_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = bracket.withColumn("_cum", F.col("_below") + F.sum("_n").over(w))
    exact = (ranked.filter((F.col("_below") <= target) & (F.col("_cum") > target))
             .groupBy(*by).agg(F.first("present").alias("present"), F.min("_slot").alias("median")))
    missed = _anti_join_on_keys(stats.select(*by, "present"), exact.select(*by), by)
    out = exact
    if missed.limit(1).count() > 0:
        full = _join_on_keys(keyed, missed, by).groupBy(*by, "_v").agg(
            F.first("present").alias("present"), F.count(F.lit(1)).alias("_n"))
        wf = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        fallback = (full.withColumn("_cum", F.sum("_n").over(wf)).filter(F.col("_cum") > target)
                    .groupBy(*by).agg(F.first("present").alias("present"), F.min("_v").alias("median")))
        out = exact.unionByName(fallback)
    out = out.select(*by, "present", F.col("median").cast(dtype).alias("median"))
    return out if grouped else out.drop("_all")


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` with NULL equal to NULL, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = eq if cond is None else cond & eq
    return left.join(r, on=cond, how="inner").drop(*[f"_r_{k}" for k in keys])


def column_upper_medians(df: DataFrame, cols: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per column of ``cols``: ``column_name``, ``present``, ``missing`` and ``fill_value`` (double).

    The columns are stacked into (column_name, value) pairs so one pipeline serves them all.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_p")).select("_p.column_name", "_p.value")
    med = grouped_upper_median(long, "value", ["column_name"], accuracy)
    totals = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("_rows"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    out = (F.broadcast(names).join(totals, "column_name", "left").join(med, "column_name", "left")
           .select("column_name", F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
                   (F.coalesce("_rows", F.lit(0)) - F.coalesce("present", F.lit(0))).cast("bigint").alias("missing"),
                   F.col("median").cast("double").alias("fill_value"), "_pos"))
    return out.orderBy("_pos").drop("_pos")


def impute_median(df: DataFrame, cols: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Replace NULL and NaN in each of ``cols`` with that column's upper median over ``df``.

    The medians form one small row (one value per column), which is read once and applied as
    literals; the table's rows never leave the executors. A column with no values stays NULL.
    """
    medians = {r["column_name"]: r["fill_value"] for r in column_upper_medians(df, cols, accuracy).collect()}
    dtypes = dict(df.dtypes)
    fills = {}
    for c in cols:
        col = F.col(c)
        if dtypes[c] in ("double", "float"):
            col = F.nanvl(col, F.lit(None).cast(dtypes[c]))
        m = medians.get(c)
        fills[c] = col if m is None else F.coalesce(col, F.lit(m).cast(dtypes[c]))
    return df.withColumns(fills)


def _anti_join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose ``keys`` (NULL equal to NULL) are absent from ``right``."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = eq if cond is None else cond & eq
    return left.join(r, on=cond, how="left_anti")
