"""Sessionization of timed events per key, safe for keys that hold a large share of all events.

A session starts at a key's first event and whenever an event comes strictly more than ``gap``
after the previous one. Computing it in one step would send all events of a key to one task
(one crawler address can hold a tenth of a log), so it runs in two phases:

1. events are grouped by (key, time bucket) and merged into session fragments with
   ``session_window``; the shuffle is by key and bucket, so a hot key is spread over its buckets;
2. fragments are stitched per key: sorted by start, a fragment opens a new session unless it
   starts within ``gap`` of the previous fragment's end. A key has at most one fragment per
   session and bucket, far fewer rows than events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000


def time_bucket(ts: Column | str, bucket_minutes: int = 60) -> Column:
    """The number of the bucket that a time lies in, counted from 1970."""
    return F.floor(F.unix_micros(ts) / (bucket_minutes * MICROS_PER_MINUTE))


def session_fragments(df: DataFrame, key: str, ts: str, gap_minutes: int = 30, bucket_minutes: int = 60, **held: Column) -> DataFrame:
    """Sessions in parts that lie within one time bucket each: ``key``, ``_bucket``, ``_start``, ``_end``, ``_n`` events.

    ``_sid`` numbers the sessions of a key. ``held`` names further aggregates over the events of a part. Rows with a NULL ``ts`` are ignored.
    """
    gap_us = gap_minutes * MICROS_PER_MINUTE
    # session_window closes a window at event + gap exclusive; one more microsecond keeps
    # events exactly one gap apart together.
    window_gap = f"{gap_us + 1} microseconds"
    t = F.col(ts)
    aggs = [F.min(t).alias("_start"), F.max(t).alias("_end"), F.count(F.lit(1)).alias("_n"), *(column.alias(name) for name, column in held.items())]
    fragments = (df.filter(t.isNotNull())
                 .groupBy(F.col(key), time_bucket(t, bucket_minutes).alias("_bucket"), F.session_window(t, window_gap)).agg(*aggs))

    w = Window.partitionBy(key).orderBy("_start")
    prev_end = F.lag("_end").over(w)
    opens = F.when(prev_end.isNull() | ((F.unix_micros("_start") - F.unix_micros(prev_end)) > gap_us), 1).otherwise(0)
    return (fragments.withColumn("_opens", opens)
            .withColumn("_sid", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))


def sessionize(df: DataFrame, key: str = "ip", ts: str = "timestamp", gap_minutes: int = 30,
               first_of: Column | None = None, bucket_minutes: int = 60) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``, ``duration_seconds``, ``requests``.

    Rows with a NULL ``ts`` are ignored. Events exactly ``gap_minutes`` apart stay in one session.
    With ``first_of``, a ``first_value`` column holds that expression at the session's first
    event (the smallest value among events sharing the first time).
    """
    held = {} if first_of is None else {"_first": F.min(F.struct(F.col(ts).alias("t"), first_of.alias("v")))}
    numbered = session_fragments(df, key, ts, gap_minutes, bucket_minutes, **held)
    merged = [F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
              F.sum("_n").cast("bigint").alias("requests")]
    if first_of is not None:
        merged.append(F.min("_first").getField("v").alias("first_value"))
    out = numbered.groupBy(key, "_sid").agg(*merged)
    duration = F.floor((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000).cast("bigint")
    cols = [key, "session_start", "session_end", duration.alias("duration_seconds"), "requests"]
    return out.select(*cols, *(["first_value"] if first_of is not None else []))
