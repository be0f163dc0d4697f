"""Keyed deduplication that tolerates hot keys.

One row per key is chosen with ``min``/``max`` over a struct whose leading fields are the
ordering columns. Being an aggregate, it is computed partially on the map side: copies of a hot
key collapse inside each input partition before the shuffle, so no task receives all rows of a
key. NULL keys compare equal, as in ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], latest: bool = False) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order_by`` ascending, or the last when ``latest``.

    Ties on ``order_by`` must be exact copies for the result to be repeatable. Column order is kept.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    pick = F.max if latest else F.min
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_row")
    out = df.groupBy(*keys).agg(pick(packed).alias("_row"))
    return out.select(*[F.col(k) for k in keys], *[F.col("_row").getField(c).alias(c) for c in order_by + rest]).select(*df.columns)
