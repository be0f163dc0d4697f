"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import cut_lineage


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free digest, to tell whether a round changed anything."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``links`` with the least ``low`` of each ``high`` beside it."""
    least = cut_lineage(links.groupBy("high").agg(F.min("low").alias("least")))
    return links.join(least, "high")


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two ``long`` columns, one link per row, in any direction, repeats allowed. The
    result has ``node`` and ``root``, one row per node that has a link to another node. Rows with
    a null end and links from a node to itself are ignored.

    Each round hangs a node's larger neighbours onto its least neighbour, then a node's smaller
    neighbours likewise, until every component is a star around its smallest node. The number of
    rounds grows with the logarithm of the longest path. Only per-node minima are gathered, by
    partial aggregation, and written down before they are joined: adaptive execution splits the hot keys of a join
    only if both sides come straight from a shuffle, so a node with very many links does not need its own task.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        onto = F.least("high", "least")
        large = (_least_neighbour(both).where(F.col("low") > F.col("high"))
                 .select(F.col("low").alias("high"), onto.alias("low")).distinct())
        small = _least_neighbour(large)
        links = cut_lineage(
            small.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
            .where(F.col("high") != F.col("low")).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def spanning_links(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Distinct links that connect whatever the pairs ``left[i], right[i]`` connect, but far fewer in dense groups.

    Pairs come ordered by ``left``. Each left node is linked to the first of its partners, and these to one
    another in a chain.
    """
    ends = left.copy()
    again = np.flatnonzero(left[1:] == left[:-1]) + 1
    ends[again] = right[again - 1]
    return np.unique(np.stack([np.maximum(ends, right), np.minimum(ends, right)], axis=1), axis=0)
