"""Gradient-boosted decision trees.

Trees are grown from sums of gradients by node, feature and bin. The sums of a large table are added up where its rows
are, so a fit uses every row of a table of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import keep_compressed

#: Bins of a feature; up to one fewer quantiles are the limits between them.
BINS = 33
SHARES = np.linspace(0, 1, BINS)[:-1]
#: Gradients are rounded to this fraction, so that their sums are exact and do not depend on the order of rows.
UNIT = 2.0**-24
#: Up to so many distinct rows are added up in the driver, which gives the same sums without a job for each level of a tree.
FEW_ROWS = 50_000


@dataclass
class BoostedTrees:
    """Log-odds as a start value plus the leaf that each tree picks.

    A tree of depth ``d`` is a full binary tree: ``2**d - 1`` splits (a feature and a limit, larger
    values go right) and ``2**d`` leaf values.
    """

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        odds, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(feature) and node[:1].size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            odds += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _binned(x: np.ndarray, limits: list[np.ndarray]) -> np.ndarray:
    """How many limits of its feature each value exceeds."""
    return np.array([np.searchsorted(cuts, column, "left") for column, cuts in zip(x.T, limits)], np.uint8).T


def _level_sums(model: BoostedTrees, feature: np.ndarray, limit: np.ndarray, level: int, bins: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Gradient and curvature of the loss, summed by feature, node of a tree's ``level`` and bin. A row counts ``n`` times."""
    p, rows, node = model.probability(bins), np.arange(len(bins)), np.zeros(len(bins), np.int64)
    for _ in range(level):
        node = 2 * node + 1 + (bins[rows, feature[node]] > limit[node])
    place = (node - (2**level - 1)) * BINS
    parts = [np.rint(part / UNIT) * n for part in (y - p, p * (1 - p))]
    return np.array([[np.bincount(place + column, part, 2**level * BINS) for column in bins.T] for part in parts]).reshape(2, -1, 2**level, BINS)


def _best_split(gradient: np.ndarray, curvature: np.ndarray, shrink: float) -> tuple[int, float, list[tuple[float, float]]]:
    """The split whose two sides gain most under a second-order view of the loss, and the sums of both sides."""
    total_g, total_h = gradient[0].sum(), curvature[0].sum()
    g, h = np.cumsum(gradient, 1)[:, :-1], np.cumsum(curvature, 1)[:, :-1]
    gain = g**2 / (h + shrink) + (total_g - g)**2 / (total_h - h + shrink) - total_g**2 / (total_h + shrink)
    at = np.unravel_index(np.argmax(gain), gain.shape)
    if gain[at] <= 0:
        return 0, np.inf, [(total_g, total_h), (0.0, 0.0)]
    return int(at[0]), float(at[1]), [(g[at], h[at]), (total_g - g[at], total_h - h[at])]


def _boost(sums: Callable[..., np.ndarray], limits: list[np.ndarray], share: float, trees: int, depth: int, rate: float, shrink: float) -> BoostedTrees:
    """Grow trees level by level from what ``sums`` adds up for the trees so far, the splits of the new one and its level."""
    share = np.clip(share, 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))), np.empty((0, 2**depth - 1), np.int64), *(np.empty((0, n)) for n in (2**depth - 1, 2**depth)))
    for _ in range(trees):
        feature, limit = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
        for level in range(depth):
            gradient, curvature = sums(model, feature, limit, level) * UNIT
            sides: list[tuple[float, float]] = []
            for node in range(2**level):
                k = 2**level - 1 + node
                feature[k], limit[k], both = _best_split(gradient[:, node], curvature[:, node], shrink)
                sides += both
        leaves = [rate * g / (h + shrink) for g, h in sides]
        model = BoostedTrees(model.start, *(np.vstack(pair) for pair in ((model.features, feature), (model.limits, limit), (model.leaves, leaves))))
    # Until here the limits are numbers of bins.
    values = [[limits[f][int(k)] if np.isfinite(k) else np.inf for f, k in zip(*tree)] for tree in zip(model.features, model.limits)]
    return BoostedTrees(model.start, model.features, np.array(values), model.leaves)


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3, shrink: float = 1.0) -> BoostedTrees:
    """Fit to labels of 0 and 1 under the logistic loss. Candidate limits are up to 32 quantiles of each feature."""
    limits = [np.unique(np.quantile(column, SHARES, method="lower")) for column in x.T]
    bins = _binned(x, limits)
    return _boost(lambda *tree: _level_sums(*tree, bins, y, np.ones(len(y))), limits, y.mean(), trees, depth, rate, shrink)


def fit_boosted_trees_to_table(rows: DataFrame, trees: int = 40, depth: int = 3, rate: float = 0.3, shrink: float = 1.0,
                               few_rows: int = FEW_ROWS) -> BoostedTrees | None:
    """Like :func:`fit_boosted_trees`, on all rows of a table: ``x`` (array of doubles), ``y`` and ``n``, how often the row counts.

    None if no row has the label 1.
    """
    n, hits, width = rows.agg(F.sum("n"), F.sum(F.col("y") * F.col("n")), F.max(F.size("x"))).first()
    if not hits:
        return None
    quantiles = rows.agg(*(F.percentile(F.col("x")[i], SHARES.tolist(), F.col("n")) for i in range(width))).first()
    limits = [np.unique(cuts) for cuts in quantiles]

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in _binned(x, limits)], pa.binary()), *batch.columns[1:]], ["bins", "y", "n"])

    # Rows with the same bins and label are one row from here on.
    binned = keep_compressed(rows.select("x", "y", "n").mapInArrow(to_bins, "bins binary, y int, n long").groupBy("bins", "y").agg(F.sum("n").alias("n")))

    def unpacked(part: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        y, n = (np.array(part[c].to_pylist(), float) for c in ("y", "n"))
        return np.frombuffer(b"".join(part["bins"].to_pylist()), np.uint8).reshape(-1, width), y, n

    if binned.count() <= few_rows:
        few = unpacked(binned.toArrow())
        return _boost(lambda *tree: _level_sums(*tree, *few), limits, hits / n, trees, depth, rate, shrink)

    def sums(*tree) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(())
            for batch in batches:
                if len(batch):
                    total = total + _level_sums(*tree, *unpacked(batch))
            if total.shape:
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

        parts = binned.mapInArrow(add_up, "sums binary").collect()
        return sum(np.frombuffer(part.sums) for part in parts).reshape(2, width, -1, BINS)

    return _boost(sums, limits, hits / n, trees, depth, rate, shrink)
