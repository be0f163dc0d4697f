"""Toxicity scores learnt from confirmed toxic texts and unlabelled texts.

Moderators confirm toxic texts; the rest of a corpus is unlabelled, not clean. A linear classifier
is therefore trained by non-negative positive-unlabelled learning: with the share of toxic texts
(the class prior) known, the risk over clean texts is estimated as the risk over unlabelled texts
minus the prior times the risk over toxic ones, and is kept from turning negative, which would be
overfitting.

A text is the set of its distinct tokens (split at white space, lower-cased); each votes with the
words in it and with the beginnings of longer words, so inflected forms count as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import cut_lineage

WORD = re.compile(r"[^\W\d_]+")
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
#: At most so many texts are fitted on: confirmed toxic ones, and ones whose label is not looked at.
MAX_TOXIC, MAX_UNLABELLED = 6_000, 12_000
#: A feature is used if it is in this many toxic texts, and this typical of them (count times log of lift).
MIN_COUNT, MIN_EVIDENCE = 3, 10.0
STEPS, STEP_SIZE, SHRINK = 300, 0.05, 1e-5
#: Entries after which a counter or cache is emptied, to bound a task's memory.
CACHE_ENTRIES = 300_000


def token_features(token: str) -> Iterator[str]:
    for word in WORD.findall(token):
        yield f"{word}$"
        yield from (word[:k] for k in PREFIX_LENGTHS if k < len(word))


def tokens(text: str | None) -> set[str]:
    return set((text or "").lower().split())


@dataclass
class ToxicityModel:
    """Weight of each feature, and the log-odds of a text that has none of them."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -math.inf

    def scorer(self):
        """A function from a text to the probability that it is toxic."""
        weights = self.weights

        class TokenWeight(dict):
            def __missing__(self, token: str) -> float:
                if len(self) >= CACHE_ENTRIES:
                    self.clear()
                self[token] = value = sum(weights.get(f, 0.0) for f in token_features(token))
                return value

        known = TokenWeight()

        def score(text: str | None) -> float:
            # Sorted, because the order of a sum changes its last digits.
            log_odds = self.bias + sum(sorted(filter(None, map(known.__getitem__, tokens(text)))))
            return 1 / (1 + math.exp(-log_odds)) if log_odds > -700 else 0.0

        return score


def _risk_descent(toxic: list[np.ndarray], unlabelled: list[np.ndarray], n_features: int, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk estimate under the logistic loss."""
    flat = lambda rows: (np.concatenate([*rows, np.empty(0, np.int32)]).astype(np.int64), np.repeat(np.arange(len(rows)), [len(r) for r in rows]))
    (tf, tr), (uf, ur) = flat(toxic), flat(unlabelled)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    w = np.zeros(n_features + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        zt = np.bincount(tr, w[tf], len(toxic)) + w[-1]
        zu = np.bincount(ur, w[uf], len(unlabelled)) + w[-1]
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zt).mean()
        as_clean_t, as_clean_u = -prior * sigmoid(zt) / len(toxic), sigmoid(zu) / len(unlabelled)
        if clean_risk >= 0:
            gt, gu = as_clean_t - prior * sigmoid(-zt) / len(toxic), as_clean_u
        else:  # undo the overfitting first
            gt, gu = -as_clean_t, -as_clean_u
        gradient = np.append(np.bincount(tf, gt[tr], n_features) + np.bincount(uf, gu[ur], n_features) + SHRINK * w[:-1], gt.sum() + gu.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 max_toxic: int = MAX_TOXIC, max_unlabelled: int = MAX_UNLABELLED, class_prior: float | None = None) -> ToxicityModel:
    """Train on texts that ``labels`` marks with 1, and on texts whose mark is hidden.

    At most ``max_toxic`` and ``max_unlabelled`` texts are used, chosen by a hash of their id; only
    their chosen features reach the driver. Of texts with the same id only the smallest is used. ``class_prior`` is the share of toxic texts; by default
    it is taken from all marks. Null ids and marks are ignored; of repeated ids the highest mark
    counts. Without any confirmed text the model gives every text the score zero.
    """
    marks = (labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("mark"))
             .dropna().groupBy("id").agg(F.max("mark").alias("mark")))
    if class_prior is None:
        class_prior = marks.agg(F.avg((F.col("mark") == 1).cast("int"))).first()[0] or 0.0
    by_hash = F.xxhash64("id"), F.col("id")
    toxic = marks.where("mark = 1").orderBy(*by_hash).limit(max_toxic).select("id", F.lit(True).alias("confirmed"))
    hidden = marks.orderBy(*by_hash).limit(max_unlabelled).select("id", F.lit(False).alias("confirmed"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    # The chosen ids are bounded by the two limits, so they may be broadcast.
    found = texts.join(F.broadcast(toxic.unionByName(hidden)), "id").groupBy("confirmed", "id").agg(F.min("text").alias("text"))
    sample = cut_lineage(found.select("confirmed", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()

        def drain() -> Iterator[pa.RecordBatch]:
            for confirmed, counts in enumerate(seen):
                both = [list(counts), list(counts.values()), [0] * len(counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both[0], pa.string()), pa.array(both[1 if confirmed else 2], pa.int64()), pa.array(both[2 if confirmed else 1], pa.int64())],
                    ["feature", "in_toxic", "in_hidden"])
                counts.clear()

        for batch in batches:
            for confirmed, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[confirmed].update({f for token in tokens(text) for f in token_features(token)})
                if len(seen[0]) + len(seen[1]) > CACHE_ENTRIES:
                    yield from drain()
        yield from drain()

    sizes = dict(sample.groupBy("confirmed").count().collect())
    n_toxic, n_hidden = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not class_prior:
        return ToxicityModel()
    lift = (F.col("t") + 0.5) / (n_toxic + 1) * (n_hidden + 1) / (F.col("u") + 0.5)
    chosen = (sample.mapInArrow(count, "feature string, in_toxic long, in_hidden long")
              .groupBy("feature").agg(F.sum("in_toxic").alias("t"), F.sum("in_hidden").alias("u"))
              .withColumn("evidence", F.col("t") * F.log(lift))
              .where((F.col("t") >= MIN_COUNT) & (F.col("evidence") >= MIN_EVIDENCE)))
    # All that pass are used; the sample bounds their number.
    features = {row.feature: i for i, row in enumerate(chosen.orderBy("feature").collect())}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(sorted(features[f] for token in tokens(text) for f in token_features(token) if f in features), "<i4").tobytes()
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["confirmed", "found"])

    # Packed numbers instead of Python lists keep the sample small in the driver.
    rows = sorted((row.confirmed, bytes(row.found)) for row in sample.mapInArrow(index, "confirmed boolean, found binary").collect())
    weights, bias = _risk_descent(*([np.frombuffer(found, "<i4") for c, found in rows if c is side] for side in (True, False)), len(features), class_prior)
    return ToxicityModel(dict(zip(features, weights.tolist())), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``score`` from 0 to 1, and ``predicted``, 1 from a score of 0.5.

    Whole texts are scored; a null text counts as empty. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([score(text) for text in batch.column(1).to_pylist()], pa.float64())], ["id", "score"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema).select(
        F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(id_col: str = "doc_id"):
    """Whether a row belongs to the fifth of documents that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def documents_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out())
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
