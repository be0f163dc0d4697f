import math
import os
import random

import numpy as np
import pytest

from lakecraft.llm import toxicity
from lakecraft.llm.toxicity import documents_toxicity, fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts in which 'grawl' and words beginning with 'snerk' mark the toxic ones."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = [f"plain{rng.randrange(300)}" for _ in range(rng.randrange(5, 60))]
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Grawl!", f"snerk{chr(97 + rng.randrange(26))}"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_unseen_toxic_texts_are_found(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in score_toxicity(docs.withColumn("score", docs.text), model).collect()}
    assert set(got) == {r[0] for r in corpus}
    unseen = [(got[i], toxic) for i, _, toxic in corpus if i >= 400]
    assert all(r.predicted == toxic for r, toxic in unseen)


def test_odd_rows_and_no_labels(spark, corpus):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "grawl"), (4, "x" * 300_000), (4, "x")], "doc_id long, text string")
    none = fit_toxicity(docs, spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int"))
    rows = score_toxicity(docs, none).collect()
    assert len(rows) == 5 and all(r.score == 0 and r.predicted == 0 for r in rows)
    assert score_toxicity(docs.limit(0), none).count() == 0


def test_accuracy_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = documents_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r for r in rows if r.toxic == k] for k in (1, 0))
    wins = sum((t.score > c.score) + 0.5 * (t.score == c.score) for t in toxic for c in clean)
    assert wins / len(toxic) / len(clean) > 0.97
    assert sum(r.predicted for r in toxic) > 0.8 * len(toxic)
    assert sum(r.predicted for r in clean) < 0.01 * len(clean)


def test_limits_hold_for_repeated_ids(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 2, f"grawl {i}") for i in range(500)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int")
    seen = []
    monkeypatch.setattr(toxicity, "_risk_descent", lambda toxic, hidden, n, prior: seen.append((len(toxic), len(hidden))) or (np.zeros(n), 0.0))
    fit_toxicity(docs, labels, max_toxic=1, max_unlabelled=1)
    assert seen == [(1, 1)]


def test_descent_reaches_the_least_risk():
    """The risk as it is defined, text by text; no step from the found weights lowers it by much."""
    rng, prior = np.random.default_rng(1), 0.3
    sample = lambda n, rates: [np.flatnonzero(rng.random(3) < rates).astype(np.int32) for _ in range(n)]
    toxic = sample(300, [0.7, 0.4, 0.3])
    hidden = sample(200, [0.7, 0.4, 0.3]) + sample(500, [0.2, 0.4, 0.5])

    def risk(w):
        loss = lambda rows, sign: sum(math.log1p(math.exp(-sign * (w[3] + sum(w[f] for f in row)))) for row in rows) / len(rows)
        return prior * loss(toxic, 1) + max(0.0, loss(hidden, -1) - prior * loss(toxic, -1))

    weights, bias = toxicity._risk_descent(toxic, hidden, 3, prior)
    found = np.append(weights, bias)
    assert risk(found) < risk(np.zeros(4)) - 0.05
    for direction in np.concatenate([np.eye(4), rng.standard_normal((20, 4))]):
        for size in (-0.3, -0.05, 0.05, 0.3):
            assert risk(found + size * direction) > risk(found) - 1e-3
