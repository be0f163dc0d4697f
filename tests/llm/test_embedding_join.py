import os

import numpy as np

from lakecraft.llm import embedding_join
from lakecraft.llm.embedding_join import Codes, embeddings_near_duplicates, near_duplicate_vectors


def plain(rows, cosine=0.98):
    """Every pair compared."""
    good = [i for i, (v, x, l) in enumerate(rows) if None not in (v, x, l) and x and None not in x and np.isfinite(x).all() and any(x)]
    links = {i: {i} for i in range(len(rows))}
    for i in good:
        for j in good:
            a, b = (np.array(rows[k][1], float) for k in (i, j))
            if i != j and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                links[i].add(j)
    out = []
    for i, (v, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        root = min((rows[k][0] for k in seen if rows[k][0] is not None), default=None)
        out.append((v, len(links[i]) - 1, root, v == root))
    return sorted(out, key=repr)


def clustered(rng, groups, most, dimensions, spread):
    return [list(map(float, np.float32(centre + spread * rng.standard_normal(dimensions) / np.sqrt(dimensions))))
            for centre in rng.standard_normal((groups, dimensions)) / np.sqrt(dimensions) for _ in range(rng.integers(1, most))]


def test_links_match_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "BLOCK_ROWS", 20)  # so that some buckets are split
    rng = np.random.default_rng(0)
    vectors = clustered(rng, 40, 12, 64, 0.1) + clustered(rng, 2, 60, 64, 0.05) + clustered(rng, 5, 5, 3, 0.02)
    rows = [(900 - i, v, int(rng.integers(2))) for i, v in enumerate(vectors)]
    rows += [(2000, vectors[0], 1), (2001, vectors[0], 1), (2001, vectors[0], 1), (2002, vectors[0], None), (2003, None, 1), (2004, [], 1), (2005, [0.0] * 64, 1),
             (2006, [0.0] * 64, 1), (2007, [float("nan")] * 64, 1), (2008, [None] + [1.0] * 63, 1), (2009, [float("inf")] + [1.0] * 63, 1), (None, vectors[0], 1)]
    df = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    assert sorted((tuple(r) for r in near_duplicate_vectors(df).collect()), key=repr) == plain(rows)


def test_estimates_keep_every_near_pair():
    rng = np.random.default_rng(1)
    for dimensions in (8, 64, 700):
        a = rng.standard_normal((4000, dimensions))
        b = a + 0.2 * rng.standard_normal(a.shape)
        units = np.concatenate([a, b]) / np.linalg.norm(np.concatenate([a, b]), axis=1, keepdims=True)
        i = np.arange(4000)
        cosine = (units[i] * units[i + 4000]).sum(axis=1)
        codes = Codes(units)
        assert codes.may_reach(i, i + 4000, 0.98)[cosine >= 0.98].all()
        if dimensions > 8:
            assert codes.may_reach(i, i[::-1], 0.98).mean() < 0.01


def test_whole_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    assert sorted((tuple(r) for r in embeddings_near_duplicates(spark, tables).collect()), key=repr) == plain(rows)


def test_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
