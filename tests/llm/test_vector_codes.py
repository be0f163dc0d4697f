import hashlib
import math
import os

import numpy as np
import pytest

from lakecraft.llm.cover_tree import CoverTree
from lakecraft.llm.vector_codes import compress_vectors, embedding_codes


def plain(rows, parts=8, entries=16, rounds=6):
    """Every vector compared with every entry, in Python's own numbers."""
    kept = [(i, l, [math.floor(4096 * x) for x in v]) for i, v, l in rows if v and None not in v and all(map(math.isfinite, v))]
    width = len(kept[0][2]) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    first = sorted(kept, key=lambda r: (r[0] is None, r[0], r[2]))[:entries]
    books = [[cut(v)[p] for _, _, v in first] for p in range(parts)]
    away = lambda a, b: sum((x - y)**2 for x, y in zip(a, b))
    assign = lambda: [[min((away(part, e), k) for k, e in enumerate(books[p])) for p, part in enumerate(cut(v))] for _, _, v in kept]
    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(first)):
                mine = [cut(v)[p] for (_, _, v), f in zip(kept, found) if f[p][1] == k]
                if mine:
                    books[p][k] = [sum(x) // len(mine) for x in zip(*mine)]
    codes = [(i, l, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for (i, l, _), f in zip(kept, assign())]
    return codes, books


def test_codes_match_comparing_everything(spark):
    rng = np.random.default_rng(0)
    vectors = np.float32(rng.standard_normal((12, 16))[rng.integers(0, 12, 400)] + 0.3 * rng.standard_normal((400, 16))).tolist()
    rows = [(500 - i, v, int(rng.integers(3)) if i % 9 else None) for i, v in enumerate(vectors)]
    rows += [(60, vectors[0], 1), (60, vectors[0], 1), (60, vectors[1], 1), (None, vectors[2], None), (61, None, 1), (62, [], 1), (63, [None] + vectors[0][1:], 1),
             (64, [float("nan")] * 16, 1), (65, [float("-inf")] * 16, 1), (66, [-0.0] * 16, 2)]
    for spread in (1, 3):
        df = spark.createDataFrame([(*r, "x", 3) for r in rows], "vec_id long, embedding array<float>, label int, code string, error int").repartition(spread)
        codes, books = compress_vectors(df)
        expected, their_books = plain(rows)
        assert books.tolist() == their_books
        assert sorted(map(tuple, codes.collect()), key=repr) == sorted(expected, key=repr)


def test_other_lengths_few_rows_and_none(spark):
    schema = "vec_id long, embedding array<double>, label string"
    codes, books = compress_vectors(spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [1.0, 1e30], "a"), (3, [1.0], "a")], schema), parts=2)
    assert books.tolist() == [[[4096], [4096]], [[8192], [1 << 26]]]
    assert sorted(map(tuple, codes.collect())) == [(1, "a", "0000", 0), (2, "a", "0001", 0)]
    assert compress_vectors(spark.createDataFrame([], schema))[0].collect() == []
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 9, "a")], schema))


def test_trees_assign_like_comparing_everything():
    rng = np.random.default_rng(1)
    for n, width, spread in ((1, 8, 100), (7, 3, 2), (3000, 8, 400), (3000, 8, 2), (3000, 2, 30), (3000, 8, 0)):
        vectors = np.floor(spread * rng.standard_normal((n, width))).astype(np.int64)
        tree = CoverTree(vectors)
        for book in (vectors[:1], vectors[:16], vectors[:200], np.zeros((3, width), np.int64)):
            away = ((vectors[:, None] - book)**2).sum(axis=2)
            entry, error = tree.nearest(book)
            assert (entry == away.argmin(axis=1)).all() and (error == away.min(axis=1)).all()
            count, total = tree.sums(book)
            assert all(count[k] == (entry == k).sum() and (total[k] == vectors[entry == k].sum(axis=0)).all() for k in range(len(book)))


def test_whole_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    codes, books = plain(rows)
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    of_label = lambda label: sum(error for _, other, _, error in codes if other == label)
    assert sorted(map(tuple, embedding_codes(spark, tables).collect())) == sorted((i, code, error, of_label(l), digest) for i, l, code, error in codes)
