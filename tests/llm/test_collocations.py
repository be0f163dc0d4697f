import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from lakecraft.llm import collocations as module
from lakecraft.llm import phrase_trie
from lakecraft.llm.collocations import collocations, document_collocations


def plain(rows, min_count=10, top=2000):
    """The definition, phrase by phrase."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang in n:
        found = {p[1:]: a for p, a in f.items() if p[0] == lang and len(p) > 2 and a >= min_count}
        kept = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in found.items()):
                continue
            cuts = [(f[lang, *p[:k]], f[lang, *p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def made_up_rows():
    """Texts of few words, so that many phrases repeat, and odd ones."""
    rng, rows = random.Random(3), []
    words = ["a", "B", "c", "É", "é", "the", "x\x01", "x", "x\x00y", "-", "New", "york", "\x0e", "z" * 700]
    for _ in range(300):
        text = "".join(rng.choice(words[:rng.choice([3, 14])]) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "de\n", None, "und"]), text))
    return rows + [("en", None), ("fr", ""), (None, " \n"), ("en", "new york " * 400), ("en", "x y z, " * 30), ("en", "x y z, " * 30), ("xx", "once only")]


def test_collocations_match_the_definition(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "lang string, text string, f int, phrase string").repartition(3)
    assert len(plain(rows)) > 50
    assert sorted(tuple(r) for r in collocations(docs).collect()) == plain(rows)
    assert sorted(tuple(r) for r in collocations(docs, top=3).collect()) == plain(rows, top=3)


def test_nothing_is_lost_when_tries_burst_and_spill(monkeypatch):
    monkeypatch.setattr(phrase_trie, "BURST", 20)
    rows = [(lang or "und", text) for lang, text in made_up_rows() if text]
    batch = pa.RecordBatch.from_pydict({"lang": [r[0] for r in rows], "text": pa.array([r[1].encode() for r in rows], pa.binary())})
    found = []
    for limits in ({}, {"BLOCK_BYTES": 300, "HELD_PHRASES": 150, "MERGED_PHRASES": 50}, {"BLOCK_BYTES": 300, "HELD_WORDS": 10, "MERGED_PHRASES": 50}):
        for name, value in limits.items():
            monkeypatch.setattr(module, name, value)
        runs = [row for part in module.counted_runs(iter([batch]), [b"b", b"the a", b"x"]) for row in part.to_pylist()]
        counts, words = {}, Counter()
        for part in range(4):
            some = sorted((r for r in runs if r["part"] == part), key=lambda r: (r["lang"], r["first"]))
            if some:
                for r in (row for out in module.merged_counts(iter([pa.RecordBatch.from_pylist(some)]), 1) for row in out.to_pylist()):
                    if r["phrase"] is None:
                        words[r["lang"]] += r["f"]
                    else:
                        assert (r["lang"], r["phrase"]) not in counts
                        counts[r["lang"], r["phrase"]] = r["f"]
        found.append((len(runs), counts, words))
    assert found[0][0] < found[1][0] and found[0][0] < found[2][0]
    assert found[0][1:] == found[1][1:] == found[2][1:]


def test_counts_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "a b", 3 * 10**11), ("en", "a", 7 * 10**11), ("en", "b", 10**12 + 1), ("en", None, 10**13)]
    monkeypatch.setattr(module, "phrase_counts", lambda docs, *rest: docs)
    found = collocations(spark.createDataFrame(counts, "lang string, phrase string, f long")).first()
    assert found.score == 10**6 * (3 * 10**11)**2 // (7 * 10**11 * (10**12 + 1))


def test_trie_gives_back_every_phrase():
    rng, trie, expected = np.random.default_rng(0), phrase_trie.TrieLevel(42, 21), Counter()
    for _ in range(40):
        ids = rng.zipf(1.3, (5000, 3)) % 5000
        keys, counts = np.unique(ids[:, 0] << 42 | ids[:, 1] << 21 | ids[:, 2], return_counts=True)
        trie.add(keys, counts)
        expected.update(dict(zip(keys.tolist(), counts.tolist())))
    found = Counter()
    for share in (0.5, 0.2, 1.0):
        keys, counts = trie.take_largest(share)
        assert (np.diff(keys) > 0).all()
        found.update(dict(zip(keys.tolist(), counts.tolist())))
    assert found == expected and len(trie) == 0


def test_whole_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    assert sorted(tuple(r) for r in document_collocations(spark, tables).collect()) == plain(rows)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
