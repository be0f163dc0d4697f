import random

from pyspark.sql import functions as F

from lakecraft.llm import fingerprints
from lakecraft.llm.fingerprints import BITS, as_text, distance, likeness, simhash, within_radius


def plain_bits(spark, texts):
    """Votes counted one by one from Spark's hashes of the terms."""
    terms = {t: [tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))] if (w := t.lower().split()) else [] for t in texts}
    pairs = spark.createDataFrame(sorted({(*p, None)[:2] for t in terms.values() for p in t}, key=repr), "a string, b string")
    hashes = {(r.a, r.b): (r.h, r.l) for r in pairs.select("a", "b", F.xxhash64("a", "b").alias("h"), F.xxhash64(F.xxhash64("a", "b")).alias("l")).collect()}
    out = {}
    for text, found in terms.items():
        halves = []
        for part in (0, 1):
            h = [hashes[(*p, None)[:2]][part] & (1 << 64) - 1 for p in found]
            halves.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
        out[text] = "%016x%016x" % tuple(halves)
    return out


def test_votes_match_counting_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "FEW_TERMS", 20)
    monkeypatch.setattr(fingerprints, "TERMS_AT_ONCE", 60)  # so that counts are added up from parts
    rng = random.Random(0)
    texts = ["", " \n", "one", "One  two", "a b c a b"] + [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(rng.randrange(1, 230))) for _ in range(20)]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, high int").select("text", as_text(simhash(F.col("text"))).alias("f")).collect()
    assert {r.text: r.f for r in rows} == plain_bits(spark, texts)


def test_null_and_very_long_texts(spark):
    rows = spark.createDataFrame([(None,), ("word " * 200_000,), ("word word",)], "text string").select(as_text(simhash(F.col("text"))).alias("f")).collect()
    assert rows[0].f == "0" * 32 and rows[1].f == rows[2].f != rows[0].f


def test_search_finds_all_within_the_radius(spark):
    rng, marks = random.Random(7), []
    for _ in range(60):
        base = rng.getrandbits(BITS)
        marks += [base, base]
        for _ in range(4):
            flipped = base
            for bit in rng.sample(range(BITS), rng.randrange(1, 6)):
                flipped ^= 1 << bit
            marks.append(flipped)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    parts = lambda v: (signed(v >> 64), signed(v & (1 << 64) - 1))
    df = spark.createDataFrame([(parts(m), "x", 3) for m in marks] + [(None, "x", 3)], "fingerprint struct<high: long, low: long>, query string, distance int")
    for radius in (0, 3, 5):
        got = {(tuple(r.query), tuple(r.found), r.distance, r.copies) for r in within_radius(df.limit(100), df, radius).collect()}
        assert got == {(parts(a), parts(b), (a ^ b).bit_count(), marks.count(b)) for a in marks[:100] for b in marks if (a ^ b).bit_count() <= radius}
    assert within_radius(df.limit(0), df).count() == within_radius(df, df.limit(0)).count() == 0


def test_likeness_of_similar_texts(spark):
    words = [f"w{i}" for i in range(300)]
    df = spark.createDataFrame([(" ".join(words), " ".join(words[:280]), " ".join(words[::-1]))], "a string, b string, c string")
    f = {c: simhash(F.col(c)) for c in "abc"}
    near, far, none = df.select(likeness(f["a"], f["b"]), likeness(f["a"], f["c"]), distance(f["a"], f["a"])).first()
    assert near > 0.85 and 0.3 < far < 0.7 and none == 0
