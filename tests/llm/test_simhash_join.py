import random
import re

import xxhash

from lakecraft.llm.simhash_join import near_duplicates


def plain_fingerprint(text):
    """The definition, bit by bit."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    """Every pair compared, then the smallest id reachable."""
    marks = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (marks[i] ^ marks[j]).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((rows[i][0], f"{marks[i]:016x}", least[group[i]]) for i in range(len(rows))), key=repr)


def test_groups_match_comparing_every_pair(spark):
    rng = random.Random(5)
    rows = []
    for base in range(25):  # made-up words; each text gets copies with a few words changed
        words = [f"W{rng.randrange(4000)}" for _ in range(rng.choice([3, 40, 400]))]
        for copy in range(6):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = f"x{rng.randrange(99)}"
            rows.append((1000 - len(rows), rng.choice([" ", "\t", "\n "]).join(changed)))
    rows += [(-1, None), (-2, ""), (-3, " \n"), (5000, "É one"), (5000, "É one"), (None, "É ONE"), (None, "alone with no id")]
    docs = spark.createDataFrame([(i, t, "other", 7) for i, t in rows], "doc_id long, text string, fingerprint string, component_id int")
    found = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=repr)
    expected = plain_groups(rows)
    assert found == expected
    assert len({r[2] for r in expected}) < len({r[1] for r in expected})  # some different fingerprints are linked


def test_pairs_at_the_distance_limit_are_found(spark):
    from pyspark.sql import functions as F

    from lakecraft.llm.simhash_join import near_links

    rng, marks = random.Random(1), set()
    for _ in range(300):
        base = rng.getrandbits(64)
        flipped = base
        for bit in rng.sample(range(64), rng.choice([4, 4, 5])):
            flipped ^= 1 << bit
        marks |= {base, flipped}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    df = spark.createDataFrame([(signed(m),) for m in marks], "fingerprint long")
    found = {frozenset(r) for r in near_links(df, 4).select(F.col("a"), F.col("b")).collect()}
    assert found == {frozenset((signed(a), signed(b))) for a in marks for b in marks if 0 < (a ^ b).bit_count() <= 4}


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
