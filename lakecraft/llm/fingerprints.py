"""SimHash fingerprints of texts as plain column expressions, and a search by Hamming distance.

The terms of a text are its pairs of adjacent words. Each term votes on every bit of the
fingerprint as often as it occurs, for or against as its hash has the bit set or not, and the majority
decides. Texts that share most of their terms so agree in most bits.

To find all fingerprints within a few bits of others, the bits are split into one more blocks
than may differ: at least one block is then equal. Each fingerprint is entered in one
table per block, led by that block, and the tables are joined on the leading block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a fingerprint, held as two longs.
BITS = 128
#: Votes are counted in the bytes of eight longs for so many terms that each long stays positive, ...
FEW_TERMS, BYTE_ONES = 127, 0x0101010101010101
#: ... and these counts are added up in the 16-bit lanes of sixteen longs, for so many terms at a time.
TERMS_AT_ONCE, EVEN_BYTES = 258 * FEW_TERMS, 0x00FF00FF00FF00FF


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _term_hashes(text: Column) -> Column:
    """A hash of each pair of adjacent words; of a single word if there is only one."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    pairs = lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(1))), F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(1))),
                                 lambda a, b: F.xxhash64(a, b))
    return let(words, pairs)


def _zeros(names: list[str]) -> Column:
    return F.struct(*(F.lit(0).cast("long").alias(n) for n in names))


def _majority(hashes: Column) -> Column:
    """A long whose bits are those set in over half of the hashes."""
    small, wide = [f"b{i}" for i in range(8)], [f"c{i}" for i in range(16)]

    def add_term(votes: Column, h: Column) -> Column:
        return F.struct(*((votes[n] + F.shiftrightunsigned(h, i).bitwiseAND(F.lit(BYTE_ONES))).alias(n) for i, n in enumerate(small)))

    def add_few(votes: Column, few: Column) -> Column:
        spread = [(few[n], 0) for n in small] + [(few[n], 8) for n in small]
        return F.struct(*((votes[n] + F.shiftrightunsigned(part, by).bitwiseAND(F.lit(EVEN_BYTES))).alias(n) for n, (part, by) in zip(wide, spread)))

    def count(h: Column, n_terms: Column, start: Column) -> Column:
        parts = F.sequence(start, F.greatest(start, F.least(start + TERMS_AT_ONCE - 1, n_terms)), F.lit(FEW_TERMS))
        return F.aggregate(F.transform(parts, lambda at: F.aggregate(F.slice(h, at, F.lit(FEW_TERMS)), _zeros(small), add_term)), _zeros(wide), add_few)

    def decide(counted: Column, n_terms: Column) -> Column:
        bits = []
        for lane in range(4):
            for i, n in enumerate(wide):
                votes = F.aggregate(counted, F.lit(0).cast("long"), lambda total, part: total + F.shiftrightunsigned(part[n], lane * 16).bitwiseAND(F.lit(0xFFFF)))
                bits.append(F.when(votes * 2 > n_terms, F.shiftleft(F.lit(1).cast("long"), lane * 16 + i)).otherwise(F.lit(0).cast("long")))
        while len(bits) > 1:  # in pairs, so that the expression stays flat
            bits = [a.bitwiseOR(b) for a, b in zip(bits[::2], bits[1::2])]
        return bits[0]

    def vote(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h), F.lit(1)), F.lit(TERMS_AT_ONCE))
        return let(F.transform(starts, lambda start: count(h, F.size(h), start)), lambda counted: decide(counted, F.size(h)))

    return let(hashes, vote)


def simhash(text: Column) -> Column:
    """The fingerprint of a whole text as a struct of two longs, ``high`` and ``low``.

    Letter case and the kind of white space do not count. Texts without words, and null, have no votes and all bits zero.
    """
    # The second half of a term's hash is the hash of its first half, so texts are split only once.
    halves = lambda h: F.struct(_majority(h).alias("high"), _majority(F.transform(h, lambda x: F.xxhash64(x))).alias("low"))
    return let(_term_hashes(text), halves)


def as_text(fingerprint: Column) -> Column:
    """32 lower-case hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(fingerprint[part]), 16, "0") for part in ("high", "low"))))


def distance(a: Column, b: Column) -> Column:
    """How many bits differ."""
    return F.bit_count(a["high"].bitwiseXOR(b["high"])) + F.bit_count(a["low"].bitwiseXOR(b["low"]))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about a half for those of unrelated texts."""
    return 1 - distance(a, b) / BITS


def _blocks(fingerprint: Column, n_blocks: int) -> list[Column]:
    """The bits of a fingerprint in ``n_blocks`` parts of hexadecimal digits."""
    digits, cuts = as_text(fingerprint), [round(k * BITS / 4 / n_blocks) for k in range(n_blocks + 1)]
    return [F.substring(digits, a + 1, b - a) for a, b in zip(cuts, cuts[1:])]


def within_radius(queries: DataFrame, corpus: DataFrame, radius: int = 3, fingerprint_col: str = "fingerprint") -> DataFrame:
    """All distinct fingerprints of ``corpus`` within ``radius`` bits of those of ``queries``.

    One row per pair: ``query``, ``found``, ``distance`` and ``copies``, the number of corpus rows with that
    fingerprint. Null fingerprints are ignored. Equal fingerprints are merged first, so copies of a
    text cost nothing more. A pair that agrees in several blocks is taken from the first one only.
    """
    if not 0 <= radius < BITS // 8:
        raise ValueError("radius must be from 0 to 15")
    fingerprint = F.col(f"`{fingerprint_col}`")
    both = F.struct(fingerprint["high"].alias("high"), fingerprint["low"].alias("low"))

    def tables(distinct: DataFrame, name: str) -> DataFrame:
        return distinct.select("*", F.posexplode(F.array(*_blocks(F.col(name), radius + 1))).alias("table", "block"))

    asked = tables(queries.where(fingerprint.isNotNull()).select(both.alias("query")).distinct(), "query")
    held = tables(corpus.where(fingerprint.isNotNull()).select(both.alias("found")).groupBy("found").agg(F.count("*").alias("copies")), "found")
    pairs = list(zip(_blocks(F.col("query"), radius + 1), _blocks(F.col("found"), radius + 1)))
    first = F.coalesce(*(F.when(a == b, F.lit(k)) for k, (a, b) in enumerate(pairs)))
    return (asked.join(held, ["table", "block"]).withColumn("distance", distance(F.col("query"), F.col("found")))
            .where((F.col("distance") <= radius) & (first == F.col("table"))).select("query", "found", "distance", "copies"))
