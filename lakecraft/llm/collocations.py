"""Phrases whose words occur together far more often than apart, per language.

Tasks count all runs of one to three words in HAT-tries. A trie that outgrows its memory spills whole subtrees as
sorted runs. These are cut at the limits of prefix partitions, ranges of phrases that hold about equally many, so that
the continuations of a very frequent word are spread over many of them, and are merged there in order.
Only frequent phrases leave the merge; the parts of a candidate are at least as frequent as itself.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .phrase_trie import TrieLevel
from .storage import cut_lineage

#: A phrase's three word ids are packed into one number.
MAX_WORDS, ID_BITS = 3, 21
#: What ends a piece of text; no phrase reaches across it.
PIECE_ENDS = b".,;:!?\n\v\f\r"
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(PIECE_ENDS))
#: Bytes of text counted at once, distinct words and phrases that a task holds, and phrases merged at once.
BLOCK_BYTES, HELD_WORDS, HELD_PHRASES, MERGED_PHRASES = 1 << 20, 250_000, 1_000_000, 500_000
#: Prefix partitions for each shuffle partition, and phrases drawn for each limit between them.
RANGES_PER_PARTITION, DRAWN_PER_RANGE = 3, 16
#: Parts of a language whose candidates are ranked apart before the whole.
RANKED_PARTS = 64
#: Wide enough for squares of counts below 10**15 times a million.
EXACT = "decimal(15,0)"


class WordIds(dict):
    """Ids of words from 1, in the order of their first use; the mark between pieces has id 0."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = value = len(self)
        return value


class PhraseCounter:
    """Counts the phrases of the texts of one task, with a trie for each language."""

    def __init__(self):
        self.ids, self.tries = WordIds(), {}
        self.last_words: dict[str, list[bytes]] = {}

    def __len__(self) -> int:
        return sum(map(len, self.tries.values()))

    def add(self, lang: str, text: bytes) -> None:
        """Count the phrases that end in ``text``, which continues the last text of its language."""
        before = self.last_words.get(lang, [])
        words = before + text.translate(FOLDED).replace(b".", b" . ").split()
        self.last_words[lang] = words[1 - MAX_WORDS:]
        ids = np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))
        found = []
        for length in range(1, MAX_WORDS + 1):
            starts = np.arange(max(0, len(before) - length + 1), len(ids) - length + 1)
            keys, whole = np.zeros(len(starts), np.int64), np.ones(len(starts), bool)
            for k in range(length):
                word = ids[starts + k]
                keys |= word << ID_BITS * (MAX_WORDS - 1 - k)
                whole &= word > 0
            found.append(keys[whole])
        trie = self.tries.setdefault(lang, TrieLevel(ID_BITS * (MAX_WORDS - 1), ID_BITS))
        trie.add(*np.unique(np.concatenate(found), return_counts=True))

    def spill(self, share: float) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
        """Take at least ``share`` of the phrases out of each trie. Yields a language, phrases in ascending order and their counts."""
        words = pa.array(self.ids, pa.binary())
        rank = np.empty(len(words), np.int64)
        rank[pc.sort_indices(words).to_numpy()] = np.arange(1, len(words) + 1)
        rank[0] = 0  # no further word
        for lang, trie in self.tries.items():
            keys, counts = trie.take_largest(share)
            if not len(keys):
                continue
            ids = [keys >> ID_BITS * k & (1 << ID_BITS) - 1 for k in range(MAX_WORDS)]
            order = np.argsort(sum(rank[column] << ID_BITS * k for k, column in enumerate(ids)))
            parts = [words.take(pa.array(column[order], mask=column[order] == 0)) for column in reversed(ids)]
            phrases, counts = pc.binary_join_element_wise(*parts, b" ", null_handling="skip"), counts[order]
            if not pc.all(pc.less_equal(phrases[:-1], phrases[1:])).as_py():
                order = pc.sort_indices(phrases)  # some word goes on with a character that sorts before the space
                phrases, counts = phrases.take(order), counts[order.to_numpy()]
            yield lang, phrases, counts


def text_blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The texts of a batch, joined per language and cut between words, in blocks of about ``BLOCK_BYTES``."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        text, start = text + b"\n", 0
        while start < len(text):
            end = start + BLOCK_BYTES
            while end < len(text) and text[end] not in b" \t" + PIECE_ENDS:
                end += 1
            waiting.setdefault(lang, []).append(text[start:end])
            sizes[lang] = sizes.get(lang, 0) + end - start
            start = end
            if sizes[lang] >= BLOCK_BYTES:
                yield lang, b"".join(waiting.pop(lang))
                sizes[lang] = 0
    for lang, parts in waiting.items():
        yield lang, b"".join(parts)


def packed_run(phrases: pa.Array, counts: np.ndarray) -> tuple[int, bytes]:
    """Size and compressed bytes of a run."""
    joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(phrases)], phrases), b"\n")
    data = counts.astype("<i8").tobytes() + joined[0].as_py()
    return len(data), pa.compress(data, "zstd", asbytes=True)


def unpacked_run(rows: int, size: int, run: bytes) -> pa.Table:
    data = pa.decompress(run, size, "zstd", asbytes=True)
    return pa.table({"phrase": pa.array(data[8 * rows:].split(b"\n"), pa.binary()), "f": np.frombuffer(data, "<i8", rows)})


def merged(runs: Iterator[tuple[str, bytes, pa.Table]]) -> Iterator[tuple[str, pa.Table]]:
    """Sum the counts of equal phrases. Runs come ordered by language and first phrase, so what is smaller than the next first phrase is complete."""
    held: list[pa.Table] = []
    language, rows, limit = None, 0, MERGED_PHRASES
    summed = lambda: pa.concat_tables(held).group_by("phrase").aggregate([("f", "sum")]).rename_columns(["phrase", "f"])
    for lang, first, run in runs:
        if held and lang != language:
            yield language, summed()
            held, rows, limit = [], 0, MERGED_PHRASES
        elif rows > limit:
            table = summed()
            done = pc.less(table["phrase"], first)
            yield language, table.filter(done)
            held = [table.filter(pc.invert(done))]
            rows = len(held[0])
            limit = max(MERGED_PHRASES, 2 * rows)
        language = lang
        held.append(run)
        rows += len(run)
    if held:
        yield language, summed()


def counted_runs(batches: Iterator[pa.RecordBatch], limits: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Count the phrases of languages and texts, and yield sorted runs, each within one of the ranges between ``limits``."""
    counter = PhraseCounter()

    def spilled(share: float) -> Iterator[pa.RecordBatch]:
        for lang, phrases, counts in counter.spill(share):
            at = [0, *(bisect_left(range(len(phrases)), limit, key=lambda i: phrases[i].as_py()) for limit in limits), len(phrases)]
            cut = [(part, a, b) for part, (a, b) in enumerate(zip(at, at[1:])) if a < b]
            runs = [packed_run(phrases[a:b], counts[a:b]) for _, a, b in cut]
            columns = [([part for part, _, _ in cut], pa.int32()), ([lang] * len(cut), pa.string()), ([phrases[a].as_py() for _, a, _ in cut], pa.binary()),
                       ([b - a for _, a, b in cut], pa.int64()), ([size for size, _ in runs], pa.int64()), ([run for _, run in runs], pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(*c) for c in columns], ["part", "lang", "first", "rows", "size", "run"])

    for batch in batches:
        for lang, text in text_blocks(batch):
            counter.add(lang, text)
            if len(counter.ids) > HELD_WORDS:
                yield from spilled(1.0)
                counter.ids, counter.tries = WordIds(), {}
            elif len(counter) > HELD_PHRASES:
                yield from spilled(0.5)
    yield from spilled(1.0)


def merged_counts(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of the runs of some ranges, and for each step of the merge the number of words of any frequency."""
    runs = ((row["lang"], row["first"], unpacked_run(row["rows"], row["size"], row["run"])) for batch in batches for row in batch.to_pylist())
    for lang, table in merged(runs):
        frequent = table.filter(pc.greater_equal(table["f"], min_count))
        words = pc.sum(table["f"].filter(pc.less(pc.find_substring(table["phrase"], b" "), 0))).as_py() or 0
        phrases, f = [*frequent["phrase"].to_pylist(), None], [*frequent["f"].to_pylist(), words]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(f), pa.string()), pa.array(phrases, pa.binary()), pa.array(f, pa.int64())], ["lang", "phrase", "f"])


def phrase_limits(texts: DataFrame, ranges: int) -> list[bytes]:
    """Phrases that cut all phrases into about equal ranges, drawn from one place in each text. They decide on balance only."""
    place = F.pmod(F.xxhash64("text"), F.greatest(F.char_length("text"), F.lit(1))).cast("int")
    words = F.split(F.substring(F.col("text"), place + 1, F.lit(120)), r"[\s.,;:!?]+")
    drawn = (texts.select(F.lower(F.array_join(F.slice(words, 2, MAX_WORDS), " ")).alias("phrase")).where("phrase != ''").distinct()
             .orderBy(F.xxhash64("phrase"), "phrase").limit(ranges * DRAWN_PER_RANGE).collect())
    return sorted(row.phrase.encode("utf-8", "replace") for row in drawn)[DRAWN_PER_RANGE::DRAWN_PER_RANGE]


def phrase_counts(docs: DataFrame, min_count: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` and its number of occurrences ``f``, for phrases of one to three words from ``min_count`` on.

    Rows with a null phrase, of which a language has several, add up to its number of words. A-Z are lower-cased.
    ``.,;:!?`` and line ends cut a text into pieces, spaces and tabs these into words. Phrases lie within a piece, and
    overlapping occurrences all count. A null text is empty; a null language is ``und``. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").cast("string").alias("text")).dropna()
    limits = phrase_limits(texts, RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    runs = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(lambda batches: counted_runs(batches, limits), "part int, lang string, first binary, rows long, size long, run binary")
    counts = runs.repartition("part").sortWithinPartitions("part", "lang", "first").mapInArrow(lambda batches: merged_counts(batches, min_count), "lang string, phrase binary, f long")
    return counts.withColumn("phrase", F.col("phrase").cast("string"))


def collocations(docs: DataFrame, min_count: int = 10, inside_percent: int = 50, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words of each language by how much their words belong together.

    A phrase that occurs ``a`` times is cut in two where its parts, which occur ``l`` and ``r`` times, make
    ``score = floor(1000000 * a * a / (l * r))`` lowest (of equal scores the first cut counts). Phrases below ``min_count`` are no
    candidates, nor are those of which ``inside_percent`` or more lie in one longer candidate. The result has ``lang``, ``rank`` from
    1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``, ranked by score, frequency and then phrase.
    See ``phrase_counts`` for words, pieces and odd rows. An empty table gives no rows.
    """
    counts = cut_lineage(phrase_counts(docs, min_count, text_col, lang_col))
    totals = counts.where("phrase IS NULL").groupBy("lang").agg(F.sum("f").alias("n"))
    known = counts.where("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    candidates = known.select("lang", "phrase", F.col("f").alias("a"), words.alias("words")).where(F.size("words") > 1)
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    cuts = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cut = (candidates.withColumn("k", cuts).withColumns({"left": joined(F.lit(1), F.col("k")), "right": joined(F.col("k") + 1, F.size("words"))})
           .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]))
    score = F.expr(f"1000000 * cast(a AS {EXACT}) * cast(a AS {EXACT}) div (cast(l AS {EXACT}) * cast(r AS {EXACT}))")
    lowest = (cut.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # Contiguous parts of a longer candidate that still have two words or more.
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), s -> array_join(slice(words, s, m), ' '))))")
    longer = (candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longest")))
    apart = lowest.join(longer, ["lang", "phrase"], "left").where(f"longest IS NULL OR 100 * longest < {inside_percent} * a")

    # The best of each of many parts of a language first, so that no task ranks all its candidates.
    order, part = (F.desc("score"), F.desc("a"), F.col("phrase")), F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    best = apart.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
