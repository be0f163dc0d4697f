"""Near-duplicate texts by 64-bit SimHash fingerprints and anchor points of a covering code.

A fingerprint summarises the word shingles of a text; texts whose fingerprints differ in few bits
are near-duplicates. To find all such pairs without comparing everything with everything, the 64
bits are split into three bands. Two fingerprints that differ in at most ``d`` bits differ in at
most ``d // 3`` bits of some band. In each band the codewords of a covering code are the anchor
points: every band value lies within distance one of exactly one anchor, its home. A fingerprint
is filed at its home, and is also sent to each anchor that is the home of some value within
``d // 3`` bits (all of them lie within the covering radius plus that threshold). Comparing at
each anchor the filed fingerprints with the visiting ones therefore loses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components, spanning_links
from .storage import cut_lineage

SHINGLE_SEED = 42
#: First bit and width of each band of a fingerprint.
BANDS = ((0, 22), (22, 21), (43, 21))
#: Bits of a band that the covering code (a perfect Hamming code) spans; the others are kept as they are.
CODE_BITS = 15
#: Shingle hashes whose bits are counted at once, and pairs compared at once.
HASH_BLOCK, PAIR_BLOCK = 1 << 16, 1 << 21


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: bit ``i`` is 1 if it is set in over half of the shingle hashes.

    A-Z are lower-cased and ASCII white space separates words. A text with fewer words than a
    shingle is one shingle; a text without words (or null) has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    counts, left = np.zeros(64, np.int64), n
    while left:
        block = np.fromiter(hashes, np.uint64, min(left, HASH_BLOCK))
        counts += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        left -= len(block)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id and ``fingerprint`` as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            marks = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)], ["id", "fingerprint"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").cast("binary").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("fingerprint", T.LongType())])
    return rows.mapInArrow(run, schema)


def _homes() -> np.ndarray:
    """The codeword next to each value of ``CODE_BITS`` bits: the bit that its syndrome names is flipped."""
    values = np.arange(1 << CODE_BITS, dtype=np.int64)
    syndrome = np.zeros_like(values)
    for bit in range(CODE_BITS):
        syndrome ^= (values >> bit & 1) * (bit + 1)
    return values ^ np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)


def anchors(marks: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each band: anchor keys, the positions in ``marks`` sent there, and whether it is their home."""
    homes, low = _homes(), (1 << CODE_BITS) - 1
    for band, (start, width) in enumerate(BANDS):
        value = (marks >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
        to_home = lambda v: v & ~low | homes[v & low]
        flips = [sum(1 << b for b in bits) for k in range(max_distance // len(BANDS) + 1) for bits in combinations(range(width), k)]
        reach = np.sort(to_home(value[:, None] ^ np.array(flips, np.int64)), axis=1)
        first = np.ones(reach.shape, bool)
        first[:, 1:] = reach[:, 1:] != reach[:, :-1]
        row, column = np.nonzero(first)
        for key, who, home in ((to_home(value), np.arange(len(marks)), True), (reach[row, column], row, False)):
            yield key << 2 | band, who, np.full(len(who), home)


def _linked(marks: np.ndarray, keys: np.ndarray, home: np.ndarray, max_distance: int) -> np.ndarray:
    """Links that connect what lies within ``max_distance`` bits at the same anchor.

    Rows come sorted by anchor, at each anchor the filed ones first. A dense group yields about one
    link per visitor instead of all pairs.
    """
    filed, visiting = np.flatnonzero(home), np.flatnonzero(~home)
    start = np.searchsorted(keys[filed], keys[visiting], "left")
    count = np.searchsorted(keys[filed], keys[visiting], "right") - start
    ends = np.cumsum(count)
    found = [np.empty((0, 2), np.uint64)]
    begin = 0
    while begin < len(visiting):
        done = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, done + PAIR_BLOCK, "right")))
        sizes = count[begin:stop]
        who = np.repeat(np.arange(begin, stop), sizes)
        other = np.arange(len(who)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[who]
        a, b = marks[visiting[who]], marks[filed[other]]
        near = (a != b) & (np.bitwise_count(a ^ b) <= max_distance)
        found.append(spanning_links(a[near], b[near]))
        begin = stop
    return np.unique(np.concatenate(found), axis=0)


def near_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links between distinct fingerprints that connect every pair within ``max_distance`` bits."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(0).to_numpy().view(np.uint64)
            for key, who, home in anchors(marks, max_distance):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(home), pa.array(marks[who].view(np.int64))], ["anchor", "home", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # what is filed at the last anchor so far, whose visitors may come in later batches
        for batch in filter(len, batches):
            rows = [batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy()]
            if held is not None:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            keys, home, marks = rows
            links = _linked(marks.view(np.uint64), keys, home, max_distance).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0].copy()), pa.array(links[:, 1].copy())], ["a", "b"])
            last = home & (keys == keys[-1])
            held = [column[last] for column in rows]

    sent = distinct.mapInArrow(send, "anchor long, home boolean, fingerprint long")
    return (sent.repartition("anchor").sortWithinPartitions("anchor", F.desc("home"))
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked by at most ``max_distance`` differing bits.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached over links, the row's own included.
    Texts without words, empty and null ones included, have fingerprint zero and are linked like
    any other. Repeated rows are repeated in the result. A row with a null id keeps its place in its
    group; ``component_id`` is null only where all ids of a group are. Other columns are ignored.

    Equal fingerprints are merged before anything is compared, so exact copies cost one row per
    task, however many there are. All steps after that handle fingerprints, not texts.
    """
    rows = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = cut_lineage(rows.groupBy("fingerprint").agg(F.min("id").alias("least_id")))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    grouped = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    # Written down, so that the next join is one of two plain shuffles, whose large groups can be split.
    grouped = cut_lineage(grouped)
    least = cut_lineage(grouped.groupBy("root").agg(F.min("least_id").alias("component_id")))
    groups = cut_lineage(grouped.join(least, "root").select("fingerprint", "component_id"))
    return rows.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_near_duplicates(spark, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: four-word shingles, up to four differing bits."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
