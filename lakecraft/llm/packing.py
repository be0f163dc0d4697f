"""Packing documents into training sequences of a fixed number of tokens.

Rows are packed in groups, each by best fit and then by a local search between underfull
sequences: the emptiest one gives items to others, moves them, swaps them one for one, or one for
two, whenever that makes a fuller sequence fuller still. Each such step increases the sum of squared fills, so the
search ends, and the free space gathers in few sequences, some of which become empty and
disappear. What is left of the groups, their sequences with much free space, is packed again
together.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import cut_lineage, keep_compressed
from .tokenizing import WordEncoder

#: Rows packed together in one task, about.
GROUP_ROWS = 8192
#: A sequence with more than this share of free space is packed again with those of other groups.
LOOSE_SHARE = 1 / 64


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest items first, each into the fullest bin that has room. An oversized item gets its own bin."""
    bins: list[list[int]] = []
    free: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        k = bisect_left(free, (lengths[item], -1))
        if k < len(free):
            room, b = free.pop(k)
            bins[b].append(item)
        else:
            room, b = capacity, len(bins)
            bins.append([item])
        if room > lengths[item]:
            insort(free, (room - lengths[item], b))
    return bins


def _best_exchange(giver: list[int], others: list[tuple[list[int], int]], lengths: list[int]) -> tuple[int, tuple, tuple] | None:
    """The exchange that takes most from ``giver``: which other bin, what it gets, and what it gives back."""
    singles = [((i,), lengths[i]) for i in giver]
    pairs = [((i, j), lengths[i] + lengths[j]) for i, j in combinations(giver, 2)]
    back, owner, size, room = [], [], [], []
    for b, (items, free) in enumerate(others):
        sets = [(), *((i,) for i in items), *combinations(items, 2)]
        back += sets
        owner += [b] * len(sets)
        size += [sum(lengths[i] for i in s) for s in sets]
        room += [free] * len(sets)
    size_, room_, count = np.array(size), np.array(room), np.array([len(s) for s in back])
    best = (0, None)
    for given, total in singles + pairs:
        gain = total - size_
        gain[(gain > room_) | (count + len(given) > 3)] = 0
        k = int(np.argmax(gain)) if len(gain) else 0
        if len(gain) and gain[k] > best[0]:
            best = (int(gain[k]), (owner[k], given, back[k]))
    return best[1]


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty bins by exchanges between underfull ones, as long as the others have room for a whole bin."""
    fill = lambda items: sum(lengths[i] for i in items)
    done = [b for b in bins if fill(b) >= capacity]
    loose = sorted((b for b in bins if fill(b) < capacity), key=fill)
    while len(loose) > 1 and sum(capacity - fill(b) for b in loose[1:]) >= fill(loose[0]):
        giver, others = loose[0], [(b, capacity - fill(b)) for b in loose[1:]]
        while giver and (step := _best_exchange(giver, others, lengths)):
            b, given, back = step
            items, free = others[b]
            items[:] = [i for i in items if i not in back] + list(given)
            giver[:] = [i for i in giver if i not in given] + list(back)
            others[b] = (items, free - sum(lengths[i] for i in given) + sum(lengths[i] for i in back))
        if giver:
            done.append(giver)
        loose = sorted((b for b, _ in others), key=fill)
    return done + loose


def pack(rows: DataFrame, length_col: str = "length", capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each row goes, in as few sequences of ``capacity`` as possible.

    The rows of a sequence follow one another from offset 0 without gaps. A null length counts as
    zero; a row longer than ``capacity`` gets a sequence of its own. Columns named ``sequence_id``
    and ``offset`` are replaced, all others are kept.

    Rows are dealt to groups of about ``GROUP_ROWS`` by their position, whatever their values. A
    level of packing leaves a few loose sequences per group to the next one, which so has
    thousands of times fewer rows, until one group holds the rest or packing again saves no sequence.
    """
    kept = rows.drop("sequence_id", "offset")
    names = [f"c{i}" for i in range(len(kept.columns))]
    left = cut_lineage(kept.toDF(*names))
    length = names[kept.columns.index(length_col)]
    schema = T.StructType([*left.schema.fields, *(T.StructField(n, T.LongType()) for n in ("sequence_id", "offset")), *(T.StructField(n, T.BooleanType()) for n in ("first", "loose"))])

    def packed(level: int):
        def run(key: tuple, table: pa.Table) -> pa.Table:
            table = table.drop_columns(["group"])
            lengths = [x or 0 for x in table.column(length).to_pylist()]
            bins = improve(best_fit(lengths, capacity), lengths, capacity)
            sequence, offset, first, loose = (np.zeros(len(lengths), t) for t in (np.int64, np.int64, bool, bool))
            for number, items in enumerate(bins):
                at = np.cumsum([0, *(lengths[i] for i in items)])
                offset[items], sequence[items] = at[:-1], number
                first[items[0]] = True
                loose[items] = at[-1] < capacity * (1 - LOOSE_SHARE)
            sequence += (level << 56) + (key[0].as_py() << 16)
            for name, values in (("sequence_id", sequence), ("offset", offset), ("first", first), ("loose", loose)):
                table = table.append_column(name, pa.array(values))
            return table
        return run

    finished, count, level, sequences = [], left.count(), 0, float("inf")
    while True:
        groups = -(-count // GROUP_ROWS)
        dealt = left.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(1, groups))))
        placed = cut_lineage(dealt.groupBy("group").applyInArrow(packed(level), schema))
        packed_now, again, loose_now = placed.agg(F.count_if("first"), F.count_if("loose"), F.count_if(F.col("first") & F.col("loose"))).first()
        if groups <= 1 or not again or packed_now >= sequences:
            finished.append(placed)
            break
        finished.append(placed.where("NOT loose"))
        left, count, level, sequences = placed.where("loose").select(*names), again, level + 1, loose_now
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select(*(F.col(n).alias(c) for n, c in zip(names, kept.columns)), "sequence_id", "offset")


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                 end_id: int = 0) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    One row per piece: the id, ``piece`` from 0, ``start`` (ids of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers). Only the first piece of a document may be shorter than
    ``capacity``. A null text counts as empty and so is one piece of one id. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            document, piece, start, ids = [], [], [], []
            for row, encoded in enumerate(encoder.encode(batch.column(1).to_pylist())):
                encoded += end
                n = len(encoded) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    document.append(row)
                    piece.append(k)
                    start.append(a)
                    ids.append(encoded[4 * a:4 * b])
            columns = [batch.column(0).take(pa.array(document, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """The pieces of ``token_pieces``, each with its ids and its place: ``sequence_id`` and ``offset``."""
    rows = token_pieces(docs, tokenizer_path, capacity=capacity).withColumn("row", F.monotonically_increasing_id())
    # The ids are far larger than the rest, so they are kept compressed and join their places last.
    pieces = keep_compressed(rows)
    places = pack(pieces.select("row", "length"), capacity=capacity).drop("length")
    return pieces.join(places.hint("shuffle_hash"), "row").drop("row")


def documents_packed(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where the ``documents`` table goes in sequences of 2048 tokens, with a checksum of each piece's ids.

    ``tokenizers`` is the folder of vocabulary files; by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/byte_bpe_50k.tiktoken")
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
