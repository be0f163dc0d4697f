"""Compression of vectors to short codes: the numbers of their nearest codebook entries, part by part.

Codebooks come from Lloyd's algorithm on whole numbers, so results are exact and do not depend on how rows are dealt.
Tasks arrange their rows in cover trees once. Every round then reads the trees, in which most vectors are assigned
by subtree, and only counts and sums per entry are gathered.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .cover_tree import CoverTree
from .storage import cut_lineage, keep_compressed

#: Vectors of one set of trees.
BLOCK_ROWS = 2048
#: Components beyond this size count as this large, so that squared distances and sums fit 64 bits.
LARGEST = 1 << 26


def whole(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Scaled and rounded-down components of lists of equal length, as parts x vectors x components."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), parts, -1)
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64).transpose(1, 0, 2)


def _finite(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def compress_vectors(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as parts x entries x components.

    The first result has the id, the label, ``code`` (two hexadecimal digits per part) and ``error`` (squared distance to the
    entries). A component ``x`` counts as ``floor(scale * x)``. Codebooks start from the vectors with the smallest ids (null ids last, of equal
    ids the smaller vector first) and are improved in ``rounds`` rounds: each entry becomes the rounded-down mean of the
    vectors that are nearest to it; of equally near entries the first counts, and an unused entry stays.

    Left out are vectors that are null or empty, hold a null or a number that is not finite, or are not as long as most
    others (of equally frequent lengths the smallest counts). Repeated rows count each time. Fewer vectors than ``entries`` give smaller
    codebooks. Other columns are ignored. The common length must be a multiple of ``parts``.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hexadecimal digits per part, so a codebook has 1 to 256 entries")
    named = rows.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"), F.col(f"`{vector_col}`").alias("vector"))
    valid = named.where(_finite(F.col("vector")) & (F.size("vector") > 0))
    usual = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual.length if usual else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    kept = valid.where(F.size("vector") == length)

    first = kept.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    books = whole(pa.array([row.vector for row in first], pa.list_(pa.float64())), parts, scale) if first else np.empty((parts, 0, length // parts), np.int64)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                some = batch.slice(start, BLOCK_ROWS)
                trees = [CoverTree(part) for part in whole(some.column(1), parts, scale)]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(some)], some.column(0)), pa.array([pickle.dumps(trees)], pa.binary())], ["rows", "trees"])

    row = T.StructType([kept.schema["id"], kept.schema["label"]])
    planted = kept.select(F.struct("id", "label").alias("row"), "vector").mapInArrow(
        plant, T.StructType([T.StructField("rows", T.ArrayType(row)), T.StructField("trees", T.BinaryType())]))
    forest = keep_compressed(planted)

    for _ in range(rounds if first else 0):
        books = _improved(forest, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, trees in zip(batch.column(0), batch.column(1)):
                found, error = zip(*(tree.nearest(book) for tree, book in zip(pickle.loads(trees.as_py()), books)))
                text = np.stack(found, axis=1).astype(np.uint8).tobytes().hex()
                codes = [text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                yield pa.RecordBatch.from_arrays([*block.values.flatten(), pa.array(codes), pa.array(sum(error))], ["id", "label", "code", "error"])

    schema = T.StructType([*row.fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return forest.mapInArrow(encode, schema).toDF(id_col, label_col, "code", "error"), books


def _improved(forest: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one more round. Only a count and a sum per component of an entry reach the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    n, sums = tree.sums(books[part])
                    count[part] += n
                    total[part] += sums
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(np.repeat(count.ravel(), books.shape[2])), pa.array(total.ravel())], ["place", "n", "total"])

    gathered = forest.select("trees").mapInArrow(add, "place long, n long, total long").groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    better = books.ravel().copy()
    for row in gathered.where("n > 0").collect():
        better[row.place] = row.total // row.n
    return better.reshape(books.shape)


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all ``embeddings`` with their errors, the errors summed per label, and a digest of the codebooks."""
    found, books = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    codes = cut_lineage(found)
    by_label = cut_lineage(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
