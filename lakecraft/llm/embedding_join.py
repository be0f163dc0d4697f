"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

A unit vector is rotated into a space of at least ``CODE_BITS`` dimensions and reduced to the signs of its
coordinates. With a stored correction factor, the inner product of such a code and another rotated vector is an unbiased
estimate of the cosine, whose error is known to stay within a bound that shrinks with the code
length. Only pairs whose estimate comes within the bound of the wanted cosine are computed exactly.

Which pairs are estimated at all is decided by slices of the codes: vectors that agree in one slice
meet in a bucket. At a cosine of 0.98 two vectors agree in a 16-bit slice with a chance of about 0.35, so
they miss each other in all 16 slices once in 900 times; closer pairs hardly ever do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components, spanning_links
from .storage import cut_lineage

CODE_BITS, SLICE_BITS = 256, 16
#: Standard deviations that the error bound of an estimate covers.
CONFIDENCE = 5.0
#: Bits to which rotated coordinates are rounded for estimates.
PLANES = 4
#: Rows of a bucket that are compared with as many others in one step, and pairs held at once.
BLOCK_ROWS, PAIRS_AT_ONCE = 2048, 1 << 18
#: Numbers of each side that are multiplied in one step when cosines are computed exactly.
NUMBERS_AT_ONCE = 1 << 22
#: Rows up to which buckets are compared many at a time; most buckets hold only a few.
SMALL_ROWS = 256
#: Most entries of a table of crowded buckets that is sent to every executor; a longer one is joined by shuffling.
BROADCAST_ROWS = 100_000


@cache
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random map to the code's dimensions that keeps lengths and angles."""
    bits = max(CODE_BITS, -(-dimensions // 64) * 64)
    return np.linalg.qr(np.random.default_rng(dimensions).standard_normal((bits, dimensions)))[0].T.astype(np.float32)


class Codes:
    """Codes, correction factors and rounded coordinates of unit vectors."""

    def __init__(self, units: np.ndarray):
        turned = units.astype(np.float32) @ rotation(units.shape[1])
        self.bits = turned.shape[1]
        self.signs = self._packed(turned > 0)
        self.ones = np.bitwise_count(self.signs).sum(axis=1, dtype=np.int64)
        # Inner product of each vector with its own code; dividing by it makes estimates unbiased.
        self.factor = np.abs(turned).sum(axis=1) / np.sqrt(self.bits)
        self.low = turned.min(axis=1)
        self.step = np.maximum((turned.max(axis=1) - self.low) / (2**PLANES - 1), 1e-12)
        level = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = [self._packed(level >> k & 1) for k in range(PLANES)]
        self.total = self.low * self.bits + self.step * level.sum(axis=1, dtype=np.int64)

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits.astype(bool), axis=1, bitorder="little").view(np.uint64)

    def slices(self) -> np.ndarray:
        return self.signs.view(np.uint16)[:, :CODE_BITS // SLICE_BITS]

    def may_reach(self, a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
        """Whether the cosine of vectors ``a[i]`` and ``b[i]`` can be ``cosine`` or more, within the error bound."""
        signs = self.signs[a]
        weighted = sum(np.bitwise_count(signs & plane[b]).sum(axis=1, dtype=np.int64) << k for k, plane in enumerate(self.planes))
        over_ones = self.low[b] * self.ones[a] + self.step[b] * weighted
        factor = self.factor[a]
        estimate = (2 * over_ones - self.total[b]) / np.sqrt(self.bits) / factor
        error = np.sqrt(np.maximum(1 - factor**2, 0) * (1 - cosine**2) / (self.bits - 1)) + self.step[b] / np.sqrt(12)
        return estimate >= cosine - CONFIDENCE * error / factor


def _vectors(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists are equally long and hold no null."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _linked(tables: int | np.ndarray, codes: Codes, units: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs ``a[i], b[i]`` that reach ``cosine`` and agree in no slice before ``tables``, where they were already found."""
    near = codes.may_reach(np.minimum(a, b), np.maximum(a, b), cosine)
    slices = codes.slices()
    near[near] = np.argmax(slices[a[near]] == slices[b[near]], axis=1) == (tables if np.isscalar(tables) else tables[a[near]])
    a, b = a[near], b[near]
    step = max(1, NUMBERS_AT_ONCE // units.shape[1])
    exact = [np.einsum("ij,ij->i", units[a[k:k + step]], units[b[k:k + step]]) >= cosine for k in range(0, len(a), step)]
    exact = np.concatenate([np.zeros(0, bool), *exact])
    return a[exact], b[exact]


def _links_in_tile(table: int, codes: Codes, units: np.ndarray, rows: np.ndarray, others: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of a row and another."""
    per_step = max(1, PAIRS_AT_ONCE // max(1, len(others)))
    for begin in range(0, len(rows), per_step):
        part = rows[begin:begin + per_step]
        a, b = np.repeat(part, len(others)), np.tile(others, len(part))
        yield _linked(table, codes, units, a[a != b], b[a != b], cosine)


def _links_in_tiles(tables: np.ndarray, tiles: np.ndarray, codes: Codes, units: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of two rows of the same tile, each pair once; rows are sorted by tile."""
    row = np.arange(len(tiles))
    ends = np.append(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, len(tiles))
    partners = ends[np.searchsorted(ends, row, side="right")] - row - 1  # rows of the tile that come later
    before = np.cumsum(partners) - partners
    for part in np.split(row, np.flatnonzero(np.diff(before // PAIRS_AT_ONCE)) + 1):
        a = np.repeat(part, partners[part])
        yield _linked(tables, codes, units, a, a + 1 + np.arange(len(a)) - np.repeat(before[part] - before[part[0]], partners[part]), cosine)


def find_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Links between distinct vectors of the same group.

    ``vectors`` has ``node`` (a unique long), ``copies``, ``group`` and ``vector`` (all valid, and equally long within a
    group). Rows of the result are either ``node, links``: so many copies of other vectors were found linked to a node
    (to be summed), or ``node, other``: links that connect all that is linked.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(3).value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                slices = Codes(_units(_vectors(part.column(3)))).slices().astype(np.int32)
                keys = pa.FixedSizeListArray.from_arrays(pa.array(slices.ravel()), slices.shape[1]).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, keys], [*part.schema.names, "slices"])

    kind = vectors.schema["vector"].dataType.simpleString()
    cut_up = cut_lineage(vectors.select("node", "copies", "group", "vector")
                         .mapInArrow(cut, f"node long, copies long, group long, vector {kind}, slices array<int>"))
    met = cut_up.select("*", F.posexplode("slices").alias("slice", "value")).withColumn("bucket", F.xxhash64("group", "slice", "value"))
    crowded = cut_lineage(met.groupBy("bucket").count().where(f"count > {BLOCK_ROWS}")
                          .select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    if crowded.count() <= BROADCAST_ROWS:
        crowded = F.broadcast(crowded)
    # A crowded bucket is split into blocks; every pair of blocks, and each block with itself, is a tile.
    blocks = F.coalesce("blocks", F.lit(1))
    mine = F.pmod(F.xxhash64("node"), blocks).cast("int")
    tiles = (met.join(crowded, "bucket", "left").withColumn("mine", mine)
             .select("bucket", "slice", "node", "copies", "vector", "mine", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("their"))
             .withColumn("tile", F.xxhash64("bucket", F.least("mine", "their"), F.greatest("mine", "their"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report(node: np.ndarray, copies: np.ndarray, found: Iterator[tuple[np.ndarray, np.ndarray]], both_ways: bool) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(node), np.int64)
            for a, b in found:
                np.add.at(sums, a, copies[b])
                if both_ways:
                    np.add.at(sums, b, copies[a])
                links = spanning_links(node[a], node[b])
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0].copy()), pa.array(links[:, 1].copy()), pa.nulls(len(links), pa.int64())], ["node", "other", "links"])
            some = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.nulls(len(some), pa.int64()), pa.array(sums[some])], ["node", "other", "links"])

        def one(tile: pa.Table) -> Iterator[pa.RecordBatch]:
            mine, their = tile["mine"].to_numpy(), tile["their"].to_numpy()
            if mine.min() == mine.max() != their.min():
                return  # the other block of this tile is empty
            units = _units(_vectors(tile["vector"].combine_chunks()))
            left, right = np.flatnonzero(mine == mine.min()), np.flatnonzero(mine == mine.max())
            found = _links_in_tile(tile["slice"][0].as_py(), Codes(units), units, left, right, cosine)
            yield from report(tile["node"].to_numpy(), tile["copies"].to_numpy(), found, len(left) != len(right) or bool((left != right).any()))

        def several(tiles: pa.Table) -> Iterator[pa.RecordBatch]:
            lengths = pc.list_value_length(tiles["vector"]).to_numpy()
            for length in np.unique(lengths):
                part = tiles.filter(pa.array(lengths == length))
                units = _units(_vectors(part["vector"].combine_chunks()))
                found = _links_in_tiles(part["slice"].to_numpy(), part["tile"].to_numpy(), Codes(units), units, cosine)
                yield from report(part["node"].to_numpy(), part["copies"].to_numpy(), found, True)

        def whole(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
            """Compare tiles that are complete; ``starts`` ends with the number of rows."""
            sizes = np.diff(starts)
            across = np.logical_or.reduceat(table["mine"].to_numpy() != table["their"].to_numpy(), starts[:-1])
            small = (sizes <= SMALL_ROWS) & ~across
            yield from several(table.filter(pa.array(np.repeat(small & (sizes > 1), sizes))))
            for k in np.flatnonzero(~small & (sizes > 1)):
                yield from one(table.slice(starts[k], sizes[k]))

        held = None
        for batch in filter(len, batches):
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            tile = table["tile"].to_numpy()
            starts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
            if len(starts) > 1:
                yield from whole(table.slice(0, starts[-1]), starts)
            held = table.slice(starts[-1])
        if held is not None:
            yield from whole(held, np.array([0, len(held)]))

    columns = ["tile", "slice", "node", "copies", "mine", "their", "vector"]
    return tiles.select(columns).repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "node long, other long, links long")


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """Link vectors of equal labels whose cosine, in double precision, is at least ``cosine``.

    One row per row: the id, ``n_links`` (other rows linked directly), ``component_id`` (the smallest id that links lead
    to, the own one included) and ``kept`` (whether that is the own one). Vectors that are null, empty or zero, hold a
    null or a number that is not finite, or have no label or id, are linked with nothing, nor are vectors of different lengths.
    Equal rows are linked like any other two. Other columns are ignored.

    Equal vectors are merged before anything is compared; they count as often as they occur.
    """
    vector, label = F.col("vector"), F.col("label")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = F.coalesce(F.col("id").isNotNull() & label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    named = rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").alias("label"), F.col(f"`{vector_col}`").alias("vector"))
    group = F.xxhash64("label", F.size("vector"))
    # 192 bits of hashes stand for a vector and its label, so that the vectors themselves are not joined.
    keyed = named.select("id", "vector", valid.alias("valid"), group.alias("group"), F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector", "label").alias("k2"))
    keys = ["group", "k1", "k2"]
    distinct = cut_lineage(keyed.where("valid").groupBy(keys).agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    links = cut_lineage(find_links(distinct, cosine))
    counts = links.where("links IS NOT NULL").groupBy("node").agg(F.sum("links").alias("linked"))
    roots = connected_components(links.where("other IS NOT NULL").select("node", "other"))
    merged = (distinct.select(*keys, "node", "copies").join(counts, "node", "left").join(roots, "node", "left")
              .select(*keys, (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("component")))
    found = keyed.where("valid").select("id", *keys).join(merged, keys).select("id", "n_links", F.col("component").alias("component_id"))
    alone = keyed.where("NOT valid").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embeddings_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicates among all ``embeddings`` of equal labels, from a cosine of 0.98."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
