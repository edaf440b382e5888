"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (sign flips and Hadamard transforms, three times) turns each vector; its cell is
the signed axis that it then lies nearest to.  Several rotations give several tables of cells.  A query
looks into the cells of the axes that it lies near to itself, best first over all tables, and is compared
exactly with every vector there.

Cells get finer as the vectors get more: by counting fewer or all axes of the first rotation, and then the axes
of further ones too.  So a query meets a bounded number of vectors, except where many lie close together.

Cells tell directions only, but the largest inner product depends on lengths too.  So vectors are split into
bands of similar length, and a query looks into the nearest cells of every band.  Equal vectors are searched
as one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedside.llm.common import checkpointed, read

ROWS_AT_ONCE = 512
#: How many times as long as its shortest vector the longest one of a band may be.
BAND_RATIO = 1.2
#: Vectors, or queries, of one cell that a task compares at once; fuller cells are dealt to several tasks.
CROWD = 20_000


def rotated(vectors: np.ndarray, number: int) -> np.ndarray:
    """Vectors, filled up to a power of two, after one of the pseudo-random rotations."""
    width = 1 << (vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng(number).choice(np.array([-1, 1], np.float32), (3, width))
    x = np.zeros((len(vectors), width), np.float32)
    x[:, : vectors.shape[1]] = vectors
    for flips in signs:
        x, half = x * flips, 1
        while half < width:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
            half *= 2
    return x


def signed_axes(turned: np.ndarray, bits: int) -> np.ndarray:
    """Nearness to the first 2**bits signed axes."""
    kept = turned[:, : 1 << bits - 1]
    return np.concatenate([kept, -kept], axis=1)


@dataclass(frozen=True)
class Band:
    """Cells of the vectors of one size and similar length, numbered from ``first``.

    ``levels`` has the bits of a cell's number that each rotation of a table gives.
    """

    first: int
    tables: int
    levels: tuple[int, ...]
    probes: int

    @classmethod
    def of(cls, first: int, vectors: int, size: int, tables: int, probes: int, cell: int) -> Band:
        """Cells of about 2 * sqrt(vectors), but never more than ``cell``; up to ``cell`` vectors fill just one."""
        if vectors <= cell:
            return cls(first, 1, (), 1)
        bits = max(1, round(math.log2(vectors / min(cell, 2 * math.sqrt(vectors)))))
        most = 1 + (size - 1).bit_length()
        levels = tuple(min(most, bits - done) for done in range(0, bits, most))
        return cls(first, tables, levels, min(probes, max(1, (tables << bits) // 4)))

    @property
    def cells(self) -> int:
        return self.tables << sum(self.levels)

    def held(self, turn: Callable[[int, int], np.ndarray], rows: int) -> np.ndarray:
        """One cell per table for each vector."""
        found = np.zeros((rows, self.tables), np.int64) + np.arange(self.tables)
        for table in range(self.tables):
            for level, bits in enumerate(self.levels):
                found[:, table] = found[:, table] << bits | signed_axes(turn(table, level), bits).argmax(1)
        return self.first + found

    def asked(self, turn: Callable[[int, int], np.ndarray], rows: int) -> np.ndarray:
        """The cells nearest to each query over all tables, by how far their axes are from its nearest ones."""
        tables = []
        for table in range(self.tables):
            best = np.zeros((rows, 1), np.float32), np.full((rows, 1), table)
            for level, bits in enumerate(self.levels):
                near = signed_axes(turn(table, level), bits)
                gap = (near.max(1, keepdims=True) - near) ** 2
                cost = (best[0][:, :, None] + gap[:, None]).reshape(rows, -1)
                best = self._least(cost, (best[1][:, :, None] << bits | np.arange(1 << bits)).reshape(rows, -1))
            tables.append(best)
        return self.first + self._least(*(np.concatenate(part, axis=1) for part in zip(*tables)))[1]

    def _least(self, cost: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if cost.shape[1] <= self.probes:
            return cost, cells
        kept = np.argpartition(cost, self.probes - 1, axis=1)[:, : self.probes]
        return np.take_along_axis(cost, kept, 1), np.take_along_axis(cells, kept, 1)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def placed(vectors: DataFrame, bands: dict[tuple[int, int], Band], asked: bool) -> DataFrame:
    """Rows (cell, ids, embedding): where each vector is held, or where each query looks for others of its size."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                sizes, lengths = part.column("size").to_numpy(), part.column("band").to_numpy()
                for (size, length), band in bands.items():
                    rows = np.flatnonzero((sizes == size) & (asked | (lengths == length)))
                    if len(rows):
                        some = part.take(pa.array(rows))
                        matrix = _matrix(some.column("embedding"))
                        turn = cache(lambda table, level: rotated(matrix, table << 8 | level))
                        cells = (band.asked if asked else band.held)(turn, len(rows))
                        ends = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
                        lists = pa.ListArray.from_arrays(ends, cells.ravel())
                        columns = [lists, some.column("ids"), some.column("embedding")]
                        yield pa.RecordBatch.from_arrays(columns, ["cells", "ids", "embedding"])

    found = vectors.mapInArrow(place, "cells array<long>, ids array<long>, embedding array<double>")
    return found.select(F.explode("cells").alias("cell"), "ids", "embedding")


def dealt(held: DataFrame, asking: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``part``: each pair of one cell meets in exactly one part.

    Only cells with more than ``CROWD`` rows have several parts.  They are few: a share of 1 / ``CROWD`` of the rows.
    """
    sides = []
    for rows in (held, asking):
        full = rows.groupBy("cell").count().where(F.col("count") > CROWD).collect()
        sides.append({r["cell"]: math.ceil(r["count"] / CROWD) for r in full})

    def parts(cells: pa.Array, ids: pa.Array, own: int) -> pa.Array:
        firsts = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
        found = []
        for cell, first in zip(cells.to_pylist(), firsts.tolist()):
            mine, others = (sides[side].get(cell, 1) for side in (own, 1 - own))
            chosen = first * 0x9E3779B97F4A7C15 % (1 << 64) >> 32
            pairs = ((chosen % mine, other) for other in range(others))
            found.append([a << 32 | b if own == 0 else b << 32 | a for a, b in pairs])
        return pa.array(found, pa.list_(pa.int64()))

    if not any(sides):
        return held.withColumn("part", F.lit(0).cast("long")), asking.withColumn("part", F.lit(0).cast("long"))

    def deal(rows: DataFrame, own: int) -> DataFrame:
        @F.arrow_udf("array<long>")
        def of(cells: pa.Array, ids: pa.Array) -> pa.Array:
            return parts(cells, ids, own)

        return rows.withColumn("part", F.explode(of("cell", "ids")))

    return deal(held, 0), deal(asking, 1)


def nearest(
    vectors: DataFrame, queries: Column, count: int = 20, tables: int = 8, probes: int = 64, cell: int = 400
) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``count`` largest inner products found for each query.

    ``vectors`` has vec_id and embedding, an array of numbers; ``queries`` says which rows are queries.
    Each query looks into up to ``probes`` cells, of up to about ``cell`` vectors each, of every band of similar
    length.  Vectors without any structure need more probes as the table grows: 64 find 96 % of the nearest
    among 50,000 of 64 components.

    Scores are exact, ties go to the smaller vec_id, and a query never finds its own vec_id.  Vectors that are
    null, zero or hold a component that is null or no finite number take no part.  A query is compared with
    vectors of its own size alone.  An empty table gives an empty result, and other columns play no part.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks"))
    rows = rows.where(usable(F.col("embedding"))).where("vec_id IS NOT NULL")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    # A little is added, so that rounding does not part vectors of length 1.
    band = F.floor(F.log(length * 1.001) / math.log(BAND_RATIO)).cast("long")
    facts = [F.size("embedding").cast("long").alias("size"), band.alias("band")]

    # Of equal vectors, no query needs more than the smallest ids: its own and ``count`` others.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    held = rows.select("vec_id", "embedding", copy.alias("copy")).where(F.col("copy") <= count + 1)
    held = held.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    held = checkpointed(held.select("embedding", "ids", *facts))
    asked = rows.where("asks").groupBy("embedding").agg(F.min("vec_id").alias("asker"))
    asking = asked.select("embedding", F.array("asker").alias("ids"), *facts)

    bands: dict[tuple[int, int], Band] = {}
    first = 0
    for r in held.groupBy("size", "band").agg(F.count("*").alias("vectors")).orderBy("size", "band").collect():
        bands[r["size"], r["band"]] = found = Band.of(first, r["vectors"], r["size"], tables, probes, cell)
        first += found.cells

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(asked) and len(held):
            matrix, ids = _matrix(held["embedding"]), held["ids"].to_pylist()
            firsts = np.array([x[0] for x in ids])
            high = np.sqrt((matrix**2).sum(1).max())
            askers = [x[0] for x in asked["ids"].to_pylist()]
            for start in range(0, len(askers), 64):
                block = _matrix(asked["embedding"].slice(start, 64))
                for asker, query, scores in zip(askers[start:], block, block @ matrix.T):
                    edge = np.partition(scores, -count - 1)[-count - 1] if len(scores) > count + 1 else -np.inf
                    close = np.flatnonzero(scores >= edge - 1e-9 * high * np.sqrt(query @ query))
                    exact = (matrix[close] * query).sum(1)
                    best = np.lexsort((firsts[close], -exact))[: count + 1]
                    out.extend((asker, ids[i], score) for i, score in zip(close[best], exact[best].tolist()))
        columns = list(zip(*out)) or [(), (), ()]
        types = (pa.int64(), pa.list_(pa.int64()), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["asker", "ids", "score"])

    index, searches = dealt(placed(held, bands, False), placed(asking, bands, True))
    met = searches.groupBy("cell", "part").cogroup(index.groupBy("cell", "part"))
    met = met.applyInArrow(compare, "asker long, ids array<long>, score double").distinct()
    place = F.row_number().over(Window.partitionBy("asker").orderBy(F.desc("score"), F.col("ids")[0]))
    best = met.withColumn("place", place).where(F.col("place") <= count + 1)
    best = best.select("asker", F.explode("ids").alias("vec_id"), (-F.col("score")).alias("far"))
    answers = best.groupBy("asker").agg(F.sort_array(F.collect_list(F.struct("far", "vec_id"))).alias("found"))

    found = rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    found = found.join(asked.join(answers, "asker"), "embedding")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    found = found.select("query_id", F.posexplode(others).alias("rank", "one"))
    return found.select("query_id", (F.col("rank") + 1).alias("rank"), "one.vec_id", (-F.col("one.far")).alias("score"))


def run_nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by vec_id."""
    return nearest(read(spark, source, "embeddings"), F.col("vec_id") % 20 == 0)
