"""Approximate nearest neighbours by cross-polytope hashing and exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TABLES = 12
#: Vectors that a query visits per table: this many times the 0.7th power of their number, and at least so many.
VISITED, LEAST_VISITED = 0.8, 40
#: Cells per table: this many times the 0.3rd power of the number of vectors, so that a query visits a few of them at any size.
CELLS = 10
#: The longest vector of a range is at most so many times as long as its shortest.
LENGTH_STEP = 1.1
#: Queries whose cells are chosen at a time.
PROBED_QUERIES = 200
#: Vectors and queries of one cell that are compared in one task.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 4_000
#: Scores held at a time.
BLOCK_SCORES = 1 << 20


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; the width is a power of two."""
    width, half = x.shape[1], 1
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


def rotated(x: np.ndarray, *seed: int) -> np.ndarray:
    """A pseudo-random rotation: three rounds of random signs and Hadamard transform."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, x.shape[1]))
    for row in signs:
        x = hadamard(x * row)
    return x


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, as wide as a power of two."""
    width = 1 << (vectors.shape[1] - 1).bit_length()
    return np.pad(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, width - vectors.shape[1])))


@dataclass(frozen=True)
class LengthRange:
    """Vectors of similar length with tables of their own, whose cells are numbered from ``start``."""

    length: int
    n: int
    start: int
    axes: tuple[int, ...]  # signed axes that each of a table's rotations tells apart

    @property
    def cells(self) -> int:
        return int(np.prod(self.axes))

    def signed_axes(self, unit: np.ndarray, table: int) -> list[np.ndarray]:
        """How near each vector is to every signed axis of a table's rotations."""
        turned = (rotated(unit, table, k)[:, : n // 2] for k, n in enumerate(self.axes))
        return [np.concatenate([-x, x], axis=1) for x in turned]


def ranges_of(sizes: list[tuple[int, int]], width: int, tables: int) -> list[LengthRange]:
    """Ranges from their lengths and numbers of vectors: the more vectors, the finer the cells.

    A table's first rotation tells apart up to all signed axes; a second one
    splits their cells further.
    """
    found, start = [], 0
    for length, n in sorted(sizes):
        cells = 1 << int(np.log2(CELLS * n**0.3))
        first = min(cells, 2 * width)
        second = min(cells // first, 2 * width)
        found.append(LengthRange(length, n, start, (first, second) if second > 1 else (first,)))
        start += tables * found[-1].cells
    return found


def cells_of_vectors(vectors: np.ndarray, lengths: np.ndarray, ranges: list[LengthRange], tables: int) -> np.ndarray:
    """Each vector's cell in every table of its range."""
    unit = directions(vectors)
    cells = np.empty((len(unit), tables), dtype=np.int32)
    for part in ranges:
        held = np.flatnonzero(lengths == part.length)
        for table in range(tables if len(held) else 0):
            nearest = [x.argmax(axis=1) for x in part.signed_axes(unit[held], table)]
            cells[held, table] = part.start + table * part.cells + np.ravel_multi_index(nearest, part.axes)
    return cells


def cells_of_queries(queries: np.ndarray, held: np.ndarray, ranges: list[LengthRange], tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Query numbers and the cells they visit; ``held`` has the vectors per cell."""
    unit = directions(queries)
    rows, cells = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for part in ranges:
        enough = max(LEAST_VISITED, VISITED * part.n**0.7)
        for table in range(tables):
            first, *second = part.signed_axes(unit, table)
            near = (first[:, :, None] + second[0][:, None, :]).reshape(len(unit), -1) if second else first
            nearest = part.start + table * part.cells + np.argsort(-near, axis=1, kind="stable")
            here = held[nearest]
            row, nth = np.nonzero((np.cumsum(here, axis=1) - here < enough) & (here > 0))
            rows.append(row)
            cells.append(nearest[row, nth])
    return np.concatenate(rows), np.concatenate(cells)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def best_in_cell(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best of a cell's vectors by exact inner product, ties to the smaller id."""
    ids, order = vectors["vec_id"].to_numpy(), np.argsort(vectors["vec_id"].to_numpy(), kind="stable")
    ids, x = ids[order], matrix(vectors["vector"])[order]
    _, same = np.unique(x, axis=0, return_inverse=True)
    by_vector = np.argsort(same, kind="stable")
    nth = np.arange(len(x)) - np.searchsorted(same[by_vector], same[by_vector])
    kept = np.sort(by_vector[nth <= k])  # more copies of a vector can't be among the best
    ids, x = ids[kept], x[kept]
    own, q = queries["query_id"].to_numpy(), matrix(queries["vector"])
    found = []
    step = max(1, BLOCK_SCORES // len(x))
    for start in range(0, len(q), step):
        part, part_ids = q[start : start + step], own[start : start + step]
        scores = part @ x.T
        scores[part_ids[:, None] == ids] = -np.inf
        cut = np.partition(scores, -k, axis=1)[:, -k] if len(x) > k else np.full(len(part), -np.inf)
        near = scores >= (cut - 1e-9 * (1 + np.abs(cut)))[:, None] if len(x) > k else np.isfinite(scores)
        row, column = np.nonzero(near & np.isfinite(scores))
        exact = (part[row] * x[column]).sum(axis=1)  # the same for equal vectors, unlike a matrix product
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(pa.table({"query_id": part_ids[row[first]], "vec_id": ids[column[first]], "score": exact[first]}))
    return pa.concat_tables(found)


def cell_sizes(indexed: DataFrame) -> dict[int, int]:
    """Rows per cell; there are far fewer cells than vectors."""
    return dict(indexed.select(F.explode("cells").alias("cell")).groupBy("cell").count().toLocalIterator())


def search(queries: DataFrame, vectors: DataFrame, k: int = 20, tables: int = TABLES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest vectors found.

    Both tables have ``vec_id`` and ``embedding``.  Nearness is the inner
    product in double precision; ties go to the smaller id, and a vector of
    the query's own id is left out.  Null and zero vectors, those with null
    or non-finite components, and those of another length than most take no
    part.  An id that repeats counts once, with its best score.

    Vectors are indexed in ranges of similar length, in which the nearest
    ones are those of the nearest directions.  A vector lies in one cell per
    table of its range: the signed axes nearest to its pseudo-random rotations.
    A query visits its nearest cells in every range until they hold enough
    vectors, whose number grows more slowly than the table.  Large cells are
    split into blocks, so no task holds a whole one.
    """
    spark = vectors.sparkSession
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def valid(df: DataFrame) -> DataFrame:
        return df.where(usable).select("vec_id", F.col("embedding").alias("vector"), F.sqrt(size).alias("norm")).where("norm > 0")

    rows, asked = valid(vectors), valid(queries)
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max("norm").alias("longest"))
    common = widths.orderBy(F.desc("n"), F.desc("width")).first()
    result = "query_id long, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = (df.where(F.size("vector") == common.width) for df in (rows, asked))
    length = F.floor((F.log(F.lit(common.longest)) - F.log("norm")) / float(np.log(LENGTH_STEP)))
    rows, asked = rows.select("vec_id", "vector", length.alias("length")), asked.select("vec_id", "vector")
    sizes = [(row.length, row["count"]) for row in rows.groupBy("length").count().collect()]
    ranges = ranges_of(sizes, directions(np.ones((1, common.width))).shape[1], tables)

    def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = cells_of_vectors(matrix(batch.column(1)), batch.column(2).to_numpy(), ranges, tables)
            yield with_cells(batch, cells.ravel(), np.arange(len(batch) + 1) * tables)

    def with_cells(batch: pa.RecordBatch, cells: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cells, pa.int32()))
        return pa.RecordBatch.from_arrays([*batch.columns[:2], lists], ["vec_id", "vector", "cells"])

    kind = rows.schema["vector"].dataType.simpleString()
    indexed = rows.mapInArrow(cells_of, f"vec_id long, vector {kind}, cells array<int>")
    held = cell_sizes(indexed)
    filled = np.zeros(ranges[-1].start + tables * ranges[-1].cells, dtype=np.int64)
    filled[list(held)] = list(held.values())

    def probes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PROBED_QUERIES):
                part = batch.slice(start, PROBED_QUERIES)
                row, cell = cells_of_queries(matrix(part.column(1)), filled, ranges, tables)
                order = np.argsort(row, kind="stable")
                yield with_cells(part, cell[order], np.searchsorted(row[order], np.arange(len(part) + 1)))

    asking = asked.mapInArrow(probes_of, f"vec_id long, vector {asked.schema['vector'].dataType.simpleString()}, cells array<int>")
    asked_in = cell_sizes(asking)
    splits = [(cell, -(-held[cell] // BLOCK_VECTORS), -(-n // BLOCK_QUERIES)) for cell, n in asked_in.items()]
    blocks = F.broadcast(spark.createDataFrame(splits, "cell int, vector_blocks long, query_blocks long"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every block of the other side that its own block meets."""
        return (
            df.select("vec_id", "vector", F.explode("cells").alias("cell"))
            .join(blocks, "cell")
            .withColumn(own, F.pmod(F.xxhash64("vec_id"), f"{own}s"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
            .select("cell", "vector_block", "query_block", "vec_id", "vector")
        )

    key = ("cell", "vector_block", "query_block")
    near = (
        dealt(asking, "query_block", "vector_block")
        .withColumnRenamed("vec_id", "query_id")
        .groupBy(*key)
        .cogroup(dealt(indexed, "vector_block", "query_block").groupBy(*key))
        .applyInArrow(lambda q, v: best_in_cell(q, v, k) if len(q) and len(v) else pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}), result)
    )
    once = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
