"""Approximate nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut into two halves and each half is quantised by centroids of
its own, so a few centroids give a fine grid of cells. For a query the cells
are visited in order of summed distance to both halves' centroids, found with a
heap, until they hold enough entries. Those are ranked by their exact cosine.

Neighbouring cells are stored together in blocks. A query is sent once to each
block, with the list of cells it visits there, rather than once to every cell.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.llm.common import durable

# The centroids are fitted on at most this many vectors; every vector is indexed.
SAMPLE = 20_000
CELL_ENTRIES = 16
MOST_CENTROIDS = 1024
# Entries that a task compares at once: those of neighbouring cells, or a part of a larger cell.
BLOCK = 20_000
# More than two ways of summing a cosine in double precision can differ.
ROUNDING = 1e-9


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points * points).sum(axis=1)[:, None] - 2 * points @ centroids.T
            + (centroids * centroids).sum(axis=1))


def fit_centroids(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """K-means centroids from evenly spread starting points; the result depends on the points only."""
    points = np.unique(points, axis=0)
    count = min(count, len(points))
    centroids = points[np.linspace(0, len(points) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def cells_in_order(first: np.ndarray, second: np.ndarray, entries: np.ndarray, wanted: int) -> list[int]:
    """Non-empty cells by rising ``first[i] + second[j]`` until they hold ``wanted`` entries.

    A pair enters the heap after its left or upper neighbour, so only the
    border of the visited area is ever held.
    """
    rows, columns = np.argsort(first), np.argsort(second)
    heap, seen, chosen, held = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(second) + int(columns[j])
        if entries[cell]:
            chosen.append(cell)
            held += int(entries[cell])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (first[rows[a]] + second[columns[b]], a, b))
    return chosen


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def _compare(queries: pa.Table, entries: pa.Table, keep: int) -> pa.Table:
    """For every query of a block, the ``keep`` nearest entries in the cells it visits, with their exact cosines.

    Of entries with equal cosines those with the smallest ids are kept.
    """
    asked, points = unit_rows(_matrix(queries["vector"])), unit_rows(_matrix(entries["vector"]))
    keep = min(keep, len(points))
    least_ids = np.array([ids[0] for ids in entries["ids"].to_pylist()], np.int64)
    cells = entries["cell"].to_numpy()
    query_ids, places, scores = [], [], []
    for start in range(0, len(asked) if keep else 0, 256):
        rough = asked[start:start + 256] @ points.T
        visited = queries["cells"].slice(start, 256).to_pylist()
        for number, (row, own) in enumerate(zip(rough, visited), start):
            row = np.where(np.isin(cells, own), row, -np.inf)
            bound = -np.partition(-row, keep - 1)[keep - 1]
            # The product's rounding depends on its neighbours, so near ties are weighed again in one fixed order.
            near = np.flatnonzero((row >= bound - ROUNDING) & (row > -np.inf))
            exact = (asked[number] * points[near]).sum(axis=1)
            best = np.lexsort((least_ids[near], -exact))[:keep]
            query_ids.append(np.full(len(best), number))
            places.append(near[best])
            scores.append(exact[best])
    if not query_ids:
        return pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64()),
                         "ids": pa.array([], pa.list_(pa.int64()))})
    return pa.table({"query": queries["query"].take(pa.array(np.concatenate(query_ids))),
                     "score": np.concatenate(scores),
                     "ids": entries["ids"].cast(pa.list_(pa.int64())).take(pa.array(np.concatenate(places)))})


def nearest_vectors(table: DataFrame, query_every: int = 50, neighbours: int = 5, share: float = 0.5,
                    least: int = 4000, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest other vectors of every query by cosine.

    Queries are the rows whose id ``query_every`` divides. Equal scores are
    ranked by id. Vectors that are null, zero or of another length than most,
    or that hold null or non-finite components, take no part, nor do rows
    without an id. Of equal vectors only the smallest ids can be answers, so
    one entry stands for all of them, however many there are. If there are
    fewer than ``least`` vectors in all, every one is compared.

    Cells are visited until they hold ``share`` of the vectors and ``least``
    at any rate. Half of them finds over nine in ten neighbours even among
    vectors that are mostly noise; well separated ones need far fewer.
    """
    vector, number = F.col("vector"), F.col("id")
    usable = table.select(F.col(id_column).cast("bigint").alias("id"),
                          F.col(vector_column).cast("array<double>").alias("vector")).where(
        number.isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
        & F.exists("vector", lambda x: x != 0))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if sizes is None:
        return table.sparkSession.createDataFrame([], schema)
    usable = usable.where(F.size("vector") == sizes["size"]).distinct()
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = durable(usable.withColumn("place", place).where(F.col("place") <= neighbours + 1)
                      .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    total = entries.count()
    wanted = max(least, math.ceil(share * total))
    sampled = min(1.0, SAMPLE / total)
    sample = unit_rows(np.array([r[0] for r in entries.where(
        F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < sampled * (1 << 20)).select("vector").limit(2 * SAMPLE).collect()]
        or [r[0] for r in entries.select("vector").limit(1).collect()]))
    half = max(1, sample.shape[1] // 2)
    count = max(1, min(MOST_CENTROIDS, round(math.sqrt(total / CELL_ENTRIES))))
    left, right = fit_centroids(sample[:, :half], count), fit_centroids(sample[:, half:], count)

    @F.arrow_udf("int")
    def cell_of(vectors: pa.Array) -> pa.Array:
        points = unit_rows(_matrix(vectors))
        return pa.array(squared_distances(points[:, :half], left).argmin(axis=1) * len(right)
                        + squared_distances(points[:, half:], right).argmin(axis=1), pa.int32())

    indexed = durable(entries.withColumn("cell", cell_of("vector")))
    # At most MOST_CENTROIDS squared counts.
    held = np.zeros(len(left) * len(right), np.int64)
    for cell, size in indexed.groupBy("cell").count().collect():
        held[cell] = size

    # Cells in order of their numbers fill one block after the other; a cell that alone exceeds one is dealt into parts.
    block_of = (np.cumsum(held) - held) // BLOCK
    parts = np.maximum(1, -(-np.bincount(block_of, held).astype(np.int64) // (2 * BLOCK)))

    @F.arrow_udf("struct<block: int, part: int>")
    def stored_in(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        blocks = block_of[cells.to_numpy()]
        return pa.StructArray.from_arrays([pa.array(blocks, pa.int32()), pa.array(
            hashes.to_numpy() % parts[blocks], pa.int32())], ["block", "part"])

    @F.arrow_udf("array<struct<block: int, part: int, cells: array<int>>>")
    def visited(vectors: pa.Array) -> pa.Array:
        points = unit_rows(_matrix(vectors))
        first, second = squared_distances(points[:, :half], left), squared_distances(points[:, half:], right)
        found = []
        for x, y in zip(first, second):
            cells = np.sort(cells_in_order(x, y, held, wanted))
            starts = np.flatnonzero(np.diff(block_of[cells], prepend=-1))
            found.append([{"block": int(block_of[own[0]]), "part": part, "cells": own}
                          for own in np.split(cells, starts[1:]) for part in range(parts[block_of[own[0]]])])
        return pa.array(found, pa.list_(pa.struct([("block", pa.int32()), ("part", pa.int32()),
                                                   ("cells", pa.list_(pa.int32()))])))

    asked = usable.where(number % query_every == 0)
    searches = asked.groupBy("vector").agg(F.min("id").alias("query"))
    sent = searches.select("query", "vector", F.explode(visited("vector")).alias("to")).select(
        "query", "vector", "to.*")
    blocks = indexed.withColumn("at", stored_in("cell", F.xxhash64("vector"))).select(
        "vector", "ids", "cell", "at.*")
    near = sent.groupBy("block", "part").cogroup(blocks.groupBy("block", "part")).applyInArrow(
        lambda q, e: _compare(q, e, neighbours + 1), "query bigint, score double, ids array<bigint>")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = (near.select("query", "score", F.explode("ids").alias("vec_id"))
           .withColumn("place", F.row_number().over(best)).where(F.col("place") <= neighbours + 1))
    same = asked.join(searches.withColumnRenamed("vector", "searched"), F.col("vector") == F.col("searched"))
    ranked = Window.partitionBy("query_id").orderBy("place")
    return (same.select(F.col("id").alias("query_id"), "query").join(top, "query").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
