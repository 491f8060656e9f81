"""Approximate nearest neighbours by largest inner product, with an inverted multi-index.

Each half of a vector is quantised by a codebook of its own, so every vector lies in the cell
of a pair of centroids. A query walks the pairs with a heap, best summed score first, until
the cells passed hold a given share of all vectors; the vectors in those cells are then
ranked by their exact inner product.

Vectors lie in shards of bounded size in the order of their cells, and a crowded cell is
spread over several. A shard is one task: it holds its vectors and streams the queries that
visit one of its cells, so queries are only sent where they look and no vector is copied.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text_hashing import mixed
from ticketlens.sources.storage import stored

#: The vectors that a shard holds on average, and the queries that it answers at once.
VECTORS, QUERIES = 16_384, 512


def codebook(points: np.ndarray, size: int, passes: int = 10, seed: int = 7) -> np.ndarray:
    """Centroids of ``points`` by k-means; at most one for each point."""
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(passes):
        own = nearest_centroid(points, centroids)
        counts = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids ** 2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def cells_to_visit(left: np.ndarray, right: np.ndarray, counts: np.ndarray, wanted: float) -> list[int]:
    """Cells by falling ``left[i] + right[j]``, until they hold ``wanted`` vectors.

    ``left`` and ``right`` score a query's halves against the centroids; cell (i, j) has the
    number ``i * len(right) + j`` and holds ``counts[i, j]`` vectors. Of the pairs not yet
    passed, the heap only holds the best one for each ``i`` that can come next.
    """
    rows, columns = np.argsort(-left, kind="stable").tolist(), np.argsort(-right, kind="stable").tolist()
    a, b, held = left[rows].tolist(), right[columns].tolist(), counts[rows][:, columns].tolist()
    heap, cells, n = [(-a[0] - b[0], 0, 0)], [], 0
    while heap and n < wanted:
        _, i, j = heapq.heappop(heap)
        if held[i][j]:
            cells.append(rows[i] * len(columns) + columns[j])
            n += held[i][j]
        if j + 1 < len(columns):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
    return cells


class Shard:
    """Some of the vectors, sorted by cell, so that a query is multiplied with its own cells only."""

    def __init__(self, ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(cells, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.cells, starts = np.unique(cells[order], return_index=True)
        self.bounds = np.append(starts, len(cells))

    def scores(self, queries: np.ndarray, visits: list[np.ndarray]) -> np.ndarray:
        """Inner products of queries and vectors; minus infinity where a query doesn't visit the vector's cell."""
        visited = np.stack([np.isin(self.cells, own, assume_unique=True) for own in visits], axis=1)
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        for who, start, end in zip(visited, self.bounds[:-1], self.bounds[1:], strict=True):
            who = np.flatnonzero(who)
            scores[who, start:end] = queries[who] @ self.vectors[start:end].T
        return scores

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, visits: list[np.ndarray], k: int) -> pd.DataFrame:
        """Each query's ``k`` best vectors here, other than itself, ties to smaller ids."""
        found = []
        for query_id, query, score in zip(query_ids, queries, self.scores(queries, visits), strict=True):
            score[self.ids == query_id] = -np.inf
            near = np.flatnonzero(score > -np.inf)
            if len(near) > k:  # equal vectors must score alike, which matrix products do not promise: keep near ties
                least = np.partition(score, len(score) - k)[len(score) - k]
                near = near[score[near] >= least - 1e-9 * (1 + abs(least))]
            exact = (self.vectors[near] * query).sum(axis=1)
            best = np.lexsort((self.ids[near], -exact))[:k]
            found.append((np.full(len(best), query_id), self.ids[near][best], exact[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, centroids: int = 64, share: float = 0.5,
                    sample: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each row that ``is_query`` marks.

    ``vectors`` has vec_id and embedding; more columns may serve ``is_query`` and are else
    ignored. score is the inner product in double precision; a query is not its own
    neighbour, ties go to the smaller vec_id, and rank starts at 1. The codebooks, of
    ``centroids`` entries for each half, are fitted on at most ``sample`` rows drawn by a
    hash; every row is indexed. ``share`` of the vectors are compared with a query: more
    find more of the true neighbours. Rows without vec_id, and vectors that are null, empty,
    zero, of another length than most of the sample, or hold null or non-finite components,
    take no part. Rows that share a vec_id count once, with the least embedding. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query"))
            .where(usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("is_query").alias("is_query")))
    rows = stored(rows, "vectors")
    drawn = [np.asarray(r[0]) for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()]
    if not drawn:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = int(np.bincount([len(d) for d in drawn]).argmax())
    points, half = np.stack([d for d in drawn if len(d) == size]), size // 2
    left, right = codebook(points[:, :half], centroids), codebook(points[:, half:], centroids)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.stack(batch["embedding"])
            yield batch.assign(cell=nearest_centroid(own[:, :half], left) * len(right) + nearest_centroid(own[:, half:], right))

    indexed = stored(rows.where(F.size("embedding") == size).mapInPandas(
        placed, "vec_id long, embedding array<double>, is_query boolean, cell int"), "indexed_vectors")
    counts = np.zeros(len(left) * len(right), dtype=np.int64)
    for cell, n in indexed.groupBy("cell").count().collect():  # at most centroids squared
        counts[cell] = n
    total, shards, ends = int(counts.sum()), math.ceil(counts.sum() / VECTORS), np.cumsum(counts)
    first, last = (ends - counts) // VECTORS, np.maximum(ends - 1, 0) // VECTORS  # shards that hold a cell
    grid = counts.reshape(len(left), len(right))

    def visits(vector: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(shard, cells to visit there) for a query."""
        own = np.sort(cells_to_visit(left @ vector[:half], right @ vector[half:], grid, max(share * total, k + 1)))
        starts = np.searchsorted(last[own], np.arange(shards), "left")
        stops = np.searchsorted(first[own], np.arange(shards), "right")
        return ((shard, own[starts[shard]:stops[shard]]) for shard in np.flatnonzero(starts < stops))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every vector once with its shard, and every query once for each shard that it visits."""
        for batch in batches:
            cell, spread = batch["cell"].to_numpy(), mixed(batch["vec_id"].to_numpy().astype(np.uint64))
            place = (ends - counts)[cell] + (spread % counts[cell].astype(np.uint64)).astype(np.int64)
            yield pd.DataFrame({"shard": place // VECTORS, "asks": False, "vec_id": batch["vec_id"],
                                "embedding": batch["embedding"], "cells": list(cell[:, None])})
            for vec_id, vector in batch.loc[batch["is_query"], ["vec_id", "embedding"]].itertuples(index=False):
                yield pd.DataFrame([(shard, True, vec_id, vector, cells) for shard, cells in visits(vector)],
                                   columns=["shard", "asks", "vec_id", "embedding", "cells"])

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The nearest vectors of one shard, whose vectors come before its queries."""
        held, shard = [], None
        for batch in batches:
            asked = batch[batch["asks"]]
            if shard is None:
                held.append(batch[~batch["asks"]])
            if len(asked) and shard is None:
                vectors = pd.concat(held)
                if not len(vectors):
                    return
                shard = Shard(vectors["vec_id"].to_numpy(), np.concatenate(list(vectors["cells"])), np.stack(vectors["embedding"]))
            for at in range(0, len(asked), QUERIES):
                some = asked[at:at + QUERIES]
                yield shard.nearest(some["vec_id"].to_numpy(), np.stack(some["embedding"]), list(some["cells"]), k)

    near = (indexed.mapInPandas(dealt, "shard int, asks boolean, vec_id long, embedding array<double>, cells array<int>")
            .repartitionById(shards, "shard").sortWithinPartitions("asks")
            .mapInPandas(searched, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
