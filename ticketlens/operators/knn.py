"""Exact k-nearest-neighbour classification as a blocked, pruned Spark job.

Training rows lie in the cells of a k-d tree. A test row first searches the cell it lies in. The
k-th distance found there bounds the rest of its search: it visits another cell only if that
cell lies no farther away, which keeps the result exact.

Cells and the test rows that visit them are dealt into co-groups that hold at most about
``block_rows`` rows of each side, whatever the skew. A task takes rough distances from matrix
products in chunks, computes those exactly that may be among the k lowest, and emits only each test
row's k best candidates within its bound, so no pair of rows is ever a Spark row. A window over each test row's candidates keeps the overall k nearest, and a
grouped vote decides the class.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.cells import Cells, search_cells
from ticketlens.sources.storage import checkpointed

#: Training rows of the sample that the cells are cut by, per cell.
SAMPLED = 32
#: Copies of test rows that are handed on at once, however many cells there are.
COPIED = 10_000
#: Distances held at once: few enough for a core's cache.
DISTANCES = 1 << 18
#: Above the rounding error of a squared distance taken from a product, as a share of the squared lengths.
ROUNDING = 1e-12
CANDIDATE_SCHEMA = "test_key string, train_key string, distance double, train_label int"


def _nearest_in_block(k: int, chunk: int):
    def run(train: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
        if train.empty or test.empty:
            return pd.DataFrame({"test_key": [], "train_key": [], "distance": [], "train_label": []})
        train = train.sort_values("key", kind="stable").reset_index(drop=True)
        y = np.vstack(train["features"].to_numpy()).astype(np.float64)
        labels = train["label"].to_numpy()
        keys = train["key"].to_numpy()
        x = np.vstack(test["features"].to_numpy()).astype(np.float64)
        test_keys = test["key"].to_numpy()
        reach = test["reach"].fillna(np.inf).to_numpy() if "reach" in test else np.full(len(x), np.inf)
        take = min(k, len(train))
        # A product gives every squared distance less x2, up to rounding; those that may count are then summed exactly.
        x2, y2 = (x * x).sum(axis=1), (y * y).sum(axis=1)
        left, right = np.column_stack([x, np.ones(len(x))]), np.vstack([-2 * y.T, y2])
        limit, slack = reach * reach - x2, ROUNDING * (x2 + np.fmax.reduce(y2))
        out, step = [], max(1, min(chunk, DISTANCES // len(train)))
        for start in range(0, len(x), step):
            part = slice(start, start + step)
            rough, most = left[part] @ right, limit[part]
            if np.isinf(most).any():
                most = np.minimum(most, np.partition(rough, take - 1, axis=1)[:, take - 1])
            rows, cols = np.nonzero(rough <= (most + slack[part])[:, None])
            d2 = _squared_distances(x[start + rows], y[cols])
            order = np.lexsort((cols, d2, rows))  # ties: lowest training key first
            order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < take]
            rows, cols = rows[order], cols[order]
            out.append(pd.DataFrame({
                "test_key": test_keys[start + rows],
                "train_key": keys[cols],
                "distance": np.sqrt(d2[order]),
                "train_label": labels[cols].astype(np.int32),
            }))
        return pd.concat(out, ignore_index=True)
    return run


def _squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Between each row of ``x`` and the same row of ``y``."""
    d2 = np.zeros(len(x))
    for j in range(y.shape[1]):  # summed feature by feature, in order
        gap = x[:, j] - y[:, j]
        d2 += gap * gap
    return d2


def _in_cells(cells: Cells):
    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield pdf.assign(cell=cells.of(np.vstack(pdf["features"].to_numpy())))
    return run


def _in_other_cells(cells: Cells):
    """Copies each test row to the cells within its reach, besides its own."""
    slack = 1e-9

    def run(batches):
        for pdf in batches:
            if len(pdf):
                reach = pdf["reach"].fillna(np.inf).to_numpy() * (1 + slack) + slack
                row, cell = cells.within(np.vstack(pdf["features"].to_numpy()), reach * reach)
                other = cell != pdf["cell"].to_numpy()[row]
                row, cell = row[other], cell[other]
                for start in range(0, len(row), COPIED):
                    part = slice(start, start + COPIED)
                    yield pdf.iloc[row[part]][["key", "features", "reach"]].assign(cell=cell[part])
    return run


def _vote(candidates: DataFrame, test: DataFrame, k: int, key: str) -> DataFrame:
    per_test = Window.partitionBy("test_key").orderBy("distance", "train_key")
    nearest = candidates.withColumn("_r", F.row_number().over(per_test)).where(F.col("_r") <= k)
    votes = nearest.groupBy("test_key").agg(
        F.max(F.col("distance") == 0).alias("_exact"),
        F.array_sort(F.collect_list(F.struct("distance", "train_key", "train_label"))).alias("_n"))

    def weight(n, exact):
        return F.when(exact, F.when(n["distance"] == 0, F.lit(1.0)).otherwise(F.lit(0.0))) \
            .otherwise(F.lit(1.0) / n["distance"])

    totals = F.transform(F.array(*[F.lit(c) for c in (0, 1, 2)]), lambda c: F.struct(
        F.aggregate(F.filter("_n", lambda n: n["train_label"] == c), F.lit(0.0),
                    lambda acc, n: acc + weight(n, F.col("_exact"))).alias("w"),
        (-c).alias("neg_label")))
    best = F.array_max(totals)
    predicted = votes.select(F.col("test_key").alias(key), (-best["neg_label"]).cast("int").alias("predicted"))
    return test.select(key, F.col("label").alias("actual")).join(predicted, key, "left")


def knn_classify(train: DataFrame, test: DataFrame, k: int = 5, block_rows: int = 50_000,
                 chunk: int = 128, key: str = "ticket_number", cells: int | None = None) -> DataFrame:
    """Predict each test row from its k nearest training rows (Euclidean distance).

    Ties in distance go to the lower training key. If any neighbour is at distance 0 only
    those vote, one vote each; otherwise each votes 1/distance. The class with the
    largest total wins, ties to the lower label. Without training rows, predictions are
    null. ``block_rows`` bounds the rows of each side in one task and ``chunk`` the test rows
    whose distances are held at once, which are fewer where there are many training rows.
    There are ``cells`` cells, by default the cube root of the number of training rows: more
    of them skip more rows, but copy test rows that reach far more often. The driver reads
    only the sample that the cells are cut by.
    """
    # Fresh aliases: both sides usually derive from one table and must not share attributes.
    tr = train.select(F.col(key).alias("key"), F.col("features").alias("features"), F.col("label").alias("label"))
    te = test.select(F.col(key).alias("key"), F.col("features").alias("features"))
    cells = cells or max(1, math.ceil(train.count() ** (1 / 3)))
    sample = [r["features"] for r in tr.orderBy(F.xxhash64("key"), "key").limit(cells * SAMPLED).select("features").collect()]
    if not sample:
        return _vote(train.sparkSession.createDataFrame([], CANDIDATE_SCHEMA), test, k, key)

    tree, search = Cells(np.array(sample), cells), _nearest_in_block(k, chunk)
    placed = checkpointed(tr.mapInPandas(_in_cells(tree), "key string, features array<double>, label int, cell int"))
    own = checkpointed(te.mapInPandas(_in_cells(tree), "key string, features array<double>, cell int"))
    first = checkpointed(search_cells(placed, own, search, CANDIDATE_SCHEMA, block_rows))

    by_distance = Window.partitionBy("test_key").orderBy("distance")
    reach = (first.withColumn("_r", F.row_number().over(by_distance)).where(F.col("_r") == k)
             .select(F.col("test_key").alias("key"), F.col("distance").alias("reach")))
    others = checkpointed(own.join(reach, "key", "left").mapInPandas(_in_other_cells(tree), "key string, features array<double>, reach double, cell int"))
    return _vote(first.union(search_cells(placed, others, search, CANDIDATE_SCHEMA, block_rows)), test, k, key)
