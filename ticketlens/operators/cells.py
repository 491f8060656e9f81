"""Space cut into cells, so that a search for near points compares only rows of near cells.

The cells are the leaves of a k-d tree. They do not overlap and together fill all of space, so
a point far from every other still lies in one, and few cells lie within reach of a point.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Cells:
    """Up to ``most`` cells with about as many of ``points`` (rows of coordinates) each, and at least one."""

    def __init__(self, points: np.ndarray, most: int) -> None:
        self.cuts: list[tuple[int, float, int, int]] = []
        self.number = 0
        self.root = self._cut(points, most)

    def _cut(self, points: np.ndarray, most: int) -> int:
        """Cut at a median of the widest side; returns a place in ``cuts``, or below 0 the complement of a cell's number."""
        axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
        side = np.sort(points[:, axis])
        if most > 1 and len(side) and side[0] < side[-1]:
            value = max(side[len(side) // 2], side[np.searchsorted(side, side[0], side="right")])
            low, node = points[:, axis] < value, len(self.cuts)
            self.cuts.append((axis, value, 0, 0))
            self.cuts[node] = (axis, value, self._cut(points[low], most // 2), self._cut(points[~low], most - most // 2))
            return node
        self.number += 1
        return -self.number

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell that each point lies in."""
        cell, todo = np.empty(len(points), dtype=np.int32), [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                cell[rows] = -node - 1
            else:
                axis, value, low, high = self.cuts[node]
                below = points[rows, axis] < value
                todo += [(low, rows[below]), (high, rows[~below])]
        return cell

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``points``, cell) of the cells that lie at most the squared distance ``reach`` from each point."""
        found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int32))]
        todo = [(self.root, np.arange(len(points)), np.zeros_like(points))]  # gap: how far the cell lies off along each axis
        while todo:
            node, rows, gap = todo.pop()
            near = (gap * gap).sum(axis=1) <= reach[rows]
            rows, gap = rows[near], gap[near]
            if node < 0:
                found.append((rows, np.full(len(rows), -node - 1, dtype=np.int32)))
            elif len(rows):
                axis, value, low, high = self.cuts[node]
                beyond = points[rows, axis] - value
                for child, off in ((low, beyond), (high, -beyond)):
                    to_child = gap.copy()
                    to_child[:, axis] = np.maximum(gap[:, axis], off)
                    todo.append((child, rows, to_child))
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def search_cells(points: DataFrame, asking: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                 schema: str, block_rows: int) -> DataFrame:
    """What ``search`` finds for the rows of ``asking`` among the ``points`` of the same ``cell``.

    It gets at most about ``block_rows`` rows of either side at once: a crowded cell is dealt into
    parts on either side, and each pair of parts is a group of its own. There are as many partitions as
    groups: the rows of a group are few bytes but much work, so groups must not be put together by size.
    """
    parts = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))
    split = parts(points, "point_parts").join(parts(asking, "asking_parts"), "cell")
    groups = split.agg(F.sum(F.col("point_parts") * F.col("asking_parts"))).first()[0] or 1

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(split, "cell")
                .withColumn(f"{own}_part", F.pmod(F.xxhash64(*rows.columns), F.col(f"{own}_parts")).cast("int"))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
                .drop("point_parts", "asking_parts"))

    group = ["cell", "point_part", "asking_part"]
    found = lambda _, own, others: search(own, others)
    grouped = lambda rows: rows.repartition(groups, *group).groupBy(*group)
    return grouped(dealt(points, "point", "asking")).cogroup(grouped(dealt(asking, "asking", "point"))).applyInPandas(found, schema)
