"""Ordering helpers for report tables.

Report tables are aggregates with one row per member of a dimension (areas, makes,
violations, hours, notice levels) or the output of a top-k, so a global order over them
moves little data. Raw ticket rows are never ranked with an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(report: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order`` to an aggregated report table."""
    return report.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(report: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps only its
    own top k, so at most k rows per partition reach the final step.
    """
    return with_rank(report.orderBy(*order).limit(k), order, name)
