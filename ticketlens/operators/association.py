"""How strongly columns go with the outcome of tickets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import count_where
from ticketlens.schema import CLASSES


def outcome_association(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Chi-square and bias-corrected Cramer's V of each column against ``target``; NULL is a value like others.

    All columns are counted in one aggregation: one row per column and value, with its tickets of
    each outcome. The squared count of a cell over its row and column totals, summed, is 1 plus the
    chi-square per ticket. Cells that no ticket is in add nothing to that sum, so no grid of them is made.
    """
    count = [count_where(F.col("target") == t).alias(t) for t in CLASSES]
    values = (rows.select("target", *[F.col(c).cast("string") for c in columns]).unpivot("target", list(columns), "feature", "value")
              .groupBy("feature", "value").agg(F.count("*").alias("total"), *count))
    of_all = F.col("of_all")
    shares = sum(F.coalesce(F.try_divide(F.col(t).cast("double") * F.col(t), F.col("total").cast("double") * of_all[t]), F.lit(0.0)) for t in CLASSES)
    outcomes = sum((of_all[t] > 0).cast("long") for t in CLASSES)
    n, r, c = of_all["n"], F.col("categories") - 1, F.col("outcomes") - 1
    free, phi = F.col("degrees_of_freedom"), F.col("shares") - 1
    least = F.least(r - F.try_divide(r * r, n - 1), c - F.try_divide(c * c, n - 1))
    corrected = F.greatest(F.lit(0.0), phi - F.try_divide(free, n - 1))
    return (values.withColumn("of_all", rows.agg(F.struct(F.count("*").alias("n"), *count)).scalar())
            .groupBy("feature", "of_all").agg(F.count("*").alias("categories"), F.sum(shares).alias("shares")).withColumn("outcomes", outcomes)
            .withColumn("degrees_of_freedom", r * c)
            .select("feature", "categories", (phi * n).alias("chi_square"), "degrees_of_freedom",
                    F.when(n > 1, F.sqrt(F.try_divide(corrected, least))).alias("association")))
