"""Misspelled values and the well-known values that they come closest to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correct_spelling(values: DataFrame, value: str, count: str, min_count: int) -> DataFrame:
    """``values`` with ``corrected``: the value itself if it is known, or else the known value one edit away.

    ``values`` holds distinct texts and how often each occurs; those that occur at least ``min_count``
    times are known, except the empty text. An edit inserts, removes or replaces one character. Of several known
    values the most frequent is taken, the first by code points of equally frequent ones; without any,
    corrected is NULL.

    Two texts one edit apart are alike once a character is removed from one or both of them. So each
    text joins on itself and its shortened forms, one more than it has characters, instead of
    being compared with every known value.
    """
    known = (F.col(count) >= min_count) & (F.col(value) != "")
    size = F.length(value)
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(
        F.substring(F.col(value), F.lit(1), i - 1), F.substring(F.col(value), i + 1, size)))
    forms = F.when(size > 0, F.array_distinct(F.concat(F.array(value), without))).otherwise(F.array(F.lit("")))
    formed = lambda rows, *columns: rows.select(*columns, F.explode(forms).alias("form"))
    right = formed(values.where(known), F.col(value).alias("right"), F.col(count).alias("times"))
    best = F.min(F.struct((-F.col("times")).alias("rank"), "right"))["right"]
    near = (formed(values.where(~known & (F.col(value) != "")), value).join(right, "form").where(F.levenshtein(value, "right") == 1)
            .groupBy(value).agg(best.alias("nearest")))
    return values.join(near, value, "left").withColumn("corrected", F.when(known, F.col(value)).otherwise(F.col("nearest"))).drop("nearest")
