"""Rows that break the order of a sequence number, found without a global sort in one task."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


BLOCK_ROWS = 100_000


def flag_out_of_order(df: DataFrame, key: str, time: str, name: str = "late", blocks: int | None = None) -> DataFrame:
    """Add ``name``: true where ``time`` is earlier than the ``time`` of some row with a
    strictly lower ``key`` (a whole-number sequence number, possibly held as text), false
    otherwise; keys that are not numbers give NULL.

    The greatest earlier time is a prefix maximum along the key. Rows are cut into about
    ``blocks`` key ranges at approximate quantiles, so every block holds a similar number
    of rows however the keys cluster; by default there is one for each 100,000 rows. The prefix maximum of the block maxima is a window
    over at most ``blocks + 1`` rows; inside a block a window ordered by key adds the
    maximum over strictly lower keys. Equal keys share a block, so no row is compared with
    itself or an equal key.
    """
    numeric = df.withColumn("_key", F.col(key).try_cast("double"))
    valid = F.col("_key").isNotNull() & ~F.isnan("_key")
    blocks = blocks or max(1, math.ceil(df.count() / BLOCK_ROWS))
    probs = [i / blocks for i in range(1, blocks)] or [0.5]
    cuts = numeric.where(valid).agg(F.percentile_approx("_key", probs, 10 * blocks).alias("q")).first()["q"]
    # The quantiles only have to be increasing; any one inner split serves when there are none.
    splits = [float("-inf"), *(sorted(set(cuts)) if cuts else [0.0]), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_key", outputCol="_block", handleInvalid="keep").transform(
        numeric.where(valid))
    block_max = bucketed.groupBy("_block").agg(F.max(time).alias("_block_max"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_block", F.max("_block_max").over(earlier_blocks).alias("_before_block"))
    lower_keys = Window.partitionBy("_block").orderBy(F.col(key).try_cast("decimal(38,0)")).rangeBetween(
        Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_before_row", F.max(time).over(lower_keys))
    flagged = (within.join(prefix, "_block", "left")
               .withColumn(name, F.coalesce(F.col(time) < F.greatest("_before_block", "_before_row"), F.lit(False)))
               .drop("_key", "_block", "_before_block", "_before_row"))
    unkeyed = numeric.where(~F.coalesce(valid, F.lit(False))).drop("_key").withColumn(name, F.lit(None).cast("boolean"))
    return flagged.unionByName(unkeyed)
