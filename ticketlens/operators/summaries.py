"""Aggregate reports over the fine table: counts, shares, class rates, histograms, profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import count_where, is_bad_zip, rate, round_half_even, share_or_null
from ticketlens.schema import CLASSES


def group_counts(df: DataFrame, by: str | Sequence[str] = "ticket_queue") -> DataFrame:
    """COUNT(*) per key; NULL is a group of its own. Partial counts combine map-side."""
    return df.groupBy(*([by] if isinstance(by, str) else by)).count()


def percent_of_total(counts: DataFrame, count_col: str = "count", decimals: int = 2,
                     name: str = "percentage") -> DataFrame:
    """Add count / total * 100 rounded half to even. ``counts`` is already aggregated,
    so the total runs over one row per group, never over raw rows."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(name, round_half_even(F.col(count_col) * F.lit(100.0) / total, decimals))


def share_of_total(counts: DataFrame, count_col: str = "count", name: str = "share") -> DataFrame:
    """Add count / total of an aggregated count table."""
    return counts.withColumn(name, F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequencies of the non-NULL values of ``col`` (unordered; rank them when reporting)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count()


def quality_audit(tickets: DataFrame) -> DataFrame:
    """One row counting unusable zips and missing areas, makes, fines and queues."""
    return tickets.agg(
        F.count(F.lit(1)).alias("total"),
        count_where(is_bad_zip("zipcode")).alias("bad_zips"),
        count_where(F.col("community_area_name").isNull()).alias("null_area"),
        count_where(F.col("vehicle_make").isNull()).alias("null_make"),
        count_where(F.col("fine_level1_amount").isNull()).alias("null_fine"),
        count_where(F.col("ticket_queue").isNull()).alias("null_queue"),
    )


def histogram(df: DataFrame, col: str = "hour", bins: int = 12) -> DataFrame:
    """Equal-width bins over the observed range of ``col``, empty bins included.

    Bin b holds lo + b*w <= x < lo + (b+1)*w and the last bin also holds the maximum. A
    constant column is widened by 0.5 each way. Rows are counted per value first, so the
    range and the bins come from one row per distinct value and the table is read once.
    """
    values = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("x")).agg(F.count("*").alias("n"))
    raw = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    bounds = raw.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).select(F.struct("lo", (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("b")).scalar()
    lo, width = bounds["lo"], bounds["col2"]
    guess = F.floor((F.col("x") - lo) / width).cast("int")
    # Correct a floating-point guess by one step so that the bin follows the edge test exactly.
    fixed = (F.when(F.col("x") < lo + guess.cast("double") * width, guess - 1)
             .when(F.col("x") >= lo + (guess + 1).cast("double") * width, guess + 1)
             .otherwise(guess))
    counts = (values.select(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).alias("bin"), "n")
              .groupBy("bin").agg(F.sum("n").alias("count")))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (lo + F.col("bin").cast("double") * width).alias("lower"),
                    (lo + (F.col("bin") + 1).cast("double") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def _class_columns(label: str, classes: Sequence[str]) -> dict[str, Column]:
    return {c.lower(): count_where(F.col(label) == c) for c in classes}


def class_rates(df: DataFrame, by: str | Sequence[str], label: str = "target",
                classes: Sequence[str] = CLASSES, drop_null_keys: bool = True) -> DataFrame:
    """Share of each class within each group, one column per class; an absent class is NULL.

    Written as conditional counts in a single aggregation (no pivot pass): each group
    costs one partial aggregate per partition whatever its size.
    """
    keys = [by] if isinstance(by, str) else list(by)
    if drop_null_keys:
        df = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    per_class = _class_columns(label, classes)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[v.alias(k) for k, v in per_class.items()])
    return agg.select(*keys, *[share_or_null(F.col(k), F.col("_n")).alias(k) for k in per_class])


def class_counts(df: DataFrame, by: str | Sequence[str] = "year", label: str = "target",
                 classes: Sequence[str] = CLASSES) -> DataFrame:
    """Raw counts per group and class, one column per class; an absent class is NULL."""
    keys = [by] if isinstance(by, str) else list(by)
    per_class = _class_columns(label, classes)
    agg = df.groupBy(*keys).agg(*[v.alias(k) for k, v in per_class.items()])
    return agg.select(*keys, *[F.nullif(F.col(k), F.lit(0)).alias(k) for k in per_class])


def mean_fines(df: DataFrame, by: str = "target") -> DataFrame:
    """Mean base fine and mean fine with penalty per group in one pass; NULL amounts skipped."""
    def mean(c: str) -> Column:
        # Exact decimal sum, one conversion and one division: no rounding to the avg's scale.
        return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))

    return df.groupBy(by).agg(mean("fine_level1_amount").alias("mean_fine_level1"),
                              mean("fine_level2_amount").alias("mean_fine_level2"))


def outcome_rate_columns(label: str = "target", denominator: str = "ticket_queue") -> dict[str, Column]:
    """Payment, Unpaid and Dismissed Rate: rows of the class over rows with a queue."""
    den = F.count(denominator)
    return {
        "payment_rate": rate(count_where(F.col(label) == "Paid"), den),
        "unpaid_rate": rate(count_where(F.col(label) == "Unpaid"), den),
        "dismissed_rate": rate(count_where(F.col(label) == "Dismissed"), den),
    }



def _as_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols])


def exact_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct and NULL counts of every column, without one distinct aggregate per column.

    The table is unpivoted to (column, value) and grouped by both, so each partition
    first collapses repeated values locally; then a second, tiny aggregation counts per
    column. Values compare as text, which is exact for strings and integers.
    """
    cols = list(cols or df.columns)
    long = _as_text(df, cols).unpivot([], cols, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
    ).withColumn("has_nulls", F.col("null_count") > 0)


def sketch_distinct(col: Column, lg_k: int = 14, text: bool = True) -> Column:
    """Estimated number of distinct non-NULL values from a mergeable HLL sketch.

    The sketch stays in exact coupon mode for small domains (hundreds of values) and
    is about 8 KB per group, with a relative standard error near 1% beyond that. The
    sketch skips empty strings, so text values get a one-character prefix first.
    """
    value = F.concat(F.lit("v"), col.cast("string")) if text else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_profile(df: DataFrame, cols: Sequence[str] | None = None, lg_k: int = 14) -> DataFrame:
    """Estimated distinct count and exact NULL count of every column in one scan.

    One aggregation row holds a sketch and a NULL counter per column; nothing per value is
    shuffled, so the cost is a single pass over the table whatever its size.
    """
    cols = list(cols or df.columns)
    aggs = []
    for c in cols:
        integral = dict(df.dtypes)[c] in ("int", "bigint")
        aggs.append(F.struct(F.lit(c).alias("column_name"),
                             sketch_distinct(F.col(c), lg_k, text=not integral).alias("approx_distinct"),
                             count_where(F.col(c).isNull()).alias("null_count")))
    one_row = df.agg(F.array(*aggs).alias("profile"))
    return (one_row.select(F.inline("profile"))
            .withColumn("has_nulls", F.col("null_count") > 0))
