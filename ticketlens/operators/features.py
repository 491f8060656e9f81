"""Model inputs: model rows, category code tables, the feature matrix, split, scaling, weights.

Category codes come from a distributed sort of each column's distinct values, joined
back to the rows, so no label list is ever held on the driver (a zip domain can run to
millions of values). Scaling statistics are one aggregate row used as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.cleaning import collapse_rare, fill_unknown, modeling_sample
from ticketlens.operators.sampling import split_flag
from ticketlens.schema import CATEGORICAL_FEATURES, CLASS_LABELS, FEATURE_COLUMNS
from ticketlens.sources.storage import checkpointed

# Bits of monotonically_increasing_id below the partition index.
_ROW_BITS = 33


def model_rows(tickets: DataFrame, fraction: float = 0.07, seed: int = 0, min_make_count: int = 50,
               unknown: str = "Unknown") -> DataFrame:
    """The sampled, labelled rows the models learn from, categories ready to encode.

    Both fines must be present; makes seen on fewer than ``min_make_count`` model rows
    become OTHER; missing categories become ``unknown`` (empty strings stay).
    """
    rows = (modeling_sample(tickets, fraction=fraction, seed=seed)
            .where(F.col("fine_level1_amount").isNotNull() & F.col("fine_level2_amount").isNotNull()))
    rows = collapse_rare(rows, "vehicle_make", min_make_count)
    return fill_unknown(rows, CATEGORICAL_FEATURES, unknown)


def label_column(target: str = "target") -> Column:
    """Dismissed 0, Paid 1, Unpaid 2."""
    expr = None
    for name, code in CLASS_LABELS.items():
        cond = F.col(target) == name
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def dense_codes(values: DataFrame, group: str = "column_name", value: str = "value",
                code: str = "code") -> DataFrame:
    """Number the distinct values of each group 0, 1, 2, ... in sorted (code point) order.

    The distinct (group, value) pairs are range-partitioned and sorted, tagged with a
    monotonically increasing id and checkpointed, which fixes every row's partition and
    position. A small table of per-partition counts (partitions x groups rows) then gives
    each partition's offset within its group, so no group is ever gathered in one task.
    """
    distinct = values.select(group, value).distinct()
    tagged = (distinct.repartitionByRange(group, value).sortWithinPartitions(group, value)
              .withColumn("_id", F.monotonically_increasing_id()))
    tagged = checkpointed(tagged)
    local = (tagged.withColumn("_part", F.shiftright("_id", _ROW_BITS))
             .withColumn("_pos", F.col("_id") - F.shiftleft(F.col("_part"), _ROW_BITS)))
    spans = local.groupBy("_part", group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (local.join(offsets, ["_part", group])
            .select(group, value, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("int").alias(code)))


def category_codes(rows: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Code table (column_name, value, code) of the categorical columns."""
    long = rows.select(*[F.col(c).cast("string") for c in cols]).unpivot([], list(cols), "column_name", "value")
    return dense_codes(long)


def encode(rows: DataFrame, codes: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES,
           suffix: str = "_code") -> DataFrame:
    """Add ``<col>_code`` for each categorical column by joining its code table.

    Small code tables are broadcast by the adaptive planner; a large one (zips) is joined
    with a shuffle instead.
    """
    out = rows
    for c in cols:
        table = codes.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(c + suffix))
        out = out.join(table, c, "left")
    return out


def assemble(encoded: DataFrame, feature_cols: Sequence[str] = FEATURE_COLUMNS,
             categorical: Sequence[str] = CATEGORICAL_FEATURES, suffix: str = "_code",
             key: str = "ticket_number") -> DataFrame:
    """(key, features array<double>, label): codes for categories, numbers as they are."""
    parts = [F.col(c + suffix if c in categorical else c).cast("double") for c in feature_cols]
    return encoded.select(key, F.array(*parts).alias("features"), label_column().alias("label"))


def feature_matrix(tickets: DataFrame, fraction: float = 0.07, seed: int = 0, materialize: bool = True) -> DataFrame:
    """The unscaled feature matrix with labels for every model row.

    The model rows feed both the code tables and the encoding joins; with ``materialize``
    they are checkpointed once to the shared folder instead of being derived twice.
    """
    rows = model_rows(tickets, fraction, seed)
    if materialize:
        rows = checkpointed(rows)
    return assemble(encode(rows, category_codes(rows)))


def with_split(features: DataFrame, test_size: float = 0.25, seed: int = 29, key: str = "ticket_number") -> DataFrame:
    """Add ``is_test`` from a keyed draw: about ``test_size`` of the rows, unstratified."""
    return split_flag(features, test_size, key, seed)


def standardize(split: DataFrame, features: str = "features", size: int = len(FEATURE_COLUMNS)) -> DataFrame:
    """Z-score each feature position with training-row mean and population deviation.

    A deviation of 0 is replaced by 1. The statistics are one aggregate row over the
    training rows, read as a scalar subquery; every row is then scaled in codegen.
    """
    train = split.where(~F.col("is_test"))
    stats = train.agg(
        F.array(*[F.avg(F.col(features)[j]) for j in range(size)]).alias("mean"),
        F.array(*[F.stddev_pop(F.col(features)[j]) for j in range(size)]).alias("dev"),
    ).select(F.struct("mean", "dev").alias("s")).scalar()
    bound = split.withColumn("_stats", stats)  # evaluated once; array lambdas then read a column
    dev = F.transform(F.col("_stats.dev"), lambda d: F.when(d == 0, F.lit(1.0)).otherwise(d))
    scaled = F.zip_with(F.zip_with(F.col(features), F.col("_stats.mean"), lambda x, m: x - m), dev, lambda d, s: d / s)
    return bound.withColumn(features, scaled).drop("_stats")


def balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """(label, class_count, weight) with weight = n / (k * class_count): every class then
    carries n / k of the total weight. Runs over the per-class counts only."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("class_count"))
    whole = Window.partitionBy()
    n, k = F.sum("class_count").over(whole), F.count(F.lit(1)).over(whole)
    return counts.withColumn("weight", n.cast("double") / (k * F.col("class_count")))


def weighted(train: DataFrame, weights: DataFrame, label: str = "label", name: str = "weight") -> DataFrame:
    """Attach each training row's class weight (a join with a table of at most a few rows)."""
    return train.join(weights.select(label, F.col("weight").alias(name)), label)
