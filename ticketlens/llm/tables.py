"""Small helpers for functions that map whole tables batch by batch."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def arrow_columns(batch: pa.RecordBatch, kept: list[str], **new: pa.Array) -> pa.RecordBatch:
    """The ``kept`` columns of ``batch`` with those of ``new`` put in their place or behind them."""
    columns = {name: batch.column(batch.schema.get_field_index(name)) for name in kept} | new
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def labelled_examples(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(doc_id, text, label, weight) of at most ``per_class`` documents of each label, 0 and 1.

    ``labels`` has doc_id and label. The documents are drawn by a hash of doc_id, so a rerun
    draws the same. weight: how many labelled documents each drawn one stands for. The
    drawn ids are few by that bound, so they are broadcast and the texts are not shuffled.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    counts = dict(labels.groupBy("label").count().collect())
    drawn = None
    for label, n in sorted(counts.items()):
        part = (labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
                .withColumn("weight", F.lit(n / min(n, per_class))))
        drawn = part if drawn is None else drawn.union(part)
    if drawn is None:
        drawn = labels.withColumn("weight", F.lit(1.0))
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(drawn), "doc_id")
