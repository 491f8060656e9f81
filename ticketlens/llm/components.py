"""Connected components of an edge table, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.sources.storage import stored


def _linked_to_least(edges: DataFrame, keep) -> DataFrame:
    """Link the neighbours of each node that ``keep`` admits to the least node among them and itself."""
    least = edges.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return (edges.join(least, "src").where(keep)
            .select(F.greatest("dst", "least").alias("src"), F.least("dst", "least").alias("dst"))
            .where("src != dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst: long); component: its least node.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to
    its least neighbour, then each node and its smaller neighbours are. Rows per node are
    only counted and joined, never gathered, so a node may have any number of edges. Edges
    with a null end and loops are ignored; an empty table gives an empty result.
    """
    edges = stored(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                   .where("src != dst").distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        larger = _linked_to_least(both, F.col("dst") > F.col("src")).distinct()
        smaller = _linked_to_least(larger, F.lit(True))
        to_least = larger.groupBy("src").agg(F.min("dst").alias("dst"))
        edges = stored(smaller.union(to_least).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .union(edges.select("dst", "dst").distinct()))
