"""Exact n-gram Jaccard join: which documents share nearly all their word shingles.

1. Each text becomes its set of word shingles. Equal sets are one from here on.
2. Sets that agree in all minima of some band of hash functions meet in one family. The
   bands are so many that a pair at the threshold misses them all at most once in 10^9.
3. Inside a family, inverted lists from shingle to sets answer, for each set, which others
   reach the overlap that the threshold demands: short lists are merged, and the few long
   ones are only probed by binary search for the sets the merge left over.
4. Links and equal sets together give the classes.

A family too large for one task is dealt into blocks, and each pair of blocks is a task of
its own. Tasks return a spanning forest of their links, so output follows the rows even
where all pairs of a group are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.components import connected_components
from ticketlens.llm.text_hashing import mixed, shingles
from ticketlens.sources.storage import stored

#: How often a pair at the threshold may miss all bands.
MISSED = 1e-9
#: Hash functions in a band, and bands above which it gets fewer, at most.
MOST_ROWS, MANY_BANDS = 6, 100
#: The most sets, and shingles in all, that one block of a family holds on average.
BLOCK_SETS, BLOCK_SHINGLES = 2000, 1_000_000
#: Cost of one binary probe against one merged entry; it decides how many lists count as long.
PROBE_COST = 1.0


def banding(percent: int) -> tuple[int, int]:
    """(bands, hash functions in each) that a pair of that similarity misses at most at the rate ``MISSED``."""
    for rows in range(MOST_ROWS, 0, -1):
        agree = (percent / 100) ** rows
        bands = math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1
        if bands <= MANY_BANDS:
            break
    return bands, rows


def band_keys(sets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band from the minima of its hash functions over a non-empty set."""
    seeds = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64))[:, None]
    factors, shifts = (seeds | np.uint64(1)).astype(np.uint32), (seeds >> np.uint64(32)).astype(np.uint32)
    low = sets.astype(np.uint32)
    minima = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(minima, ((low[None, at:at + 2048] ^ shifts) * factors).min(axis=1), out=minima)
    keys = np.arange(bands, dtype=np.uint64)
    for part in minima.reshape(bands, rows).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + part)
    return keys.view(np.int64)


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest, as index pairs, of the sets whose Jaccard similarity is ``percent`` or more."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    token, owner = np.concatenate([sets[i] for i in order]), np.repeat(np.arange(len(order)), sizes)
    _, token, frequency = np.unique(token, return_inverse=True, return_counts=True)
    shared = frequency[token] > 1
    token, owner = token[shared], owner[shared]
    entries = np.sort(token * len(order) + owner)  # the inverted lists, one behind the other
    first = np.concatenate([[0], np.cumsum(np.where(frequency > 1, frequency, 0))])
    members, begin = entries % len(order), np.searchsorted(owner, np.arange(len(order) + 1))
    root = list(range(len(order)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    forest = []
    for x in range(1, len(order)):
        needed = -(-percent * sizes[x] // 100)
        least = np.searchsorted(sizes, needed)  # smaller sets cannot reach the overlap
        lists = token[begin[x]:begin[x + 1]]
        if least >= x or len(lists) < needed:
            continue
        lists = lists[np.argsort(frequency[lists], kind="stable")]
        long = int(needed / (PROBE_COST * np.log2(max(2, frequency[lists[-1]])) + 1))
        short, long_lists = lists[:len(lists) - long], lists[len(lists) - long:]
        merged = np.concatenate([members[first[t]:first[t + 1]] for t in short])
        counts = np.bincount(merged[(merged >= least) & (merged < x)] - least, minlength=1)
        found = np.flatnonzero(counts >= max(1, needed - long))
        counts, found = counts[found], found + least
        for t in long_lists:
            if not len(found):
                break
            own = members[first[t]:first[t + 1]]
            at = np.searchsorted(own, found)
            counts = counts + (own[np.minimum(at, len(own) - 1)] == found)
        good = 100 * counts >= percent * (sizes[x] + sizes[found] - counts)
        for y in found[good]:
            a, b = find(x), find(int(y))
            if a != b:
                root[a] = b
                forest.append((order[x], order[int(y)]))
    return forest


def jaccard_classes(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text; more columns are ignored).

    Two texts link when their sets of ``length``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; component_id is the least doc_id reachable by links. Words
    are split at white space and A-Z lower-cased; a text of fewer words is one shingle. Null,
    empty and blank texts have no shingles and link with nothing. Rows without doc_id come
    back with component_id null and link nothing. Repeated rows are repeated in the result.
    """
    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, length) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "low": [int(s.sum().view(np.int64)) if len(s) else 0 for s in sets],
                "high": [int(np.bitwise_xor.reduce(mixed(s)).view(np.int64)) if len(s) else 0 for s in sets],
                "bands": [band_keys(s, bands, rows) if len(s) else np.zeros(0, dtype=np.int64) for s in sets]})

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(shingles=[shingles(t, length).tobytes() for t in batch["text"]])

    def searched(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["set_id"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links(sets, percent)], columns=["src", "dst"], dtype="int64")

    bands, rows = banding(percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = stored(texts.mapInPandas(
        sketches, "doc_id long, n_shingles long, low long, high long, bands array<long>"), "jaccard_sketches")
    same = ["n_shingles", "low", "high"]
    sets = (sketch.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
            .agg(F.min("doc_id").alias("set_id"), F.first("bands").alias("bands")))
    sets = stored(sets, "jaccard_sets")
    keys = sets.select("set_id", F.explode("bands").alias("band"))
    meeting = keys.groupBy("band").agg(F.min("set_id").alias("dst"), F.count("*").alias("n")).where("n > 1")
    near = keys.join(meeting, "band").where("set_id != dst").select(F.col("set_id").alias("src"), "dst")
    families = stored(connected_components(near).select(F.col("node").alias("set_id"), F.col("component").alias("family"))
                      .join(sets.select("set_id", "n_shingles"), "set_id"), "jaccard_families")
    blocks = families.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    members = (families.join(blocks, "family")
               .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks")).drop("n_shingles"))
    own = F.col("block")
    pairs = (texts.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "set_id").join(members, "set_id")
             .mapInPandas(shingled, "set_id long, family long, blocks long, block long, shingles binary")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("family", "set_id", "shingles", F.least(own, "other").alias("one"), F.greatest(own, "other").alias("two")))
    linked = pairs.groupBy("family", "one", "two").applyInPandas(searched, "src long, dst long")
    classes = connected_components(linked).withColumnRenamed("node", "set_id")
    labelled = sets.drop("bands").join(classes, "set_id", "left").select(
        *same, F.coalesce("component", "set_id").alias("component"))
    return (sketch.drop("bands").join(labelled, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))
