"""Training sequences filled with documents that resemble each other.

Documents are put in an order in which those with similar words tend to be near each other: by
the guides, a few documents of the corpus, that they resemble most, and then by terms that
similar documents are likely to share. The order is cut into shards. Each shard has an
inverted index with BM25 weights. A document starts a sequence; those not used yet that
answer it best fill the rest, and the last of them is cut and starts the next sequence. So
only the last sequence of a shard has room left.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text_hashing import mixed
from ticketlens.llm.tokens import word_tokenizer
from ticketlens.sources.storage import stored

#: Ids that a shard holds on average; it is cut in two when it has twice as many.
SHARD_TOKENS = 1 << 20
#: Tasks that pack shards, at most.
MOST_TASKS = 1 << 14
#: Documents whose places say where a task's range ends, per task.
SAMPLED = 100
#: Documents that others are compared with to find their place, and how many of the most similar ones count.
GUIDES, NEAREST_GUIDES = 64, 3
#: Terms of least hash that order the documents with the same guides.
LEAST_TERMS = 4
K1, B = 1.2, 0.75
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def bm25(idf: np.ndarray, often: np.ndarray, length: np.ndarray | int, mean_length: float) -> np.ndarray:
    """Weights of terms that stand so often in a document of ``length`` ids."""
    return idf * often * (K1 + 1) / (often + K1 * (1 - B + B * length / mean_length))


def distinct(ids: np.ndarray) -> np.ndarray:
    """Each of ``ids`` once, in order. A stable sort of 16-bit ids is a radix sort."""
    ordered = np.sort(ids, kind="stable")
    return ordered[np.flatnonzero(np.diff(ordered, prepend=ordered[:1] - 1))]


class Places:
    """Sort keys that bring similar documents together, however many there are."""

    def __init__(self, guides: list[np.ndarray], idf: np.ndarray, mean_length: float) -> None:
        self.guides = np.zeros((len(idf), len(guides)), dtype=np.float32)
        for i, guide in enumerate(guides):
            term, often = np.unique(guide, return_counts=True)
            weight = bm25(idf[term], often, len(guide), mean_length)
            self.guides[term, i] = weight / np.linalg.norm(weight)
        seeds = np.arange(LEAST_TERMS, dtype=np.uint64)[:, None] << np.uint64(32)
        self.hashes = (mixed(seeds + np.arange(len(idf), dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)

    def of(self, ids: np.ndarray) -> bytes:
        """The key of a document: its most similar guides, then its least hashes."""
        term = distinct(ids)
        near = np.argsort(-(np.ones(len(term), dtype=np.float32) @ self.guides.take(term, axis=0)), kind="stable")[:NEAREST_GUIDES]
        least = self.hashes.take(term, axis=1).min(axis=1, initial=0xFFFFFFFF)
        return near.astype(np.uint8).tobytes() + least.astype(">u4").tobytes()


def shards(rows: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    """``rows``, each with its ids last, in lists of ``size`` to twice as many ids; a sole list may have fewer."""
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += len(row[-1])
        if n >= 2 * size:
            ends = np.cumsum([len(r[-1]) for r in held])
            cut = int(np.searchsorted(ends, size)) + 1
            yield held[:cut]
            held, n = held[cut:], n - int(ends[cut - 1])
    if held:
        yield held


class Bm25Index:
    """Inverted lists of one shard's documents, each given by its ids."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float) -> None:
        length, self.docs = np.array([len(d) for d in docs]), docs
        entries = np.concatenate(docs).astype(np.int64) * len(docs) + np.repeat(np.arange(len(docs)), length)
        entries, often = np.unique(entries, return_counts=True)  # by term, then by document
        term, self.doc = np.divmod(entries, len(docs))
        self.weight = bm25(idf[term], often, length[self.doc], mean_length)
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(idf)))])

    def forget(self, used: np.ndarray) -> None:
        """Take the documents that ``used`` marks out of the lists; they score 0 from then on."""
        kept = ~used[self.doc]
        self.begin = np.concatenate([[0], np.cumsum(kept)])[self.begin]
        self.doc, self.weight = self.doc[kept], self.weight[kept]

    def scores(self, doc: int) -> np.ndarray:
        """The BM25 score of every document for the terms of one."""
        term = distinct(self.docs[doc]).astype(np.int64)
        begin, end = self.begin[term], self.begin[term + 1]
        skipped = begin - np.concatenate([[0], np.cumsum(end - begin)[:-1]])
        listed = np.arange((end - begin).sum()) + np.repeat(skipped, end - begin)
        return np.bincount(self.doc[listed], self.weight[listed], minlength=len(self.docs))


def filled(index: Bm25Index, lengths: list[int], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of pieces that fill sequences of ``window`` ids."""
    used = np.zeros(len(lengths), dtype=bool)
    seed, start, sequence, offset, following = 0, 0, 0, 0, iter(())
    used[0] = True
    left = listed = len(lengths)
    while True:
        length = min(lengths[seed] - start, window - offset)
        yield seed, start, length, sequence, offset
        start, offset = start + length, offset + length
        if offset == window:
            sequence, offset, following = sequence + 1, 0, None
        if start < lengths[seed]:
            continue
        if used.all():
            return
        if following is None or offset == length:  # the sequence starts with this document, so its neighbours follow
            if left < 0.8 * listed:
                index.forget(used)
                listed = left
            following = iter(np.argsort(np.where(used, np.inf, -index.scores(seed)), kind="stable").tolist())
        seed, start = next(following), 0
        used[seed], left = True, left - 1


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096) -> DataFrame:
    """Pieces of documents that fill sequences of ``window`` ids: (doc_id, start, length, doc_tokens, sequence_id, offset, ids).

    ``docs`` has doc_id and text; more columns are ignored. ``tokenizer`` is a tokenizer
    file; ``end_id`` is put behind each document, and is all that null and empty texts have.
    start is the piece's place in its document of doc_tokens ids, offset its place in its
    sequence; ids are little-endian unsigned 32-bit integers. Each row is a document of its
    own, also if rows repeat or lack a doc_id. An empty table gives no pieces.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_tokenizer(tokenizer).ids, np.array([end_id], dtype=np.uint32)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [np.concatenate([encode(t.as_py()), end]) for t in part["text"]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n": pa.array([len(i) for i in ids], pa.int64()),
                    "ids": pa.array([i.astype(kind).tobytes() for i in ids], pa.binary())})

    spark = docs.sparkSession
    vocabulary = word_tokenizer(tokenizer).tokenizer.get_vocab_size()
    terms = max(vocabulary, end_id + 1)
    kind = np.uint16 if terms <= 1 << 16 else np.uint32
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .mapInArrow(encoded, "doc_id long, n long, ids binary"), "packing_ids", compression="zstd")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                seen[np.frombuffer(ids.as_buffer(), dtype=kind)] += 1  # adds one for an id, however often it is listed
        own = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"term": own, "n": seen[own]})

    n_docs, n_ids = texts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = texts.select("ids").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    have = np.zeros(terms)
    for term, n in counts.collect():  # at most one row per entry of the vocabulary
        have[term] = n
    idf, mean_length = np.log(1 + (n_docs - have + 0.5) / (have + 0.5)), n_ids / max(1, n_docs)

    chance = F.xxhash64("doc_id", "n")
    drawn = [r[0] for r in texts.orderBy(F.col("n") < 100, chance).select(chance).limit(GUIDES).collect()]
    guides = [np.frombuffer(r["ids"], dtype=kind)[:-1] for r in texts.where((F.col("n") > 1) & chance.isin(drawn)).select("ids").limit(GUIDES).collect()]
    places = spark.sparkContext.broadcast(Places(guides, idf, mean_length))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [places.value.of(np.frombuffer(i.as_buffer(), dtype=kind)[:-1]) + ((d or 0) + (1 << 63)).to_bytes(8)
                    for i, d in zip(batch["ids"], batch["doc_id"].to_pylist(), strict=True)]
            task = pa.array([bisect(ends, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([task, pa.array(keys, pa.binary()), *batch.columns], names=["task", "place", *batch.schema.names])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc_id, np.frombuffer(ids, dtype=kind)) for batch in batches
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True))
        for number, shard in enumerate(shards(rows, size), TaskContext.get().partitionId() << 16):
            doc_id, docs = zip(*shard, strict=True)
            pieces = filled(Bm25Index(docs, idf, mean_length), [len(d) for d in docs], window)
            columns = zip(*((doc_id[d], start, length, len(docs[d]), (number << 32) + sequence, offset,
                             docs[d][start:start + length].astype(np.uint32).tobytes())
                            for d, start, length, sequence, offset in pieces), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 6 + [pa.binary()], strict=True)],
                                             names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    size, ends = SHARD_TOKENS, []
    tasks = min(MOST_TASKS, max(1, -(-n_ids // size)))
    schema = "task int, place binary, doc_id long, n long, ids binary"
    if tasks > 1:  # places take time to find, so the ends of each task's range come from a sample of the documents
        drawn = texts.sample(min(1.0, SAMPLED * tasks / n_docs), seed=0).mapInArrow(placed, schema).select("place", "n").toPandas().sort_values("place")
        until = np.searchsorted(drawn["n"].cumsum(), np.arange(1, tasks) * (drawn["n"].sum() / tasks))
        ends = [drawn["place"].iloc[i] for i in until if i < len(drawn)]
    return (texts.mapInArrow(placed, schema).repartitionById(tasks, "task").sortWithinPartitions("place", "n")
            .select("doc_id", "ids").mapInArrow(packed, PIECES))
