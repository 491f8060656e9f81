"""Which tokens of one tokenizer go with which of another, counted over a corpus.

Both tokenizers cut the same bytes. Places where tokens of both end cut a text into groups, and each token of
one side is linked with each of the other in its group. How many documents link a pair of ids is counted outside
of memory: the pairs of some thousand documents at a time are sorted, split by the id of the first side
and written as compressed runs. The runs of a split are merged through a heap, which takes all pairs of one first
id before the next, so that the pair most documents have is known at once. What was counted then
goes back to the runs, and from there to their documents.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ticketlens.llm.pair_index import pair_index_encoder, small_batches
from ticketlens.sources.storage import stored

#: First-side ids are split into so many ranges, and a merge takes up to so many runs at once.
SPLITS, FAN_IN = 64, 64
#: Bytes of texts whose pairs make one set of runs, unless a single text has more.
RUN_BYTES = 4_000_000
DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
RUN = "chunk long, place int, split int, pairs binary, counts binary, records binary, links binary"
MERGED = "split int, chunk long, pairs binary, counts binary, best binary"


def packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def unpacked(data: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=dtype)


class PieceTokens:
    """Ids of a sentencepiece model and the bytes that each stands for."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        pieces = range(self.model.get_piece_size())
        self.tokens = [bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
                       else self.model.id_to_piece(i).replace("▁", " ").encode() for i in pieces]
        self.lengths = np.array(list(map(len, self.tokens)))

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, or none if they do not stand for the text behind a blank."""
        found = self.model.encode(texts, num_threads=1)
        return [np.array(ids if b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode("utf-8", "replace") else [], dtype=np.int32)
                for text, ids in zip(texts, found, strict=True)]


class Aligned:
    """Groups and links of the tokens of several texts, each given by its ids of either side."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], lengths: tuple[np.ndarray, np.ndarray]) -> None:
        self.sizes = [np.array(list(map(len, side))) for side in (a, b)]
        self.ids = [np.concatenate([np.empty(0, np.int32), *side]) for side in (a, b)]
        ends = [np.cumsum(size[i]) for i, size in zip(self.ids, lengths, strict=True)]
        common = np.intersect1d(*ends, assume_unique=True)
        self.group = [np.searchsorted(common, e) for e in ends]
        self.in_group = [np.bincount(g, minlength=len(common)) for g in self.group]
        last = np.concatenate([[0], np.cumsum(self.sizes[0])])
        self.groups_before = np.concatenate([self.group[0], [len(common)]])[last]  # the groups of a text follow those of the one before
        self.n_groups = np.diff(self.groups_before)

    def written(self) -> list[bytes]:
        """The groups of each text: ids joined by commas, sides by a bar and groups by semicolons."""
        (a, b), (n_a, n_b) = self.ids, self.in_group
        place_a = np.arange(len(a)) + (np.cumsum(n_b) - n_b)[self.group[0]]
        place_b = np.arange(len(b)) + np.cumsum(n_a)[self.group[1]]
        token, mark = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
        token[place_a], token[place_b] = a, b
        ends = np.cumsum(n_a + n_b)
        mark[ends - 1], mark[ends - n_b - 1] = 2, 1
        most = int(token.max(initial=0)) + 1
        texts = pa.array([f"{i}{end}".encode() for end in ",|;" for i in range(most)], pa.binary()) if most > 1 or len(token) else pa.array([], pa.binary())
        _, offsets, data = texts.take(pa.array(mark * most + token)).buffers()
        text_ends = np.frombuffer(offsets, np.int32)[np.concatenate([[0], ends])[self.groups_before]] if len(token) else np.zeros(len(self.groups_before), int)
        data = memoryview(data or b"")
        return [bytes(data[start:max(start, end - 1)]) for start, end in zip(text_ends[:-1].tolist(), text_ends[1:].tolist(), strict=True)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair of ids, links) of each pair that a text links, pairs as first id << 32 | second id, sorted by pair and text.

        Equal ids within a group are counted before they are paired, so a group costs as much as it has different pairs.
        """
        distinct = []
        for ids, group in zip(self.ids, self.group, strict=True):
            key, n = np.unique(group.astype(np.int64) << 32 | ids, return_counts=True)
            distinct.append((key >> 32, key & 0xFFFFFFFF, n))
        (group_a, a, n_a), (group_b, b, n_b) = distinct
        partners = np.bincount(group_b, minlength=len(self.in_group[0]))
        of_a = partners[group_a]
        left = np.repeat(np.arange(len(a)), of_a)
        right = np.arange(len(left)) - np.repeat(np.cumsum(of_a) - of_a, of_a) + (np.cumsum(partners) - partners)[group_a][left]
        text = np.searchsorted(self.groups_before, group_a[left], side="right") - 1
        pair, n = a[left] << 32 | b[right], n_a[left] * n_b[right]
        order = np.argsort(pair, kind="stable")  # texts are in order already
        text, pair, n = text[order], pair[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(pair) != 0) | (np.diff(text) != 0)])[:len(pair)])
        return text[first], pair[first], np.add.reduceat(n, first) if len(first) else n


def merged_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(pairs, counts) of one first id after the other, over runs of sorted pairs and counts."""
    cuts = []
    for pairs, _ in runs:
        first = pairs >> 32
        begin = np.flatnonzero(np.concatenate([[True], np.diff(first) != 0])[:len(first)])
        cuts.append((first[begin].tolist(), [*begin.tolist(), len(pairs)]))
    heap = [(ids[0], run, 0) for run, (ids, _) in enumerate(cuts) if ids]
    heapq.heapify(heap)
    while heap:
        least, parts = heap[0][0], []
        while heap and heap[0][0] == least:
            _, run, at = heap[0]
            ids, begin = cuts[run]
            parts.append([column[begin[at]:begin[at + 1]] for column in runs[run]])
            if at + 1 < len(ids):
                heapq.heapreplace(heap, (ids[at + 1], run, at + 1))
            else:
                heapq.heappop(heap)
        pairs, counts = map(np.concatenate, zip(*parts, strict=True))
        pairs, where = np.unique(pairs, return_inverse=True)
        yield pairs, np.bincount(where, counts).astype(np.int64)


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    runs = [(unpacked(p, "i8"), unpacked(c, "i8")) for p, c in zip(rows["pairs"], rows["counts"], strict=True)]
    found = [(pairs, counts, counts == counts.max()) for pairs, counts in merged_runs(runs)]
    return pd.DataFrame([{"split": rows["split"].iloc[0], "chunk": rows["chunk"].iloc[0], **{name: packed(np.concatenate(column)) for name, column in
                                                            zip(("pairs", "counts", "best"), zip(*found, strict=True), strict=True)}}])


def _counted(merged: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
    """(chunk, texts, sums): what the pairs of each run add to the texts of its chunk."""
    results = []
    if len(runs):
        pairs, counts, best = (unpacked(merged[c].iloc[0], t) for c, t in (("pairs", "i8"), ("counts", "i8"), ("best", "?")))
        for run in runs.itertuples():
            own = np.searchsorted(pairs, unpacked(run.pairs, "i8"))
            at = np.repeat(own, unpacked(run.counts, "i8"))
            text, where = np.unique(unpacked(run.records, "i4"), return_inverse=True)
            links = unpacked(run.links, "i8")
            of_best = np.bincount(where, links * best[at]).astype(np.int64)
            total = np.zeros(len(text), np.int64)
            np.add.at(total, where, links * counts[at])
            results.append({"chunk": run.chunk, "texts": packed(text.astype(np.int32)), "sums": packed(np.stack([of_best, total]))})
    return pd.DataFrame(results, columns=["chunk", "texts", "sums"])


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    texts = np.concatenate([unpacked(t, "i4") for t in rows["texts"]])
    sums = np.concatenate([unpacked(s, "i8").reshape(2, -1) for s in rows["sums"]], axis=1)
    text, where = np.unique(texts, return_inverse=True)
    total = np.zeros((2, len(text)), np.int64)
    np.add.at(total, (slice(None), where), sums)
    return pd.DataFrame({"chunk": rows["chunk"].iloc[0], "place": text, "n_best": total[0], "count_sum": total[1]})


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """How the tokens of two tokenizers go together in each row of ``docs`` (doc_id, text; more columns are ignored).

    Side a is a byte-level file of the tokenizers library, side b a sentencepiece model; both encode the
    text behind a blank, and no text is a special token. Result: doc_id; n_a, n_b: tokens; n_groups; n_links;
    n_best: links to a partner that more documents link with the first id than any other, or as many; count_sum:
    documents that link the pair, summed over links; groups_sha256: digest of the groups as
    ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or that the pieces of side b do not give back, have
    no tokens: zeros and an empty groups_sha256. Each row is a document, also if rows repeat or lack a doc_id.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_side, b_side = pair_index_encoder(byte_tokenizer, added=False), PieceTokens(piece_model)
        lengths = np.array(list(map(len, a_side.vocabulary.tokens))), b_side.lengths
        span = -(-len(lengths[0]) // SPLITS)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in small_batches(batch, RUN_BYTES):
                texts = [t or "" for t in part["text"].to_pylist()]
                b = [ids for at in range(0, len(texts), 200) for ids in b_side.ids(texts[at:at + 200])]
                a = a_side.ids([f" {t}" if len(ids) else "" for t, ids in zip(texts, b, strict=True)])
                both = Aligned(a, b, lengths)
                text, pair, links = both.links()
                per_text = np.bincount(text, links, minlength=len(texts)).astype(np.int64)
                digests = [hashlib.sha256(w).hexdigest() if w else "" for w in both.written()]
                rows = pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_a": both.sizes[0], "n_b": both.sizes[1], "n_groups": both.n_groups, "n_links": per_text,
                    "groups": digests, "chunk": np.full(len(texts), chunk), "place": np.arange(len(texts), dtype=np.int32)})
                yield pa.RecordBatch.from_arrays([rows[f.name] if f.name in rows.schema.names else pa.nulls(len(texts), f.type) for f in schema], schema=schema)
                first = np.flatnonzero(np.concatenate([[True], np.diff(pair) != 0])[:len(pair)])
                split = (pair[first] >> 32) // span
                runs = []
                for own in np.split(np.arange(len(first)), np.flatnonzero(np.diff(split)) + 1):
                    if len(own):
                        begin, end = first[own[0]], first[own[-1] + 1] if own[-1] + 1 < len(first) else len(pair)
                        runs.append({"chunk": chunk, "split": int(split[own[0]]), "pairs": packed(pair[first[own]]),
                                     "counts": packed(np.diff(np.append(first[own], end)).astype(np.int64)),
                                     "records": packed(text[begin:end].astype(np.int32)), "links": packed(links[begin:end])})
                yield pa.RecordBatch.from_pylist(runs, schema=schema)
                chunk += 1

    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[t]) for name, t in (c.split() for c in f"{DOCUMENT}, {RUN}".split(", "))])
    table = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(aligned, f"{DOCUMENT}, {RUN}"), "alignment_runs")
    runs = table.where("split is not null").select("chunk", "split", "pairs", "counts", "records", "links")

    merged, chunks = runs.select("split", "chunk", "pairs", "counts"), table.select("chunk").distinct().count()
    while chunks > FAN_IN:  # runs of a split are merged some at a time, until one merge takes all that are left
        chunks = math.ceil(chunks / FAN_IN)
        some = merged.withColumn("chunk", F.pmod(F.xxhash64("chunk"), F.lit(chunks)))
        merged = stored(some.groupBy("split", "chunk").applyInPandas(_merge, MERGED), "alignment_merged")
    merged = merged.groupBy("split").applyInPandas(_merge, MERGED)
    parts = math.ceil(runs.count() / SPLITS / FAN_IN)
    runs = runs.withColumn("part", F.pmod(F.xxhash64("chunk"), F.lit(parts)).cast("int"))
    merged = merged.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    sums = (merged.groupBy("split", "part").cogroup(runs.groupBy("split", "part")).applyInPandas(_counted, "chunk long, texts binary, sums binary")
            .groupBy("chunk").applyInPandas(_by_document, "chunk long, place int, n_best long, count_sum long"))
    return (table.where("split is null").join(sums, ["chunk", "place"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")],
                    F.col("groups").alias("groups_sha256")))
