"""Byte-level byte-pair encoding and decoding with a ranks file, in NumPy matrices.

A text is cut by a split pattern, and each new piece that is no token itself joins a matrix of
pieces of like length, one row each. In every round, each row merges its leftmost pair of
least rank, found by hashing, and moves up what stood behind it.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rank of what is no pair.
NONE = np.int64(1) << 40
#: Longer pieces take a heap instead of a row, since a row needs a round for each merge.
LONGEST_ROW = 128
#: Pieces whose ids a worker keeps before it starts anew.
KEPT_PIECES = 800_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token -> rank from a ranks file, whose lines hold a token in base64, a blank and its rank."""
    with open(path, encoding="ascii") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, lines))}


class PairRanks:
    """Rank of the token that two neighbouring tokens make, in a hash table with open addressing."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {(ranks[t[:i]], ranks[t[i:]]): r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, NONE)
        left = np.array(list(pairs), dtype=np.int64).reshape(-1, 2)
        keys, ranks_ = left[:, 0] << 32 | left[:, 1], np.fromiter(pairs.values(), np.int64, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks_[placed]
            keys, ranks_, slots = keys[~placed], ranks_[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of any number of pairs; ``NONE`` where two tokens make none or either is -1."""
        keys = np.where((left < 0) | (right < 0), -2, left << 32 | right).ravel()
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.ranks[slots], NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0) & (keys >= 0))
        slots, keys = slots[open_], keys[open_]
        while len(open_):
            slots = (slots + 1) & (len(self.keys) - 1)
            hit = self.keys[slots] == keys
            found[open_[hit]] = self.ranks[slots[hit]]
            on = ~hit & (self.keys[slots] >= 0)
            open_, slots, keys = open_[on], slots[on], keys[on]
        return found.reshape(left.shape)


def merged_rows(ids: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """Merge each row of ``ids`` (padded with -1) until no pair is left; the result is padded alike."""
    result, row = ids.copy(), np.arange(len(ids))
    ranks = pairs.of(ids[:, :-1], ids[:, 1:])
    while len(row) and ids.shape[1] > 1:
        at = np.argmin(ranks, axis=1)
        least = ranks[np.arange(len(row)), at]
        on = least < NONE
        result[row[~on], :ids.shape[1]] = ids[~on]
        result[row[~on], ids.shape[1]:] = -1
        ids, ranks, row, at, least = ids[on], ranks[on], row[on], at[on], least[on]
        every, column = np.arange(len(row)), np.arange(ids.shape[1] - 1)
        behind = column > at[:, None]
        ids = np.where(behind, ids[:, 1:], ids[:, :-1])
        ranks = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
        ids[every, at] = least
        if not ids.shape[1] > 1:
            result[row, :1], result[row, 1:] = ids, -1
            break
        right = np.minimum(at + 1, ids.shape[1] - 1)
        after = pairs.of(ids[every, at], np.where(right > at, ids[every, right], -1))
        before = pairs.of(np.where(at > 0, ids[every, at - 1], -1), ids[every, at])
        inner, outer = at < ranks.shape[1], at > 0
        ranks[every[inner], at[inner]] = after[inner]
        ranks[every[outer], at[outer] - 1] = before[outer]
    return result


def merged_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one long piece, by a heap of pairs and links between neighbours."""
    n = len(piece)
    end, following, previous = list(range(1, n + 1)), list(range(1, n + 1)), list(range(-1, n - 1))

    def offer(i: int) -> None:
        if i >= 0 and following[i] < n:
            rank = ranks.get(piece[i:end[following[i]]])
            if rank is not None:
                heapq.heappush(heap, (rank, i, end[following[i]]))

    heap: list[tuple[int, int, int]] = []
    for i in range(n):
        offer(i)
    while heap:
        _, i, until = heapq.heappop(heap)
        j = following[i]
        if end[i] == i or j >= n or end[j] != until:
            continue  # either side has been merged since
        end[i], end[j], following[i] = until, j, following[j]
        if following[i] < n:
            previous[following[i]] = i
        offer(i)
        offer(previous[i])
    found, i = [], 0
    while i < n:
        found.append(ranks[piece[i:end[i]]])
        i = following[i]
    return found


class BytePairEncoder:
    """Encodes texts with ``ranks``, each match of ``pattern`` separately."""

    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        self.ranks, self.find = ranks, regex.compile(pattern).findall
        self.pairs = PairRanks(ranks)
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.known: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> dict[str, bytes]:
        found, rows = {}, {}
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            rank = self.ranks.get(data)
            if rank is not None:
                found[piece] = np.int32(rank).tobytes()
            elif len(data) > LONGEST_ROW:
                found[piece] = np.array(merged_long(data, self.ranks), dtype=np.int32).tobytes()
            else:
                rows.setdefault(-(-len(data) // 4), []).append((piece, data))
        for quarter, bucket in rows.items():
            for at in range(0, len(bucket), 8192):
                own = bucket[at:at + 8192]
                data = np.frombuffer(b"".join(d.ljust(4 * quarter, b"\0") for _, d in own), dtype=np.uint8)
                ids = self.byte[data].reshape(len(own), -1)
                ids[np.arange(4 * quarter) >= np.array([len(d) for _, d in own])[:, None]] = -1
                merged = merged_rows(ids, self.pairs).astype(np.int32)
                ends = np.cumsum((merged >= 0).sum(axis=1)) * 4
                flat, start = merged[merged >= 0].tobytes(), 0
                for (piece, _), end in zip(own, ends.tolist(), strict=True):
                    found[piece] = flat[start:end]
                    start = end
        return found

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null one."""
        if len(self.known) > KEPT_PIECES:
            self.known = {}
        pieces = [self.find(t or "") for t in texts]
        found = [list(map(self.known.get, own)) for own in pieces]
        new = {p for own, ids in zip(pieces, found, strict=True) if None in ids for p, i in zip(own, ids, strict=True) if i is None}
        encoded = self._encode(list(new))
        result = [np.frombuffer(b"".join(ids if None not in ids else [i or encoded[p] for p, i in zip(own, ids, strict=True)]), dtype=np.int32)
                  for own, ids in zip(pieces, found, strict=True)]
        self.known.update((p, i) for p, i in encoded.items() if len(p) <= LONGEST_ROW)
        return result


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str) -> DataFrame:
    """(doc_id, ids: array<int>) for each row of ``docs`` (doc_id, text; more columns are ignored).

    ``ranks`` maps every single byte and each token to its rank, which is its id; ``pattern``
    splits a text into the pieces that merges stay within. No text is a special token. Null
    and empty texts have no ids; repeated rows are repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary, whatever the number of rows

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(shared.value, pattern)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                ids = encoder.ids(part["text"].to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(encoded, "doc_id long, ids array<int>"))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the column decoded: the bytes that its ``ids`` stand for; null for null ids."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = encoded.select(*kept, F.lit(None).cast("binary").alias("decoded")).schema

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.binary())
        for batch in batches:
            ids = batch["ids"]
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
            _, offsets, data = table.take(ids.flatten()).buffers()  # the tokens' bytes, one behind the other
            starts = np.frombuffer(offsets, dtype=np.int32)[ends] if ends[-1] else ends.astype(np.int32)
            texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts.tobytes()), data or pa.py_buffer(b"")])
            texts = pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], names=[*kept, "decoded"])

    return encoded.select(*kept).mapInArrow(decoded, schema)
