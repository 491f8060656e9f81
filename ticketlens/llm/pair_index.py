"""Byte-level byte-pair encoding and decoding with a tokenizer file, by an index of where each pair stands.

The new words of many texts are laid out one behind the other, and each pair that a merge exists for is
mapped to all of its places. The merge of least rank among them is applied to every place of its
pair, which ends the lists of pairs that it breaks up and adds to those of the pairs it makes, until no pair is left.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.byte_pairs import decode_ids

#: Splits texts into the words that merges stay within.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker keeps before it starts anew, and the longest that it keeps.
KEPT_WORDS, LONGEST_KEPT = 800_000, 64
#: Characters of texts that are encoded together, unless a single text has more.
BATCH_CHARS = 4_000_000


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be seen, else the next from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteVocabulary:
    """Tokens and merges of a byte-level tokenizer file of the tokenizers library.

    tokens: the bytes of each id; added: texts that are a token wherever they stand, and their ids;
    merges: left and right id in one number -> (rank, id of both together).
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        model, splits = saved["model"], saved["pre_tokenizer"]
        if model["type"] != "BPE" or splits["type"] != "ByteLevel" or splits["add_prefix_space"] or saved["normalizer"]:
            raise ValueError(f"{path}: not a plain byte-level byte-pair tokenizer")
        letters = byte_letters()
        ids = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in saved["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in self.added.items())]:
            self.tokens[i] = token
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (bytes(letters[c] for c in side) for side in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[ids[left] << 32 | ids[right]] = rank, ids[left + right]
        if len({i for _, i in self.merges.values()}) < len(self.merges):
            raise ValueError(f"{path}: two merges make one token, so merges cannot be applied to all words at once")


def merge_everywhere(words: list[bytes], vocabulary: ByteVocabulary) -> list[bytes]:
    """The ids of each word, as the bytes of 32-bit integers."""
    merges = vocabulary.merges
    ends = np.cumsum([len(w) + 1 for w in words])  # an empty place ends each word
    first = np.full(int(ends[-1]), -1, dtype=np.int64)
    inside = np.ones(len(first), dtype=bool)
    inside[ends - 1] = False
    first[inside] = vocabulary.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]

    places: dict[int, list[int]] = {}  # rank of a merge -> where its pair stands, or stood
    pair = np.where((first[:-1] >= 0) & (first[1:] >= 0), first[:-1] << 32 | first[1:], -1)
    order = np.argsort(pair, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1):
        if len(part) and (known := merges.get(int(pair[part[0]]))):
            places[known[0]] = part.tolist()
    active = list(places)
    heapq.heapify(active)
    pair_of = {rank: (key >> 32, key & 0xFFFFFFFF, made) for key, (rank, made) in merges.items()} if active else {}

    ids, n = first.tolist(), len(first)
    following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
    while active:
        rank = heapq.heappop(active)
        left, right, made = pair_of[rank]
        for at in sorted(places.pop(rank)):
            behind = following[at]
            if ids[at] != left or behind >= n or ids[behind] != right:
                continue  # another merge has taken part of this pair
            after, before = following[behind], previous[at]
            ids[at], ids[behind], following[at] = made, -2, after
            if after < n:
                previous[after] = at
            for place, key in ((before, ids[before] << 32 | made), (at, made << 32 | ids[after] if after < n else -1)):
                if place >= 0 and (known := merges.get(key)):
                    if known[0] not in places:
                        places[known[0]] = []
                        heapq.heappush(active, known[0])
                    places[known[0]].append(place)
    merged = np.array(ids, dtype=np.int64)
    kept = merged >= 0
    until = np.cumsum(kept)[ends - 1] * 4
    data = merged[kept].astype(np.int32).tobytes()
    return [data[a:b] for a, b in zip([0, *until[:-1].tolist()], until.tolist(), strict=True)]


class PairIndexEncoder:
    """Encodes texts, each distinct word once. With ``added``, the vocabulary's added tokens are found in texts."""

    def __init__(self, vocabulary: ByteVocabulary, added: bool = True) -> None:
        self.vocabulary, self.words = vocabulary, regex.compile(WORDS).findall
        self.known: dict[str, bytes] = {}
        self.added = {t: np.int32(i).tobytes() for t, i in vocabulary.added.items()} if added else {}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split if self.added else None

    def _pieces(self, text: str) -> list[str]:
        if not any(t in text for t in self.added):
            return self.words(text)
        parts = self.cut(text)
        return [piece for i, part in enumerate(parts) for piece in ([f"\0{part}"] if i % 2 else self.words(part))]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        if not self.known:
            self.known = {f"\0{t}": i for t, i in self.added.items()}
        pieces = [self._pieces(t) for t in texts]
        new = list(set().union(*pieces) - self.known.keys())
        if new:
            self.known.update(zip(new, merge_everywhere([w.encode("utf-8", "replace") for w in new], self.vocabulary), strict=True))
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, own)), dtype=np.int32) for own in pieces]
        for word in new:
            if len(word) > LONGEST_KEPT:
                del self.known[word]
        return found


@cache
def pair_index_encoder(path: str, added: bool = True) -> PairIndexEncoder:
    """The encoder of a tokenizer file, kept by a worker process with the words it knows from one task to the next."""
    return PairIndexEncoder(ByteVocabulary(path), added)


def small_batches(batch: pa.RecordBatch, chars: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """``batch``, which has a column text, in parts of about ``chars`` characters or a single longer text."""
    ends = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]])
    at = 0
    while at < len(batch):
        until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + chars, side="right")))
        yield batch.slice(at, until - at)
        at = until


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids: array<int>) for each row of ``docs`` (doc_id, text; more columns are ignored).

    ``tokenizer`` is a byte-level file of the tokenizers library, and the ids are those it gives
    without special tokens around the text. Its added tokens are found where a text has them.
    Null and empty texts have no ids; repeated rows are repeated; an empty table gives no rows.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_index_encoder(tokenizer)
        for batch in batches:
            for part in small_batches(batch):
                ids = encoder.ids([t or "" for t in part["text"].to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the column decoded: the bytes, UTF-8 for whole texts, that its ``ids`` stand for; null for null ids."""
    return decode_ids(encoded, {token: i for i, token in enumerate(ByteVocabulary(tokenizer).tokens)})
