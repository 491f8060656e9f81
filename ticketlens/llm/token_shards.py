"""Token ids of a corpus in compressed shard files that answer queries without unpacking.

Each shard is a wavelet matrix: one bit-plane per bit of a token id, highest first, where each
plane lists its bits in the order that the planes above leave. With counts of ones per
block, the planes give the token at any place, count a token in any stretch and find its
n-th occurrence. A shard is one row of a Parquet table, in a file of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.tokens import word_tokenizer
from ticketlens.sources.storage import stored

#: A shard is closed as soon as it holds this many ids.
SHARD_TOKENS = 1 << 22
#: Ones are counted up to every so many bytes of a plane.
BLOCK = 64
SCHEMA = ("shard long, n_tokens long, doc_ids array<long>, lengths array<long>, "
          "zeros array<long>, planes array<binary>, ones array<binary>")


class WaveletMatrix:
    """Planes of packed bits over ``n`` ids, with their numbers of zeros and running counts of ones."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ones: list[bytes]) -> None:
        self.n, self.zeros = n, [int(z) for z in zeros]
        self.planes = [np.frombuffer(p, dtype=np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, dtype=np.uint32) for o in ones]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, ones = [], [], []
        for bit in reversed(range(int(ids.max(initial=0)).bit_length())):
            one = (ids >> ids.dtype.type(bit)) & ids.dtype.type(1) != 0
            plane = np.packbits(one)
            counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK), dtype=np.uint32)
            zeros.append(len(ids) - int(counts.sum()))
            planes.append(plane.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32).tobytes())
            ids = np.concatenate([ids[~one], ids[one]])
        return cls(len(ids), zeros, planes, ones)

    def all(self) -> np.ndarray:
        """Every id in order, as unsigned 32-bit integers."""
        wide = len(self.planes) > 16
        ids = np.zeros(self.n, dtype=np.uint32 if wide else np.uint16)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            one = np.unpackbits(plane, count=self.n).view(bool)
            above = np.empty_like(ids)
            above[~one], above[one] = ids[:zeros], ids[zeros:] | ids.dtype.type(1 << bit)
            ids = above
        return ids.astype(np.uint32)

    def _ones_before(self, level: int, place: int) -> int:
        block = place // (8 * BLOCK)
        rest = np.unpackbits(self.planes[level][block * BLOCK:place // 8 + 1], count=place - block * 8 * BLOCK)
        return int(self.ones[level][block]) + int(rest.sum())

    def _bit(self, level: int, place: int) -> int:
        return int(self.planes[level][place // 8]) >> (7 - place % 8) & 1

    def _find(self, level: int, bit: int, nth: int) -> int:
        """The place of the ``nth`` bit of that value in a plane, counted from 0."""
        starts = np.arange(len(self.ones[level]), dtype=np.int64) * 8 * BLOCK
        before = self.ones[level] if bit else starts - self.ones[level]
        block = int(np.searchsorted(before, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK:(block + 1) * BLOCK])
        return block * 8 * BLOCK + int(np.flatnonzero(bits == bit)[nth - int(before[block])])

    def at(self, place: int) -> int:
        """The id at ``place``."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit, before = self._bit(level, place), self._ones_before(level, place)
            place, token = zeros + before if bit else place - before, token << 1 | bit
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` up to, without, ``end``."""
        a, b = self._range(token, start, self.n if end is None else end)
        return b - a

    def occurrence(self, token: int, nth: int) -> int:
        """The place of the ``nth`` occurrence of ``token``, counted from 0."""
        a, b = self._range(token, 0, self.n)
        if not 0 <= nth < b - a:
            raise IndexError(f"{token} occurs {b - a} times")
        place = a + nth
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            place = self._find(level, one, place - self.zeros[level] * one)
        return place


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None) -> None:
    """Encode ``docs`` (doc_id, text; more columns are ignored) and write shard files to the new folder ``path``.

    Documents go in ascending doc_id order, those without doc_id first, and repeated rows
    side by side. ``tokenizer`` is a tokenizer file; null and empty texts have no ids of
    their own. ``end_id`` is put behind each document. An empty table gives no shard.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_tokenizer(tokenizer).ids, np.array([] if end_id is None else [end_id], dtype=np.uint32)
        shard, doc_ids, texts, n = TaskContext.get().partitionId() << 32, [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            matrix = WaveletMatrix.of(ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids)
            row = {"shard": shard, "n_tokens": n, "doc_ids": doc_ids, "lengths": [len(t) for t in texts],
                   "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes],
                   "ones": [o.tobytes() for o in matrix.ones]}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                doc_ids.append(doc_id)
                texts.append(np.concatenate([encode(text.as_py()), end]))
                n += len(texts[-1])
                if n >= SHARD_TOKENS:
                    yield closed()
                    shard, doc_ids, texts, n = shard + 1, [], [], 0
        if doc_ids:
            yield closed()

    many, data = pa.list_(pa.int64()), pa.list_(pa.binary())
    schema = pa.schema({"shard": pa.int64(), "n_tokens": pa.int64(), "doc_ids": many, "lengths": many,
                        "zeros": many, "planes": data, "ones": data})
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(shards, SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document in the shard files under ``path``.

    start counts the ids of all documents before it; ids are little-endian unsigned 32-bit integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ones"]).all().tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                for at in range(0, len(ends), 1000):
                    own = slice(at, at + 1000)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(row["doc_ids"][own], pa.int64()), "start": starts[own] + row["shard_start"], "n_tokens": ends[own] - starts[own],
                        "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(starts[own], ends[own], strict=True)], pa.binary())})

    table = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard file
    # Stored, so that its size is known: while it is small, it goes to the shards, and they stay where they are.
    starts = stored(table.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start")), "shard_starts")
    return table.join(starts, "shard").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
