"""Words of a corpus that are spelling variants of others: one character apart, and much rarer.

Every edit of a word that could be another word is looked up in Bloom filters of all words, one for each
length, which every task has. Only edits that the filters know are shuffled, to a join with the words
themselves, which sorts out those that the filters took for words by mistake.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text_hashing import mixed
from ticketlens.sources.storage import stored

#: Runs of letters that are words, once A-Z are in lower case.
LETTERS = "a-zÀ-ÿ"
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 500_000
#: Lengths with a filter of their own; longer words share the last one.
LENGTHS = 64
#: Bits of a filter per word, of all filters together at most, of a block, and set for each word.
WORD_BITS, MOST_BITS, BLOCK_BITS, SET_BITS = 16, 1 << 27, 512, 5
#: Multiplies the places of characters in a word's hash; odd, so that it can be divided by.
STEP = 0x9E3779B97F4A7C15
#: Words that a task edits, on average.
WORDS_PER_TASK = 10_000
#: Characters of words whose edits are made at once.
EDITED_CHARS = 200_000


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): how often each word of at least ``min_length`` characters stands in the texts, if at least ``min_count`` times.

    A word is a run of letters a-z and U+00C0 to U+00FF as long as can be, with A-Z, and only those, in lower
    case. Null and empty texts have none. Columns besides text are ignored.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = re.compile(f"[{LETTERS}]{{{min_length},}}").findall, Counter()
        rows = lambda: pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})
        for batch in batches:
            for text in batch["text"]:
                seen.update(words((text.as_py() or "").encode().lower().decode()))
                if len(seen) > COUNTED_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    return (docs.select("text").mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class WordFilters:
    """Blocked Bloom filters of words, one for each length, in one array of bits."""

    def __init__(self, words_by_length: dict[int, int]) -> None:
        self.words = words_by_length
        per_word = min(WORD_BITS, MOST_BITS / max(1, sum(words_by_length.values())))
        blocks = [int(words_by_length.get(n, 0) * per_word) // BLOCK_BITS + 1 for n in range(LENGTHS + 1)]
        self.blocks = np.array(blocks, dtype=np.uint64)
        self.begin = np.cumsum(self.blocks, dtype=np.uint64) - self.blocks
        self.bits = np.zeros(int(self.blocks.sum()) * BLOCK_BITS // 64, dtype=np.uint64)

    def places(self, hashes: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(place in the array, mask) of each bit that stands for words of ``length`` with these hashes."""
        length = min(length, LENGTHS)
        own = mixed(hashes)
        block = (self.begin[length] + (own >> np.uint64(45)) % self.blocks[length]) * np.uint64(BLOCK_BITS // 64)
        for i in range(SET_BITS):
            bit = own >> np.uint64(9 * i) & np.uint64(BLOCK_BITS - 1)
            yield (block + (bit >> np.uint64(6))).astype(np.int64), np.uint64(1) << (bit & np.uint64(63))

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """False for hashes of no word of that length."""
        held = np.ones(hashes.shape, dtype=bool)
        for place, mask in self.places(hashes, length):
            held &= self.bits[place] & mask != 0
        return held


def by_length(words: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Words of one length, their characters as a matrix, and what each adds to its word's hash."""
    words = sorted(words, key=len)
    at = 0
    while at < len(words):
        length = len(words[at])
        own = [w for w in words[at:at + max(1, EDITED_CHARS // max(1, length))] if len(w) == length]
        chars = np.frombuffer("".join(own).encode("utf-32-le"), dtype=np.uint32).reshape(len(own), length).astype(np.uint64)
        steps = np.cumprod(np.full(length, STEP, dtype=np.uint64), dtype=np.uint64)
        yield own, chars, steps
        at += len(own)


def likely_neighbours(words: list[str], filters: WordFilters, letters: list[str]) -> Iterator[tuple[str, str]]:
    """(word, edited word) for edits that the filters take for words: characters removed, or replaced by a later one of ``letters``.

    The other edits are those of the word at the other end.
    """
    divide = np.uint64(pow(STEP, -1, 1 << 64))
    for own, chars, steps in by_length(words):
        length, terms = chars.shape[1], chars * steps
        until = np.cumsum(terms, axis=1, dtype=np.uint64)
        whole = until[:, -1:]
        removed = until - terms + (whole - until) * divide
        for row, i in zip(*np.nonzero(filters.may_hold(removed, length - 1)), strict=True):
            yield own[row], own[row][:i] + own[row][i + 1:]
        for letter in letters:
            later = chars < ord(letter)
            row, i = np.nonzero(later)
            replaced = whole[row, 0] + (np.uint64(ord(letter)) - chars[row, i]) * steps[i]
            held = filters.may_hold(replaced, length)
            for r, j in zip(row[held].tolist(), i[held].tolist(), strict=True):
                yield own[r], own[r][:j] + letter + own[r][j + 1:]


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words``, which holds distinct words and how often each occurs, n.

    Two words are near if one inserted, removed or replaced character makes one the other. form is the near word of
    greatest n, the first by code points of equals, if that is at least ``times`` the word's own n; else
    it and its form_n are null. root is reached by following forms, and is the word itself if it has none.
    n_near counts the near words. An empty table gives no rows.

    The filters take up ``MOST_BITS`` bits at most, so with very many words more edits reach the join, but
    the result stays exact. The driver reads the filters and the letters that words are made of.
    """
    spark = words.sparkSession
    words = stored(words.select("word", "n"), "spelling_words")
    length = F.least(F.length("word"), F.lit(LENGTHS))
    filters = WordFilters(dict(words.groupBy(length.alias("length")).count().collect()))
    letters = [r[0] for r in words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct().collect()]
    empty = spark.sparkContext.broadcast(filters)

    def filter_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, chars, steps in by_length(batch["word"].tolist()):
                hashes = (chars * steps).sum(axis=1, dtype=np.uint64)
                for place, mask in empty.value.places(hashes, chars.shape[1]):
                    yield pd.DataFrame({"place": place, "bits": mask.view(np.int64)})

    bits = words.select("word").mapInPandas(filter_bits, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters.bits[bits["place"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    full = spark.sparkContext.broadcast(filters)

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = set(likely_neighbours(batch["word"].tolist(), full.value, letters))
            yield pd.DataFrame(list(pairs), columns=["word", "near"])

    tasks = math.ceil((sum(filters.words.values()) or 1) / WORDS_PER_TASK)
    likely = words.select("word").repartition(tasks, "word").mapInPandas(neighbours, "word string, near string")
    pairs = likely.join(words.select(F.col("word").alias("near")), "near").select("word", "near")
    pairs = stored(pairs, "spelling_pairs")
    both = pairs.union(pairs.select("near", "word"))
    nearest = (both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word")
               .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")))
    has_form = -F.col("best.rank") >= times * F.col("n")
    found = stored(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.rank")).alias("form_n")), "spelling_forms")

    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles how far a root lies; n grows with every step, so the ways are short
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
