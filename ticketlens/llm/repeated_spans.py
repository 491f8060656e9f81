"""Substring de-duplication: drop runs of sentences that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import arrow_columns, unused_name
from ticketlens.llm.text_hashing import Sums, runs, text_bytes, words
from ticketlens.sources.storage import stored

#: Long sentences are cut at these marks too, so that a passage quoted from their middle is found.
ENDS_SENTENCE = np.zeros(256, dtype=bool)
ENDS_SENTENCE[list(b".!?,;:")] = True
#: Words after which a sentence is long, and is cut at words chosen by their neighbourhood.
LONG_SENTENCE = 12
#: Word pairs on either side that a chosen pair is compared with.
REACH = 2


def chosen_words(hashes: np.ndarray) -> np.ndarray:
    """True for words that end a pair whose hash is below those of the ``REACH`` pairs on either side.

    About one word in five is chosen, by its neighbours alone, so a passage has the same ones
    wherever it stands. None is chosen where few words repeat over and over.
    """
    chosen = np.zeros(len(hashes), dtype=bool)
    pairs = runs(hashes, 2)
    n = len(pairs) - 2 * REACH
    if n > 0:
        middle = pairs[REACH:REACH + n]
        chosen[REACH + 1:REACH + 1 + n] = np.all(
            [middle < pairs[i:i + n] for i in range(2 * REACH + 1) if i != REACH], axis=0)
    return chosen


def sentence_runs(text: str | None, sentences: int, least_words: int):
    """(run hashes, sentence after each run's last, first bytes of the sentences) of ``text``.

    A sentence ends with a word that ends in one of . ! ? , ; : or at a line break, and from its
    ``LONG_SENTENCE``-th word on also with a chosen word. Entry i is the run that starts with
    sentence i: ``sentences`` of them, or more until it has ``least_words`` words. The last
    sentences, from which no full run starts, have no entry. A text of ``least_words`` words
    without any full run is one sentence and one run.
    """
    data = np.append(text_bytes(text), np.uint8(10))
    hashes, starts, ends = words(text)
    if not len(hashes):
        return hashes, starts, starts
    marked = ENDS_SENTENCE[data[ends - 1]] | (data[ends] == 10)
    place = np.arange(len(hashes))
    long = place - np.maximum.accumulate(np.where(marked, place, -1)) >= LONG_SENTENCE
    stops = np.flatnonzero(marked | long & chosen_words(hashes)) + 1
    first = np.concatenate([[0], stops[stops < len(hashes)], [len(hashes)]])  # word that starts each sentence
    until = np.maximum(np.arange(len(first) - 1) + sentences, np.searchsorted(first, first[:-1] + least_words))
    until = until[until < len(first)]
    if not len(until) and len(hashes) >= least_words:
        first, until = np.array([0, len(hashes)]), np.array([1])
    return Sums(hashes).of(first[:len(until)], first[until]), until, starts[first[:-1]]


def _first_in_text(hashes: np.ndarray) -> np.ndarray:
    first = np.zeros(len(hashes), dtype=bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    return first


def remove_repeated_spans(docs: DataFrame, sentences: int = 2, least_words: int = 20) -> DataFrame:
    """``docs`` with each repeated run of sentences kept only where it comes first.

    Every run of ``sentences`` or more consecutive sentences with at least ``least_words``
    words is compared with all runs of all documents, whatever its letter case and white
    space. Sentences covered by a run that is not the first of its kind, by doc_id and then
    by place in the text, are cut out of ``text``, and white space at the end of a text so
    changed goes too; all other text stays as it is. All rows
    and columns are kept, with one more, removed_sentences (int), which replaces a column
    of that name. Null texts stay null; a text may become empty. Rows that share a doc_id
    count as one document; rows without doc_id are only compared with themselves.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sentence_runs(t, sentences, least_words)[0] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": [np.unique(h).view(np.int64) for h in found]})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, later in zip(batch["text"].to_pylist(), batch[repeated].to_pylist(), strict=True):
                hashes, until, starts = sentence_runs(text, sentences, least_words)
                drop = ~_first_in_text(hashes)
                if later:
                    drop |= np.isin(hashes.view(np.int64), later)
                change = np.zeros(len(starts) + 1, dtype=np.int64)
                np.add.at(change, np.flatnonzero(drop), 1)
                np.add.at(change, until[drop], -1)
                gone = np.cumsum(change)[:-1] > 0
                if gone.any():
                    data = text.encode("utf-8", "replace")
                    limits = [*starts.tolist(), len(data)]
                    text = (data[:limits[0]] + b"".join(
                        data[limits[i]:limits[i + 1]] for i in np.flatnonzero(~gone))).decode("utf-8").rstrip()
                texts.append(text)
                removed.append(int(gone.sum()))
            yield arrow_columns(batch, kept, text=pa.array(texts, pa.string()), removed_sentences=pa.array(removed, pa.int32()))

    kept = [c for c in docs.columns if c != "removed_sentences"]
    repeated = unused_name(docs, "repeated")
    runs = stored(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
                  .mapInPandas(hashed, "doc_id long, runs array<long>"), "sentence_runs")
    places = runs.select("doc_id", F.explode("runs").alias("run"))
    first = (places.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").drop("last"))
    later = (places.join(first, "run").where("doc_id > first").groupBy(F.col("doc_id").alias("later_id"))
             .agg(F.collect_set("run").alias(repeated)))
    schema = docs.select(*kept, F.lit(0).alias("removed_sentences")).schema
    return (docs.join(later, docs["doc_id"] == later["later_id"], "left")
            .select(*(docs[c] for c in kept), repeated).mapInArrow(cut, schema))
