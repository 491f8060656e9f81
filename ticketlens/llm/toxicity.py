"""Toxicity by the nearest labelled examples under TF-IDF cosine over telling terms.

Only terms whose presence differs most between the labels count: with all terms, the subject
of a text outweighs the few words that make it toxic. Over those terms the search is exact.

The examples lie in a block-max inverted index: for each term, the weights of the examples
that have it, cut into blocks of examples, and the greatest weight per block. A document is
compared with the blocks of highest bound first, and then only with blocks that can hold a
nearer example than those found. Their votes, weighted by nearness, give the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import labelled_examples
from ticketlens.llm.text_hashing import LOWER, Sums, text_bytes, word_spans

#: Everything in ASCII but letters parts words here.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Besides whole words, their first 4, 5 and 6 bytes count as terms, which catches inflected forms.
STEMS = (4, 5, 6)
#: Blocks that are compared before any is left out.
FIRST_BLOCKS = 8


def terms(text: str | None) -> np.ndarray:
    """Hashes of a text's words and of their stems, with repeats."""
    data = text_bytes(text)
    starts, ends = word_spans(data, NOT_LETTERS)
    sums = Sums(LOWER[data])
    own = [sums.of(starts, ends)]
    for n in STEMS:
        long = ends - starts > n
        own.append(sums.of(starts[long], starts[long] + n) + np.uint64(n))
    return np.concatenate(own)


class ExampleIndex:
    """Block-max inverted index over sparse unit vectors.

    ``rows``: per example, (term numbers, weights). Examples with the same strongest term
    get neighbouring places, so that few blocks hold what a document looks for.
    """

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], n_terms: int, block: int = 64) -> None:
        self.order = np.array(sorted(range(len(rows)), key=lambda i: (
            int(rows[i][0][np.argmax(rows[i][1])]) if len(rows[i][0]) else n_terms, i)), dtype=np.int64)
        self.block, self.blocks = block, -(-len(rows) // block)
        term = np.concatenate([rows[i][0] for i in self.order] or [np.zeros(0, dtype=np.int64)])
        weight = np.concatenate([rows[i][1] for i in self.order] or [np.zeros(0)])
        place = np.repeat(np.arange(len(rows)), [len(rows[i][0]) for i in self.order])
        by_term = np.argsort(term * (len(rows) + 1) + place)
        term, self.place, self.weight = term[by_term], place[by_term], weight[by_term]
        cell = term * self.blocks + self.place // block
        self.begin = np.searchsorted(cell, np.arange(n_terms * self.blocks + 1))
        self.highest = np.zeros(n_terms * self.blocks)
        np.maximum.at(self.highest, cell, self.weight)
        self.highest = self.highest.reshape(n_terms, self.blocks)

    def _scored(self, term: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places, cosines) of the examples in ``blocks`` that share a term."""
        cells = (term[:, None] * self.blocks + np.sort(blocks)).ravel()
        begin, sizes = self.begin[cells], self.begin[cells + 1] - self.begin[cells]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1]) + np.repeat(begin - ends + sizes, sizes)
        scores = np.bincount(self.place[entries], self.weight[entries] * np.repeat(np.repeat(weight, len(blocks)), sizes))
        hit = np.flatnonzero(scores > 0)
        return hit, scores[hit]

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(example numbers, cosines) of the ``k`` nearest examples with a cosine above 0.

        The few blocks of highest bound go first; of the rest, only those that can still hold
        a nearer example than the last one found.
        """
        bound = weight @ self.highest[term] * (1 + 1e-9)
        order = np.argsort(-bound, kind="stable")
        order = order[:np.count_nonzero(bound > 0)]
        if not len(order):
            return np.zeros(0, dtype=np.int64), np.zeros(0)
        places, scores = self._scored(term, weight, order[:FIRST_BLOCKS])
        least = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else 0.0
        rest = order[FIRST_BLOCKS:]
        rest = rest[bound[rest] >= least]
        if len(rest):
            more, their = self._scored(term, weight, rest)
            places, scores = np.append(places, more), np.append(scores, their)
        best = np.lexsort((places, -scores))[:k]
        return self.order[places[best]], scores[best]


def toxicity_scores(docs: DataFrame, labels: DataFrame, k: int = 15, per_class: int = 3000,
                    n_terms: int = 1024) -> DataFrame:
    """(doc_id, score, neighbours) for each row of ``docs`` (doc_id, text; more columns are ignored).

    ``labels`` (doc_id, label: 1 toxic, 0 not) names the examples; at most ``per_class`` of
    each label are used. The terms are the ``n_terms`` whose presence differs most between
    the labels; their inverse document frequencies come from all documents. score is the
    share of toxic votes of the ``k`` nearest examples, each weighted by its squared cosine
    and by how many labelled documents it stands for, with the general share of toxic
    documents among those without any of the terms as one weak vote. neighbours are the
    voters' doc_ids, nearest first. Texts without any of the terms, and null or empty ones,
    get that general share. Without labels the score is 0.
    """
    spark = docs.sparkSession
    examples = labelled_examples(docs, labels, per_class).cache()

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(terms(t)) for t in batch["text"]]
            sizes = [len(f) for f in found]
            if sum(sizes):
                yield pd.DataFrame({"term": np.concatenate(found).view(np.int64), "label": np.repeat(batch["label"].to_numpy(), sizes)})

    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    share = {label: F.sum((F.col("label") == label).cast("int")) / max(1, sizes.get(label, 0)) for label in (0, 1)}
    chosen = (examples.mapInPandas(presence, "term long, label int").groupBy("term")
              .agg(share[1].alias("a"), share[0].alias("b"), F.count("*").alias("n")).where("n > 2")
              .orderBy(F.desc(F.pow(F.col("a") - F.col("b"), 2) / (F.col("a") + F.col("b"))), "term").limit(n_terms))
    vocabulary = np.sort(np.array([r["term"] for r in chosen.select("term").collect()], dtype=np.int64).view(np.uint64))

    def counted(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        own = terms(text)
        at = np.searchsorted(vocabulary, own)
        at = at[vocabulary[np.minimum(at, len(vocabulary) - 1)] == own] if len(vocabulary) else at[:0]
        return np.unique(at, return_counts=True)

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                total[counted(text)[0]] += 1
        yield pd.DataFrame({"term": np.append(np.arange(len(total)), -1), "n": np.append(total, rows)})

    have = dict(docs.select("text").mapInPandas(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    idf = np.log((1 + have.get(-1, 0)) / (1 + np.array([have.get(t, 0) for t in range(len(vocabulary))], dtype=float))) + 1

    def vector(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        at, n = counted(text)
        weight = (1 + np.log(n)) * idf[at]
        return at, weight / (np.linalg.norm(weight) or 1)

    known = examples.orderBy("doc_id").toPandas()  # bounded by per_class
    examples.unpersist()
    rows = [vector(t) for t in known["text"]]
    index = ExampleIndex(rows, len(vocabulary))
    ids, label, weight = (known[c].to_numpy() for c in ("doc_id", "label", "weight"))
    bare = np.array([not len(r[0]) for r in rows], dtype=bool)
    general = float((weight * label)[bare].sum() / weight[bare].sum()) if bare.any() else float(label.mean() if len(label) else 0)
    model = spark.sparkContext.broadcast((index, ids, label, weight))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, ids, label, weight = model.value
        for batch in batches:
            scores, voters = [], []
            for text in batch["text"]:
                at, w = vector(text)
                near, cosine = index.nearest(at, w, k) if len(at) else (np.zeros(0, dtype=np.int64), np.zeros(0))
                votes = cosine ** 2 * weight[near]
                scores.append(float((votes @ label[near] + 0.1 * general) / (votes.sum() + 0.1)))
                voters.append(ids[near])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "neighbours": voters})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInPandas(scored, "doc_id long, score double, neighbours array<long>"))
