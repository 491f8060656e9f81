"""Text quality by naive Bayes support vectors.

Each text is the set of its n-grams of words and of word shapes. A term's weight is the log
ratio of its rates in the two classes, as in naive Bayes; on the rows scaled by these
weights, a linear hinge-loss model is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import labelled_examples
from ticketlens.llm.text_hashing import LOWER, Sums, mixed, runs, text_bytes, word_spans

#: Hashed terms share this many places.
PLACES = 1 << 18
#: In a shape, all capitals, all small or non-ASCII letters, and all digits are alike.
SHAPE = np.arange(1, 257, dtype=np.uint64)
for first, last in (("A", "Z"), ("a", "z"), ("0", "9")):
    SHAPE[ord(first):ord(last) + 1] = ord(first) + 1
SHAPE[128:] = ord("a") + 1


def features(text: str | None) -> np.ndarray:
    """The places of a text's terms: words, and runs of one to three word shapes.

    A shape keeps the kinds of a word's characters in order, each stretch of one kind once;
    a word that repeats the one before it has a shape of its own.
    """
    data = text_bytes(text)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(1, dtype=np.int64)
    word = Sums(LOWER[data]).of(starts, ends)
    kind = SHAPE[data]
    change = np.append(True, kind[1:] != kind[:-1])
    change[starts] = True
    place = np.concatenate([[0], np.cumsum(change)])
    shape = Sums(kind[change]).of(place[starts], place[ends])
    shape[1:][word[1:] == word[:-1]] = 1
    own = [word, *(runs(shape, n) + np.uint64(n) for n in (1, 2, 3))]
    return np.unique(mixed(np.concatenate(own)) % np.uint64(PLACES - 1)).astype(np.int64) + 1


def fit(rows: list[np.ndarray], label: np.ndarray, weight: np.ndarray, ratio: np.ndarray, cost: float,
        passes: int, seed: int = 7) -> np.ndarray:
    """Weights of a linear model with hinge loss, by dual coordinate descent; index 0 is the bias.

    Each row is 1 at its places, scaled by ``ratio`` and to unit length. ``weight`` scales the
    cost of a row.
    """
    rng, w = np.random.default_rng(seed), np.zeros(PLACES)
    values = [np.append(v / (np.linalg.norm(v) or 1), 1.0) for v in (ratio[r] for r in rows)]
    places = [np.append(r[r > 0], 0) if len(r) else np.zeros(1, dtype=np.int64) for r in rows]
    values = [v[-len(p):] for v, p in zip(values, places, strict=True)]
    sign, dual, limit = 2.0 * label - 1, np.zeros(len(rows)), cost * weight
    square = np.array([v @ v for v in values])
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            slope = sign[i] * (w[places[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope / square[i], 0.0), limit[i])
            if new != dual[i]:
                w[places[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return w


def calibration(margin: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities."""
    a, b = 1.0, 0.0
    target = np.where(label == 1, 1 - 1e-2, 1e-2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        slope, s = weight * (p - target), weight * p * (1 - p) + 1e-9
        h = np.array([[s @ (margin * margin) + 1e-3, s @ margin], [s @ margin, s.sum() + 1e-3]])
        step = np.linalg.solve(h, [slope @ margin + 1e-3 * (a - 1), slope.sum() + 1e-3 * b])
        a, b = a - step[0], b - step[1]
    return float(a), float(b)


def quality_scores(docs: DataFrame, labels: DataFrame, per_class: int = 4000, cost: float = 1.0,
                   passes: int = 10) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text; more columns are ignored).

    ``labels`` (doc_id, label: 1 good, 0 poor) names the examples to learn from; at most
    ``per_class`` of each label are used. score, from 0 to 1, rises with the likelihood of
    label 1; the model is fitted on four fifths of the examples and its scores are
    calibrated on the rest. Null, empty and blank texts are scored like any text, by the
    model's bias. Without examples of both labels, every score is the share of label 1
    among them, or 0.
    """
    known = labelled_examples(docs, labels, per_class)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(places=[features(t) for t in batch["text"]])

    known = known.mapInPandas(placed, "doc_id long, label int, weight double, places array<long>").toPandas()
    known = known.sort_values("doc_id")  # bounded by per_class
    rows, label = [np.asarray(r) for r in known["places"]], known["label"].to_numpy(dtype=float)
    weight = known["weight"].to_numpy(dtype=float)
    if len(set(label)) < 2:
        constant = float(label.mean()) if len(label) else 0.0
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(constant).alias("score"))
    rates = []
    for value in (1, 0):
        own = [r for r, y in zip(rows, label, strict=True) if y == value]
        seen = 1.0 + np.bincount(np.concatenate(own), minlength=PLACES)
        rates.append(seen / seen.sum())
    ratio = np.log(rates[0] / rates[1])
    trial = np.arange(len(rows)) % 5 == 0
    if len(set(label[trial])) < 2 or len(set(label[~trial])) < 2:
        trial[:] = False
    balanced = np.where(label == 1, 1.0, (label == 1).sum() / (label == 0).sum())
    learn = np.flatnonzero(~trial)
    w = fit([rows[i] for i in learn], label[learn], balanced[learn], ratio, cost, passes)

    def margin(places: np.ndarray) -> float:
        places = places[places > 0]
        values = ratio[places]
        return float(w[places] @ values / (np.linalg.norm(values) or 1) + w[0])

    test = np.flatnonzero(trial) if trial.any() else learn
    a, b = calibration(np.array([margin(rows[i]) for i in test]), label[test], weight[test])
    model = docs.sparkSession.sparkContext.broadcast((w * ratio, ratio))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scaled, ratio = model.value
        for batch in batches:
            margins = []
            for text in batch["text"]:
                places = features(text)
                places = places[places > 0]
                margins.append(scaled[places].sum() / (np.linalg.norm(ratio[places]) or 1) + bias)
            score = 1 / (1 + np.exp(-np.clip(a * np.array(margins, dtype=float) + b, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score})

    bias = float(w[0])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInPandas(scored, "doc_id long, score double"))
