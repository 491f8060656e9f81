import random

import numpy as np
import pytest

from ticketlens.llm.quality import quality_scores
from ticketlens.llm.toxicity import ExampleIndex, toxicity_scores


def test_block_max_index_finds_the_exact_nearest():
    rng = np.random.default_rng(2)
    dense = np.where(rng.random((700, 90)) < 0.06, rng.random((700, 90)), 0)
    dense[5] = 0
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)
    index = ExampleIndex([(np.flatnonzero(r), r[r > 0]) for r in dense], 90, block=16)
    for row in dense[:100]:
        numbers, cosines = index.nearest(np.flatnonzero(row), row[row > 0], 15)
        want = dense @ row
        assert np.allclose(cosines, np.sort(want[want > 0])[::-1][:15])
        assert np.allclose(want[numbers], cosines) and len(set(numbers)) == len(numbers)


def labelled_texts(seed):
    """Two kinds of texts made up for the test, told apart by a few marked words, and odd ones without labels."""
    rng = random.Random(seed)
    plain, marked = [["".join(rng.choices("abcdefghijkl", k=6)) for _ in range(n)] for n in (400, 12)]
    rows = []
    for i in range(1200):
        bad = i % 4 == 0
        words = rng.choices(plain, k=60) + (rng.choices(marked, k=8) if bad else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(bad)))
    return rows, [(2000, None), (2001, ""), (2002, "1 2 %"), (2003, rows[0][1] * 3000), (None, "x y"), (7, rows[7][1])]


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_held_out_documents_are_scored_well(spark, scores):
    rows, odd = labelled_texts(3)
    docs = spark.createDataFrame([(i, t, 9, "x") for i, t, _ in rows] + [(*o, 9, "x") for o in odd], "doc_id long, text string, label int, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5], "doc_id long, label int")
    got = scores(docs, labels).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in got)
    score = {r["doc_id"]: r["score"] for r in got}
    right = [(score[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert np.mean(right) >= 0.95


@pytest.mark.parametrize("scores", [toxicity_scores, quality_scores])
def test_without_documents_or_labels(spark, scores):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    assert scores(docs.limit(0), labels).collect() == []
    assert [r["score"] for r in scores(docs, labels.limit(0)).collect()] == [0]
    assert [r["score"] for r in scores(docs, labels).collect()] == [pytest.approx(1)]
