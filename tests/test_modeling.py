"""Model jobs: deterministic ones match their result SQL; learned ones beat chance."""

import os

import pytest


def _weighted_f1(rows):
    labels = {0, 1, 2}
    n = len(rows)
    total = 0.0
    for c in labels:
        tp = sum(1 for a, p in rows if a == c and p == c)
        support = sum(1 for a, _ in rows if a == c)
        npred = sum(1 for _, p in rows if p == c)
        prec = tp / npred if npred else 0.0
        rec = tp / support if support else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        total += f1 * support
    return total / n


def _mean_recall(rows):
    recalls = []
    for c in {a for a, _ in rows}:
        support = sum(1 for a, _ in rows if a == c)
        recalls.append(sum(1 for a, p in rows if a == c and p == c) / support)
    return sum(recalls) / len(recalls)


def test_knn_with_ties_repeated_rows_and_no_training_rows(spark):
    from ticketlens.operators.knn import knn_classify

    schema = "ticket_number string, features array<double>, label int"
    train = spark.createDataFrame([(f"a{i}", [0.0, 0.0], 1) for i in range(6)] + [("b1", [3.0, 0.0], 0), ("b2", [3.0, 4.0], 2)], schema)
    test = spark.createDataFrame([("same", [0.0, 0.0], 1), ("between", [2.0, 0.0], 0), ("far", [9.0, 9.0], 2)], schema)
    pred = {r["ticket_number"]: r["predicted"] for r in knn_classify(train, test, k=2, block_rows=2, cells=4).collect()}
    # "between" has b1 at 1 and a0 at 2; "far" has b2 at 7.8 and b1 at 10.8.
    assert pred == {"same": 1, "between": 0, "far": 2}
    none = knn_classify(train.limit(0), test, k=2).collect()
    assert len(none) == 3 and all(r["predicted"] is None for r in none)
