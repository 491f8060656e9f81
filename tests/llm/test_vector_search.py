import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.llm import vector_search
from ticketlens.llm.vector_search import Shard, cells_to_visit, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(points, queries, k):
    out = {}
    for q in queries:
        scored = sorted((-float(np.dot(np.float32(points[q]).astype(float), np.float32(v).astype(float))), i)
                        for i, v in points.items() if i != q)
        out[q] = [i for _, i in scored[:k]]
    return out


def test_finds_nearly_all_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS", 700)
    monkeypatch.setattr(vector_search, "QUERIES", 40)
    rng = np.random.default_rng(3)
    points = {i: rng.normal(size=16) for i in range(2000)}
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in points.items()], SCHEMA)
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    want = brute_force(points, range(0, 2000, 20), 10)
    assert set(got) == set(want) and all(len(g) == 10 for g in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9


@pytest.mark.parametrize("size", [7, 16_384])
def test_visiting_every_cell_is_exact_with_ties_and_odd_rows(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "VECTORS", size)  # the few cells hold 20 equal vectors each
    rows = [(i, [1.0, 0.0, 0.5, float(i % 3)], "x") for i in range(60)]
    points = {i: v for i, v, _ in rows}
    odd = [(None, [1.0] * 4), (100, None), (101, []), (102, [0.0] * 4), (103, [1.0, None, 0.0, 0.0]),
           (104, [float("nan")] * 4), (105, [float("inf")] * 4), (106, [1.0] * 3), (3, points[3])]
    df = spark.createDataFrame(rows + [(*o, "x") for o in odd], SCHEMA)
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 20 == 0, k=5, share=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == brute_force(points, (0, 20, 40), 5)


def test_only_visited_cells_are_multiplied():
    rng = np.random.default_rng(2)
    vectors, cells, queries = rng.normal(size=(50, 4)), rng.integers(0, 6, 50), rng.normal(size=(3, 4))
    visits = [np.array([0, 4]), np.array([5, 9]), np.array([], dtype=int)]
    shard = Shard(np.arange(50), cells, vectors)
    want = np.where([np.isin(cells, v)[shard.ids] for v in visits], queries @ vectors[shard.ids].T, -np.inf)
    assert np.allclose(shard.scores(queries, visits), want)


@pytest.mark.parametrize("rows", [[], [(20, [1.0, 2.0], "x")]])
def test_nothing_to_find(spark, rows):
    assert nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect() == []


def test_cells_come_in_order_of_their_summed_score():
    rng = np.random.default_rng(1)
    left, right, counts = rng.normal(size=6), rng.normal(size=9), rng.integers(0, 3, size=(6, 9))
    sums = (left[:, None] + right).ravel()
    want = [int(c) for c in np.argsort(-sums) if counts.ravel()[c]]
    assert cells_to_visit(left, right, counts, counts.sum()) == want
    some = cells_to_visit(left, right, counts, 10)
    assert some == want[:len(some)] and counts.ravel()[some].sum() >= 10 > counts.ravel()[some[:-1]].sum()
