"""Operator rules on small rows built here, odd rows included, checked by hand or brute force."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ticketlens.functions import cleaned_zip, is_bad_zip, outcome
from ticketlens.operators import dashboard as D
from ticketlens.operators.cleaning import alias_members, collapse_rare, distinct_tickets, fill_unknown, without_copies
from ticketlens.operators.features import dense_codes, standardize
from ticketlens.operators.knn import knn_classify
from ticketlens.operators.summaries import class_rates, histogram, percent_of_total


def test_outcome_label(spark):
    df = spark.createDataFrame([("Paid",), ("Dismissed",), ("paid",), (None,), ("Notice",), ("Paid ",)], "q string")
    got = [r[0] for r in df.select(outcome("q")).collect()]
    assert got == ["Paid", "Dismissed", "Unpaid", "Unpaid", "Unpaid", "Unpaid"]


def test_zip_cleaning(spark):
    values = ["000000000", "00000", "K1A0B1", "", " ", "N/A", "UNKNOWN", "-----", None, "60601", "606011234"]
    df = spark.createDataFrame([(v,) for v in values], "z string")
    got = df.select(is_bad_zip("z").alias("bad"), cleaned_zip("z").alias("c")).collect()
    assert [r.bad for r in got] == [True, False, False, True, True, True, True, True, False, False, False]
    assert [r.c for r in got] == [None, "00000", "K1A0B1", None, None, None, None, None, None, "60601", "606011234"]


def test_distinct_tickets_keeps_one_copy(spark):
    df = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", None), ("2", None), ("3", "")], "ticket_number string, v string")
    assert sorted(tuple(r) for r in distinct_tickets(df).collect()) == [("1", "a"), ("2", None), ("3", "")]


def test_percent_rounds_half_to_even(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 3), ("c", 4)], "k string, count long")
    got = {r.k: r.percentage for r in percent_of_total(counts, decimals=0).collect()}
    assert got == {"a": 12.0, "b": 38.0, "c": 50.0}  # 12.5 -> 12, 37.5 -> 38


def test_histogram_edges_and_constant_column(spark):
    hours = spark.createDataFrame([(h,) for h in [0, 0, 5, 23, 23, None]], "hour int")
    rows = histogram(hours, "hour", 12).orderBy("bin").collect()
    assert len(rows) == 12 and sum(r["count"] for r in rows) == 5
    assert rows[0]["count"] == 2 and rows[11]["count"] == 2 and rows[2]["count"] == 1
    assert math.isclose(rows[11]["upper"], 23.0)
    const = histogram(spark.createDataFrame([(7,), (7,)], "hour int"), "hour", 12).orderBy("bin").collect()
    assert math.isclose(const[0]["lower"], 6.5) and math.isclose(const[11]["upper"], 7.5)
    assert sum(r["count"] for r in const) == 2


def test_class_rates_absent_class_is_null(spark):
    df = spark.createDataFrame([("A", "Paid"), ("A", "Paid"), ("A", "Unpaid"), ("B", "Dismissed"), (None, "Paid")],
                               "area string, target string")
    got = {r.area: r for r in class_rates(df, "area").collect()}
    assert set(got) == {"A", "B"}
    assert got["A"].dismissed is None and math.isclose(got["A"].paid + got["A"].unpaid, 1.0)
    assert got["B"].paid is None and got["B"].dismissed == 1.0


def test_collapse_rare_threshold(spark):
    rows = [("MAKE50",)] * 50 + [("MAKE49",)] * 49 + [(None,)] * 3 + [("make50",)]
    df = spark.createDataFrame(rows, "vehicle_make string")
    got = {(r.vehicle_make, r.make) for r in collapse_rare(df, "vehicle_make", 50, out="make").collect()}
    assert got == {("MAKE50", "MAKE50"), ("MAKE49", "OTHER"), (None, None), ("make50", "OTHER")}


def test_fill_unknown_and_alias(spark):
    df = spark.createDataFrame([(None, ""), ("", None), ("VIOL", "x")], "a string, b string")
    assert [tuple(r) for r in fill_unknown(df, ["a", "b"]).collect()] == [("Unknown", ""), ("", "Unknown"), ("VIOL", "x")]
    aliased = alias_members(df, "a", {None: "NONE", "": "NONE"}).select("a").collect()
    assert [r.a for r in aliased] == ["NONE", "NONE", "VIOL"]


def test_dense_codes_follow_code_point_order(spark):
    rnd = random.Random(3)
    alphabet = ["a", "b", "B", "9", "10", "é", " ", ""]
    values = [("c1" if i % 3 else "c2", "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 3))))
              for i in range(400)]
    df = spark.createDataFrame(values, "column_name string, value string").repartition(5)
    got = {(r.column_name, r.value): r.code for r in dense_codes(df).collect()}
    for col in ("c1", "c2"):
        domain = sorted({v for c, v in values if c == col})
        assert [got[(col, v)] for v in domain] == list(range(len(domain)))


def test_standardize_uses_training_rows_and_population_deviation(spark):
    rows = [("1", False, [1.0, 5.0], 0), ("2", False, [3.0, 5.0], 1), ("3", True, [7.0, 1.0], 2)]
    df = spark.createDataFrame(rows, "ticket_number string, is_test boolean, features array<double>, label int")
    got = {r.ticket_number: r.features for r in standardize(df, size=2).collect()}
    assert got["1"] == [-1.0, 0.0] and got["2"] == [1.0, 0.0] and got["3"] == [5.0, -4.0]


def _brute_knn(train, test, k=5):
    out = {}
    for tk, x, _ in test:
        d = sorted((math.sqrt(sum((a - b) ** 2 for a, b in zip(x, y))), key, lab) for key, y, lab in train)[:k]
        exact = any(dist == 0 for dist, _, _ in d)
        w = {0: 0.0, 1: 0.0, 2: 0.0}
        for dist, _, lab in d:
            w[lab] += (1.0 if dist == 0 else 0.0) if exact else 1.0 / dist
        out[tk] = max(w, key=lambda c: (w[c], -c))
    return out


def test_knn_matches_brute_force_across_blocks(spark):
    rnd = random.Random(5)
    grid = [float(v) for v in range(3)]
    train = [(f"t{i:03d}", [rnd.choice(grid), rnd.choice(grid), rnd.random()], rnd.randint(0, 2)) for i in range(60)]
    train += [("t900", [1.0, 1.0, 0.5], 2), ("t901", [1.0, 1.0, 0.5], 0)]  # exact duplicates of a test row
    test = [(f"s{i:03d}", [rnd.choice(grid), rnd.choice(grid), rnd.random()], rnd.randint(0, 2)) for i in range(25)]
    test.append(("s999", [1.0, 1.0, 0.5], 1))
    schema = "ticket_number string, features array<double>, label int"
    expected = _brute_knn(train, test)
    tr, te = spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)
    for block_rows, cells in ((1000, None), (1000, 1), (9, 7), (20, 40)):
        pred = knn_classify(tr, te, k=5, block_rows=block_rows, cells=cells)
        got = {r.ticket_number: r.predicted for r in pred.collect()}
        assert got == expected, (block_rows, cells)
        assert got["s999"] == 0  # two votes at distance 0, tie between labels 0 and 2 goes to 0


def test_yearly_unpaid_counts_zero_years_and_ignores_area_for_totals(spark):
    rows = [("Unpaid", "Q", 10, 2001, "A"), ("Unpaid", "Q", 30, 2001, "B"), ("Paid", "Paid", 5, 2002, "A"),
            ("Unpaid", "Q", None, 2003, "B")]
    df = spark.createDataFrame(rows, "target string, ticket_queue string, fine_level2_amount long, year int, "
                                     "community_area_name string")
    sel = spark.createDataFrame([("A",), ("Nowhere",)], "member string")
    r = D.avg_yearly_unpaid(df, sel, "unpaid_revenue").collect()[0]
    assert r.years == 2 and r.avg_unpaid_revenue == (40 + 0) / 2
    first = D.avg_yearly_unpaid(df, sel, "unpaid_revenue", filter_first=True).collect()[0]
    assert first.years == 2 and first.avg_unpaid_revenue == (10 + 0) / 2


def test_cluster_conf_sizes_partitions():
    from ticketlens.config import cluster_conf

    conf = cluster_conf(100 * 1024 ** 4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert cluster_conf(1024, 8)["spark.sql.shuffle.partitions"] == "16"


def test_groups_of_near_cells_are_not_put_into_one_task(spark):
    from ticketlens.operators.cells import search_cells

    rows = lambda: spark.range(64).select("id", (F.col("id") % 16).cast("int").alias("cell"))

    def pairs(points, asking):
        return pd.DataFrame({"n": [len(points) * len(asking)]})

    found = search_cells(rows(), rows(), pairs, "n long", block_rows=1000).select("n", F.spark_partition_id().alias("task")).collect()
    assert [r["n"] for r in found] == [16] * 16  # 4 rows of each side in 16 cells
    assert len({r["task"] for r in found}) > 4


def test_copies_for_many_cells_are_handed_on_in_small_batches():
    from ticketlens.operators import knn
    from ticketlens.operators.cells import Cells

    points = np.random.default_rng(3).normal(size=(2000, 2))
    cells = Cells(points, 32)
    rows = pd.DataFrame({"key": [str(i) for i in range(2000)], "features": list(points), "cell": cells.of(points), "reach": np.inf})
    copies = list(knn._in_other_cells(cells)(iter([rows])))
    assert sum(map(len, copies)) == 2000 * (cells.number - 1)
    assert max(map(len, copies)) <= knn.COPIED


def test_only_rows_that_may_have_copies_move_when_copies_are_removed(spark):
    n = F.col("id") % 20
    rows = spark.range(0, 40, 1, 4).select(F.when(n == 3, "twice").when(n != 4, F.col("id").cast("string")).alias("ticket_number"))
    found = without_copies(rows).select("ticket_number", F.spark_partition_id()).collect()
    assert sorted(str(number) for number, _ in found) == sorted(["twice", "None", *(str(i) for i in range(40) if i % 20 not in (3, 4))])
    assert all(at == int(number) // 10 for number, at in found if number not in ("twice", None))


def test_copies_are_removed_when_all_numbers_share_a_group(spark):
    rows = spark.createDataFrame([("1", "a"), ("2", "b"), ("1", "a"), ("3", None), ("3", None)], "ticket_number string, queue string")
    assert sorted(without_copies(rows, groups=1).collect()) == [("1", "a"), ("2", "b"), ("3", None)]


def test_rows_beyond_the_bound_of_a_search_are_not_handed_on():
    from ticketlens.operators.knn import _nearest_in_block

    line = lambda places, **more: pd.DataFrame({"key": [str(p) for p in places], "features": [[float(p), 1e3] for p in places], **more})
    train = line([4, 2, 0, 1, 3, -1], label=1)
    search = _nearest_in_block(5, 128)
    assert search(train, line([0], reach=2.0))["train_key"].tolist() == ["0", "-1", "1", "2"]
    assert search(train, line([0], reach=np.nan))["train_key"].tolist() == ["0", "-1", "1", "2", "3"]  # without a bound
    assert search(train, line([0, 9], reach=[0.0, 1.0]))["train_key"].tolist() == ["0"]
