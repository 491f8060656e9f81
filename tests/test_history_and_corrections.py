"""Plate histories, nearest areas and corrected makes against plain versions over invented tickets."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np

from ticketlens.operators.cells import Cells
from ticketlens.operators.places import fill_areas, nearest
from ticketlens.plans import corrections, lifecycle_reports, plate_reports
from ticketlens.schema import TICKETS_SCHEMA


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_plate_history_matches_a_plain_loop(spark, tickets):
    rnd = random.Random(3)
    start = datetime(2016, 2, 27, 22)
    # One plate has most tickets; times repeat, lie on day borders, and queue dates precede issues or are missing.
    n = 250
    issue = [start + timedelta(hours=rnd.randint(0, 60) * 2) for _ in range(n)]
    moved = [None if rnd.random() < 0.2 else i + timedelta(hours=rnd.randint(-30, 90)) for i in issue]
    plate = [rnd.choice(["unknown"] * 6 + ["a", "b", None]) for _ in range(n)]
    queue = [rnd.choice(["Paid", "Dismissed", "Notice", "paid", None]) for _ in range(n)]
    base = tickets(license_plate_number=plate, issue_date=issue, ticket_queue=queue, ticket_queue_date=moved)
    expected = set()
    for i in range(n):
        if plate[i] is not None:
            prior = [j for j in range(n) if plate[j] == plate[i] and issue[j] < issue[i]]
            ended = lambda how: sum(queue[j] == how and moved[j] is not None and moved[j] < issue[i] for j in prior)
            paid, dismissed = ended("Paid"), ended("Dismissed")
            last = (issue[i] - max(issue[j] for j in prior)).days if prior else None
            expected.add((str(i), plate[i], len(prior), paid, dismissed, len(prior) - paid - dismissed, last))
    got = rows(plate_reports.plate_history_at_issue(spark, base))
    assert len(got) == len(expected) and set(got) == expected


def test_placeholder_plates_name_many_makes(spark, tickets):
    base = tickets(license_plate_number=["shared"] * 5 + ["car"] * 4 + ["bare"] * 3 + [None] * 6 + ["half"] * 2,
                   vehicle_make=["FORD", "SAAB", "AUDI", "OPEL", "FIAT", "FORD", " ford ", None, "SAAB", None, " ", ""] + ["FORD"] * 6 + ["A", "B"])
    assert sorted(rows(plate_reports.repeat_offenders_cleaned(spark, base))) == [(1, "car", 4, 2 / 3), (2, "half", 2, 0.5)]


def test_cells_cover_space_and_hold_every_near_point():
    rnd = np.random.default_rng(2)
    points = rnd.integers(0, 12, (300, 3)).astype(float)
    cells = Cells(points, 20)
    home = cells.of(points)
    assert sorted(set(home)) == list(range(cells.number)) and cells.number > 10
    asking = rnd.uniform(-5, 20, (40, 3))
    reach = rnd.uniform(0, 60, 40)
    row, cell = cells.within(asking, reach)
    found = set(zip(row.tolist(), cell.tolist(), strict=True))
    squared = ((asking[:, None] - points[None]) ** 2).sum(axis=2)
    assert {(i, int(home[j])) for i, j in zip(*np.nonzero(squared <= reach[:, None]), strict=True)} <= found
    assert len(found) < len(asking) * cells.number
    assert Cells(np.ones((9, 2)), 4).number == 1


def test_nearest_takes_the_first_of_equally_near_points():
    rnd = np.random.default_rng(4)
    points, asking = rnd.integers(0, 40, (500, 2)), rnd.integers(-20, 60, (300, 2))
    squared = ((asking[:, None] - points[None]) ** 2).sum(axis=2)
    row, distance = nearest(points, asking)
    assert (row == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()


def test_missing_areas_come_from_the_nearest_ticket(spark, tickets):
    base = tickets(
        ticket_number=["9", "10", "7", "a", "b", "c", "d", "e", "f", "g"],
        community_area_name=["North", "South", "West", None, None, None, None, None, "Nowhere", None],
        community_area_number=["1", None, "3", "8", None, None, None, None, "4", None],
        # "a" lies as far from "9" as from "10", which is the lower text. "b" is far off. One degree of longitude counts 0.75.
        geocoded_lat=[40.0, 40.2, 40.0, 40.1, -80.0, None, float("nan"), 40.0, 95.0, 40.0000004],
        geocoded_lng=[-90.0, -90.0, -90.4, -90.0, 170.0, -90.0, -90.0, -90.21, -90.0, -90.0])
    got = {r[0]: r[1:] for r in rows(corrections.fill_missing_areas(spark, base))}
    assert set(got) == set("abcdeg")
    assert got["a"][:3] == (None, "South", "10") and abs(got["a"][3] - 0.1) < 1e-12
    assert got["b"][:3] == ("1", "North", "9")
    assert got["c"] == got["d"] == (None, None, None, None)
    assert got["e"][:3] == ("3", "West", "7") and abs(got["e"][3] - 0.19 * 0.75) < 1e-12
    assert got["g"] == ("1", "North", "9", 0.0)


def test_missing_areas_stay_missing_when_no_ticket_has_one(spark):
    table = spark.createDataFrame([("1",) + (None,) * 35], TICKETS_SCHEMA).selectExpr(
        "ticket_number", "community_area_name", "community_area_number", "40.0d geocoded_lat", "1.0d geocoded_lng")
    assert rows(fill_areas(table)) == [("1", None, None, None, None)]
    assert rows(fill_areas(table.where("false"))) == []


def test_areas_are_the_same_however_many_rows_a_task_takes(spark):
    rnd = random.Random(8)
    table = spark.createDataFrame([(str(i), "1", rnd.choice(["A", "B", None]), 40 + rnd.randint(0, 30) / 1000, -90 + rnd.randint(0, 30) / 1000)
                                   for i in range(400)], "ticket_number string, community_area_number string, community_area_name string, "
                                                         "geocoded_lat double, geocoded_lng double")
    assert sorted(rows(fill_areas(table, block_rows=7))) == sorted(rows(fill_areas(table)))


def test_makes_one_edit_from_a_known_make_are_corrected(spark, tickets):
    makes = {"FORD": 4, " ford": 1, "FOR": 1, "FORDS": 1, "FXRD": 1, "FODR": 1, "SAAB": 3, "SAAD": 3, "SAAC": 1, "": 5, "  ": 1, "É": 3, "é": 1, "X": 1}
    named = [m for m, n in makes.items() for _ in range(n)] + [None]
    base = tickets(vehicle_make=named, ticket_queue=["Paid"] * len(named))
    got = {m: (n, c) for m, n, c in rows(corrections.correct_vehicle_makes(spark, base, min_count=3))}
    right = {"FORD": "FORD", " ford": "FORD", "FOR": "FORD", "FORDS": "FORD", "FXRD": "FORD", "FODR": "OTHER", "SAAB": "SAAB", "SAAD": "SAAD",
             "SAAC": "SAAB", "": "OTHER", "  ": "OTHER", "É": "É", "é": "É", "X": "É"}
    assert got == {m: (n, right[m]) for m, n in makes.items()}


def test_shares_paid_allow_for_tickets_still_open(spark, tickets):
    day = datetime(2017, 1, 1)
    later = lambda d: day + timedelta(days=d)
    base = tickets(issue_date=[day] * 4 + [later(8)], ticket_queue=["Paid", "Dismissed", "Paid", "Notice", "Define"],
                   ticket_queue_date=[later(1), later(4), None, later(10), None])
    # Watched: until day 1, 4, 10 and 2 after issue. The paid ticket without a date is left out.
    assert sorted(rows(lifecycle_reports.time_to_payment_curve(spark, base))) == [(1, 4, 1, 0, 0.25, 0.0), (4, 2, 0, 1, 0.25, 0.375)]


def test_open_tickets_follow_from_month_to_month(spark, tickets):
    base = tickets(issue_date=[datetime(2016, 11, 30), datetime(2016, 12, 1), datetime(2017, 2, 3)], ticket_queue=["Paid", "Notice", "Dismissed"],
                   ticket_queue_date=[datetime(2017, 1, 1), datetime(2017, 1, 1), datetime(2016, 1, 1)], fine_level2_amount=[None, Decimal(50), Decimal(70)])
    got = [(*r[:5], float(r[5])) for r in sorted(rows(lifecycle_reports.open_tickets_by_month(spark, base)))]
    assert got == [(2016, 11, 1, 0, 1, 0.0), (2016, 12, 1, 0, 2, 50.0), (2017, 1, 0, 1, 1, 50.0), (2017, 2, 1, 1, 1, 50.0)]
