"""Reports over a handful of tickets whose results are worked out by hand."""

from decimal import Decimal

import pytest

from ticketlens.operators import dashboard
from ticketlens.plans import ticket_reports as tr
from ticketlens.plans.shared_tickets import ticket_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_repeat_offenders_break_ties_by_plate_and_keep_missing_ones(spark, tickets):
    base = tickets(license_plate_number=["b", "b", "a", "a", None, None, None, "c"])
    assert sorted(rows(tr.repeat_offenders(spark, base))) == [(1, None, 3), (2, "a", 2), (3, "b", 2), (4, "c", 1)]


def test_payment_rate_by_zip_joins_unusable_zips(spark, tickets):
    base = tickets(zipcode=["60601", "60601", "60602", "000000000", None, "N/A", "60601"],
                   ticket_queue=["Paid", "Notice", "Paid", "Paid", "Notice", "Dismissed", "Hearing Req"])
    assert set(rows(tr.payment_rate_by_zip(spark, base))) == {
        ("60601", 2, 0.5, 0.5, 0.0), ("60602", 1, 1.0, 0.0, 0.0), (None, 3, 1 / 3, 1 / 3, 1 / 3)}


def test_hour_histogram_counts_the_highest_hour_in_the_last_bin(spark, tickets):
    base = tickets(hour=[0, 1, 1, 4, 4], ticket_queue=["Paid"] * 5)
    assert sorted(rows(tr.hour_histogram(spark, base, bins=2))) == [(0, 0.0, 2.0, 3), (1, 2.0, 4.0, 2)]


def test_top_violations_end_with_those_never_paid(spark, tickets):
    base = tickets(violation_description=["a", "a", "b", "b", "c", "d", None],
                   ticket_queue=["Paid", "Notice", "Paid", "Notice", "Notice", "Paid", "Paid"])
    assert sorted(rows(tr.top_violations_by_payment_rate(spark, base, k=3))) == [(1, "a", 0.5), (2, "d", 1.0), (3, "c", None)]
    as_zero = tr.top_violations_by_payment_rate(spark, base, k=3, missing_as_zero=True)
    assert sorted(rows(as_zero)) == [(1, "b", 0.5), (2, "a", 0.5), (3, "d", 1.0)]


def test_absent_classes_have_no_count(spark, tickets):
    base = tickets(year=[2010, 2010, 2011], ticket_queue=["Paid", "Notice", "Dismissed"])
    assert sorted(rows(tr.year_class_counts(spark, base))) == [(2010, None, 1, 1), (2011, 1, None, None)]


def test_rare_makes_fold_and_missing_ones_stay_missing(spark, tickets):
    base = tickets(vehicle_make=["FORD", "FORD", "SAAB", None, None], ticket_queue=["Paid"] * 5)
    made = tr.collapse_rare_makes(spark, base, min_count=2)
    assert sorted(rows(made)) == [("0", "FORD", "FORD"), ("1", "FORD", "FORD"), ("2", "SAAB", "OTHER"), ("3", None, None), ("4", None, None)]


@pytest.fixture
def extract(spark):
    """Makes a dashboard sample from (area, notice level, year, outcome) rows; the outcome is also the queue."""
    return lambda *rows: spark.createDataFrame(
        [(*r, r[3]) for r in rows], "community_area_name string, notice_level string, year int, target string, ticket_queue string")


def test_lowest_payment_areas_are_picked_over_all_years_or_within_one(spark, extract):
    sample = extract(("A", None, 2017, "Paid"), ("A", None, 2016, "Unpaid"), ("B", None, 2017, "Paid"), ("B", None, 2017, "Unpaid"),
                     ("C", None, 2016, "Unpaid"), ("D", None, 2017, "Paid"), ("unlisted", None, 2017, "Unpaid"), (None, None, 2017, "Unpaid"))
    listed = spark.createDataFrame([(a,) for a in "ABCD"], "member string")
    year = spark.createDataFrame([(2017,)], "year int")
    # C pays least of all, but has no ticket in 2017.
    assert sorted(rows(dashboard.lowest_payment_areas(sample, listed, year, k=3))) == [(1, "B", 0.5), (2, "A", 1.0)]
    within = dashboard.lowest_payment_areas(sample, listed, year, k=3, filter_first=True)
    assert sorted(rows(within)) == [(1, "B", 0.5), (2, "A", 1.0), (3, "D", 1.0)]


def test_blank_and_missing_notice_levels_are_one_and_ties_go_by_name(spark, extract):
    sample = extract(("A", None, 2017, "Paid"), ("A", "", 2017, "Unpaid"), ("A", "VIOL", 2017, "Paid"),
                     ("A", "DETR", 2017, "Paid"), ("A", "DETR", 2017, "Dismissed"), ("A", "SEIZ", 2017, None))
    assert sorted(rows(dashboard.notice_levels_by_payment_rate(sample))) == [
        (1, "VIOL", 1.0), (2, "DETR", 0.5), (3, "NONE", 0.5), (4, "SEIZ", None)]


def test_rate_trend_covers_listed_years_with_tickets(spark, extract):
    sample = extract(*(("A", None, 2010, t) for t in ("Paid", "Paid", "Unpaid", "Dismissed")), ("A", None, 2012, "Paid"))
    years = spark.createDataFrame([(2010,), (2011,)], "year int")
    measures = spark.createDataFrame([("Unpaid Rate", 1), ("Payment Rate", 2), ("Dismissed Rate", 3)], "measure string, position int")
    assert sorted(rows(dashboard.yearly_rate_trend(sample, years, measures)), key=lambda r: r[2]) == [
        (2010, "Unpaid Rate", 1, 0.25), (2010, "Payment Rate", 2, 0.5), (2010, "Dismissed Rate", 3, 0.25)]


def test_out_of_state_fines_count_each_ticket_once_however_it_is_stored(spark, tickets):
    base = tickets(ticket_number=["1", "1", "2", "3"], year=[2011, 2011, 2010, 2011], ticket_queue=["Notice"] * 4,
                   license_plate_state=["WI", "WI", "WI", "IL"], fine_level2_amount=[Decimal(30)] * 2 + [Decimal(50), Decimal(90)])
    found = tr.out_of_state_unpaid_by_year(spark, base).orderBy("year").collect()
    assert found == [(2010, 1, Decimal(50), 1.0), (2011, 1, Decimal(30), 0.25)]
    assert not any("year=" in file for file in ticket_rows(spark, base).inputFiles())  # rows are not sorted into years first
