"""Forecasts, saved models, associations and refreshed tables over invented tickets."""

import os
import random

import pytest

from ticketlens.operators.association import outcome_association
from ticketlens.schema import TICKET_COLUMNS


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_association_of_constant_and_telling_columns(spark):
    table = spark.createDataFrame([("Paid", "x", 1, None), ("Paid", "x", 1, None), ("Unpaid", "x", 2, "")], "target string, same string, tells int, blank string")
    got = {r[0]: r[1:] for r in rows(outcome_association(table, ["same", "tells", "blank"]))}
    assert got["same"][0] == 1 and got["same"][2:] == (0, None)
    # Three tickets in a 2 x 2 table without mixed cells: chi-square is 3, and the corrected divisor is 1 - 1/2.
    assert got["tells"] == pytest.approx((2, 3.0, 1, 1.0)) and got["blank"] == pytest.approx(got["tells"])
    assert rows(outcome_association(table.where("false"), ["same"])) == []
