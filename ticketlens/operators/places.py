"""The nearest known place to each unknown one, exact in whole millionths of a degree."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.cells import Cells, search_cells
from ticketlens.sources.storage import checkpointed

#: Places that a task searches at once, places in a cell within a task, and cells of the whole table, at most.
BLOCK_ROWS, LEAF_ROWS, MOST_CELLS = 50_000, 32, 1 << 14
#: Places of the sample that the cells are cut by, per cell.
SAMPLED = 32
AREA = ["community_area_number", "community_area_name"]


def grid_point(lat: str = "geocoded_lat", lng: str = "geocoded_lng") -> Column:
    """(x, y) in whole numbers, NULL without usable coordinates.

    A degree of longitude is three quarters of a degree of latitude long, so with four units to a
    millionth of a degree of latitude and three to one of longitude, squared distances are whole
    numbers below 2^63 and ties are exact.
    """
    usable = F.abs(lat).between(0, 90) & F.abs(lng).between(0, 180)
    whole = lambda degrees, units: (F.round(F.round(degrees, 6) * 1_000_000).cast("long") * units)
    return F.when(usable, F.struct(whole(lat, 4).alias("x"), whole(lng, 3).alias("y")))


def nearest(points: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row of the nearest of ``points`` to each row of ``asking``, the first of equals, and the squared distance."""
    cells = Cells(points, math.ceil(len(points) / LEAF_ROWS))
    home = cells.of(points)
    order = np.argsort(home, kind="stable")
    begin = np.searchsorted(home[order], np.arange(cells.number + 1))
    row, distance = np.full(len(asking), len(points)), np.full(len(asking), np.iinfo(np.int64).max)

    def search(who: np.ndarray, cell: np.ndarray) -> None:
        by_cell = np.argsort(cell, kind="stable")
        for part in np.split(by_cell, np.flatnonzero(np.diff(cell[by_cell])) + 1):
            if len(part):
                own, rows = order[begin[cell[part[0]]]:begin[cell[part[0]] + 1]], who[part]
                gap = asking[rows, None] - points[None, own]
                squared = (gap * gap).sum(axis=2)
                first = squared.argmin(axis=1)
                found, at = squared[np.arange(len(rows)), first], own[first]
                better = (found < distance[rows]) | (found == distance[rows]) & (at < row[rows])
                distance[rows[better]], row[rows[better]] = found[better], at[better]

    search(np.arange(len(asking)), cells.of(asking))
    search(*cells.within(asking, distance))
    return row, distance


def _search(points: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
    if points.empty or asking.empty:
        return pd.DataFrame(columns=["x", "y", "squared", "ticket_number", *AREA])
    points = points.sort_values("ticket_number", kind="stable")
    row, squared = nearest(points[["x", "y"]].to_numpy(), asking[["x", "y"]].to_numpy())
    found = points.iloc[row]
    return pd.DataFrame({"x": asking["x"].to_numpy(), "y": asking["y"].to_numpy(), "squared": squared,
                         **{c: found[c].to_numpy() for c in ("ticket_number", *AREA)}})


def fill_areas(tickets: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each ticket without an area, that of the nearest ticket which has one, by its coordinates.

    ``tickets`` holds one row per ticket. Equal distances go to the lowest ticket number. A ticket
    without usable coordinates gets NULLs, and so does every ticket if none has an area.

    Tickets at one place are one row of the search. A place looks in its own cell first; the distance
    found there tells which other cells can hold a nearer ticket, few of them, and those are searched
    too. The driver reads a sample of at most ``SAMPLED`` places for each of ``MOST_CELLS`` cells.
    """
    spark, placed = tickets.sparkSession, tickets.withColumn("place", grid_point())
    first = F.min(F.struct("ticket_number", *AREA)).alias("first")
    known = checkpointed(placed.where("community_area_name is not null and place is not null").groupBy("place.x", "place.y").agg(first)
                         .select("x", "y", "first.*"))
    asking = checkpointed(placed.where("community_area_name is null and place is not null").select("place.x", "place.y").distinct())
    cells = min(MOST_CELLS, math.ceil(known.count() / block_rows))
    sample = known.orderBy(F.xxhash64("x", "y"), "x", "y").limit(cells * SAMPLED).select("x", "y").toPandas().to_numpy(dtype=np.int64)
    shared = spark.sparkContext.broadcast(Cells(sample.reshape(-1, 2), cells))

    def in_cell(batches):
        for rows in batches:
            yield rows.assign(cell=shared.value.of(rows[["x", "y"]].to_numpy()))

    def in_other_cells(batches):
        for rows in batches:
            points = rows[["x", "y"]].to_numpy()
            row, cell = shared.value.within(points, rows["squared"].to_numpy())
            others = rows.iloc[row].assign(cell=cell)
            yield others[cell != shared.value.of(points)[row]][["x", "y", "cell"]]

    texts = "ticket_number string, community_area_number string, community_area_name string"
    found = f"x long, y long, squared long, {texts}"
    known = checkpointed(known.mapInPandas(in_cell, f"x long, y long, {texts}, cell int"))
    own = checkpointed(search_cells(known, asking.mapInPandas(in_cell, "x long, y long, cell int"), _search, found, block_rows)
                       .groupBy("x", "y").agg(F.min(F.struct("squared", "ticket_number", *AREA)).alias("near")).select("x", "y", "near.*"))
    others = own.mapInPandas(in_other_cells, "x long, y long, cell int")
    near = (own.unionByName(search_cells(known, others, _search, found, block_rows)).groupBy("x", "y")
            .agg(F.min(F.struct("squared", "ticket_number", *AREA)).alias("near")))
    at_place = (F.col("place.x") == F.col("x")) & (F.col("place.y") == F.col("y"))
    return (placed.where("community_area_name is null").select("ticket_number", "place").join(near, at_place, "left")
            .select("ticket_number", *[f"near.{c}" for c in AREA], F.col("near.ticket_number").alias("nearest_ticket"),
                    (F.sqrt(F.col("near.squared").cast("double")) / 4_000_000).alias("distance")))
