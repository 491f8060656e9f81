"""What was known at a point in time: totals over everything that happened strictly before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import micros

DAY = 86_400_000_000  # microseconds


def totals_before(events: DataFrame, owner: str, at: str, summed: Sequence[str], greatest: Sequence[str] = ()) -> DataFrame:
    """``events`` with ``prior_<column>`` for each named column: its sum, or greatest value, over
    the owner's events at strictly earlier times, NULL where there are none.

    ``at`` is a time in microseconds. Events without a time are earlier than none and have none before them.

    An owner may hold a large share of all rows, so no task sees all of its events. They are
    totalled by day first. A running total over the owner's days, one row each, says what each
    day starts with; it joins the day's events as one more, earliest event, and a window over
    each day does the rest.
    """
    total = {c: F.sum(c) for c in summed} | {c: F.max(c) for c in greatest}
    day = F.floor(F.col(at) / DAY)
    days_before = Window.partitionBy(owner).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = (events.where(F.col(at).isNotNull()).groupBy(owner, day.alias("_day"))
             .agg(*[t.alias(c) for c, t in total.items()]))
    starts = daily.select(owner, "_day", (F.col("_day") * DAY - 1).alias(at), F.lit(True).alias("_start"),
                          *[t.over(days_before).alias(c) for c, t in total.items()])
    before = Window.partitionBy(owner, "_day").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    return (events.withColumns({"_day": day, "_start": F.lit(False)}).unionByName(starts, allowMissingColumns=True)
            .withColumns({f"prior_{c}": F.when(F.col(at).isNotNull(), t.over(before)) for c, t in total.items()})
            .where(~F.col("_start")).drop("_day", "_start"))


def plate_history(tickets: DataFrame) -> DataFrame:
    """What was known about each ticket's plate when it was issued; tickets without a plate are left out.

    ``tickets`` holds one row per ticket. An earlier ticket counts as paid or dismissed from the
    later of its two dates on, and as open before that or without a queue date. So nothing that
    happens at or after the issue changes a row.
    """
    issued, queue, moved = micros("issue_date"), F.col("ticket_queue"), micros("ticket_queue_date")
    event = lambda at, issued, tickets, paid, dismissed: F.struct(
        at.alias("at"), issued.alias("issued"), tickets.alias("tickets"), paid.cast("int").alias("paid"), dismissed.cast("int").alias("dismissed"))
    issue = event(issued, issued, F.lit(1), F.lit(0), F.lit(0))
    end = event(F.greatest(issued, moved), F.lit(None).cast("long"), F.lit(0), queue == "Paid", queue == "Dismissed")
    ended = queue.isin("Paid", "Dismissed") & issued.isNotNull() & moved.isNotNull()
    known = F.when(ended, F.array(issue, end)).otherwise(F.array(issue))
    plate = "license_plate_number"
    events = tickets.where(F.col(plate).isNotNull()).select("ticket_number", plate, F.explode(known).alias("event")).select("ticket_number", plate, "event.*")
    history = totals_before(events, plate, "at", ["tickets", "paid", "dismissed"], ["issued"]).where("tickets = 1")
    prior = {c: F.coalesce(F.col(f"prior_{c}"), F.lit(0)) for c in ("tickets", "paid", "dismissed")}
    return history.select("ticket_number", plate, *[n.alias(f"prior_{c}") for c, n in prior.items()],
                          (prior["tickets"] - prior["paid"] - prior["dismissed"]).alias("prior_open"),
                          F.floor((F.col("at") - F.col("prior_issued")) / DAY).alias("days_since_previous"))
