"""Labelling, cleaning, de-duplication and the study / modelling subsets of the fine table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import cleaned_zip, keyed_unit_draw, outcome
from ticketlens.schema import SAMPLE_COLUMNS, TICKET_COLUMNS

STUDY_YEARS = (2000, 2018)
HEARING_REQUEST = "Hearing Req"
#: Groups of ticket numbers that are told apart when copies are looked for: few enough to send to every task.
COPY_GROUPS = 1 << 21


def distinct_tickets(df: DataFrame, key: str = "ticket_number") -> DataFrame:
    """One row per ticket. Rows sharing a ticket number are exact copies of each other.

    Because copies are identical, a ``distinct`` over the projected columns (which must
    include ``key``) keeps exactly one row per ticket. It plans as a hash aggregate with
    map-side combine; ``dropDuplicates([key])`` would need sort-based aggregation for its
    string buffers. Project the needed columns first: only they travel through the shuffle.
    """
    if key not in df.columns:
        raise ValueError(f"{key} must be among the columns to de-duplicate on")
    return df.distinct()


def without_copies(tickets: DataFrame, key: str = "ticket_number", groups: int = COPY_GROUPS) -> DataFrame:
    """One row per ticket of a wide table, of which only the rows that may have copies are shuffled.

    Ticket numbers are counted first, which takes a shuffle of the numbers alone. Those that come more than
    once mark their group of numbers, and :func:`distinct_tickets` gets the rows of marked groups.
    The others stay where they are. At most ``groups`` groups are sent to every task, however many copies there are.
    """
    group = F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")
    marked = F.broadcast(tickets.groupBy(key).count().where("count > 1").select(group.alias("_group")).distinct())
    rows = lambda how: tickets.withColumn("_group", group).join(marked, "_group", how).drop("_group")
    return rows("left_anti").unionByName(distinct_tickets(rows("left_semi"), key))


def derive_target(df: DataFrame, queue: str = "ticket_queue", name: str = "target") -> DataFrame:
    """Add the outcome label: Paid, Dismissed, or Unpaid for everything else (NULL included)."""
    return df.withColumn(name, outcome(queue))


def clean_zipcode(df: DataFrame, col: str = "zipcode") -> DataFrame:
    """Blank out zips that equal 000000000 or hold no digit at all."""
    return df.withColumn(col, cleaned_zip(col))


def prepare(tickets: DataFrame, key: str = "ticket_number") -> DataFrame:
    """The cleaned fine table: one row per ticket, zip cleaned, outcome label added."""
    return tickets.transform(distinct_tickets, key).transform(derive_target).transform(clean_zipcode)


def in_study(years: tuple[int, int] = STUDY_YEARS, excluded_queue: str = HEARING_REQUEST) -> F.Column:
    """Study filter: issue year within range, queue present and not a hearing request."""
    q = F.col("ticket_queue")
    return F.col("year").between(years[0], years[1]) & q.isNotNull() & (q != excluded_queue)


def study_tickets(tickets: DataFrame, columns: Sequence[str] | None = None,
                  years: tuple[int, int] = STUDY_YEARS, excluded_queue: str = HEARING_REQUEST,
                  key: str = "ticket_number") -> DataFrame:
    """Distinct study tickets with their outcome label.

    The filter runs before the de-duplication: copies are identical, so the result is the
    same, and the predicates reach the Parquet scan while fewer rows are shuffled.
    """
    needed = list(dict.fromkeys([key, "ticket_queue", "year", *(columns or [])]))
    rows = tickets.where(in_study(years, excluded_queue)).select(*needed)
    return rows.transform(distinct_tickets, key).transform(derive_target)


def modeling_sample(tickets: DataFrame, years: tuple[int, int] = STUDY_YEARS, fraction: float = 0.07,
                    seed: int = 0, key: str = "ticket_number",
                    columns: Sequence[str] = SAMPLE_COLUMNS) -> DataFrame:
    """The modelling sample: study years, no hearing requests, a keyed Bernoulli draw,
    zip cleaned and labelled, cut to the analysis columns plus the ticket number."""
    draw = keyed_unit_draw(key, "sample", seed) < F.lit(fraction)
    source = [c for c in columns if c != "target"]
    rows = (tickets.where(in_study(years) & draw)
            .select(key, *source)
            .transform(distinct_tickets, key)
            .transform(derive_target)
            .transform(clean_zipcode))
    return rows.select(key, *columns)


def year_slice(tickets: DataFrame, year: int = 2017, excluded_queue: str = HEARING_REQUEST,
               key: str = "ticket_number") -> DataFrame:
    """Every cleaned, labelled ticket of one year except hearing requests, all columns.

    On a table partitioned by year the year predicate prunes whole folders.
    """
    q = F.col("ticket_queue")
    rows = tickets.where((F.col("year") == year) & q.isNotNull() & (q != excluded_queue))
    return rows.transform(prepare, key).select(*TICKET_COLUMNS, "target")


def collapse_rare(df: DataFrame, col: str = "vehicle_make", min_count: int = 50,
                  other: str = "OTHER", out: str | None = None) -> DataFrame:
    """Replace values seen on fewer than ``min_count`` rows by ``other``; NULL stays NULL.

    The counts are an aggregate (one row per distinct value, combined map-side) joined back
    on the value, so a value that holds a third of all rows costs no more than a small one;
    the adaptive planner broadcasts the count table when it is small. NULL has a count too:
    without a NULL filter on one side, both sides of the join read the same shuffled rows.
    """
    target = out or col
    counts = df.groupBy(col).count().select(F.col(col).alias("_value"), F.col("count").alias("_value_count"))
    joined = df.join(counts, df[col].eqNullSafe(counts["_value"]), "left")
    replaced = (F.when(F.col(col).isNull(), F.lit(None).cast("string"))
                .when(F.col("_value_count") >= min_count, F.col(col))
                .otherwise(F.lit(other)))
    return joined.withColumn(target, replaced).drop("_value", "_value_count")


def fill_unknown(df: DataFrame, cols: Sequence[str], value: str = "Unknown") -> DataFrame:
    """Cast the columns to text and fill NULL with ``value``; empty strings stay empty."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(value)) for c in cols})


def alias_members(df: DataFrame, col: str, aliases: Mapping[str | None, str]) -> DataFrame:
    """Relabel dimension members for reporting; ``None`` as a key names the NULL member."""
    expr = None
    for member, label in aliases.items():
        cond = F.col(col).isNull() if member is None else (F.col(col) == member)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df if expr is None else df.withColumn(col, expr.otherwise(F.col(col)))
