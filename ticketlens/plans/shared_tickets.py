"""The ticket table that the reports share: one row per ticket, stored once for each state of the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.cleaning import derive_target, in_study, without_copies
from ticketlens.schema import TICKETS_SCHEMA
from ticketlens.sources.storage import kept
from ticketlens.sources.tables import load_tickets, save_table


def ticket_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All tickets without their copies, each value as in the source.

    The first job on a source removes the copies and stores the table; later ones read that table and look for
    no copies. Rows are stored in the order of the source, as sorting whole rows by year would take more
    memory than a task has. A changed source gets a new table.
    """
    source = f"{base_dir.rstrip('/')}/tickets.parquet"

    def write(path: str) -> None:
        save_table(without_copies(load_tickets(spark, source)), path)

    stored = spark.read.parquet(kept(spark, "tickets", source, write))
    return stored.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TICKETS_SCHEMA.fields])


def study_rows(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The study tickets with their outcome, cut to ticket number, queue, year, ``columns`` and target."""
    needed = dict.fromkeys(["ticket_number", "ticket_queue", "year", *columns])
    return derive_target(ticket_rows(spark, base_dir).where(in_study()).select(*needed))
