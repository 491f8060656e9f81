"""Jobs that build stored tables from the raw fine table.

Each writes a new table under the cluster's shared folder (failing rather than
overwriting) and returns a DataFrame read back from it, so later steps start from the
written table instead of re-running the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators.cleaning import distinct_tickets, modeling_sample, prepare, year_slice
from ticketlens.operators.sampling import bernoulli_sample
from ticketlens.schema import SAMPLE_COLUMNS, TICKET_COLUMNS, TICKETS_SCHEMA
from ticketlens.sources.storage import fresh_path
from ticketlens.sources.tables import read_table, save_table

from ticketlens.plans.ticket_reports import DISTINCT_TICKETS_SQL

_TYPES = {f.name: f.dataType for f in TICKETS_SCHEMA.fields}

_LABEL_SQL = ("CASE WHEN ticket_queue = 'Paid' THEN 'Paid' WHEN ticket_queue = 'Dismissed' THEN 'Dismissed' "
              "ELSE 'Unpaid' END")
_ZIP_SQL = ("CASE WHEN zipcode = '000000000' OR NOT regexp_matches(zipcode, '[0-9]') THEN NULL ELSE zipcode END")
_DRAW_SQL = "(('0x' || substr(md5('{purpose}:{seed}:' || ticket_number), 1, 8))::BIGINT / 4294967296.0)"


def _typed(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns in the given order with their declared types (partition columns read back as int)."""
    return df.select([F.col(c).cast(_TYPES.get(c, "string")).alias(c) for c in cols])


def write_prepared(tickets: DataFrame, path: str) -> None:
    """Write the cleaned, labelled table (all 36 columns plus target) partitioned by year.

    Rows are range-partitioned on (year, ticket number) before the de-duplication: copies
    share both, so they still meet in one task, the de-duplication needs no second
    shuffle, and each task writes one or two year folders instead of one file per year,
    while sampled range bounds split a year that holds most rows across many tasks.
    """
    clustered = tickets.repartitionByRange("year", "ticket_number")
    save_table(prepare(clustered).select(*TICKET_COLUMNS, "target"), path, partition_by=["year"])


def prepare_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label every ticket, blank out unusable zips, store the cleaned table by year, and
    return its main columns."""
    path = fresh_path(spark, "tables", "prepared_tickets")
    write_prepared(read_table(spark, base_dir, "tickets"), path)
    cols = ["ticket_number", "zipcode", "target", "ticket_queue", "year", "issue_date", "license_plate_number",
            "vehicle_make", "notice_level", "community_area_name", "fine_level1_amount", "fine_level2_amount"]
    return _typed(spark.read.parquet(path), cols)


PREPARE_TICKETS_SQL = f"""
SELECT ticket_number, {_ZIP_SQL} AS zipcode, {_LABEL_SQL} AS target, ticket_queue, year, issue_date,
       license_plate_number, vehicle_make, notice_level, community_area_name, fine_level1_amount, fine_level2_amount
FROM ({DISTINCT_TICKETS_SQL})"""


def build_modeling_sample(spark: SparkSession, base_dir: str, fraction: float = 0.07, table: str | None = None) -> DataFrame:
    """Draw the 7% modelling sample (2000-2018, no hearing requests) and save it as a new table.

    ``table`` is the folder to write, which must not exist yet; by default, a new one in the
    shared folder.
    """
    path = table or fresh_path(spark, "tables", "tickets_sample")
    save_table(modeling_sample(read_table(spark, base_dir, "tickets"), fraction=fraction), path)
    return _typed(spark.read.parquet(path), ["ticket_number", *SAMPLE_COLUMNS])


BUILD_MODELING_SAMPLE_SQL = f"""
SELECT ticket_number, {_LABEL_SQL} AS target, ticket_queue, violation_description, {_ZIP_SQL} AS zipcode,
       license_plate_state, vehicle_make, fine_level1_amount, fine_level2_amount, notice_level, year, month, hour,
       community_area_name
FROM ({DISTINCT_TICKETS_SQL})
WHERE year BETWEEN 2000 AND 2018 AND ticket_queue IS NOT NULL AND ticket_queue <> 'Hearing Req'
  AND {_DRAW_SQL.format(purpose='sample', seed=0)} < 0.07"""


def build_year_slice(spark: SparkSession, base_dir: str, year: int = 2017, table: str | None = None) -> DataFrame:
    """Copy every labelled, cleaned ticket of one year except hearing requests into a new table.

    ``table`` is the folder to write, which must not exist yet; by default, a new one in the
    shared folder.
    """
    path = table or fresh_path(spark, "tables", f"tickets_{year}")
    save_table(year_slice(read_table(spark, base_dir, "tickets"), year), path)
    cols = ["ticket_number", "target", "ticket_queue", "zipcode", "issue_date", "year", "month",
            "fine_level2_amount", "community_area_name"]
    return _typed(spark.read.parquet(path), cols)


BUILD_YEAR_SLICE_SQL = f"""
SELECT ticket_number, {_LABEL_SQL} AS target, ticket_queue, {_ZIP_SQL} AS zipcode, issue_date, year, month,
       fine_level2_amount, community_area_name
FROM ({DISTINCT_TICKETS_SQL}) WHERE year = 2017 AND ticket_queue IS NOT NULL AND ticket_queue <> 'Hearing Req'"""


def bernoulli_sample_tickets(spark: SparkSession, base_dir: str, fraction: float = 0.07) -> DataFrame:
    """Each distinct ticket kept with probability ``fraction``, from a hash of its number."""
    rows = read_table(spark, base_dir, "tickets").select("ticket_number", "year", "ticket_queue")
    return distinct_tickets(bernoulli_sample(rows, fraction, "ticket_number", seed=0))


BERNOULLI_SAMPLE_TICKETS_SQL = f"""
SELECT ticket_number, year, ticket_queue FROM ({DISTINCT_TICKETS_SQL})
WHERE {_DRAW_SQL.format(purpose='sample', seed=0)} < 0.07"""
