"""Jobs that fill in or correct what tickets say: missing areas and misspelled makes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions import folded
from ticketlens.operators.places import AREA, fill_areas
from ticketlens.operators.spelling import correct_spelling
from ticketlens.plans.shared_tickets import study_rows, ticket_rows
from ticketlens.plans.ticket_reports import DISTINCT_TICKETS_SQL


def fill_missing_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every ticket without a community area, the area of the nearest ticket that has one."""
    columns = ["ticket_number", *AREA, "geocoded_lat", "geocoded_lng"]
    return fill_areas(ticket_rows(spark, base_dir).select(*columns))


FILL_MISSING_AREAS_SQL = f"""
WITH d AS (SELECT ticket_number, community_area_number, community_area_name,
                  CASE WHEN abs(geocoded_lat) <= 90 AND abs(geocoded_lng) <= 180 THEN (round(geocoded_lat, 6) * 1000000)::DECIMAL(12, 0)::BIGINT END AS lat,
                  CASE WHEN abs(geocoded_lat) <= 90 AND abs(geocoded_lng) <= 180 THEN (round(geocoded_lng, 6) * 1000000)::DECIMAL(12, 0)::BIGINT END AS lng
           FROM ({DISTINCT_TICKETS_SQL})),
p AS (SELECT a.ticket_number, min((16 * (a.lat - k.lat) ** 2 + 9 * (a.lng - k.lng) ** 2, k.ticket_number)) AS near
      FROM (SELECT * FROM d WHERE community_area_name IS NULL AND lat IS NOT NULL) a,
           (SELECT * FROM d WHERE community_area_name IS NOT NULL AND lat IS NOT NULL) k GROUP BY a.ticket_number)
SELECT d.ticket_number, k.community_area_number, k.community_area_name, k.ticket_number AS nearest_ticket, sqrt(near[1]) / 4000000 AS distance
FROM d LEFT JOIN p ON p.ticket_number = d.ticket_number LEFT JOIN d k ON k.ticket_number = near[2] WHERE d.community_area_name IS NULL"""


def correct_vehicle_makes(spark: SparkSession, base_dir: str, min_count: int = 50) -> DataFrame:
    """Every spelling of a vehicle make, its study tickets, and the well-known make it stands for, or OTHER.

    A make is well known if at least ``min_count`` study tickets carry it in any of its spellings,
    which differ only in outer spaces and the case of a-z.
    """
    spellings = (study_rows(spark, base_dir, "vehicle_make").where("vehicle_make is not null")
                 .groupBy("vehicle_make").agg(F.count("*").alias("tickets")).withColumn("make", folded("vehicle_make")))
    makes = spellings.groupBy("make").agg(F.sum("tickets").alias("tickets"))
    corrected = correct_spelling(makes, "make", "tickets", min_count)
    return (spellings.join(corrected.select("make", "corrected"), "make", "left")
            .select("vehicle_make", "tickets", F.coalesce("corrected", F.lit("OTHER")).alias("corrected_make")))
