"""Reports over the whole fine table and over the study tickets.

Study tickets are the distinct tickets of 2000-2018 with a queue other than a hearing
request. Each job reads the shared table, which has no copies, filters at the scan, keeps only
the columns it needs and aggregates with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions import cleaned_zip, count_where, is_bad_zip, rate, share_or_null
from ticketlens.operators.cleaning import collapse_rare, fill_unknown
from ticketlens.operators.ordering import flag_out_of_order
from ticketlens.operators.ranking import top_k, with_rank
from ticketlens.operators.summaries import (
    approx_profile,
    class_counts,
    class_rates,
    group_counts,
    histogram,
    mean_fines,
    percent_of_total,
    quality_audit,
    share_of_total,
    sketch_distinct,
    value_counts,
)
from ticketlens.plans.shared_tickets import study_rows, ticket_rows
from ticketlens.schema import CATEGORICAL_FEATURES, TICKET_COLUMNS
from ticketlens.sources.storage import checkpointed
from ticketlens.sources.tables import load_or_compute, read_table

AREA = "community_area_name"

# Shared pieces of the result SQL (DuckDB): one row per ticket, and the study tickets.
DISTINCT_TICKETS_SQL = "SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_number) = 1"
STUDY_SQL = f"""SELECT *, CASE WHEN ticket_queue = 'Paid' THEN 'Paid'
                   WHEN ticket_queue = 'Dismissed' THEN 'Dismissed' ELSE 'Unpaid' END AS target
  FROM ({DISTINCT_TICKETS_SQL})
  WHERE year BETWEEN 2000 AND 2018 AND ticket_queue IS NOT NULL AND ticket_queue <> 'Hearing Req'"""


def _tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_rows(spark, base_dir)


def _distinct(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return _tickets(spark, base_dir).select("ticket_number", *cols)


def _study(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return study_rows(spark, base_dir, *cols)


def queue_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets per queue (NULL a group) with each queue's percentage of all tickets.

    The result is saved as a headed CSV keyed by the input files; a later run on the same
    input reads the saved result instead of scanning the table again.
    """
    def build() -> DataFrame:
        counts = group_counts(_distinct(spark, base_dir, "ticket_queue"), "ticket_queue")
        return percent_of_total(counts).select("ticket_queue", F.col("count").cast("bigint"), "percentage")

    source = f"{base_dir.rstrip('/')}/tickets.parquet"
    return load_or_compute(spark, "queue_distribution", source, build)


QUEUE_DISTRIBUTION_SQL = f"""
SELECT ticket_queue, count(*)::BIGINT AS count,
       round_even((count(*)::DOUBLE * 100 / sum(count(*)) OVER ()) * 100, 0) / 100 AS percentage
FROM ({DISTINCT_TICKETS_SQL}) GROUP BY ticket_queue"""


def paid_by_notice_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid tickets per notice level; blank and NULL levels are separate groups. Cached as CSV."""
    def build() -> DataFrame:
        paid = _tickets(spark, base_dir).where(F.col("ticket_queue") == "Paid").select("ticket_number", "notice_level")
        return group_counts(paid, "notice_level").select("notice_level", F.col("count").cast("bigint"))

    source = f"{base_dir.rstrip('/')}/tickets.parquet"
    return load_or_compute(spark, "paid_by_notice_level", source, build)


PAID_BY_NOTICE_LEVEL_SQL = f"""
SELECT notice_level, count(*)::BIGINT AS count
FROM ({DISTINCT_TICKETS_SQL}) WHERE ticket_queue = 'Paid' GROUP BY notice_level"""


def paid_share_by_notice_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid tickets per notice level with each level's percentage of all Paid tickets."""
    paid = _tickets(spark, base_dir).where(F.col("ticket_queue") == "Paid").select("ticket_number", "notice_level")
    counts = group_counts(paid, "notice_level")
    return percent_of_total(counts).select("notice_level", "count", "percentage")


PAID_SHARE_BY_NOTICE_LEVEL_SQL = f"""
SELECT notice_level, count(*)::BIGINT AS count,
       round_even((count(*)::DOUBLE * 100 / sum(count(*)) OVER ()) * 100, 0) / 100 AS percentage
FROM ({DISTINCT_TICKETS_SQL}) WHERE ticket_queue = 'Paid' GROUP BY notice_level"""


def repeat_offenders(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k plates with the most tickets; NULL and placeholder plates stay in.

    The placeholder plate can hold a large share of all rows: partial counts collapse it
    map-side, and the top-k keeps only k rows per partition.
    """
    counts = group_counts(_distinct(spark, base_dir, "license_plate_number"), "license_plate_number")
    order = [F.col("count").desc(), F.col("license_plate_number").asc_nulls_last()]
    return top_k(counts, order, k).select("rank", "license_plate_number", F.col("count").alias("ticket_count"))


REPEAT_OFFENDERS_SQL = f"""
SELECT row_number() OVER (ORDER BY ticket_count DESC, license_plate_number ASC NULLS LAST)::INTEGER AS rank,
       license_plate_number, ticket_count
FROM (SELECT license_plate_number, count(*)::BIGINT AS ticket_count FROM ({DISTINCT_TICKETS_SQL})
      GROUP BY license_plate_number)
ORDER BY ticket_count DESC, license_plate_number ASC NULLS LAST LIMIT 20"""


def repeat_offender_outcomes(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """How the tickets of the k most-ticketed plates ended and what they leave unpaid.

    All outcome counts come from the same single aggregation as the ranking count.
    """
    rows = _distinct(spark, base_dir, "license_plate_number", "ticket_queue", "fine_level2_amount")
    q = F.col("ticket_queue")
    unpaid = ~F.coalesce(q.isin("Paid", "Dismissed"), F.lit(False))
    agg = rows.groupBy("license_plate_number").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        count_where(q == "Paid").alias("paid"),
        count_where(q == "Dismissed").alias("dismissed"),
        count_where(unpaid).alias("unpaid"),
        F.sum(F.when(unpaid, F.coalesce(F.col("fine_level2_amount"), F.lit(0))).otherwise(F.lit(0)))
        .cast("decimal(22,2)").alias("unpaid_fines"),
    )
    order = [F.col("ticket_count").desc(), F.col("license_plate_number").asc_nulls_last()]
    return top_k(agg, order, k).select("rank", "license_plate_number", "ticket_count", "paid", "dismissed",
                                       "unpaid", "unpaid_fines")


REPEAT_OFFENDER_OUTCOMES_SQL = f"""
SELECT row_number() OVER (ORDER BY ticket_count DESC, license_plate_number ASC NULLS LAST)::INTEGER AS rank, *
FROM (SELECT license_plate_number, count(*)::BIGINT AS ticket_count,
             sum(CASE WHEN ticket_queue = 'Paid' THEN 1 ELSE 0 END)::BIGINT AS paid,
             sum(CASE WHEN ticket_queue = 'Dismissed' THEN 1 ELSE 0 END)::BIGINT AS dismissed,
             sum(CASE WHEN ticket_queue IN ('Paid', 'Dismissed') THEN 0 ELSE 1 END)::BIGINT AS unpaid,
             sum(CASE WHEN ticket_queue IN ('Paid', 'Dismissed') THEN 0
                      ELSE coalesce(fine_level2_amount, 0) END)::DECIMAL(22,2) AS unpaid_fines
      FROM ({DISTINCT_TICKETS_SQL}) GROUP BY license_plate_number)
ORDER BY ticket_count DESC, license_plate_number ASC NULLS LAST LIMIT 20"""


def data_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: tickets, unusable zips, missing areas, makes, fines and queues."""
    rows = _distinct(spark, base_dir, "zipcode", AREA, "vehicle_make", "fine_level1_amount", "ticket_queue")
    return quality_audit(rows)


DATA_QUALITY_AUDIT_SQL = f"""
SELECT count(*)::BIGINT AS total,
       sum(CASE WHEN zipcode IS NOT NULL AND (zipcode = '000000000' OR NOT regexp_matches(zipcode, '[0-9]'))
                THEN 1 ELSE 0 END)::BIGINT AS bad_zips,
       sum(CASE WHEN community_area_name IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_area,
       sum(CASE WHEN vehicle_make IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_make,
       sum(CASE WHEN fine_level1_amount IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_fine,
       sum(CASE WHEN ticket_queue IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_queue
FROM ({DISTINCT_TICKETS_SQL})"""


def bad_zip_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct zip value that cleaning blanks out, with its number of tickets."""
    bad = _tickets(spark, base_dir).where(is_bad_zip("zipcode")).select("ticket_number", "zipcode")
    return group_counts(bad, "zipcode").select("zipcode", "count")


BAD_ZIP_VALUES_SQL = f"""
SELECT zipcode, count(*)::BIGINT AS count FROM ({DISTINCT_TICKETS_SQL})
WHERE zipcode IS NOT NULL AND (zipcode = '000000000' OR NOT regexp_matches(zipcode, '[0-9]'))
GROUP BY zipcode"""


def monthly_ticket_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets and Payment Rate per (year, month) over the whole table."""
    rows = _distinct(spark, base_dir, "year", "month", "ticket_queue")
    agg = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("tickets"),
        count_where(F.col("ticket_queue") == "Paid").alias("paid"),
        F.count("ticket_queue").alias("_queued"),
    )
    return agg.select("year", "month", "tickets", "paid", rate(F.col("paid"), F.col("_queued")).alias("payment_rate"))


MONTHLY_TICKET_VOLUME_SQL = f"""
SELECT year, month, count(*)::BIGINT AS tickets,
       sum(CASE WHEN ticket_queue = 'Paid' THEN 1 ELSE 0 END)::BIGINT AS paid,
       sum(CASE WHEN ticket_queue = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / NULLIF(count(ticket_queue), 0) AS payment_rate
FROM ({DISTINCT_TICKETS_SQL}) GROUP BY year, month"""


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct count and exact NULL count of all 36 columns in a single scan."""
    return approx_profile(read_table(spark, base_dir, "tickets"), TICKET_COLUMNS)


def approx_distinct_plates_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area (NULL a group): exact tickets and an estimate of the distinct plates."""
    rows = _distinct(spark, base_dir, AREA, "license_plate_number")
    return rows.groupBy(AREA).agg(F.count(F.lit(1)).alias("tickets"),
                                  sketch_distinct(F.col("license_plate_number")).alias("approx_plates"))


def make_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study tickets per exact make, most frequent first."""
    counts = value_counts(_study(spark, base_dir, "vehicle_make"), "vehicle_make")
    return with_rank(counts, [F.col("count").desc(), F.col("vehicle_make").asc()]).select("rank", "vehicle_make", "count")


MAKE_FREQUENCIES_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, vehicle_make)::INTEGER AS rank, vehicle_make, count
FROM (SELECT vehicle_make, count(*)::BIGINT AS count FROM ({STUDY_SQL})
      WHERE vehicle_make IS NOT NULL GROUP BY vehicle_make)"""


def collapse_rare_makes(spark: SparkSession, base_dir: str, min_count: int = 50) -> DataFrame:
    """Each study ticket's make, with makes seen on fewer than ``min_count`` tickets as OTHER."""
    study = _study(spark, base_dir, "vehicle_make")
    return collapse_rare(study, "vehicle_make", min_count, out="make").select("ticket_number", "vehicle_make", "make")


COLLAPSE_RARE_MAKES_SQL = f"""
WITH s AS ({STUDY_SQL}), c AS (SELECT vehicle_make, count(*) AS n FROM s GROUP BY vehicle_make)
SELECT s.ticket_number, s.vehicle_make,
       CASE WHEN s.vehicle_make IS NULL THEN NULL WHEN c.n >= 50 THEN s.vehicle_make ELSE 'OTHER' END AS make
FROM s LEFT JOIN c ON s.vehicle_make = c.vehicle_make"""


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study tickets per outcome class and each class's share."""
    counts = group_counts(_study(spark, base_dir), "target")
    return share_of_total(counts).select("target", "count", "share")


CLASS_BALANCE_SQL = f"""
SELECT target, count(*)::BIGINT AS count, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM ({STUDY_SQL}) GROUP BY target"""


def hour_histogram(spark: SparkSession, base_dir: str, bins: int = 12) -> DataFrame:
    """Equal-width bins of issue hour over the observed range, empty bins included."""
    return histogram(_study(spark, base_dir, "hour"), "hour", bins)


HOUR_HISTOGRAM_SQL = f"""
WITH s AS ({STUDY_SQL}),
r AS (SELECT CASE WHEN min(hour) = max(hour) THEN min(hour) - 0.5 ELSE min(hour)::DOUBLE END AS lo,
             CASE WHEN min(hour) = max(hour) THEN max(hour) + 0.5 ELSE max(hour)::DOUBLE END AS hi FROM s WHERE hour IS NOT NULL),
w AS (SELECT lo, (hi - lo) / 12.0 AS width FROM r),
b AS (SELECT range::INTEGER AS bin FROM range(12)),
e AS (SELECT b.bin, w.lo + b.bin * w.width AS lower, w.lo + (b.bin + 1) * w.width AS upper FROM b, w)
SELECT e.bin, e.lower, e.upper,
       (SELECT count(*) FROM s WHERE s.hour IS NOT NULL
          AND s.hour >= e.lower AND (s.hour < e.upper OR (e.bin = 11 AND s.hour <= e.upper)))::BIGINT AS count
FROM e"""


def _class_rates_sql(key: str, drop_null: bool = True) -> str:
    where = f"WHERE {key} IS NOT NULL" if drop_null else ""
    return f"""
SELECT {key},
       nullif(sum(CASE WHEN target = 'Dismissed' THEN 1 ELSE 0 END), 0)::DOUBLE / count(*) AS dismissed,
       nullif(sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END), 0)::DOUBLE / count(*) AS paid,
       nullif(sum(CASE WHEN target = 'Unpaid' THEN 1 ELSE 0 END), 0)::DOUBLE / count(*) AS unpaid
FROM ({STUDY_SQL}) {where} GROUP BY {key}"""


def area_class_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each outcome class within each (non-NULL) community area."""
    return class_rates(_study(spark, base_dir, AREA), AREA)


AREA_CLASS_RATES_SQL = _class_rates_sql(AREA)


def violation_class_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each outcome class within each violation description; no minimum size."""
    return class_rates(_study(spark, base_dir, "violation_description"), "violation_description")


VIOLATION_CLASS_RATES_SQL = _class_rates_sql("violation_description")


def notice_level_class_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each outcome class within each notice level; blank is a level, NULL dropped."""
    return class_rates(_study(spark, base_dir, "notice_level"), "notice_level")


NOTICE_LEVEL_CLASS_RATES_SQL = _class_rates_sql("notice_level")


def year_class_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each outcome class within each year."""
    return class_rates(_study(spark, base_dir), "year")


YEAR_CLASS_RATES_SQL = _class_rates_sql("year")


def year_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw study-ticket counts per year and class; an absent class is NULL."""
    return class_counts(_study(spark, base_dir), "year")


YEAR_CLASS_COUNTS_SQL = f"""
SELECT year,
       nullif(sum(CASE WHEN target = 'Dismissed' THEN 1 ELSE 0 END), 0)::BIGINT AS dismissed,
       nullif(sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END), 0)::BIGINT AS paid,
       nullif(sum(CASE WHEN target = 'Unpaid' THEN 1 ELSE 0 END), 0)::BIGINT AS unpaid
FROM ({STUDY_SQL}) GROUP BY year"""


def _paid_share(df: DataFrame, key: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(share_or_null(count_where(F.col("ticket_queue") == "Paid"), F.count(F.lit(1))).alias("paid_share")))


def areas_by_payment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every area by its Paid share, lowest first, areas with no Paid ticket last."""
    shares = _paid_share(_study(spark, base_dir, AREA), AREA)
    ranked = with_rank(shares, [F.col("paid_share").asc_nulls_last(), F.col(AREA).asc()])
    return ranked.select("rank", AREA, "paid_share")


AREAS_BY_PAYMENT_RATE_SQL = f"""
SELECT row_number() OVER (ORDER BY paid_share ASC NULLS LAST, community_area_name)::INTEGER AS rank,
       community_area_name, paid_share
FROM (SELECT community_area_name,
             nullif(sum(CASE WHEN ticket_queue = 'Paid' THEN 1 ELSE 0 END), 0)::DOUBLE / count(*) AS paid_share
      FROM ({STUDY_SQL}) WHERE community_area_name IS NOT NULL GROUP BY community_area_name)"""


def top_violations_by_payment_rate(spark: SparkSession, base_dir: str, k: int = 15,
                                   missing_as_zero: bool = False) -> DataFrame:
    """The last k violations in ascending order of Paid share (never-paid ones sort last),
    listed ascending. Taken as the first k of the reversed order, then renumbered.

    With ``missing_as_zero`` a never-paid violation has share 0 and sorts first instead.
    """
    key = "violation_description"
    shares = _paid_share(_study(spark, base_dir, key), key)
    if missing_as_zero:
        shares = shares.withColumn("paid_share", F.coalesce(F.col("paid_share"), F.lit(0.0)))
    reverse = [F.col("paid_share").desc_nulls_first(), F.col(key).asc()]
    tail = top_k(shares, reverse, k, name="_from_end")
    ranked = tail.withColumn("rank", (F.count(F.lit(1)).over(Window.partitionBy()) + 1 - F.col("_from_end")).cast("int"))
    return ranked.select("rank", key, "paid_share")


TOP_VIOLATIONS_BY_PAYMENT_RATE_SQL = f"""
WITH s AS (SELECT violation_description,
                  nullif(sum(CASE WHEN ticket_queue = 'Paid' THEN 1 ELSE 0 END), 0)::DOUBLE / count(*) AS paid_share
           FROM ({STUDY_SQL}) WHERE violation_description IS NOT NULL GROUP BY violation_description),
o AS (SELECT *, row_number() OVER (ORDER BY paid_share ASC NULLS LAST, violation_description DESC) AS pos,
             count(*) OVER () AS n FROM s)
SELECT (pos - greatest(n - 15, 0))::INTEGER AS rank, violation_description, paid_share FROM o WHERE pos > n - 15"""


def mean_fines_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean base fine and mean fine with penalty per outcome class."""
    return mean_fines(_study(spark, base_dir, "fine_level1_amount", "fine_level2_amount"), "target")


MEAN_FINES_BY_TARGET_SQL = f"""
SELECT target, avg(fine_level1_amount)::DOUBLE AS mean_fine_level1, avg(fine_level2_amount)::DOUBLE AS mean_fine_level2
FROM ({STUDY_SQL}) GROUP BY target"""


def _rates_by(df: DataFrame, keys: list[str]) -> DataFrame:
    n = F.count(F.lit(1))
    return df.groupBy(*keys).agg(
        n.alias("tickets"),
        rate(count_where(F.col("target") == "Paid"), n).alias("payment_rate"),
        rate(count_where(F.col("target") == "Unpaid"), n).alias("unpaid_rate"),
        rate(count_where(F.col("target") == "Dismissed"), n).alias("dismissed_rate"),
    )


def payment_rate_by_area_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three outcome rates of study tickets per (area, year); NULL area is a group."""
    return _rates_by(_study(spark, base_dir, AREA), [AREA, "year"])


PAYMENT_RATE_BY_AREA_YEAR_SQL = f"""
SELECT community_area_name, year, count(*)::BIGINT AS tickets,
       sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS payment_rate,
       sum(CASE WHEN target = 'Unpaid' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS unpaid_rate,
       sum(CASE WHEN target = 'Dismissed' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS dismissed_rate
FROM ({STUDY_SQL}) GROUP BY community_area_name, year"""


def payment_rate_by_plate_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study tickets and Payment Rate per plate state; NULL is a group."""
    rates = _rates_by(_study(spark, base_dir, "license_plate_state"), ["license_plate_state"])
    return rates.select("license_plate_state", "tickets", "payment_rate")


PAYMENT_RATE_BY_PLATE_STATE_SQL = f"""
SELECT license_plate_state, count(*)::BIGINT AS tickets,
       sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS payment_rate
FROM ({STUDY_SQL}) GROUP BY license_plate_state"""


def payment_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study tickets, Payment Rate and Dismissed Rate per hour of issue."""
    rates = _rates_by(_study(spark, base_dir, "hour"), ["hour"])
    return rates.select("hour", "tickets", "payment_rate", "dismissed_rate")


PAYMENT_RATE_BY_HOUR_SQL = f"""
SELECT hour, count(*)::BIGINT AS tickets,
       sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS payment_rate,
       sum(CASE WHEN target = 'Dismissed' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS dismissed_rate
FROM ({STUDY_SQL}) GROUP BY hour"""


def payment_rate_by_make(spark: SparkSession, base_dir: str, min_count: int = 50) -> DataFrame:
    """Study tickets and Payment Rate per make, rare makes folded into OTHER."""
    # Aggregate per exact make first, then fold rare makes at the aggregate level: one scan
    # and one shuffle of narrow rows, no join back to the ticket rows.
    per_make = _study(spark, base_dir, "vehicle_make").groupBy("vehicle_make").agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("ticket_queue") == "Paid").alias("paid"))
    make = (F.when(F.col("vehicle_make").isNull(), F.lit(None).cast("string"))
            .when(F.col("n") >= min_count, F.col("vehicle_make")).otherwise(F.lit("OTHER")))
    folded = per_make.groupBy(make.alias("make")).agg(F.sum("n").alias("tickets"), F.sum("paid").alias("paid"))
    return folded.select("make", "tickets", rate(F.col("paid"), F.col("tickets")).alias("payment_rate"))


PAYMENT_RATE_BY_MAKE_SQL = f"""
WITH s AS ({STUDY_SQL}), c AS (SELECT vehicle_make, count(*) AS n FROM s GROUP BY vehicle_make),
m AS (SELECT s.*, CASE WHEN s.vehicle_make IS NULL THEN NULL WHEN c.n >= 50 THEN s.vehicle_make ELSE 'OTHER' END AS make
      FROM s LEFT JOIN c ON s.vehicle_make = c.vehicle_make)
SELECT make, count(*)::BIGINT AS tickets,
       sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS payment_rate
FROM m GROUP BY make"""


def payment_rate_by_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study tickets and their Payment, Unpaid and Dismissed Rate per usable zip code.

    Zip codes that name no place form one group with missing ones, NULL.
    """
    return _rates_by(_study(spark, base_dir, "zipcode").withColumn("zipcode", cleaned_zip()), ["zipcode"])


PAYMENT_RATE_BY_ZIP_SQL = f"""
SELECT CASE WHEN zipcode = '000000000' OR NOT regexp_matches(zipcode, '[0-9]') THEN NULL ELSE zipcode END AS zipcode,
       count(*)::BIGINT AS tickets, count(*) FILTER (target = 'Paid') / count(*) AS payment_rate,
       count(*) FILTER (target = 'Unpaid') / count(*) AS unpaid_rate, count(*) FILTER (target = 'Dismissed') / count(*) AS dismissed_rate
FROM ({STUDY_SQL}) GROUP BY 1"""


def _unpaid_columns():
    unpaid = F.col("target") == "Unpaid"
    return (count_where(unpaid).alias("unpaid_tickets"),
            F.sum(F.when(unpaid, F.coalesce(F.col("fine_level2_amount"), F.lit(0))).otherwise(F.lit(0)))
            .cast("decimal(22,2)").alias("unpaid_revenue"))


def unpaid_revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: Unpaid study tickets and the penalty fines they leave uncollected."""
    return _study(spark, base_dir, "fine_level2_amount").groupBy("year").agg(*_unpaid_columns())


UNPAID_REVENUE_BY_YEAR_SQL = f"""
SELECT year, sum(CASE WHEN target = 'Unpaid' THEN 1 ELSE 0 END)::BIGINT AS unpaid_tickets,
       sum(CASE WHEN target = 'Unpaid' THEN coalesce(fine_level2_amount, 0) ELSE 0 END)::DECIMAL(22,2) AS unpaid_revenue
FROM ({STUDY_SQL}) GROUP BY year"""


def unpaid_revenue_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per area: Unpaid study tickets, their penalty fines, active years and revenue per year."""
    agg = _study(spark, base_dir, AREA, "fine_level2_amount").groupBy(AREA).agg(
        *_unpaid_columns(), F.count_distinct("year").alias("years"))
    return agg.select(AREA, "unpaid_tickets", "unpaid_revenue", "years",
                      (F.col("unpaid_revenue").cast("double") / F.col("years")).alias("revenue_per_year"))


UNPAID_REVENUE_BY_AREA_SQL = f"""
SELECT community_area_name, sum(CASE WHEN target = 'Unpaid' THEN 1 ELSE 0 END)::BIGINT AS unpaid_tickets,
       sum(CASE WHEN target = 'Unpaid' THEN coalesce(fine_level2_amount, 0) ELSE 0 END)::DECIMAL(22,2) AS unpaid_revenue,
       count(DISTINCT year)::BIGINT AS years,
       sum(CASE WHEN target = 'Unpaid' THEN coalesce(fine_level2_amount, 0) ELSE 0 END)::DOUBLE
         / count(DISTINCT year) AS revenue_per_year
FROM ({STUDY_SQL}) GROUP BY community_area_name"""


def fill_unknown_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each study ticket's six categorical columns as text, missing values as Unknown
    (empty strings stay; the zip is not cleaned here)."""
    cols = list(CATEGORICAL_FEATURES)
    return fill_unknown(_study(spark, base_dir, *cols), cols).select("ticket_number", *cols)


FILL_UNKNOWN_CATEGORIES_SQL = f"""
SELECT ticket_number, {", ".join(f"coalesce(CAST({c} AS VARCHAR), 'Unknown') AS {c}" for c in CATEGORICAL_FEATURES)}
FROM ({STUDY_SQL})"""


def unpaid_revenue_by_violation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per violation: Unpaid study tickets, their penalty fines, and each violation's share
    of all uncollected penalty fines, ranked by revenue (most first)."""
    agg = _study(spark, base_dir, "violation_description", "fine_level2_amount").groupBy(
        "violation_description").agg(F.count(F.lit(1)).alias("tickets"), *_unpaid_columns())
    total = F.sum("unpaid_revenue").over(Window.partitionBy())
    shared = agg.withColumn("revenue_share", rate(F.col("unpaid_revenue"), total))
    ranked = with_rank(shared, [F.col("unpaid_revenue").desc(), F.col("violation_description").asc_nulls_last()])
    return ranked.select("rank", "violation_description", "tickets", "unpaid_tickets", "unpaid_revenue", "revenue_share")


UNPAID_REVENUE_BY_VIOLATION_SQL = f"""
WITH a AS (SELECT violation_description, count(*)::BIGINT AS tickets,
                  sum(CASE WHEN target = 'Unpaid' THEN 1 ELSE 0 END)::BIGINT AS unpaid_tickets,
                  sum(CASE WHEN target = 'Unpaid' THEN coalesce(fine_level2_amount, 0) ELSE 0 END)::DECIMAL(22,2)
                    AS unpaid_revenue
           FROM ({STUDY_SQL}) GROUP BY violation_description)
SELECT row_number() OVER (ORDER BY unpaid_revenue DESC, violation_description ASC NULLS LAST)::INTEGER AS rank,
       violation_description, tickets, unpaid_tickets, unpaid_revenue,
       unpaid_revenue::DOUBLE / NULLIF(sum(unpaid_revenue) OVER (), 0)::DOUBLE AS revenue_share
FROM a"""


def repeat_offender_areas(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Where the k most-ticketed plates are ticketed: tickets and Payment Rate per plate and
    area (NULL area a group).

    The k plates come from a top-k over plate counts (k rows) and are semi-joined back,
    so only their tickets reach the second aggregation.
    """
    rows = _distinct(spark, base_dir, "license_plate_number", AREA, "ticket_queue")
    counts = group_counts(rows.select("license_plate_number"), "license_plate_number")
    order = [F.col("count").desc(), F.col("license_plate_number").asc_nulls_last()]
    top = top_k(counts, order, k).select("rank", F.col("license_plate_number").alias("_plate"))
    mine = rows.join(top, F.col("license_plate_number").eqNullSafe(F.col("_plate")), "inner")
    return mine.groupBy("rank", "license_plate_number", AREA).agg(
        F.count(F.lit(1)).alias("tickets"),
        rate(count_where(F.col("ticket_queue") == "Paid"), F.count("ticket_queue")).alias("payment_rate"))


REPEAT_OFFENDER_AREAS_SQL = f"""
WITH t AS ({DISTINCT_TICKETS_SQL}),
top AS (SELECT row_number() OVER (ORDER BY n DESC, license_plate_number ASC NULLS LAST)::INTEGER AS rank, license_plate_number
        FROM (SELECT license_plate_number, count(*) AS n FROM t GROUP BY license_plate_number)
        ORDER BY n DESC, license_plate_number ASC NULLS LAST LIMIT 20)
SELECT top.rank, top.license_plate_number, t.community_area_name, count(*)::BIGINT AS tickets,
       sum(CASE WHEN t.ticket_queue = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / NULLIF(count(t.ticket_queue), 0) AS payment_rate
FROM t JOIN top ON t.license_plate_number IS NOT DISTINCT FROM top.license_plate_number
GROUP BY top.rank, top.license_plate_number, t.community_area_name"""


def queue_delay_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long fines take to reach their queue: per issue year and queue, tickets with
    both times, and the mean, least and greatest days from issue to queue entry."""
    rows = _distinct(spark, base_dir, "year", "ticket_queue", "issue_date", "ticket_queue_date")
    timed = rows.where(F.col("issue_date").isNotNull() & F.col("ticket_queue_date").isNotNull())
    days = F.timestamp_diff("SECOND", F.col("issue_date"), F.col("ticket_queue_date")) / F.lit(86400.0)
    return timed.withColumn("_days", days).groupBy("year", "ticket_queue").agg(
        F.count(F.lit(1)).alias("tickets"), F.avg("_days").alias("mean_days"),
        F.min("_days").alias("min_days"), F.max("_days").alias("max_days"))


QUEUE_DELAY_BY_YEAR_SQL = f"""
SELECT year, ticket_queue, count(*)::BIGINT AS tickets,
       avg(date_diff('second', issue_date, ticket_queue_date) / 86400.0) AS mean_days,
       min(date_diff('second', issue_date, ticket_queue_date) / 86400.0) AS min_days,
       max(date_diff('second', issue_date, ticket_queue_date) / 86400.0) AS max_days
FROM ({DISTINCT_TICKETS_SQL}) WHERE issue_date IS NOT NULL AND ticket_queue_date IS NOT NULL
GROUP BY year, ticket_queue"""


def outcome_rates_by_fine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study tickets and their three outcome rates per base fine amount (NULL a group):
    do higher fines go unpaid more often?"""
    rates = _rates_by(_study(spark, base_dir, "fine_level1_amount"), ["fine_level1_amount"])
    return rates.select("fine_level1_amount", "tickets", "payment_rate", "unpaid_rate", "dismissed_rate")


OUTCOME_RATES_BY_FINE_SQL = f"""
SELECT fine_level1_amount, count(*)::BIGINT AS tickets,
       sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS payment_rate,
       sum(CASE WHEN target = 'Unpaid' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS unpaid_rate,
       sum(CASE WHEN target = 'Dismissed' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS dismissed_rate
FROM ({STUDY_SQL}) GROUP BY fine_level1_amount"""


def payment_rate_by_notice_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Study tickets and Payment Rate per issue year and notice level (blank and NULL levels
    are separate groups): which notice steps recover money, and how that changes."""
    rates = _rates_by(_study(spark, base_dir, "notice_level"), ["year", "notice_level"])
    return rates.select("year", "notice_level", "tickets", "payment_rate")


PAYMENT_RATE_BY_NOTICE_YEAR_SQL = f"""
SELECT year, notice_level, count(*)::BIGINT AS tickets,
       sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS payment_rate
FROM ({STUDY_SQL}) GROUP BY year, notice_level"""


def out_of_state_unpaid_by_year(spark: SparkSession, base_dir: str, home_state: str = "IL") -> DataFrame:
    """Per issue year: Unpaid study tickets and uncollected penalty fines of plates from
    other states (plate state present and not ``home_state``), and their share of all
    uncollected fines that year: what collection across state lines could recover."""
    study = _study(spark, base_dir, "license_plate_state", "fine_level2_amount")
    unpaid = F.col("target") == "Unpaid"
    fine = F.coalesce(F.col("fine_level2_amount"), F.lit(0))
    away = F.coalesce(F.col("license_plate_state") != home_state, F.lit(False))
    agg = study.groupBy("year").agg(
        count_where(unpaid & away).alias("unpaid_tickets"),
        F.sum(F.when(unpaid & away, fine).otherwise(F.lit(0))).cast("decimal(22,2)").alias("unpaid_revenue"),
        F.sum(F.when(unpaid, fine).otherwise(F.lit(0))).cast("decimal(22,2)").alias("_all"))
    return agg.select("year", "unpaid_tickets", "unpaid_revenue",
                      rate(F.col("unpaid_revenue"), F.col("_all")).alias("revenue_share"))


OUT_OF_STATE_UNPAID_BY_YEAR_SQL = f"""
SELECT year,
       sum(CASE WHEN target = 'Unpaid' AND license_plate_state <> 'IL' THEN 1 ELSE 0 END)::BIGINT AS unpaid_tickets,
       sum(CASE WHEN target = 'Unpaid' AND license_plate_state <> 'IL' THEN coalesce(fine_level2_amount, 0) ELSE 0 END)
         ::DECIMAL(22,2) AS unpaid_revenue,
       sum(CASE WHEN target = 'Unpaid' AND license_plate_state <> 'IL' THEN coalesce(fine_level2_amount, 0) ELSE 0 END)::DOUBLE
         / NULLIF(sum(CASE WHEN target = 'Unpaid' THEN coalesce(fine_level2_amount, 0) ELSE 0 END), 0)::DOUBLE AS revenue_share
FROM ({STUDY_SQL}) GROUP BY year"""


def unit_dismissal_rates(spark: SparkSession, base_dir: str, min_tickets: int = 1) -> DataFrame:
    """Per issuing unit with at least ``min_tickets`` study tickets: its name, tickets,
    officers, Dismissed share, hearings held and the Not Liable share of those hearings;
    units whose tickets fail at hearings stand out.

    Officers are counted exactly as a distinct aggregate, which Spark plans as a
    (unit, officer) partial aggregate before the per-unit count, so a large unit never
    gathers its officer list in one task. The unit name is the greatest name seen with the
    unit, taken from the few distinct (unit, name) pairs and joined back, so the large
    aggregate keeps a hash buffer instead of sorting every row for a string maximum.
    """
    study = _study(spark, base_dir, "unit", "unit_description", "officer", "hearing_disposition")
    # Greatest name per unit by ranking the distinct pairs; an aggregate maximum over the
    # pairs would be folded into one over every row, planned as a full sort.
    by_name = Window.partitionBy("unit").orderBy(F.col("unit_description").desc_nulls_last())
    names = (study.select("unit", "unit_description").distinct()
             .withColumn("_pos", F.row_number().over(by_name))
             .where(F.col("_pos") == 1).select(F.col("unit").alias("_unit"), "unit_description"))
    n = F.count(F.lit(1))
    heard = F.col("hearing_disposition").isNotNull()
    agg = study.groupBy("unit").agg(
        n.alias("tickets"),
        F.count_distinct("officer").alias("officers"),
        rate(count_where(F.col("target") == "Dismissed"), n).alias("dismissed_rate"),
        count_where(heard).alias("hearings"),
        rate(count_where(F.col("hearing_disposition") == "Not Liable"), count_where(heard)).alias("not_liable_rate"))
    kept = agg.where(F.col("tickets") >= min_tickets)
    joined = kept.join(names, F.col("unit").eqNullSafe(F.col("_unit")), "left")
    return joined.select("unit", "unit_description", "tickets", "officers", "dismissed_rate",
                         "hearings", "not_liable_rate")


UNIT_DISMISSAL_RATES_SQL = f"""
SELECT unit, max(unit_description) AS unit_description, count(*)::BIGINT AS tickets,
       count(DISTINCT officer)::BIGINT AS officers,
       sum(CASE WHEN target = 'Dismissed' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS dismissed_rate,
       count(hearing_disposition)::BIGINT AS hearings,
       sum(CASE WHEN hearing_disposition = 'Not Liable' THEN 1 ELSE 0 END)::DOUBLE
         / NULLIF(count(hearing_disposition), 0) AS not_liable_rate
FROM ({STUDY_SQL}) GROUP BY unit"""


def contested_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per violation description (NULL a group): study tickets, hearings held, the share of
    tickets heard, the Not Liable share of those hearings and the Dismissed share; shows
    which violations are challenged most and which fail when challenged."""
    study = _study(spark, base_dir, "violation_description", "hearing_disposition")
    n = F.count(F.lit(1))
    heard = count_where(F.col("hearing_disposition").isNotNull())
    return study.groupBy("violation_description").agg(
        n.alias("tickets"),
        heard.alias("hearings"),
        rate(heard, n).alias("hearing_rate"),
        rate(count_where(F.col("hearing_disposition") == "Not Liable"), heard).alias("not_liable_rate"),
        rate(count_where(F.col("target") == "Dismissed"), n).alias("dismissed_rate"))


CONTESTED_VIOLATIONS_SQL = f"""
SELECT violation_description, count(*)::BIGINT AS tickets,
       count(hearing_disposition)::BIGINT AS hearings,
       count(hearing_disposition)::DOUBLE / count(*) AS hearing_rate,
       sum(CASE WHEN hearing_disposition = 'Not Liable' THEN 1 ELSE 0 END)::DOUBLE
         / NULLIF(count(hearing_disposition), 0) AS not_liable_rate,
       sum(CASE WHEN target = 'Dismissed' THEN 1 ELSE 0 END)::DOUBLE / count(*) AS dismissed_rate
FROM ({STUDY_SQL}) GROUP BY violation_description"""


def late_entries_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per issue year: distinct tickets and those entered late, that is issued on an earlier
    day than some ticket with a lower number; their share shows how much of a year's data
    arrived after later tickets had already been numbered. Days, not times, are compared:
    numbers follow the issue day, while times within a day are not in number order.

    The de-duplicated (ticket, date, year) rows are checkpointed to the shared folder once,
    because the flagging reads them several times (quantiles, block maxima, rows).
    """
    rows = checkpointed(_distinct(spark, base_dir, "issue_date", "year")
                        .select("ticket_number", F.to_date("issue_date").alias("issue_day"), "year"))
    flagged = flag_out_of_order(rows, "ticket_number", "issue_day")
    return flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("tickets"),
        count_where(F.col("late")).alias("late_tickets"),
        rate(count_where(F.col("late")), F.count(F.lit(1))).alias("late_share"))


LATE_ENTRIES_BY_YEAR_SQL = f"""
WITH t AS (SELECT ticket_number, issue_date::DATE AS issue_day, year, TRY_CAST(ticket_number AS DECIMAL(38,0)) AS num
           FROM ({DISTINCT_TICKETS_SQL})),
     f AS (SELECT year, coalesce(issue_day < max(issue_day) OVER (ORDER BY num RANGE BETWEEN UNBOUNDED PRECEDING
                                                                    AND 1 PRECEDING), false) AS late
           FROM t WHERE num IS NOT NULL)
SELECT year, count(*)::BIGINT AS tickets, count_if(late)::BIGINT AS late_tickets,
       count_if(late)::DOUBLE / count(*) AS late_share
FROM f GROUP BY year"""
