"""Reports on licence plates: their history, repeat offenders and what they commit together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions import folded
from ticketlens.operators.history import plate_history
from ticketlens.operators.ranking import top_k
from ticketlens.plans.shared_tickets import ticket_rows
from ticketlens.plans.ticket_reports import DISTINCT_TICKETS_SQL
from ticketlens.sources.tables import read_table

PLATE = "license_plate_number"


def plate_history_at_issue(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every ticket with a plate: the plate's earlier tickets, how they had ended by then, and days since the last."""
    columns = ["ticket_number", PLATE, "issue_date", "ticket_queue", "ticket_queue_date"]
    return plate_history(ticket_rows(spark, base_dir).select(*columns))


PLATE_HISTORY_AT_ISSUE_SQL = f"""
WITH d AS ({DISTINCT_TICKETS_SQL}), h AS (
  SELECT t.ticket_number, t.license_plate_number, t.issue_date, count(p.ticket_number) AS prior_tickets,
         count(*) FILTER (p.ticket_queue = 'Paid' AND p.ticket_queue_date < t.issue_date) AS prior_paid,
         count(*) FILTER (p.ticket_queue = 'Dismissed' AND p.ticket_queue_date < t.issue_date) AS prior_dismissed,
         max(p.issue_date) AS last_issue
  FROM d t LEFT JOIN d p ON p.license_plate_number = t.license_plate_number AND p.issue_date < t.issue_date
  WHERE t.license_plate_number IS NOT NULL GROUP BY 1, 2, 3)
SELECT ticket_number, license_plate_number, prior_tickets, prior_paid, prior_dismissed,
       prior_tickets - prior_paid - prior_dismissed AS prior_open,
       (epoch_us(issue_date) - epoch_us(last_issue)) // 86400000000 AS days_since_previous
FROM h"""


def repeat_offenders_cleaned(spark: SparkSession, base_dir: str, k: int = 20, least_share: float = 0.5) -> DataFrame:
    """The k plates with the most tickets, without missing plates and placeholders.

    A real plate belongs to one car, so most of its tickets name one make. A plate whose most
    frequent make is on less than ``least_share`` of its tickets with a make is a placeholder.
    Tickets are counted per plate and make first, so a plate on many tickets is spread over all tasks.
    """
    tickets = ticket_rows(spark, base_dir).where(F.col(PLATE).isNotNull()).select(PLATE, folded("vehicle_make").alias("make"))
    named = F.when(F.nullif("make", F.lit("")).isNotNull(), F.col("n"))
    plates = (tickets.groupBy(PLATE, "make").agg(F.count("*").alias("n")).groupBy(PLATE)
              .agg(F.sum("n").alias("ticket_count"), F.try_divide(F.max(named), F.sum(named)).alias("make_share")))
    order = [F.col("ticket_count").desc(), F.col(PLATE)]
    return top_k(plates.where(F.col("make_share") >= least_share), order, k).select("rank", PLATE, "ticket_count", "make_share")


REPEAT_OFFENDERS_CLEANED_SQL = f"""
WITH d AS (SELECT license_plate_number, nullif(upper(trim(vehicle_make, ' ')), '') AS make
           FROM ({DISTINCT_TICKETS_SQL}) WHERE license_plate_number IS NOT NULL),
m AS (SELECT license_plate_number, count(*) AS n FROM d WHERE make IS NOT NULL GROUP BY license_plate_number, make),
s AS (SELECT license_plate_number, max(n) / sum(n)::DOUBLE AS make_share FROM m GROUP BY license_plate_number),
c AS (SELECT license_plate_number, count(*) AS ticket_count FROM d GROUP BY license_plate_number)
SELECT row_number() OVER (ORDER BY ticket_count DESC, license_plate_number)::INTEGER AS rank, license_plate_number, ticket_count, make_share
FROM c JOIN s USING (license_plate_number) WHERE make_share >= 0.5 ORDER BY rank LIMIT 20"""


def violations_committed_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of violations that some plate has both of, with its lift: above 1, they go together more often than by chance.

    A plate's violations are a set, at most as long as the list of violation codes, so its pairs
    are made within one row and counted before they are shuffled. A violation paired with itself
    gives the number of plates that have it.
    """
    tickets = read_table(spark, base_dir, "tickets").select(PLATE, F.col("violation_description").alias("violation")).dropna()
    plates = tickets.groupBy(PLATE).agg(F.array_sort(F.collect_set("violation")).alias("violations"))
    a_and_later = plates.select("violations", F.posexplode("violations").alias("at", "violation_a"))
    pairs = (a_and_later.select("violation_a", F.explode(F.slice("violations", F.col("at") + 1, F.size("violations"))).alias("violation_b"))
             .groupBy("violation_a", "violation_b").agg(F.count("*").alias("plates_both")))
    having = lambda side: (pairs.where("violation_a = violation_b")
                           .select(F.col("violation_a").alias(f"violation_{side}"), F.col("plates_both").alias(f"plates_{side}")))
    both = pairs.where("violation_a <> violation_b").join(having("a"), "violation_a").join(having("b"), "violation_b")
    plate_count = tickets.agg(F.count_distinct(PLATE)).scalar()
    lift = F.col("plates_both") * plate_count.cast("double") / (F.col("plates_a").cast("double") * F.col("plates_b"))
    return both.select("violation_a", "violation_b", "plates_both", "plates_a", "plates_b", lift.alias("lift"))


VIOLATIONS_COMMITTED_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT license_plate_number AS plate, violation_description AS violation FROM tickets
           WHERE license_plate_number IS NOT NULL AND violation_description IS NOT NULL),
n AS (SELECT violation, count(*) AS plates FROM v GROUP BY violation),
p AS (SELECT a.violation AS violation_a, b.violation AS violation_b, count(*) AS plates_both
      FROM v a JOIN v b ON a.plate = b.plate AND a.violation < b.violation GROUP BY 1, 2)
SELECT violation_a, violation_b, plates_both, a.plates AS plates_a, b.plates AS plates_b,
       plates_both::DOUBLE * (SELECT count(DISTINCT plate) FROM v) / (a.plates::DOUBLE * b.plates) AS lift
FROM p JOIN n a ON a.violation = violation_a JOIN n b ON b.violation = violation_b"""
