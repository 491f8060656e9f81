"""Reports on the life of tickets: how many are open at a time, and how long it takes to settle them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.functions import count_where, micros
from ticketlens.operators.history import DAY
from ticketlens.plans.shared_tickets import study_rows, ticket_rows
from ticketlens.plans.ticket_reports import DISTINCT_TICKETS_SQL, STUDY_SQL


def open_tickets_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar month: tickets issued and closed in it, those open at its end, and the penalty fines outstanding on them.

    A paid or dismissed ticket closes at its queue date, but not before it is issued. Every ticket adds to
    the month of its issue and takes away from the month it closes in; a running total over the months,
    a few hundred rows, gives what is open.
    """
    tickets = ticket_rows(spark, base_dir).select("issue_date", "ticket_queue", "ticket_queue_date", "fine_level2_amount")
    fine = F.coalesce("fine_level2_amount", F.lit(0)).cast("decimal(22,2)")
    change = lambda time, issued, closed, fines: F.struct(
        (F.year(time) * 12 + F.month(time) - 1).alias("month_number"), F.lit(issued).alias("issued"), F.lit(closed).alias("closed"), fines.alias("fines"))
    issue = change("issue_date", 1, 0, fine)
    close = change(F.greatest("issue_date", "ticket_queue_date"), 0, 1, (-fine).cast("decimal(22,2)"))
    ends = F.col("ticket_queue").isin("Paid", "Dismissed") & F.col("ticket_queue_date").isNotNull()
    changes = (tickets.where("issue_date is not null").select(F.explode(F.when(ends, F.array(issue, close)).otherwise(F.array(issue))).alias("c")).select("c.*")
               .groupBy("month_number").agg(*[F.sum(c).alias(c) for c in ("issued", "closed", "fines")]))
    first_to_last = changes.where("issued > 0").agg(F.sequence(F.min("month_number"), F.max("month_number")).alias("months"))
    months = first_to_last.select(F.explode("months").alias("month_number")).join(changes, "month_number", "left").fillna(0, ["issued", "closed"])
    so_far = Window.orderBy("month_number")
    return months.select(
        F.floor(F.col("month_number") / 12).cast("int").alias("year"), (F.col("month_number") % 12 + 1).alias("month"), "issued", "closed",
        F.sum(F.col("issued") - F.col("closed")).over(so_far).alias("open_tickets"),
        F.coalesce(F.sum("fines").over(so_far), F.lit(0)).cast("decimal(22,2)").alias("open_fines"))


OPEN_TICKETS_BY_MONTH_SQL = f"""
WITH d AS (SELECT *, CASE WHEN ticket_queue IN ('Paid', 'Dismissed') AND ticket_queue_date IS NOT NULL
                          THEN greatest(issue_date, ticket_queue_date) END AS closed_at FROM ({DISTINCT_TICKETS_SQL})),
m AS (SELECT unnest(generate_series(date_trunc('month', min(issue_date)), date_trunc('month', max(issue_date)), INTERVAL 1 MONTH)) AS start FROM d)
SELECT year(start)::INTEGER AS year, month(start)::INTEGER AS month,
       count(*) FILTER (issue_date >= start) AS issued,
       count(*) FILTER (closed_at >= start AND closed_at < start + INTERVAL 1 MONTH) AS closed,
       count(*) FILTER (closed_at IS NULL OR closed_at >= start + INTERVAL 1 MONTH) AS open_tickets,
       coalesce(sum(fine_level2_amount) FILTER (closed_at IS NULL OR closed_at >= start + INTERVAL 1 MONTH), 0)::DECIMAL(22,2) AS open_fines
FROM m JOIN d ON d.issue_date < start + INTERVAL 1 MONTH GROUP BY start"""


def time_to_payment_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of study tickets paid, and dismissed, within each number of days since issue.

    Tickets that are still open count for as long as they were watched (a cumulative incidence with two
    competing ends), so recent tickets do not pull the shares down. Tickets are counted per number of
    days first; what follows runs over those counts, at most one row per day of the period.
    """
    study = study_rows(spark, base_dir, "issue_date", "ticket_queue_date")
    issued, moved, ended = micros("issue_date"), micros("ticket_queue_date"), F.col("target") != "Unpaid"
    last = study.agg(F.greatest(F.max(issued), F.max(moved))).scalar()
    until = F.when(ended, F.greatest(issued, moved)).otherwise(last)
    by_days = (study.where(issued.isNotNull() & ~(ended & moved.isNull())).groupBy(F.floor((until - issued) / DAY).alias("days"))
               .agg(F.count("*").alias("tickets"), *[count_where(F.col("target") == t).alias(t.lower()) for t in ("Paid", "Dismissed")]))
    at_least, before, so_far = (Window.orderBy(F.desc("days")), Window.orderBy("days").rowsBetween(Window.unboundedPreceding, -1), Window.orderBy("days"))
    rows = by_days.withColumn("at_risk", F.sum("tickets").over(at_least)).where("paid + dismissed > 0")
    left = F.coalesce(F.product(1 - (F.col("paid") + F.col("dismissed")) / F.col("at_risk")).over(before), F.lit(1.0))
    rows = rows.withColumn("left", left)
    share = lambda ended: F.sum(F.col("left") * F.col(ended) / F.col("at_risk")).over(so_far).alias(f"{ended}_share")
    return rows.select("days", "at_risk", "paid", "dismissed", share("paid"), share("dismissed"))


TIME_TO_PAYMENT_CURVE_SQL = f"""
WITH s AS ({STUDY_SQL}), l AS (SELECT greatest(max(issue_date), max(ticket_queue_date)) AS last FROM s),
d AS (SELECT target, (epoch_us(CASE WHEN target = 'Unpaid' THEN last ELSE greatest(issue_date, ticket_queue_date) END)
                      - epoch_us(issue_date)) // 86400000000 AS days FROM s, l WHERE target = 'Unpaid' OR ticket_queue_date IS NOT NULL),
r AS (SELECT days, sum(count(*)) OVER (ORDER BY days DESC)::BIGINT AS at_risk, count(*) FILTER (target = 'Paid') AS paid,
             count(*) FILTER (target = 'Dismissed') AS dismissed FROM d GROUP BY days),
e AS (SELECT *, coalesce(product(1 - (paid + dismissed)::DOUBLE / at_risk) OVER (ORDER BY days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS s
      FROM r WHERE paid + dismissed > 0)
SELECT days, at_risk, paid, dismissed, sum(s * paid / at_risk) OVER (ORDER BY days) AS paid_share,
       sum(s * dismissed / at_risk) OVER (ORDER BY days) AS dismissed_share FROM e"""
