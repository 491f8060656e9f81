"""Dashboard sheets over the 13-column sample (``ticket_extract``) and saved filter states.

Sample rows have no id: identical rows are separate tickets and all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.operators import dashboard as D
from ticketlens.operators.cleaning import alias_members
from ticketlens.operators.filters import filter_member_table
from ticketlens.operators.summaries import exact_profile
from ticketlens.schema import EXTRACT_SCHEMA
from ticketlens.sources.storage import find_kept, kept
from ticketlens.sources.tables import read_table, write_extract

AREA = "community_area_name"
EXTRACT_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]


def _source(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/ticket_extract.parquet"


def _typed(df: DataFrame) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA.fields])


def _extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sample for the sheets: the snapshot when one is complete, else the source."""
    snapshot, _ = find_kept(spark, "extract_snapshot", _source(base_dir))
    return _typed(spark.read.parquet(snapshot)) if snapshot else read_table(spark, base_dir, "ticket_extract")


def _filters(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sheet_filters")


def _selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.selection_of(_filters(spark, base_dir), "area_selection")


SELECTED_SQL = "(SELECT member FROM sheet_filters WHERE filter_name = 'area_selection')"
LISTED_SQL = "(SELECT member FROM sheet_filters WHERE filter_name = 'lowest_areas')"
AREA_YEAR_SQL = "(SELECT CAST(member AS INTEGER) FROM sheet_filters WHERE filter_name = 'area_year')"


def load_dashboard_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type the sample with its declared schema and keep a year-partitioned columnar
    snapshot of it; return the snapshot. Every sheet in this module then reads the
    snapshot instead of the source (year filters prune its folders). A complete snapshot
    of the same source files is reused; an incomplete one is rebuilt.

    Rows are range-partitioned on the year and a hash of the whole row before the write,
    so each task writes one or two year folders rather than a file per year, and a year
    holding most rows is still split across tasks. The hash is deterministic, so a retried
    task receives the same rows.
    """
    def write(path: str) -> None:
        typed = _typed(read_table(spark, base_dir, "ticket_extract"))
        write_extract(typed.repartitionByRange("year", F.xxhash64(*typed.columns)), path)

    return _typed(spark.read.parquet(kept(spark, "extract_snapshot", _source(base_dir), write)))


LOAD_DASHBOARD_EXTRACT_SQL = "SELECT * FROM ticket_extract"


def outcome_rates_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment, Unpaid and Dismissed Rate per area (NULL a group), with the denominator."""
    return D.outcome_rates(_extract(spark, base_dir), AREA).select(
        AREA, "tickets", "payment_rate", "unpaid_rate", "dismissed_rate")


OUTCOME_RATES_BY_AREA_SQL = """
SELECT community_area_name, count(ticket_queue)::BIGINT AS tickets,
       sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / NULLIF(count(ticket_queue), 0) AS payment_rate,
       sum(CASE WHEN target = 'Unpaid' THEN 1 ELSE 0 END)::DOUBLE / NULLIF(count(ticket_queue), 0) AS unpaid_rate,
       sum(CASE WHEN target = 'Dismissed' THEN 1 ELSE 0 END)::DOUBLE / NULLIF(count(ticket_queue), 0) AS dismissed_rate
FROM ticket_extract GROUP BY community_area_name"""


def overall_payment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled Payment Rate over the areas selected on the area sheet."""
    return D.overall_payment_rate(_extract(spark, base_dir), _selection(spark, base_dir))


OVERALL_PAYMENT_RATE_SQL = f"""
SELECT count(ticket_queue)::BIGINT AS tickets,
       sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / NULLIF(count(ticket_queue), 0) AS payment_rate
FROM ticket_extract WHERE community_area_name IN {SELECTED_SQL}"""


def avg_yearly_unpaid_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean yearly Unpaid penalty fines (all areas) over the years the selection touches."""
    return D.avg_yearly_unpaid(_extract(spark, base_dir), _selection(spark, base_dir), "unpaid_revenue")


def avg_yearly_unpaid_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean yearly Unpaid ticket count (all areas) over the years the selection touches."""
    return D.avg_yearly_unpaid(_extract(spark, base_dir), _selection(spark, base_dir), "unpaid_count")


def avg_yearly_unpaid_revenue_filter_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean yearly Unpaid penalty fines counting only tickets in the selected areas."""
    return D.avg_yearly_unpaid(_extract(spark, base_dir), _selection(spark, base_dir), "unpaid_revenue",
                               filter_first=True)


_YEARLY_SQL = """(SELECT year, sum(CASE WHEN target = 'Unpaid' THEN 1 ELSE 0 END) AS unpaid_count,
        sum(CASE WHEN target = 'Unpaid' THEN coalesce(fine_level2_amount, 0) ELSE 0 END) AS unpaid_revenue
 FROM {source} GROUP BY year)"""

AVG_YEARLY_UNPAID_REVENUE_SQL = f"""
SELECT count(*)::BIGINT AS years, avg(unpaid_revenue::DOUBLE) AS avg_unpaid_revenue
FROM {_YEARLY_SQL.format(source='ticket_extract')} y
WHERE year IN (SELECT year FROM ticket_extract WHERE community_area_name IN {SELECTED_SQL})"""

AVG_YEARLY_UNPAID_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS years, avg(unpaid_count::DOUBLE) AS avg_unpaid_count
FROM {_YEARLY_SQL.format(source='ticket_extract')} y
WHERE year IN (SELECT year FROM ticket_extract WHERE community_area_name IN {SELECTED_SQL})"""

AVG_YEARLY_UNPAID_REVENUE_FILTER_FIRST_SQL = f"""
SELECT count(*)::BIGINT AS years, avg(unpaid_revenue::DOUBLE) AS avg_unpaid_revenue
FROM {_YEARLY_SQL.format(source=f'(SELECT * FROM ticket_extract WHERE community_area_name IN {SELECTED_SQL})')} y"""


def dashboard_headline_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment rate and mean yearly Unpaid revenue and count, with no area selected."""
    return D.headline_figures(_extract(spark, base_dir))


DASHBOARD_HEADLINE_FIGURES_SQL = f"""
SELECT (SELECT sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / NULLIF(count(ticket_queue), 0)
        FROM ticket_extract) AS payment_rate,
       avg(unpaid_revenue::DOUBLE) AS avg_unpaid_revenue, avg(unpaid_count::DOUBLE) AS avg_unpaid_count
FROM {_YEARLY_SQL.format(source='ticket_extract')} y"""


def yearly_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three rates per listed trend year, one row per year and measure in display order."""
    filters = _filters(spark, base_dir)
    measures = filters.where(F.col("filter_name") == "measure_order").select(F.col("member").alias("measure"), "position")
    return D.yearly_rate_trend(_extract(spark, base_dir), D.years_of(filters, "trend_years"), measures)


YEARLY_RATE_TREND_SQL = """
WITH y AS (SELECT year,
             sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / NULLIF(count(ticket_queue), 0) AS "Payment Rate",
             sum(CASE WHEN target = 'Unpaid' THEN 1 ELSE 0 END)::DOUBLE / NULLIF(count(ticket_queue), 0) AS "Unpaid Rate",
             sum(CASE WHEN target = 'Dismissed' THEN 1 ELSE 0 END)::DOUBLE / NULLIF(count(ticket_queue), 0) AS "Dismissed Rate"
           FROM ticket_extract
           WHERE year IN (SELECT CAST(member AS INTEGER) FROM sheet_filters WHERE filter_name = 'trend_years')
           GROUP BY year),
l AS (UNPIVOT y ON "Payment Rate", "Unpaid Rate", "Dismissed Rate" INTO NAME measure VALUE value)
SELECT l.year, l.measure, m.position::INTEGER AS measure_position, l.value
FROM l JOIN (SELECT member, position FROM sheet_filters WHERE filter_name = 'measure_order') m ON l.measure = m.member"""


def lowest_payment_areas(spark: SparkSession, base_dir: str, k: int = 33) -> DataFrame:
    """The k listed areas with the lowest Payment Rate over all years, with their rate in
    the chosen year, lowest first."""
    filters = _filters(spark, base_dir)
    return D.lowest_payment_areas(_extract(spark, base_dir), D.selection_of(filters, "lowest_areas"),
                                  D.years_of(filters, "area_year"), k)


def lowest_payment_areas_filter_first(spark: SparkSession, base_dir: str, k: int = 33) -> DataFrame:
    """The k listed areas with the lowest Payment Rate within the chosen year only."""
    filters = _filters(spark, base_dir)
    return D.lowest_payment_areas(_extract(spark, base_dir), D.selection_of(filters, "lowest_areas"),
                                  D.years_of(filters, "area_year"), k, filter_first=True)


_RATE_SQL = "sum(CASE WHEN target = 'Paid' THEN 1 ELSE 0 END)::DOUBLE / NULLIF(count(ticket_queue), 0)"

LOWEST_PAYMENT_AREAS_SQL = f"""
WITH listed AS (SELECT * FROM ticket_extract WHERE community_area_name IN {LISTED_SQL}),
picked AS (SELECT community_area_name FROM listed GROUP BY community_area_name
           ORDER BY {_RATE_SQL} ASC NULLS LAST, community_area_name LIMIT 33),
yr AS (SELECT community_area_name, {_RATE_SQL} AS year_rate FROM listed
       WHERE year IN {AREA_YEAR_SQL} AND community_area_name IN (SELECT community_area_name FROM picked)
       GROUP BY community_area_name)
SELECT row_number() OVER (ORDER BY year_rate ASC NULLS LAST, community_area_name)::INTEGER AS rank,
       community_area_name, year_rate FROM yr"""

LOWEST_PAYMENT_AREAS_FILTER_FIRST_SQL = f"""
WITH yr AS (SELECT community_area_name, {_RATE_SQL} AS year_rate FROM ticket_extract
            WHERE community_area_name IN {LISTED_SQL} AND year IN {AREA_YEAR_SQL}
            GROUP BY community_area_name)
SELECT * FROM (SELECT row_number() OVER (ORDER BY year_rate ASC NULLS LAST, community_area_name)::INTEGER AS rank,
                      community_area_name, year_rate FROM yr) WHERE rank <= 33"""


def notice_levels_by_payment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment Rate per notice level within the selected areas, missing level as NONE."""
    return D.notice_levels_by_payment_rate(_extract(spark, base_dir), _selection(spark, base_dir))


NOTICE_LEVELS_BY_PAYMENT_RATE_SQL = f"""
WITH r AS (SELECT CASE WHEN notice_level IS NULL OR notice_level = '' THEN 'NONE' ELSE notice_level END AS notice_level,
                  {_RATE_SQL} AS payment_rate
           FROM ticket_extract WHERE community_area_name IN {SELECTED_SQL} GROUP BY 1)
SELECT row_number() OVER (ORDER BY payment_rate DESC NULLS LAST, notice_level)::INTEGER AS rank, notice_level, payment_rate
FROM r"""


def cross_filtered_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sample rows left for the other sheets by the click on the area sheet."""
    return filter_member_table(_extract(spark, base_dir), _selection(spark, base_dir), AREA).select(*EXTRACT_COLUMNS)


CROSS_FILTERED_ROWS_SQL = f"SELECT * FROM ticket_extract WHERE community_area_name IN {SELECTED_SQL}"


def filter_listed_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, outcome and area of the sample rows in an area listed on the lowest-paying sheet."""
    filters = _filters(spark, base_dir)
    rows = filter_member_table(_extract(spark, base_dir), D.selection_of(filters, "lowest_areas"), AREA)
    return rows.select(AREA, "year", "target")


FILTER_LISTED_AREAS_SQL = f"""
SELECT community_area_name, year, target FROM ticket_extract WHERE community_area_name IN {LISTED_SQL}"""


def alias_notice_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sample with a NULL or empty notice level shown as NONE."""
    return alias_members(_extract(spark, base_dir), "notice_level", {None: "NONE", "": "NONE"}).select(*EXTRACT_COLUMNS)


ALIAS_NOTICE_LEVELS_SQL = """
SELECT * REPLACE (CASE WHEN notice_level IS NULL OR notice_level = '' THEN 'NONE' ELSE notice_level END AS notice_level)
FROM ticket_extract"""


def extract_filter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member lists of the year and area filters as (field, member)."""
    return D.filter_domains(_extract(spark, base_dir))


EXTRACT_FILTER_DOMAINS_SQL = """
SELECT DISTINCT 'year' AS field, CAST(year AS VARCHAR) AS member FROM ticket_extract
UNION ALL
SELECT DISTINCT 'community_area_name' AS field, community_area_name AS member FROM ticket_extract"""


def extract_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct and NULL counts of each of the 13 sample columns."""
    return exact_profile(_extract(spark, base_dir), EXTRACT_COLUMNS).select(
        "column_name", "rows", "distinct_count", "null_count", "has_nulls")


EXTRACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(DISTINCT {c})::BIGINT AS distinct_count, "
    f"(count(*) - count({c}))::BIGINT AS null_count, count(*) > count({c}) AS has_nulls FROM ticket_extract"
    for c in EXTRACT_COLUMNS)
