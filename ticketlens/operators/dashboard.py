"""The dashboard's measures and sheets as DataFrame operators over the 13-column sample.

Each sheet is a function of the sample and of saved filter states (a DataFrame of
members), so a click on the area sheet is a semi join, never a driver-side list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions import count_where, rate
from ticketlens.operators.filters import cross_filter, filter_member_table, sheet_members
from ticketlens.operators.ranking import top_k, with_rank
from ticketlens.operators.summaries import outcome_rate_columns

AREA = "community_area_name"

# The dashboard's three rate measures and the outcome class each one counts.
MEASURE_CLASSES = {"Payment Rate": "Paid", "Unpaid Rate": "Unpaid", "Dismissed Rate": "Dismissed"}


def payment_rate(label: str = "target") -> F.Column:
    """Payment Rate: Paid rows over rows with a queue (a NULL queue is left out)."""
    return rate(count_where(F.col(label) == "Paid"), F.count("ticket_queue"))


def outcome_rates(extract: DataFrame, by: str | list[str] = AREA) -> DataFrame:
    """Payment, Unpaid and Dismissed Rate at any grain, with the denominator as ``tickets``."""
    keys = [by] if isinstance(by, str) else list(by)
    return extract.groupBy(*keys).agg(F.count("ticket_queue").alias("tickets"),
                                      *[v.alias(k) for k, v in outcome_rate_columns().items()])


def overall_payment_rate(extract: DataFrame, selection: DataFrame | None = None) -> DataFrame:
    """Pooled Payment Rate over the selected areas (not a mean of area rates); one row."""
    rows = cross_filter(extract, selection, AREA)
    return rows.agg(F.count("ticket_queue").alias("tickets"), payment_rate().alias("payment_rate"))


def yearly_unpaid(extract: DataFrame) -> DataFrame:
    """Per year: Unpaid rows and their penalty fines (other rows and NULL amounts add 0)."""
    unpaid = F.col("target") == "Unpaid"
    return extract.groupBy("year").agg(
        count_where(unpaid).alias("unpaid_count"),
        F.sum(F.when(unpaid, F.coalesce(F.col("fine_level2_amount"), F.lit(0))).otherwise(F.lit(0)))
        .alias("unpaid_revenue"),
    )


def selected_years(extract: DataFrame, selection: DataFrame | None) -> DataFrame:
    """Years with at least one row in a selected area (all years when nothing is selected)."""
    return cross_filter(extract, selection, AREA).select("year").distinct()


def avg_yearly_unpaid(extract: DataFrame, selection: DataFrame | None = None,
                      measure: str = "unpaid_revenue", filter_first: bool = False) -> DataFrame:
    """Average over years of a yearly Unpaid total; one row with the number of years.

    By default the yearly totals are fixed per year over ALL rows and the selection only
    decides which years are averaged (each once, zero totals included). With
    ``filter_first`` the totals count only rows in the selected areas.
    """
    if filter_first:
        per_year = yearly_unpaid(cross_filter(extract, selection, AREA))
    else:
        per_year = yearly_unpaid(extract).join(selected_years(extract, selection), "year", "left_semi")
    return per_year.agg(F.count(F.lit(1)).alias("years"),
                        F.avg(F.col(measure).cast("double")).alias(f"avg_{measure}"))


def headline_figures(extract: DataFrame) -> DataFrame:
    """The three headline figures with no area selected, in one row."""
    rate_row = extract.agg(payment_rate().alias("payment_rate"))
    per_year = yearly_unpaid(extract).agg(
        F.avg(F.col("unpaid_revenue").cast("double")).alias("avg_unpaid_revenue"),
        F.avg(F.col("unpaid_count").cast("double")).alias("avg_unpaid_count"))
    figures = per_year.select(F.struct("avg_unpaid_revenue", "avg_unpaid_count").alias("f")).scalar()
    return rate_row.select("payment_rate", figures["avg_unpaid_revenue"].alias("avg_unpaid_revenue"),
                           figures["avg_unpaid_count"].alias("avg_unpaid_count"))


def yearly_rate_trend(extract: DataFrame, years: DataFrame, measures: DataFrame) -> DataFrame:
    """The three rates per listed year, folded to (year, measure, measure_position, value).

    ``years`` has an integer ``year`` column; ``measures`` has ``measure`` and ``position``.
    """
    rows = extract.join(years.select("year").distinct(), "year", "left_semi")
    den = F.count("ticket_queue")
    wide = rows.groupBy("year").agg(*[
        rate(count_where(F.col("target") == cls), den).alias(name) for name, cls in MEASURE_CLASSES.items()
    ])
    long = wide.unpivot(["year"], list(MEASURE_CLASSES), "measure", "value")
    order = measures.select("measure", F.col("position").cast("int").alias("measure_position"))
    return long.join(order, "measure", "inner").select("year", "measure", "measure_position", "value")


def lowest_payment_areas(extract: DataFrame, listed: DataFrame | None, year: DataFrame | None, k: int = 33,
                         filter_first: bool = False) -> DataFrame:
    """The k listed areas with the lowest Payment Rate, shown with their rate in one year.

    By default the k areas are picked over all years and the year only changes the rates
    shown and their order; picked areas with no rows that year drop out. With
    ``filter_first`` the k are picked on that year's rows. ``year`` has one integer column
    ``year``; ``None`` means all years. ``listed`` None means every non-NULL area.
    """
    if listed is None:
        rows = extract.where(F.col(AREA).isNotNull())
    else:
        rows = filter_member_table(extract, listed, AREA)
    in_year = rows if year is None else rows.join(year.select(F.col("year").cast("int").alias("year")),
                                                  "year", "left_semi")
    year_rates = in_year.groupBy(AREA).agg(payment_rate().alias("year_rate"))
    order = [F.col("year_rate").asc_nulls_last(), F.col(AREA).asc()]
    if filter_first:
        return top_k(year_rates, order, k).select("rank", AREA, "year_rate")
    overall = rows.groupBy(AREA).agg(payment_rate().alias("_rate"))
    picked = overall.orderBy(F.col("_rate").asc_nulls_last(), F.col(AREA).asc()).limit(k).select(AREA)
    shown = year_rates.join(picked, AREA, "left_semi")
    return with_rank(shown, order).select("rank", AREA, "year_rate")


def notice_levels_by_payment_rate(extract: DataFrame, selection: DataFrame | None = None,
                                  missing: str = "NONE") -> DataFrame:
    """Payment Rate per notice level within the selected areas, highest first.

    A NULL or empty level becomes ``missing`` before grouping, so both form one group.
    """
    rows = cross_filter(extract, selection, AREA)
    level = F.when(F.col("notice_level").isNull() | (F.col("notice_level") == ""), F.lit(missing)) \
        .otherwise(F.col("notice_level"))
    rates = rows.withColumn("notice_level", level).groupBy("notice_level").agg(payment_rate().alias("payment_rate"))
    ranked = with_rank(rates, [F.col("payment_rate").desc_nulls_last(), F.col("notice_level").asc()])
    return ranked.select("rank", "notice_level", "payment_rate")


def filter_domains(extract: DataFrame) -> DataFrame:
    """Member lists of the year and area filters as (field, member) rows."""
    years = extract.select(F.lit("year").alias("field"), F.col("year").cast("string").alias("member")).distinct()
    areas = extract.select(F.lit(AREA).alias("field"), F.col(AREA).alias("member")).distinct()
    return years.unionByName(areas)


def selection_of(sheet_filters: DataFrame, filter_name: str = "area_selection") -> DataFrame:
    """The members of a saved selection as a one-column DataFrame ``member``."""
    return sheet_members(sheet_filters, filter_name).select("member")


def years_of(sheet_filters: DataFrame, filter_name: str) -> DataFrame:
    """The members of a saved year filter as integers in column ``year``."""
    return sheet_members(sheet_filters, filter_name).select(F.col("member").cast("int").alias("year"))
